"""Jobs that feed, keep and search the vector index of mail messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.operators import index as ix
from lmframe.operators import search
from lmframe.operators.chat import ChatModel, ExtractiveChat, ask, chat_request
from lmframe.operators.mail import grounded_conversations
from lmframe.operators.neighbours import nearest_of_all
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table, write_json_lines, write_table

SPEC = ix.IndexSpec()


def conform_index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every incoming index row with the reason it cannot enter the index (or null).

    Rejected rows are also written to a quarantine table with their reason.
    """
    checked = ix.conform_rows(read_table(spark, folder, "index_batches"), SPEC)
    write_table(checked.where(F.col("error").isNotNull()), fresh_path(spark, "index_quarantine"))
    return checked.select("batch_id", "row_ts", "id", "error")


_GOOD = """
  id IS NOT NULL AND text_vector IS NOT NULL AND len(text_vector) = 1024
  AND NOT list_bool_or(list_transform(text_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
"""

INDEX_ROW_CHECK_SQL = """
SELECT batch_id, row_ts, id,
  CASE WHEN id IS NULL THEN 'null_key'
       WHEN text_vector IS NULL THEN 'null_vector'
       WHEN len(text_vector) <> 1024 THEN 'wrong_dimension'
       WHEN list_bool_or(list_transform(text_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
         THEN 'bad_element' END AS error
FROM index_batches
"""


def index_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted and rejected rows per batch and reason."""
    return ix.reject_report(read_table(spark, folder, "index_batches"), SPEC)


INDEX_REJECTS_SQL = """
SELECT batch_id,
  CASE WHEN id IS NULL THEN 'null_key'
       WHEN text_vector IS NULL THEN 'null_vector'
       WHEN len(text_vector) <> 1024 THEN 'wrong_dimension'
       WHEN list_bool_or(list_transform(text_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
         THEN 'bad_element'
       ELSE 'ok' END AS reason,
  count(*) AS n_rows
FROM (SELECT DISTINCT * FROM index_batches)
GROUP BY ALL
"""


def index_bucket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct source batches and newest batch time per sixteenth of the keys.

    The ids are dealt by hash.  A part that grows far beyond the others, or keeps
    receiving the newest batches, shows skew in the keys being updated.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(16)).cast("int")
    stored = build_index(spark, folder).table.read().withColumn("bucket", bucket)
    return stored.groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.countDistinct("batch_id").alias("n_batches"),
        F.max("batch_ts").alias("newest_batch_ts"), F.min("batch_ts").alias("oldest_batch_ts"))


def index_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per upsert batch: keys first seen, keys replaced and how far their vectors moved."""
    return ix.drift_report(read_table(spark, folder, "index_batches"), SPEC)


def build_index(spark: SparkSession, folder: str, name: str = "vector_index") -> ix.VectorIndex:
    """Create an index at a fresh location and apply every upsert batch to it."""
    index = ix.VectorIndex.create(spark, fresh_path(spark, name), SPEC)
    index.upsert(read_table(spark, folder, "index_batches"))
    return index


def create_vector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Create the index with its spec and load the good rows of the first batch."""
    batches = read_table(spark, folder, "index_batches")
    index = ix.VectorIndex.create(spark, fresh_path(spark, "vector_index"), SPEC)
    index.upsert(ix.first_batch(batches), refuse_ties=True)
    return index.rows(with_batch=False)


def upsert_index_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all upsert batches in order; the index rows with their batch id."""
    return build_index(spark, folder).rows()


INDEX_STATE_SQL = f"""
WITH good AS (
  SELECT DISTINCT batch_id, batch_ts, row_ts, id, from_email, to_email, title, content, text_vector
  FROM index_batches WHERE {_GOOD}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_ts DESC, batch_id DESC, row_ts DESC,
    from_email DESC NULLS LAST, to_email DESC NULLS LAST, title DESC NULLS LAST, content DESC NULLS LAST,
    text_vector DESC) AS rn
  FROM good
)
SELECT id, from_email, to_email, title, content, text_vector, batch_id FROM ranked WHERE rn = 1
"""

FIRST_BATCH_INDEX_SQL = f"""
WITH first AS (
  SELECT batch_id FROM index_batches ORDER BY batch_ts, batch_id LIMIT 1
), good AS (
  SELECT DISTINCT batch_id, batch_ts, row_ts, id, from_email, to_email, title, content, text_vector
  FROM index_batches WHERE batch_id = (SELECT batch_id FROM first) AND {_GOOD}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_ts DESC) AS rn FROM good
)
SELECT id, from_email, to_email, title, content, text_vector FROM ranked WHERE rn = 1
"""


def reopen_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index, reopen it by location, then drop and rebuild it; report its spec.

    The reopened and the rebuilt index must hold the same number of rows.
    """
    built = build_index(spark, folder)
    reopened = ix.VectorIndex.open(spark, built.table.path)
    before = reopened.describe().first()
    path = built.table.path
    reopened.drop()
    rebuilt = ix.VectorIndex.create(spark, path, SPEC)
    rebuilt.upsert(read_table(spark, folder, "index_batches"))
    after = ix.VectorIndex.open(spark, path).describe()
    if after.first() != before:
        raise RuntimeError("the rebuilt index differs from the reopened one")
    return after


INDEX_SPEC_SQL = """
SELECT 'id' AS key_column, 'text_vector' AS vector_column, 1024 AS dimension,
       'squared_euclidean' AS metric, ['from_email', 'to_email', 'title', 'content'] AS payload_columns,
       (SELECT count(*) FROM (""" + INDEX_STATE_SQL + """)) AS n_rows
"""


def export_index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every index row as one JSON line; return the lines keyed by id."""
    records = ix.export_records(build_index(spark, folder).rows(with_batch=False), SPEC)
    lines = write_json_lines(records, "record", fresh_path(spark, "index_records"))
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"),
                        F.col("value").alias("record"))


# ------------------------------------------------------------------- search


def _index_rows(spark: SparkSession, folder: str) -> DataFrame:
    return build_index(spark, folder).rows(with_batch=False)


def first_valid_request(requests: DataFrame) -> int:
    """The smallest query_id of a valid request (the default for one-request search)."""
    checked = requests.withColumn("error", search.request_error(requests))
    row = checked.where(F.col("error").isNull()).agg(F.min("query_id")).first()
    if row[0] is None:
        raise ValueError("no valid search request")
    return row[0]


def similarity_search(spark: SparkSession, folder: str, query_id: int | None = None) -> DataFrame:
    """The num_results index rows nearest to one request's vector, with id and content.

    ``query_id`` defaults to the smallest valid request.  An invalid request
    stops the job with an error.
    """
    requests = read_table(spark, folder, "search_requests")
    if query_id is None:
        query_id = first_valid_request(requests)
    one = requests.where(F.col("query_id") == query_id)
    checked = one.withColumn("error", search.request_error(one)).select("error").first()
    if checked is None:
        raise ValueError(f"no search request {query_id}")
    if checked[0] in ("bad_vector", "bad_num_results"):
        raise ValueError(f"search request {query_id} is invalid: {checked[0]}")
    hits = search.knn(one, _index_rows(spark, folder), k=F.col("num_results"), carry=["content"])
    return hits.select("rank", "id", "content", "distance").orderBy("rank")


def knn_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every search request answered with its nearest rows and requested payload."""
    return search.answer_requests(read_table(spark, folder, "search_requests"),
                                  _index_rows(spark, folder))


def knn_search_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Every search request answered under cosine distance."""
    return search.answer_requests(read_table(spark, folder, "search_requests"),
                                  _index_rows(spark, folder), metric="cosine")


def knn_search_dot(spark: SparkSession, folder: str) -> DataFrame:
    """Every search request answered with the rows of highest inner product."""
    return search.answer_requests(read_table(spark, folder, "search_requests"),
                                  _index_rows(spark, folder), metric="dot")


def answer_from_mail(spark: SparkSession, folder: str, model: ChatModel | None = None) -> DataFrame:
    """Answer every search question from the mails nearest to it.

    ``model`` is any chat model; by default the best fitting sentence of the mails is quoted.  A
    request whose model call fails stays, with a null reply.
    """
    asked = write_table(grounded_conversations(read_table(spark, folder, "search_requests"), _index_rows(spark, folder)),
                        fresh_path(spark, "mail_questions"))
    replies = ask(asked.withColumn("request", chat_request(F.col("messages"))), model or ExtractiveChat(),
                  fresh_path(spark, "mail_answers"))
    return replies.select("query_id", "source_ids", "messages", F.col("reply.content").alias("reply"), "error")


def related_messages(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every indexed message, the k other messages nearest to it."""
    return nearest_of_all(_index_rows(spark, folder), k)


def _search_sql(distance: str, order: str, value: str, extra_error: str = "",
                eligible: str = "true") -> str:
    return f"""
WITH idx AS ({INDEX_STATE_SQL}),
checked AS (
  SELECT *, CASE
    WHEN query_vector IS NULL OR len(query_vector) <> 1024
      OR list_bool_or(list_transform(query_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      THEN 'bad_vector'
    {extra_error}
    WHEN num_results IS NULL OR num_results < 1 OR num_results > 1000 THEN 'bad_num_results'
    WHEN columns IS NULL OR len(columns) = 0 OR list_bool_or(list_transform(columns,
      lambda c: c IS NULL OR c NOT IN ('id', 'from_email', 'to_email', 'title', 'content')))
      THEN 'bad_columns' END AS error
  FROM search_requests
), pairs AS (
  SELECT c.query_id, c.num_results, c.columns, i.id, i.from_email, i.to_email, i.title, i.content,
         {distance} AS value
  FROM checked c, idx i WHERE c.error IS NULL AND {eligible}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY value {order}, id) AS rank
  FROM pairs QUALIFY rank <= num_results
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, value AS {value},
  map_from_entries(list_transform(list_distinct(list_filter(columns, lambda c: c <> 'id')),
    lambda c: {{'key': c, 'value': CASE c WHEN 'from_email' THEN from_email WHEN 'to_email' THEN to_email
                                   WHEN 'title' THEN title WHEN 'content' THEN content END}})) AS payload,
  CAST(NULL AS VARCHAR) AS error
FROM ranked
UNION ALL
SELECT query_id, NULL, NULL, NULL, NULL, error FROM checked WHERE error IS NOT NULL
"""


_L2 = ("list_sum(list_transform(list_zip(c.query_vector, i.text_vector), "
       "lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE)))")
_DOT = ("list_sum(list_transform(list_zip(c.query_vector, i.text_vector), "
        "lambda p: p[1]::DOUBLE * p[2]::DOUBLE))")
_NORM_Q = "sqrt(list_sum(list_transform(c.query_vector, lambda x: x::DOUBLE * x::DOUBLE)))"
_NORM_I = "sqrt(list_sum(list_transform(i.text_vector, lambda x: x::DOUBLE * x::DOUBLE)))"

KNN_L2_SQL = _search_sql(_L2, "ASC", "distance")
KNN_DOT_SQL = _search_sql(_DOT, "DESC", "score")
KNN_COSINE_SQL = _search_sql(
    f"1 - {_DOT} / ({_NORM_Q} * {_NORM_I})", "ASC", "distance",
    extra_error="WHEN list_bool_and(list_transform(query_vector, lambda x: x = 0)) THEN 'zero_vector'",
    eligible=f"{_NORM_I} > 0")

RELATED_MESSAGES_SQL = f"""
WITH idx AS ({INDEX_STATE_SQL}),
pairs AS (
  SELECT c.id, i.id AS neighbor_id,
    list_sum(list_transform(list_zip(c.text_vector, i.text_vector),
      lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
  FROM idx c, idx i WHERE c.id <> i.id
)
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM pairs
) WHERE rank <= 5
"""


def approx_knn_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every search request answered with approximately nearest rows (inverted file)."""
    return search.answer_requests_approx(read_table(spark, folder, "search_requests"),
                                         _index_rows(spark, folder))


SIMILARITY_SEARCH_SQL = KNN_L2_SQL.split("), pairs AS (")[0] + """), q AS (
  SELECT * FROM checked WHERE error IS NULL ORDER BY query_id LIMIT 1
), pairs AS (
  SELECT i.id, i.content, q.num_results,
    list_sum(list_transform(list_zip(q.query_vector, i.text_vector),
      lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
  FROM q, idx i
)
SELECT CAST(rank AS INTEGER) AS rank, id, content, distance FROM (
  SELECT *, row_number() OVER (ORDER BY distance, id) AS rank FROM pairs
) WHERE rank <= num_results
"""
