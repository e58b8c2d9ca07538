"""Keyed vector indexes: row checks, upserts, reopening and export.

An index is a keyed table (see ``lmframe.sources.keyed``) with a declared
spec: key column, vector column and its dimension, payload columns and the
distance metric.  Rows enter only when they fit the spec; a row replaces the
whole stored row of its key when its upsert order (batch time, batch id, row
time) is greater, so applying a batch twice, redelivering it, or applying
batches in one pass instead of one by one all give the same state.  Different rows that
tie on the order are compared by their payload and vector, and the greater one stays.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmframe.functions.vectors import vector_error
from lmframe.operators.models import Backend, model_query
from lmframe.sources.keyed import KeyedSpec, KeyedTable
from lmframe.sources.tables import write_table

ORDER_COLUMNS = ("batch_ts", "batch_id", "row_ts")


@dataclass(frozen=True)
class IndexSpec:
    """Declared shape of a vector index."""

    key: str = "id"
    vector_column: str = "text_vector"
    dimension: int = 1024
    payload_columns: tuple[str, ...] = ("from_email", "to_email", "title", "content")
    metric: str = "squared_euclidean"

    @property
    def row_columns(self) -> list[str]:
        """Key, payload and vector columns, in stored order."""
        return [self.key, *self.payload_columns, self.vector_column]

    def schema_ddl(self) -> str:
        """DDL of the stored rows, including the upsert order columns."""
        payload = ", ".join(f"{c} string" for c in self.payload_columns)
        return (f"{self.key} bigint, {payload}, {self.vector_column} array<float>, "
                "batch_id bigint, batch_ts timestamp, row_ts timestamp")


def conform_rows(rows: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """Add ``error``: null for a row that fits the spec, else the first failing check.

    Checks in order: 'null_key', 'null_vector', 'wrong_dimension',
    'bad_element'.  Payload values never cause a reject.
    """
    vec = F.col(spec.vector_column)
    error = F.when(F.col(spec.key).isNull(), F.lit("null_key")).otherwise(
        vector_error(vec, spec.dimension))
    return rows.withColumn("error", error)


def reject_report(rows: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """Accepted and rejected rows per batch and reason, over distinct rows.

    Exact copies (all columns equal; NaN equals NaN) count once.  The reason of
    an accepted row is 'ok'.
    """
    distinct_rows = rows.distinct()
    return (conform_rows(distinct_rows, spec)
            .groupBy("batch_id", F.coalesce(F.col("error"), F.lit("ok")).alias("reason"))
            .agg(F.count("*").alias("n_rows")))


def good_rows(rows: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """The rows that fit the spec, without the ``error`` column."""
    return conform_rows(rows, spec).where(F.col("error").isNull()).drop("error")


def tie_conflicts(rows: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """Keys with different rows of one batch and row time.

    Only row hashes are shuffled; nulls are hashed by column, as ``xxhash64`` alone skips them.
    """
    at = [spec.key, *ORDER_COLUMNS]
    hashed = rows.select(*at, F.xxhash64(*spec.row_columns, *[F.col(c).isNull() for c in spec.row_columns]).alias("h"))
    return (hashed.groupBy(*at).agg(F.min("h").alias("low"), F.max("h").alias("high"))
            .where("low <> high").select(spec.key, "batch_id", "row_ts"))


class VectorIndex:
    """A vector index stored as a keyed table with its spec saved beside the rows."""

    def __init__(self, table: KeyedTable, spec: IndexSpec):
        self.table = table
        self.spec = spec

    @classmethod
    def create(cls, spark: SparkSession, path: str, spec: IndexSpec = IndexSpec()) -> "VectorIndex":
        """Create an empty index at ``path`` and save its spec beside the rows."""
        keyed = KeyedSpec(keys=(spec.key,), order=ORDER_COLUMNS, schema_ddl=spec.schema_ddl(),
                          extra={"index": {"key": spec.key, "vector_column": spec.vector_column,
                                           "dimension": spec.dimension,
                                           "payload_columns": list(spec.payload_columns),
                                           "metric": spec.metric}})
        return cls(KeyedTable.create(spark, path, keyed), spec)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Reopen an index by location; a missing index raises FileNotFoundError."""
        table = KeyedTable.open(spark, path)
        raw = table.spec.extra.get("index")
        if raw is None:
            raise FileNotFoundError(f"{path} holds no vector index")
        spec = IndexSpec(raw["key"], raw["vector_column"], raw["dimension"],
                         tuple(raw["payload_columns"]), raw["metric"])
        return cls(table, spec)

    def drop(self) -> None:
        """Remove the index folder (only one this process created)."""
        self.table.drop()

    def upsert(self, rows: DataFrame, refuse_ties: bool = False) -> None:
        """Apply upsert rows of any number of batches.

        A batch may come in parts or again: a row changes nothing unless it is later than
        the stored one.  Rows that fail the spec change nothing and are appended, with
        their reason, to the index's quarantine.  With ``refuse_ties``, different rows tied on
        key, batch and row time stop the job before anything is written.
        """
        good = good_rows(rows, self.spec)
        if refuse_ties:
            clash = tie_conflicts(good, self.spec).limit(1).collect()
            if clash:
                raise ValueError(f"different rows tied on key, batch and row time: {clash[0]}")
        conform_rows(rows, self.spec).where(F.col("error").isNotNull()) \
            .write.mode("append").parquet(self.quarantine_path)
        self.table.merge(good)

    @property
    def quarantine_path(self) -> str:
        """Location of the rows rejected by upserts."""
        return f"{self.table.path}/quarantine"

    def quarantine(self) -> DataFrame:
        """Distinct rows that could not enter the index, with their reason in ``error``."""
        return self.table.spark.read.parquet(self.quarantine_path).distinct()

    def rows(self, with_batch: bool = True) -> DataFrame:
        """The index rows (with the batch each came from, unless ``with_batch`` is false)."""
        cols = self.spec.row_columns + (["batch_id"] if with_batch else [])
        return self.table.read().select(*cols)

    def repair(self, sources: DataFrame, model: Backend, text: str = "content") -> DataFrame:
        """Bring the index in step with ``sources``, which hold each key once, and say what was done.

        ``sources`` has the key, the payload columns and ``revised_at``.  Returns one row per key of
        either side: ``action``, the payload and the vector.  'deleted' rows have no source and leave
        the index, with null payload; the text of 'added' ones was missing and that of 'reembedded'
        ones differed, so both are embedded with ``model``; 'kept' ones have the stored vector.  All but
        deleted rows carry the source's payload.  A new row counts as old as its source's revision,
        so a later upsert batch replaces it.
        """
        spec, spark = self.spec, self.table.spark
        old = {c: f"_{c}" for c in (text, spec.vector_column, *ORDER_COLUMNS)}
        stored = self.table.read().select(spec.key, F.lit(True).alias("_stored"), *[F.col(c).alias(name) for c, name in old.items()])
        both = sources.select(spec.key, *spec.payload_columns, "revised_at", F.lit(True).alias("_source")).join(stored, spec.key, "full")
        action = (F.when(F.col("_source").isNull(), "deleted").when(F.col("_stored").isNull(), "added")
                  .when(F.col(old[text]) == F.col(text), "kept").otherwise("reembedded"))
        compared = write_table(both.withColumn("action", action), f"{self.table.path}/repairs/{uuid.uuid4().hex}")
        new = F.col("action").isin("added", "reembedded")
        changed = compared.where(new).withColumns({
            spec.vector_column: model_query(model, F.col(text)), "batch_id": F.lit(None).cast("bigint"),
            "batch_ts": F.col("revised_at"), "row_ts": F.col("revised_at")})
        others = compared.where(~new).withColumns({c: F.when(F.col("action") == "kept", F.col(old[c])) for c in old if c != text})
        columns = [spec.key, "action", *spec.payload_columns, spec.vector_column]
        report = write_table(changed.select(*columns, *ORDER_COLUMNS).unionByName(others.select(*columns, *ORDER_COLUMNS)),
                             f"{self.table.path}/repairs/{uuid.uuid4().hex}")
        self.table.replace(report.where("action <> 'deleted'"))
        return report.select(*columns)

    def describe(self) -> DataFrame:
        """One row: key, vector column, dimension, metric, payload columns and size."""
        spec = self.spec
        return self.rows(with_batch=False).agg(F.count("*").alias("n_rows")).select(
            F.lit(spec.key).alias("key_column"),
            F.lit(spec.vector_column).alias("vector_column"),
            F.lit(spec.dimension).cast("int").alias("dimension"),
            F.lit(spec.metric).alias("metric"),
            F.array(*[F.lit(c) for c in spec.payload_columns]).alias("payload_columns"),
            F.col("n_rows"))


def first_batch(rows: DataFrame) -> DataFrame:
    """The rows of the first batch: smallest batch time, ties to the smaller id."""
    first = rows.agg(F.min(F.struct("batch_ts", "batch_id")).alias("f"))
    return rows.join(first.select(F.col("f.batch_id").alias("batch_id")), "batch_id", "left_semi")


def export_records(index: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """One JSON object per index row, nulls written as JSON null, vector as a list."""
    record = F.to_json(F.struct(*[F.col(c) for c in spec.row_columns]),
                       {"ignoreNullFields": "false"})
    return index.select(F.col(spec.key), record.alias("record"))


# ----------------------------------------------------- index of message bodies

MAIL_INDEX_DDL = ("id bigint, revised_at timestamp, from_email string, to_email string, "
                  "title string, content string, text_vector array<float>")


def mail_index_spec(dimension: int = 1024) -> KeyedSpec:
    """Layout of an index of message bodies: newest revision per id wins."""
    spec = IndexSpec(dimension=dimension)
    return KeyedSpec(keys=("id",), order=("revised_at",), schema_ddl=MAIL_INDEX_DDL,
                     extra={"index": {"key": "id", "vector_column": "text_vector",
                                      "dimension": dimension,
                                      "payload_columns": list(spec.payload_columns),
                                      "metric": spec.metric}})


def drift_report(rows: DataFrame, spec: IndexSpec = IndexSpec()) -> DataFrame:
    """Per batch: how far the vectors it installs moved from those they replace.

    Batches apply in order (batch time, then batch id).  For every good row
    that wins its key within its batch and replaces an earlier batch's
    winner, the squared Euclidean distance between the old and the new vector
    is measured.  Output per batch: n_new (keys first seen), n_replaced, and
    mean and max distance of the replacements (null when nothing was
    replaced).  A sudden jump shows a batch embedded with a different model.

    Rows are first reduced to one per (key, batch) with a map-side partial
    step; the window over a key then holds one row per batch of that key.
    """
    good = good_rows(rows, spec)
    cols = [spec.key, "batch_id", "batch_ts", spec.vector_column]
    winners = good.groupBy(spec.key, "batch_id", "batch_ts").agg(
        F.max_by(F.col(spec.vector_column),
                 F.struct("row_ts", F.xxhash64(*[F.col(c) for c in spec.row_columns])))
        .alias(spec.vector_column)).select(*cols)
    w = Window.partitionBy(spec.key).orderBy("batch_ts", "batch_id")
    previous = F.lag(spec.vector_column).over(w)
    dist = F.aggregate(F.zip_with(F.col(spec.vector_column), F.col("_prev"),
                                  lambda a, b: (a.cast("double") - b.cast("double"))
                                  * (a.cast("double") - b.cast("double"))),
                       F.lit(0.0), lambda acc, x: acc + x)
    steps = winners.withColumn("_prev", previous).withColumn(
        "_d", F.when(F.col("_prev").isNotNull(), dist))
    return steps.groupBy("batch_id").agg(
        F.count_if(F.col("_prev").isNull()).alias("n_new"),
        F.count_if(F.col("_prev").isNotNull()).alias("n_replaced"),
        F.avg("_d").alias("mean_distance"), F.max("_d").alias("max_distance"))
