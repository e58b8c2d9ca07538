"""Streaming jobs: mail ingest, extraction, index upserts and sync, search and request prep.

Every job takes ``files_per_batch`` (files read per micro-batch).  Each micro-batch writes
the sink's state anew, so large sinks call for large micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.operators import agents as ag
from lmframe.operators import index as ix
from lmframe.operators import search
from lmframe.operators.mail import extract_structured
from lmframe.operators.models import Backend, HashingEmbedder, model_query
from lmframe.sources.keyed import KeyedSpec, KeyedTable, latest_per_key
from lmframe.sources.tables import read_table
from lmframe.streaming.feeds import read_feed, run_available

MAIL_STATE_DDL = ("id bigint, revised_at timestamp, from_email string, to_email string, "
                  "title string, content string, lang string")


def _keyed_sink(table: KeyedTable, source: str, prepare=None):
    """A foreachBatch handler that upserts each micro-batch into ``table`` once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.is_applied(batch_id, source):
            return
        rows = prepare(batch) if prepare else batch
        table.merge(rows, batch_id=batch_id, source=source)

    return handle


def mail_ingest(spark: SparkSession, folder: str, sink_path: str,
                files_per_batch: int | None = None) -> KeyedTable:
    """Keep a current-state mail table up to date from the change feed.

    A revision replaces the stored row of its id only when its revised_at is
    greater, so late or repeated rows change nothing.  Run it again to resume.
    """
    spec = KeyedSpec(keys=("id",), order=("revised_at",), schema_ddl=MAIL_STATE_DDL)
    table = KeyedTable.open_or_create(spark, sink_path, spec)
    feed = read_feed(spark, folder, "mail_messages", files_per_batch)
    run_available(feed.select(*table.columns), _keyed_sink(table, "mail_ingest"),
                  f"{sink_path}/_checkpoint", "mail_ingest")
    return table


def extract_emails(spark: SparkSession, folder: str, sink_path: str,
                   model: Backend | None = None, files_per_batch: int | None = None) -> KeyedTable:
    """Extract the first address of every revision into a sink keyed by (id, revised_at)."""
    spec = KeyedSpec(keys=("id", "revised_at"), order=(),
                     schema_ddl="id bigint, revised_at timestamp, json string")
    table = KeyedTable.open_or_create(spark, sink_path, spec)
    feed = read_feed(spark, folder, "mail_messages", files_per_batch)
    extracted = extract_structured(feed.select("id", "revised_at", "content"), "content",
                                   model=model).select("id", "revised_at", "json")
    run_available(extracted, _keyed_sink(table, "extract_emails"),
                  f"{sink_path}/_checkpoint", "extract_emails")
    return table


def upsert_index(spark: SparkSession, folder: str, index_path: str,
                 files_per_batch: int | None = None) -> ix.VectorIndex:
    """Apply index upsert batches as they arrive; bad rows go to a quarantine.

    A good row replaces the stored row of its id only when its (batch time,
    batch id, row time) is greater; the result equals applying all batches
    at once, whatever the micro-batch boundaries.
    """
    try:
        index = ix.VectorIndex.open(spark, index_path)
    except FileNotFoundError:
        index = ix.VectorIndex.create(spark, index_path)
    quarantine = f"{index_path}/quarantine"
    source = "upsert_index_stream"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if index.table.is_applied(batch_id, source):
            return
        checked = ix.conform_rows(batch, index.spec).persist()
        bad = checked.where(F.col("error").isNotNull()).withColumn("micro_batch", F.lit(batch_id))
        # A replayed micro-batch overwrites its own quarantine folder, never adds twice.
        bad.write.mode("overwrite").parquet(f"{quarantine}/micro_batch={batch_id}")
        good = checked.where(F.col("error").isNull()).drop("error")
        index.table.merge(good, batch_id=batch_id, source=source)
        checked.unpersist()

    feed = read_feed(spark, folder, "index_batches", files_per_batch)
    run_available(feed, handle, f"{index_path}/_checkpoint", source)
    return index


def sync_index(spark: SparkSession, folder: str, index_path: str,
               model: Backend | None = None, files_per_batch: int | None = None) -> KeyedTable:
    """Keep a vector index of message bodies in step with the mail feed.

    Revisions with null content are skipped.  Only revisions newer than the
    stored row of their id are embedded, then upserted; the index keeps its
    spec (key id, vector text_vector) beside the rows.
    """
    model = model or HashingEmbedder(1024)
    table = KeyedTable.open_or_create(spark, index_path, ix.mail_index_spec(1024))
    columns = ["id", "revised_at", "from_email", "to_email", "title", "content"]
    source = "sync_index_from_mail"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.is_applied(batch_id, source):
            return
        newest = latest_per_key(batch.where(F.col("content").isNotNull()), ("id",),
                                ("revised_at",), columns)
        stored = table.read().select("id", F.col("revised_at").alias("_stored"))
        changed = (newest.join(stored, "id", "left")
                   .where(F.col("_stored").isNull() | (F.col("revised_at") > F.col("_stored")))
                   .drop("_stored"))
        embedded = changed.withColumn("text_vector", model_query(model, F.col("content")))
        table.merge(embedded, batch_id=batch_id, source=source)

    feed = read_feed(spark, folder, "mail_messages", files_per_batch).select(*columns)
    run_available(feed, handle, f"{index_path}/_checkpoint", source)
    return table


KNN_RESULT_DDL = ("query_id bigint, rank int, id bigint, distance double, "
                  "payload map<string,string>, error string")


def search_requests(spark: SparkSession, folder: str, index: DataFrame, sink_path: str,
                    files_per_batch: int | None = None) -> KeyedTable:
    """Answer search requests as they arrive, into a sink keyed by (query_id, rank)."""
    spec = KeyedSpec(keys=("query_id", "rank"), order=(), schema_ddl=KNN_RESULT_DDL)
    table = KeyedTable.open_or_create(spark, sink_path, spec)
    feed = read_feed(spark, folder, "search_requests", files_per_batch)
    handle = _keyed_sink(table, "knn_search_stream",
                         prepare=lambda batch: search.answer_requests(batch, index))
    run_available(feed, handle, f"{sink_path}/_checkpoint", "knn_search_stream")
    return table


PREPARED_DDL = ("request_id bigint, config_name string, llm_endpoint string, max_steps int, "
                "messages array<struct<role:string,content:string>>, "
                "tools array<struct<type:string,name:string>>, return_trace boolean, error string")


def prepare_requests(spark: SparkSession, folder: str, sink_path: str,
                     files_per_batch: int | None = None) -> KeyedTable:
    """Prepare agent requests as they arrive, into a sink keyed by request_id."""
    spec = KeyedSpec(keys=("request_id",), order=(), schema_ddl=PREPARED_DDL)
    table = KeyedTable.open_or_create(spark, sink_path, spec)
    configs = read_table(spark, folder, "agent_configs")
    functions = read_table(spark, folder, "tool_functions")
    feed = read_feed(spark, folder, "agent_requests", files_per_batch)
    handle = _keyed_sink(table, "agent_request_stream_prep",
                         prepare=lambda batch: ag.prepare_requests(batch, configs, functions))
    run_available(feed, handle, f"{sink_path}/_checkpoint", "agent_request_stream_prep")
    return table
