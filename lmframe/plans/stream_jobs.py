"""Streaming jobs run to the end of their feed, restarted once, and read back.

Each job processes everything available, is then started again from its
checkpoint (which must find nothing new and change nothing), and returns
the sink's final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmframe.plans.index_jobs import build_index
from lmframe.sources.storage import fresh_path
from lmframe.streaming import jobs


def _twice(run):
    run()
    return run()


def mail_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state mail table kept up to date from the feed read as a stream."""
    path = fresh_path(spark, "mail_state_stream")
    table = _twice(lambda: jobs.mail_ingest(spark, folder, path))
    return table.read()


def extract_email_stream(spark: SparkSession, folder: str) -> DataFrame:
    """First address of every message revision, extracted as the feed arrives."""
    path = fresh_path(spark, "extracted_emails_stream")
    return _twice(lambda: jobs.extract_emails(spark, folder, path)).read()


def upsert_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The vector index after applying upsert batches as a stream."""
    path = fresh_path(spark, "vector_index_stream")
    return _twice(lambda: jobs.upsert_index(spark, folder, path)).rows()


def sync_index_from_mail(spark: SparkSession, folder: str) -> DataFrame:
    """The vector index of message bodies kept in step with the mail feed."""
    path = fresh_path(spark, "mail_index_stream")
    return _twice(lambda: jobs.sync_index(spark, folder, path)).read()


def knn_search_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Search requests answered as they arrive against the current index."""
    index = build_index(spark, folder).rows(with_batch=False)
    path = fresh_path(spark, "search_results_stream")
    return _twice(lambda: jobs.search_requests(spark, folder, index, path)).read()


def agent_request_stream_prep(spark: SparkSession, folder: str) -> DataFrame:
    """Agent requests prepared continuously from the request log."""
    path = fresh_path(spark, "prepared_requests_stream")
    return _twice(lambda: jobs.prepare_requests(spark, folder, path)).read()


MAIL_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY revised_at DESC) AS rn FROM mail_messages
)
SELECT id, revised_at, from_email, to_email, title, content, lang FROM ranked WHERE rn = 1
"""

_EMAIL_RE = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"

REVISION_EMAIL_JSON_SQL = f"""
SELECT DISTINCT id, revised_at,
  CASE WHEN content IS NULL THEN NULL
       WHEN regexp_extract(content, '{_EMAIL_RE}') = '' THEN '{{}}'
       ELSE json_object('email', regexp_extract(content, '{_EMAIL_RE}'))::VARCHAR END AS json
FROM mail_messages
"""
