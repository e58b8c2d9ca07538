"""Jobs over the mail change feed and logged extraction replies."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.functions.structured import EMAIL_SCHEMA
from lmframe.operators import mail as mail_ops
from lmframe.operators.models import HashingEmbedder, ModelRegistry, RegexExtractor
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table, write_table


def mail_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current revision of every message in the feed."""
    state = mail_ops.current_state(read_table(spark, folder, "mail_messages"))
    return write_table(state, fresh_path(spark, "mail_current_state"))


CURRENT_MAIL_STATE_SQL = """
WITH revisions AS (
  SELECT DISTINCT id, revised_at, from_email, to_email, title, content, lang FROM mail_messages
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY revised_at DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n
  FROM revisions
)
SELECT id, revised_at, from_email, to_email, title, content, lang, CAST(n AS BIGINT) AS n_revisions
FROM ranked WHERE rn = 1
"""


def build_extraction_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The extraction prompt of every feed row (repeated rows stay repeated)."""
    return mail_ops.extraction_prompts(read_table(spark, folder, "mail_messages"))


EXTRACTION_PROMPTS_SQL = """
SELECT id, revised_at, 'Find the e-mail address and answer in JSON: ' || content AS prompt
FROM mail_messages
"""


def extract_email_json(spark: SparkSession, folder: str) -> DataFrame:
    """First address of every current message body, as checked JSON text."""
    return mail_ops.extract_email_json(read_table(spark, folder, "mail_messages"))


_CURRENT_CONTENT = """
WITH ranked AS (
  SELECT id, content, row_number() OVER (PARTITION BY id ORDER BY revised_at DESC) AS rn
  FROM mail_messages
), current AS (SELECT id, content FROM ranked WHERE rn = 1)
"""
_EMAIL_RE = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"

FIRST_EMAIL_JSON_SQL = _CURRENT_CONTENT + f"""
SELECT id,
  CASE WHEN content IS NULL THEN NULL
       WHEN regexp_extract(content, '{_EMAIL_RE}') = '' THEN '{{}}'
       ELSE json_object('email', regexp_extract(content, '{_EMAIL_RE}'))::VARCHAR END AS json
FROM current
"""


def validate_extraction_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and typed email of every logged extraction reply."""
    return mail_ops.validate_extraction_replies(read_table(spark, folder, "completions"))


_EXTRACT_REPLIES = """
WITH replies AS (
  SELECT DISTINCT ON (completion_id) completion_id, message_id, content
  FROM completions WHERE task = 'extract'
), parsed AS (
  SELECT *, CASE WHEN content IS NULL THEN NULL
                 WHEN NOT json_valid(content) THEN false
                 WHEN json_type(content::JSON) <> 'OBJECT' THEN false
                 WHEN json_type(content::JSON, '$.email') IS NULL THEN true
                 ELSE json_type(content::JSON, '$.email') = 'VARCHAR' END AS valid
  FROM replies
), checked AS (
  SELECT completion_id, message_id, valid,
         CASE WHEN valid THEN json_extract_string(content::JSON, '$.email') END AS email
  FROM parsed
)
"""

EXTRACTION_REPLY_CHECK_SQL = _EXTRACT_REPLIES + "SELECT * FROM checked"


def score_extraction_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each extraction reply against the first address in its current message."""
    return mail_ops.score_extraction_replies(read_table(spark, folder, "completions"),
                                             read_table(spark, folder, "mail_messages"))


EXTRACTION_REPLY_SCORES_SQL = _EXTRACT_REPLIES + """
, ranked AS (
  SELECT id, content, row_number() OVER (PARTITION BY id ORDER BY revised_at DESC) AS rn
  FROM mail_messages
), current AS (
  SELECT id, nullif(regexp_extract(content, '""" + _EMAIL_RE + """'), '') AS expected
  FROM ranked WHERE rn = 1
)
SELECT c.completion_id, c.message_id, m.id IS NOT NULL AS found, c.valid, c.email, m.expected,
       coalesce(c.valid AND (lower(c.email) = lower(m.expected)
                             OR (m.expected IS NULL AND c.email IS NULL)), false) AS correct
FROM checked c LEFT JOIN current m ON c.message_id = m.id
"""


def model_query_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Apply named models from SQL: extraction under a response schema, and embeddings.

    Registers an extraction model and a 1024-dimension hashing embedder, then runs one SQL
    statement over the current messages.  ``json`` is the reply when it satisfies the
    extraction schema; ``error`` says why a call failed; ``dims`` is the length of the embedding.
    """
    registry = (ModelRegistry()
                .add("email-extractor", RegexExtractor())
                .add("hashing-1024", HashingEmbedder(1024)))
    registry.register_sql(spark)
    mail_ops.current_state(read_table(spark, folder, "mail_messages"),
                           with_revision_count=False).createOrReplaceTempView("current_mail")
    spark.sql(
        "SELECT id, model_reply('email-extractor', "
        f"concat({json.dumps(mail_ops.EXTRACTION_INSTRUCTION)}, content), {json.dumps(EMAIL_SCHEMA.to_json())}) AS reply, "
        "model_embed('hashing-1024', content) AS vector FROM current_mail").createOrReplaceTempView("extraction_replies")
    return spark.sql(
        "SELECT id, CASE WHEN reply.valid THEN reply.content END AS json, reply.valid, "
        f"{json.dumps(EMAIL_SCHEMA.to_json())} AS response_format, size(vector) AS dims, reply.error FROM extraction_replies")
