"""The mail change feed: current state and structured extraction.

The feed holds one row per revision of a message, in arrival order, with
exact copies and late arrivals.  ``current_state`` reduces it to the newest
revision of every message; the extraction operators build prompts from message
bodies, ask a model for the first e-mail address as JSON, and check or score
the replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmframe.functions.structured import EMAIL_SCHEMA, ResponseFormat
from lmframe.functions.text import build_prompt, first_email, is_blank
from lmframe.operators.agents import message
from lmframe.operators.models import Backend, RegexExtractor, model_query
from lmframe.operators.search import knn, request_error

MAIL_COLUMNS = ["from_email", "to_email", "title", "content", "lang"]

# Default instruction placed before each message body in an extraction prompt.
EXTRACTION_INSTRUCTION = "Find the e-mail address and answer in JSON: "


def current_state(mail: DataFrame, with_revision_count: bool = True) -> DataFrame:
    """One row per message id: the revision with the greatest ``revised_at``.

    Arrival order never matters, so a late revision cannot replace a newer one.
    Exact copies (equal id and revised_at) count once.  Values are copied
    unchanged.  ``n_revisions`` counts the distinct ``revised_at`` of the id.

    Plan: the message bodies are shuffled once, by one ``max_by`` aggregation
    on id whose partial, map-side step keeps one candidate per id on every
    mapper, so repeated deliveries and hot ids are reduced before the shuffle.
    The revision count is a separate aggregation over (id, revised_at) alone,
    which moves no bodies; both sides come out partitioned by id for the join.
    """
    payload = F.struct(F.col("revised_at"), *[F.col(c) for c in MAIL_COLUMNS])
    newest = mail.groupBy("id").agg(F.max_by(payload, F.col("revised_at")).alias("top"))
    state = newest.select("id", *[F.col(f"top.{c}").alias(c)
                                  for c in ["revised_at", *MAIL_COLUMNS]])
    if not with_revision_count:
        return state
    counts = (mail.select("id", "revised_at").distinct()
              .groupBy("id").agg(F.count("*").alias("n_revisions")))
    return state.join(counts, "id")


def extraction_prompts(mail: DataFrame, instruction: str = EXTRACTION_INSTRUCTION) -> DataFrame:
    """id, revised_at and prompt = instruction + content for every input row."""
    return mail.select("id", "revised_at",
                       build_prompt(instruction, F.col("content")).alias("prompt"))


def extract_structured(df: DataFrame, text: str, *, output: str = "json",
                       instruction: str = EXTRACTION_INSTRUCTION,
                       response_format: ResponseFormat = EMAIL_SCHEMA,
                       model: Backend | None = None) -> DataFrame:
    """Ask ``model`` to extract fields from ``text`` and keep only conforming replies.

    Builds the prompt, applies the model, and checks every reply against the
    response format: ``output`` holds the reply when it conforms, else null,
    and ``<output>_valid`` says which.  Null text gives null output and no
    model call.
    """
    model = model or RegexExtractor()
    reply = model_query(model, build_prompt(instruction, F.col(text)))
    return (df.withColumn("_reply", reply)
            .withColumn(f"{output}_valid", response_format.valid(F.col("_reply")))
            .withColumn(output, F.when(F.col(f"{output}_valid"), F.col("_reply")))
            .drop("_reply"))


def extract_email_json(mail: DataFrame, model: Backend | None = None) -> DataFrame:
    """For each current message: id and the first address in its body as JSON.

    ``json`` is ``{"email": A}`` or ``{}``; null when the content is null.
    """
    state = current_state(mail, with_revision_count=False).select("id", "content")
    return extract_structured(state, "content", model=model).select("id", "json")


def validate_extraction_replies(completions: DataFrame) -> DataFrame:
    """Check logged extraction replies against the extraction schema.

    One row per completion_id of task 'extract': ``valid`` (null for a null
    reply) and the ``email`` string when valid and present, untouched.
    """
    replies = (completions.where(F.col("task") == "extract")
               .select("completion_id", "message_id", "content")
               .dropDuplicates(["completion_id"]))
    return replies.select(
        "completion_id", "message_id",
        EMAIL_SCHEMA.valid(F.col("content")).alias("valid"),
        EMAIL_SCHEMA.value(F.col("content"))["email"].alias("email"))


def score_extraction_replies(completions: DataFrame, mail: DataFrame) -> DataFrame:
    """Score extraction replies against the first address in the current message.

    ``expected`` is the first address of the current content.  ``correct``:
    a valid reply whose email equals expected ignoring case, or a valid reply
    with no email for a message without one.  ``found`` says whether the
    message exists.
    """
    checked = validate_extraction_replies(completions)
    # Only messages that have a reply need their current state.
    asked = checked.select(F.col("message_id").alias("id")).distinct()
    state = (current_state(mail.join(asked, "id", "left_semi"), with_revision_count=False)
             .select(F.col("id").alias("message_id"),
                     first_email(F.col("content")).alias("expected"),
                     F.lit(True).alias("found")))
    joined = checked.join(state, "message_id", "left")
    correct = (F.coalesce(F.col("valid"), F.lit(False))
               & ((F.lower("email") == F.lower("expected"))
                  | (F.col("expected").isNull() & F.col("email").isNull())))
    return joined.select(
        "completion_id", "message_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "valid", "email", "expected",
        F.coalesce(correct, F.lit(False)).alias("correct"))


# Default instruction before the mails that a question is answered from.
GROUNDING_INSTRUCTION = "Answer only from these mails:"


def grounded_conversations(requests: DataFrame, index: DataFrame, instruction: str = GROUNDING_INSTRUCTION,
                           dimension: int = 1024) -> DataFrame:
    """A conversation for each search question that holds the mails nearest to it.

    ``index`` has id, content and text_vector.  Returns query_id, ``source_ids`` (nearest first),
    ``messages`` and ``error``: 'no_text', 'bad_vector' or 'bad_num_results', and then the others
    are null.  The system message is the instruction and a line ``[id] content`` for each mail.
    """
    invalid = request_error(requests, dimension)
    error = (F.when(F.coalesce(is_blank(F.col("query_text")), F.lit(True)), F.lit("no_text"))
             .when(invalid.isin("bad_vector", "bad_num_results"), invalid))
    checked = requests.select("query_id", "query_text", "query_vector", "num_results", error.alias("error"))
    hits = knn(checked.where("error is null"), index, k=F.col("num_results"), carry=["content"], dimension=dimension)
    found = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "content"))).alias("hits"))
    mails = F.coalesce("hits", F.array().cast("array<struct<rank:int,id:bigint,content:string>>"))
    lines = F.transform(mails, lambda m: F.concat(F.lit("\n["), m["id"].cast("string"), F.lit("] "), F.coalesce(m["content"], F.lit(""))))
    messages = F.array(message("system", F.concat(F.lit(instruction), F.array_join(lines, ""))),
                       message("user", F.col("query_text")))
    good = F.col("error").isNull()
    return checked.join(found, "query_id", "left").select(
        "query_id", F.when(good, F.transform(mails, lambda m: m["id"])).alias("source_ids"),
        F.when(good, messages).alias("messages"), "error")
