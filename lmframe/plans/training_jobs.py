"""Jobs that clean labelled prompts, build chat training data and train the classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.operators import classifier as clf
from lmframe.operators import training as tr
from lmframe.operators.chat import ChatModel, ask
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table, write_json_lines, write_table


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return tr.clean_tagged_prompts(read_table(spark, folder, "tagged_prompts"))


def clean_tagged_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned labelled prompts; accepted rows and the quarantine are written apart."""
    cleaned = write_table(_cleaned(spark, folder), fresh_path(spark, "tagged_prompts_checked"))
    write_table(tr.accepted(cleaned), fresh_path(spark, "tagged_prompts_accepted"))
    write_table(cleaned.where(F.col("reject_reason").isNotNull()),
                fresh_path(spark, "tagged_prompts_quarantine"))
    return cleaned


_CLEAN = """
WITH rows AS (SELECT DISTINCT ON (prompt_id) * FROM tagged_prompts),
t AS (
  SELECT prompt_id, trim(question, E' \\n\\t\\r') AS q, lower(trim(tagged_category, E' \\n\\t\\r')) AS c,
         question, tagged_category FROM rows
), cleaned AS (
  SELECT prompt_id, q AS question,
    CASE WHEN question IS NULL OR q = '' THEN 'no_question'
         WHEN tagged_category IS NULL OR c = '' THEN 'no_label'
         WHEN c NOT IN ('sports', 'news', 'music', 'politics') THEN 'unknown_label' END AS reject_reason,
    CASE c WHEN 'sports' THEN 'Sports' WHEN 'news' THEN 'News' WHEN 'music' THEN 'Music'
           WHEN 'politics' THEN 'Politics' END AS canon
  FROM t
)
"""

CLEANED_PROMPTS_SQL = _CLEAN + """
SELECT prompt_id, question, CASE WHEN reject_reason IS NULL THEN canon END AS label, reject_reason
FROM cleaned
"""

_INSTRUCTION_SQL = ("'Classify the user text into exactly one class below. "
                    "Reply with the class name only.'")

CLASS_PROMPT_SQL = _CLEAN + f"""
, classes AS (
  SELECT coalesce(list_sort(list(DISTINCT canon)), []::VARCHAR[]) AS classes
  FROM cleaned WHERE reject_reason IS NULL
)
SELECT {_INSTRUCTION_SQL} || chr(10) || chr(10) || 'Classes:' || chr(10) || array_to_string(classes, chr(10))
         AS system_prompt, classes
FROM classes
"""


def class_system_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's system prompt and the class list derived from the data."""
    return tr.class_system_prompt(tr.accepted(_cleaned(spark, folder)))


def _chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    good = tr.accepted(_cleaned(spark, folder))
    return tr.build_chat_examples(good, tr.system_prompt_text(good))


def build_chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the three-message chat example of every accepted prompt."""
    return write_table(_chat_examples(spark, folder), fresh_path(spark, "chat_examples"))


CHAT_EXAMPLES_SQL = _CLEAN + f"""
, classes AS (
  SELECT coalesce(list_sort(list(DISTINCT canon)), []::VARCHAR[]) AS classes
  FROM cleaned WHERE reject_reason IS NULL
)
SELECT c.prompt_id, [
    {{'role': 'system', 'content': {_INSTRUCTION_SQL} || chr(10) || chr(10) || 'Classes:' || chr(10)
                                   || array_to_string(k.classes, chr(10))}},
    {{'role': 'user', 'content': c.question}},
    {{'role': 'assistant', 'content': c.canon}}] AS messages
FROM cleaned c, classes k WHERE c.reject_reason IS NULL
"""


def _system_prompt(spark: SparkSession, folder: str) -> str:
    return tr.system_prompt_text(tr.accepted(_cleaned(spark, folder)))


def prepare_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chat examples from raw labelled rows, with a reason for each reject."""
    tagged = read_table(spark, folder, "tagged_prompts")
    return tr.prepare_training_data(tagged, _system_prompt(spark, folder))


TRAINING_RULES_SQL = _CLEAN + f"""
, classes AS (
  SELECT coalesce(list_sort(list(DISTINCT canon)), []::VARCHAR[]) AS classes
  FROM cleaned WHERE reject_reason IS NULL
), p AS (
  SELECT r.prompt_id, [
    {{'role': 'system', 'content': {_INSTRUCTION_SQL} || chr(10) || chr(10) || 'Classes:' || chr(10)
                                   || array_to_string(k.classes, chr(10))}},
    {{'role': 'user', 'content': r.question}},
    {{'role': 'assistant', 'content': r.tagged_category}}] AS messages
  FROM rows r, classes k
), o AS (
  SELECT *, CASE WHEN messages[1].role = 'system' THEN 1 ELSE 0 END AS off FROM p
)
SELECT prompt_id, messages, CASE
  WHEN len(messages) = 0 THEN 'empty'
  WHEN list_bool_or(list_transform(messages,
       lambda m: m.role IS NULL OR m.role NOT IN ('system', 'user', 'assistant'))) THEN 'unknown_role'
  WHEN list_bool_or(list_transform(messages, lambda m: m.content IS NULL)) THEN 'null_content'
  WHEN list_bool_or(list_transform(messages, lambda m: regexp_full_match(m.content, '\\s*')))
    THEN 'blank_content'
  WHEN NOT list_bool_and(list_transform(messages, lambda m, i: i - 1 < off OR
       m.role = CASE WHEN (i - 1 - off) % 2 = 0 THEN 'user' ELSE 'assistant' END)) THEN 'bad_order'
  WHEN messages[-1].role <> 'assistant' THEN 'not_assistant_last' END AS reject_reason
FROM o
"""


def export_training_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted chat examples as JSON Lines; return the written lines."""
    examples = prepare_training_data(spark, folder)
    lines = write_json_lines(tr.training_jsonl(examples), "line",
                             fresh_path(spark, "training_jsonl"))
    return lines.select(F.col("value").alias("line"))


# ------------------------------------------------------------------ training

def held_out(prompt_id: str = "prompt_id"):
    """The held-out split: prompt_ids divisible by 5."""
    return F.col(prompt_id) % 5 == 0


def train_and_save(spark: SparkSession, folder: str) -> tuple[str, DataFrame, DataFrame]:
    """Clean, write chat examples, train on the training split and save the model.

    Returns the model location and the accepted training and held-out rows.
    The split holds out prompt_ids divisible by 5.
    """
    cleaned = write_table(_cleaned(spark, folder), fresh_path(spark, "tagged_prompts_checked"))
    good = tr.accepted(cleaned)
    write_table(tr.build_chat_examples(good, tr.system_prompt_text(good)),
                fresh_path(spark, "chat_examples"))
    train, test = good.where(~held_out()), good.where(held_out())
    model = clf.train_classifier(train)
    path = fresh_path(spark, "prompt_classifier")
    model.write().overwrite().save(path)
    return path, train, test


def finetune_prompt_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Whole training job; returns label and prediction of every held-out prompt.

    Also writes the chat examples, the saved model and the training metrics.
    """
    path, train, test = train_and_save(spark, folder)
    model = PipelineModel.load(path)
    write_table(clf.training_metrics(model, train, test), path + "-metrics")
    return clf.predict(model, test).select("prompt_id", "label", "predicted")


def classify_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct prompt with the saved classifier (null for blank questions)."""
    path, _, _ = train_and_save(spark, folder)
    model = PipelineModel.load(path)
    prompts = read_table(spark, folder, "tagged_prompts").select("prompt_id", "question") \
        .dropDuplicates(["prompt_id"])
    return clf.predict(model, prompts).select("prompt_id", "predicted")


def training_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch and per-class quality of a training run on both splits."""
    path, train, test = train_and_save(spark, folder)
    return clf.training_metrics(PipelineModel.load(path), train, test)


def validate_class_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Check logged classification replies against the class enum."""
    return clf.validate_class_replies(read_table(spark, folder, "completions"))


_CLASS_REPLIES = """
WITH replies AS (
  SELECT DISTINCT ON (completion_id) completion_id, prompt_id, content, created_at
  FROM completions WHERE task = 'classify'
), checked AS (
  SELECT *, CASE
      WHEN content IS NULL THEN NULL
      WHEN content IN ('Sports', 'News', 'Music', 'Politics') THEN true
      WHEN json_valid(content) AND json_type(content::JSON) = 'VARCHAR'
           AND json_extract_string(content::JSON, '$') IN ('Sports', 'News', 'Music', 'Politics') THEN true
      ELSE false END AS valid
  FROM replies
), typed AS (
  SELECT *, CASE WHEN valid THEN CASE WHEN content IN ('Sports', 'News', 'Music', 'Politics') THEN content
                                      ELSE json_extract_string(content::JSON, '$') END END AS predicted
  FROM checked
)
"""

CLASS_REPLY_CHECK_SQL = _CLASS_REPLIES + "SELECT completion_id, prompt_id, valid, predicted FROM typed"


def complete_classification(spark: SparkSession, folder: str, model: ChatModel | None = None) -> DataFrame:
    """Give every question a class: that of its latest valid logged reply, else the model's.

    Only questions without such a reply are sent to the model, and its replies are held to the
    four classes.  The built-in model learns from the questions that have a logged class, never
    from those that it is asked about.  The classes are also written as a table.
    """
    prompts = read_table(spark, folder, "tagged_prompts")
    good = tr.accepted(_cleaned(spark, folder))
    requests = write_table(clf.classification_requests(prompts, read_table(spark, folder, "completions"),
                                                       tr.system_prompt_text(good)), fresh_path(spark, "class_requests"))
    if model is None:
        known = good.join(requests.where("request is null").select("prompt_id"), "prompt_id", "left_semi")
        model = clf.ClassifierChat(None if known.isEmpty() else clf.train_classifier(known))
    replies = ask(requests, model, fresh_path(spark, "class_replies"))
    found = F.coalesce("logged_class", clf.class_reply(F.col("reply.content"))["predicted"])
    return write_table(replies.select("prompt_id", "logged_class", "request", found.alias("class")),
                       fresh_path(spark, "prompt_classes"))


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision and recall of logged classification replies."""
    return clf.evaluate_logged_classifier(read_table(spark, folder, "completions"),
                                          _cleaned(spark, folder))


LOGGED_CLASSIFIER_SQL = _CLASS_REPLIES + _CLEAN.replace("WITH rows AS", ", rows AS") + """
, latest AS (
  SELECT prompt_id, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY prompt_id ORDER BY created_at DESC, completion_id DESC) AS rn
    FROM typed) WHERE rn = 1
), judged AS (
  SELECT c.prompt_id, c.canon AS label, l.predicted FROM cleaned c JOIN latest l USING (prompt_id)
  WHERE c.reject_reason IS NULL
), classes AS (SELECT unnest(['Sports', 'News', 'Music', 'Politics']) AS class)
SELECT class, n_true, n_predicted, tp,
  CAST(tp AS DOUBLE) / nullif(n_predicted, 0) AS precision,
  CAST(tp AS DOUBLE) / nullif(n_true, 0) AS recall
FROM (
  SELECT k.class,
    CAST(count(*) FILTER (WHERE j.label = k.class) AS BIGINT) AS n_true,
    CAST(count(*) FILTER (WHERE j.predicted = k.class) AS BIGINT) AS n_predicted,
    CAST(count(*) FILTER (WHERE j.label = k.class AND j.predicted = k.class) AS BIGINT) AS tp
  FROM classes k LEFT JOIN judged j ON j.label = k.class OR j.predicted = k.class
  GROUP BY k.class
)
"""
