"""Labelled prompts to chat training data.

The four-class prompt classifier is trained from a table of tagged questions.
These operators clean the tags, derive the system prompt from the class list
found in the data, turn accepted rows into three-message chat examples, check
chat examples against a trainer's rules, and write them as JSON Lines for an
outside trainer.  All of it is column expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmframe.functions.text import is_blank, strip_ws

# The classes of the prompt classifier, spelt canonically.
CLASSES = ("Sports", "News", "Music", "Politics")

# Default instruction at the head of the classifier's system prompt.
CLASS_INSTRUCTION = ("Classify the user text into exactly one class below. "
                     "Reply with the class name only.")

ROLES = ("system", "user", "assistant")


def canonical_label(tag: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    """The class equal to the trimmed tag ignoring case, spelt canonically; else null."""
    key = F.lower(strip_ws(tag))
    out = F.lit(None).cast("string")
    for c in classes:
        out = F.when(key == c.lower(), F.lit(c)).otherwise(out)
    return out


def clean_tagged_prompts(tagged: DataFrame, classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Validate labelled prompts and map labels to the canonical classes.

    One row per prompt_id (copies count once): the trimmed question, the
    canonical label, and ``reject_reason`` ('no_question', 'no_label' or
    'unknown_label'; null when accepted).  Rejected rows keep a null label.
    """
    rows = tagged.dropDuplicates(["prompt_id"])
    question = strip_ws(F.col("question"))
    label = canonical_label(F.col("tagged_category"), classes)
    reason = (F.when(F.col("question").isNull() | is_blank(F.col("question")), F.lit("no_question"))
              .when(F.col("tagged_category").isNull() | is_blank(F.col("tagged_category")),
                    F.lit("no_label"))
              .when(label.isNull(), F.lit("unknown_label")))
    return rows.select("prompt_id", question.alias("question"),
                       F.when(reason.isNull(), label).alias("label"),
                       reason.alias("reject_reason"))


def accepted(cleaned: DataFrame) -> DataFrame:
    """The accepted rows of a cleaned table: prompt_id, question and label."""
    return cleaned.where(F.col("reject_reason").isNull()).select("prompt_id", "question", "label")


def class_system_prompt(accepted_rows: DataFrame,
                        instruction: str = CLASS_INSTRUCTION) -> DataFrame:
    """One row: the system prompt and the sorted distinct classes of the accepted rows.

    The prompt is the instruction, a blank line, 'Classes:', and one class per
    line.  A single global aggregation with a partial step; the class list is
    as small as the set of labels.
    """
    classes = F.array_sort(F.collect_set("label"))
    return accepted_rows.agg(classes.alias("classes")).select(
        F.concat(F.lit(instruction + "\n\nClasses:\n"),
                 F.array_join("classes", "\n")).alias("system_prompt"),
        "classes")


def system_prompt_text(accepted_rows: DataFrame, instruction: str = CLASS_INSTRUCTION) -> str:
    """The system prompt as a string (one small row reaches the driver)."""
    return class_system_prompt(accepted_rows, instruction).first()["system_prompt"]


def chat_messages(system: Column, user: Column, assistant: Column) -> Column:
    """A three-message conversation: system, user, assistant."""
    def msg(role, content):
        return F.struct(F.lit(role).alias("role"), content.cast("string").alias("content"))
    return F.array(msg("system", system), msg("user", user), msg("assistant", assistant))


def build_chat_examples(accepted_rows: DataFrame, system_prompt: str) -> DataFrame:
    """prompt_id and a messages array: system prompt, trimmed question, label."""
    return accepted_rows.select(
        "prompt_id",
        chat_messages(F.lit(system_prompt), F.col("question"), F.col("label")).alias("messages"))


def chat_reject_reason(messages: Column) -> Column:
    """The first trainer rule a conversation breaks, or null.

    In order: 'empty', 'unknown_role' (not exactly system, user or assistant),
    'null_content', 'blank_content', 'bad_order' (after an optional leading
    system message roles alternate user, assistant, starting with user) and
    'not_assistant_last'.
    """
    roles = F.array(*[F.lit(r) for r in ROLES])
    first_role = F.try_element_at(messages, F.lit(1))["role"]
    offset = F.when(first_role == "system", F.lit(1)).otherwise(F.lit(0))

    def in_order(m, i):
        expected = F.when(((i - offset) % 2) == 0, F.lit("user")).otherwise(F.lit("assistant"))
        return (i < offset) | (m["role"] == expected)

    return (F.when(messages.isNull() | (F.size(messages) == 0), F.lit("empty"))
            .when(F.exists(messages, lambda m: m["role"].isNull()
                           | ~F.array_contains(roles, m["role"])), F.lit("unknown_role"))
            .when(F.exists(messages, lambda m: m["content"].isNull()), F.lit("null_content"))
            .when(F.exists(messages, lambda m: is_blank(m["content"])), F.lit("blank_content"))
            .when(~F.forall(F.transform(messages, in_order), lambda ok: ok), F.lit("bad_order"))
            .when(F.try_element_at(messages, F.lit(-1))["role"] != "assistant",
                  F.lit("not_assistant_last")))


def prepare_training_data(tagged: DataFrame, system_prompt: str) -> DataFrame:
    """Chat examples from raw labelled rows, with the reason each one is rejected.

    One row per prompt_id; the question and tag go in as given, nulls kept.
    """
    rows = tagged.dropDuplicates(["prompt_id"])
    messages = chat_messages(F.lit(system_prompt), F.col("question"), F.col("tagged_category"))
    return rows.select("prompt_id", messages.alias("messages")).withColumn(
        "reject_reason", chat_reject_reason(F.col("messages")))


def training_jsonl(examples: DataFrame) -> DataFrame:
    """One JSON line per accepted example: {"messages": [{"role", "content"}, ...]}."""
    return examples.where(F.col("reject_reason").isNull()).select(
        F.to_json(F.struct("messages"), {"ignoreNullFields": "false"}).alias("line"))
