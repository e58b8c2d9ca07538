"""Agent requests as tables: normalising, adding user context and attaching tools.

A request carries a conversation (``messages``), the name of an agent
configuration and optional caller context (``custom_inputs``, a string map
whose ``user_email`` names the caller).  Preparing it for a tool-using model
means prepending the configuration's system prompt, with the caller's address
when known, and attaching one descriptor per tool the configuration names.
Tool patterns whose last part ends in ``*`` expand to every catalog function
of their catalog and schema.

Configurations and the function catalog are small dimension tables: each
request meets them in one join on ``config_name``, which Spark's size-checked
automatic broadcast turns into a map-side join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmframe.sources.schemas import MESSAGES

# Sentence put before the caller's address in the system message.
USER_EMAIL_SENTENCE = "The user email is "

TOOL_TYPE = "function"


def message(role: str | Column, content: Column) -> Column:
    """A chat message struct(role, content)."""
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(role.alias("role"), content.cast("string").alias("content"))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: config_name, messages, has_custom_inputs, user_email.

    ``user_email`` is the value under the exact key 'user_email', untouched;
    other keys (such as 'email') are not read.
    """
    rows = requests.dropDuplicates(["request_id"])
    ci = F.col("custom_inputs")
    return rows.select(
        "request_id", "config_name", "messages",
        (ci.isNotNull() & (F.size(ci) > 0)).alias("has_custom_inputs"),
        F.try_element_at(ci, F.lit("user_email")).alias("user_email"))


def fold_turns(turns: DataFrame) -> DataFrame:
    """One ordered message list per conversation from one-row-per-turn input.

    Equal rows count once: ``collect_set`` drops them inside the one
    aggregation, so no separate de-duplication shuffle is needed.  Messages
    are ordered by turn (nulls last), then role, then text by code point
    (nulls last).  Roles are not checked.
    """
    rows = turns
    key = F.struct(F.col("turn").isNull().alias("a"), F.col("turn").alias("b"),
                   F.col("role").isNull().alias("c"), F.col("role").alias("d"),
                   F.col("text").isNull().alias("e"), F.col("text").alias("f"))
    folded = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_set(F.struct(key.alias("k"), message(F.col("role"), F.col("text"))
                                            .alias("m")))).alias("_items"))
    return folded.select("conv_id", F.transform("_items", lambda x: x["m"]).alias("messages"),
                         F.size("_items").alias("n_messages"))


def system_content(agent_prompt: Column, user_email: Column,
                   sentence: str = USER_EMAIL_SENTENCE) -> Column:
    """The system message: the prompt, plus a line with the caller's address if any."""
    p = F.coalesce(agent_prompt, F.lit(""))
    return F.when(user_email.isNotNull(),
                  F.concat(p, F.lit("\n" + sentence), user_email)).otherwise(p)


def expand_tool_patterns(configs: DataFrame, functions: DataFrame) -> DataFrame:
    """Expand each configured tool pattern into the catalog functions it names.

    Columns: config_name, pattern_index, pattern, tool_name, error and the
    matching function_id (null for plain names).  A pattern that is not three
    dot-separated parts gives one 'malformed_pattern' row; a last part ending
    in '*' selects every function of the catalog and schema (no match, no
    row); any other pattern passes through unchecked.
    """
    patterns = configs.select("config_name",
                              F.posexplode("tool_patterns").alias("pattern_index", "pattern"))
    parts = F.split(F.col("pattern"), r"\.", -1)
    patterns = (patterns
                .withColumn("_malformed", F.coalesce(F.size(parts) != 3, F.lit(True)))
                .withColumn("_star", ~F.col("_malformed")
                            & F.try_element_at(parts, F.lit(3)).endswith("*"))
                .withColumn("_catalog", F.try_element_at(parts, F.lit(1)))
                .withColumn("_schema", F.try_element_at(parts, F.lit(2))))
    cols = ["config_name", F.col("pattern_index").cast("int").alias("pattern_index"), "pattern"]
    malformed = patterns.where("_malformed").select(
        *cols, F.lit(None).cast("string").alias("tool_name"),
        F.lit("malformed_pattern").alias("error"), F.lit(None).cast("bigint").alias("function_id"))
    plain = patterns.where(~F.col("_malformed") & ~F.col("_star")).select(
        *cols, F.col("pattern").alias("tool_name"), F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("bigint").alias("function_id"))
    fns = functions.select(F.col("catalog_name").alias("_catalog"),
                           F.col("schema_name").alias("_schema"), "function_name", "function_id")
    star = patterns.where("_star").join(fns, ["_catalog", "_schema"]).select(
        *cols, F.concat_ws(".", "_catalog", "_schema", "function_name").alias("tool_name"),
        F.lit(None).cast("string").alias("error"), "function_id")
    return malformed.unionByName(plain).unionByName(star)


def config_tools(configs: DataFrame, functions: DataFrame) -> DataFrame:
    """Per configuration: the attached tool descriptors and whether to ask for a trace.

    tool_patterns null: tools [] and no trace; empty: tools null (left alone)
    and no trace; otherwise one {type, name} per expanded tool ordered by
    pattern_index, name and function_id, duplicates kept, and a trace.
    """
    expanded = expand_tool_patterns(configs, functions).where(F.col("error").isNull())
    listed = expanded.groupBy("config_name").agg(F.array_sort(F.collect_list(
        F.struct("pattern_index", "tool_name", "function_id"))).alias("_tools"))
    descriptors = F.transform(F.col("_tools"), lambda t: F.struct(
        F.lit(TOOL_TYPE).alias("type"), t["tool_name"].alias("name")))
    empty = F.array().cast("array<struct<type:string,name:string>>")
    patterns = F.col("tool_patterns")
    tools = (F.when(patterns.isNull(), empty)
             .when(F.size(patterns) == 0, F.lit(None).cast("array<struct<type:string,name:string>>"))
             .otherwise(F.coalesce(descriptors, empty)))
    return configs.join(listed, "config_name", "left").select(
        "config_name", "llm_endpoint", "agent_prompt", "max_steps",
        tools.alias("tools"),
        (patterns.isNotNull() & (F.size(patterns) > 0)).alias("return_trace"))


def _prepared(requests: DataFrame, per_config: DataFrame) -> DataFrame:
    base = normalize_requests(requests)
    joined = base.join(per_config.withColumn("_known", F.lit(True)), "config_name", "left")
    known = F.col("_known").isNotNull()
    content = system_content(F.col("agent_prompt"), F.col("user_email"))
    messages = F.concat(F.array(message("system", content)), F.col("messages"))
    return joined.select(
        "request_id", "config_name", "llm_endpoint", F.col("max_steps").cast("int"),
        F.when(known, messages).cast(MESSAGES).alias("messages"),
        F.when(known, F.col("tools")).alias("tools"),
        F.when(known, F.col("return_trace")).alias("return_trace"),
        F.when(~known, F.lit("unknown_config")).alias("error"))


def prepare_requests(requests: DataFrame, configs: DataFrame, functions: DataFrame) -> DataFrame:
    """Prepared requests: system message with user context, tools, endpoint and limit.

    One row per request_id.  An unknown config_name gives nulls and error
    'unknown_config'.  Columns: request_id, config_name, llm_endpoint,
    max_steps, messages, tools, return_trace, error.
    """
    return _prepared(requests, config_tools(configs, functions))


def inject_user_context(requests: DataFrame, configs: DataFrame) -> DataFrame:
    """request_id, messages with the system message prepended, and error."""
    per_config = configs.select(
        "config_name", "llm_endpoint", "agent_prompt", "max_steps",
        F.lit(None).cast("array<struct<type:string,name:string>>").alias("tools"),
        F.lit(None).cast("boolean").alias("return_trace"))
    return _prepared(requests, per_config).select("request_id", "messages", "error")


def attach_tools(requests: DataFrame, configs: DataFrame, functions: DataFrame) -> DataFrame:
    """request_id, tools, return_trace and error."""
    return prepare_requests(requests, configs, functions).select(
        "request_id", "tools", "return_trace", "error")
