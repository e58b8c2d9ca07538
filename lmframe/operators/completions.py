"""The log of model replies: envelopes, traces, final replies and health.

Each logged completion may be logged twice; every operator first keeps one
row per completion_id.  ``output_meta`` is a JSON envelope that may carry a
``trace`` with ``spans``; it is parsed once into a variant, so malformed JSON
is told apart from JSON without a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmframe.functions.structured import parse_json
from lmframe.operators.agents import config_tools

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def distinct_completions(completions: DataFrame, task: str | None = None) -> DataFrame:
    """One row per completion_id (logged copies count once), optionally of one task."""
    rows = completions if task is None else completions.where(F.col("task") == task)
    return rows.dropDuplicates(["completion_id"])


def _meta():
    return parse_json(F.col("output_meta"))


def _trace():
    meta = _meta()
    return F.when(F.schema_of_variant(meta).startswith("OBJECT<"),
                  F.try_variant_get(meta, "$.trace", "variant"))


def split_traces(completions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replies without their envelope, and the traces as their own table.

    Replies: completion_id, request_id, step, content, finish_reason,
    tool_calls, has_trace (the envelope is a JSON object with a non-null
    trace) and meta_error (envelope present but not valid JSON).  Traces:
    completion_id, request_id and the trace as JSON text.
    """
    rows = distinct_completions(completions, "agent")
    trace = _trace()
    has_trace = F.coalesce(trace.isNotNull() & ~F.is_variant_null(trace), F.lit(False))
    meta_error = F.col("output_meta").isNotNull() & _meta().isNull()
    replies = rows.select("completion_id", "request_id", "step", "content", "finish_reason",
                          "tool_calls", has_trace.alias("has_trace"),
                          meta_error.alias("meta_error"))
    traces = rows.where(has_trace).select("completion_id", "request_id",
                                          F.to_json(trace).alias("trace"))
    return replies, traces


def trace_spans(completions: DataFrame) -> DataFrame:
    """One row per span of each completion's trace.

    trace_id, span name and duration_ms are kept only when of the right JSON
    type (string, string, integer).  No trace, no spans array or broken JSON
    gives no rows.
    """
    rows = distinct_completions(completions, "agent")
    trace = _trace()
    obj = F.schema_of_variant(trace).startswith("OBJECT<")
    spans = F.when(obj, F.try_variant_get(trace, "$.spans", "array<variant>"))
    trace_id = F.try_variant_get(trace, "$.trace_id", "variant")
    exploded = rows.select("completion_id",
                           F.when(F.schema_of_variant(trace_id) == "STRING",
                                  F.try_variant_get(trace_id, "$", "string")).alias("trace_id"),
                           F.posexplode(spans).alias("span_index", "span"))
    name = F.try_variant_get(F.col("span"), "$.name", "variant")
    duration = F.try_variant_get(F.col("span"), "$.duration_ms", "variant")
    return exploded.select(
        "completion_id", F.col("span_index").cast("int"), "trace_id",
        F.when(F.schema_of_variant(name) == "STRING",
               F.try_variant_get(name, "$", "string")).alias("span_name"),
        F.when(F.schema_of_variant(duration).isin(*_INTEGER_TYPES),
               F.try_variant_get(duration, "$", "bigint")).alias("duration_ms"))


def final_replies(completions: DataFrame) -> DataFrame:
    """Each agent request's final logged reply and whether it is a finished answer.

    The final reply has the greatest step, then latest created_at, then larger
    completion_id.  One aggregation whose partial step keeps one candidate per
    request on every mapper.  Logged copies cannot change a maximum, so no
    separate de-duplication pass is needed.
    """
    rows = completions.where(F.col("task") == "agent")
    top = rows.groupBy("request_id").agg(F.max_by(
        F.struct("completion_id", "step", "content", "finish_reason"),
        F.struct("step", "created_at", "completion_id")).alias("r"))
    return top.select(
        "request_id", "r.completion_id", "r.step", "r.content", "r.finish_reason",
        F.coalesce((F.col("r.finish_reason") == "stop") & F.col("r.content").isNotNull(),
                   F.lit(False)).alias("answered"))


def logged_tool_calls(completions: DataFrame, requests: DataFrame, configs: DataFrame,
                      functions: DataFrame) -> DataFrame:
    """Every logged tool call: its arguments and whether the tool was attached.

    Calls of completions whose request is unknown are left out.  Columns:
    completion_id, request_id, call_index, tool_name, arguments, attached, and the
    completion's step and created_at.
    """
    calls = (distinct_completions(completions, "agent").where(F.col("tool_calls").isNotNull())
             .select("completion_id", "request_id", "step", "created_at",
                     F.posexplode("tool_calls").alias("call_index", "call")))
    req = requests.select("request_id", "config_name").dropDuplicates(["request_id"])
    names = config_tools(configs, functions).select(
        "config_name", F.transform("tools", lambda t: t["name"]).alias("_names"))
    joined = calls.join(req, "request_id").join(names, "config_name", "left")
    tool = F.col("call.name")
    attached = F.coalesce(F.array_contains(F.col("_names"), tool), F.lit(False))
    return joined.select("completion_id", "request_id", F.col("call_index").cast("int"),
                         tool.alias("tool_name"), F.col("call.arguments").alias("arguments"),
                         attached.alias("attached"), "step", "created_at")


def unattached_tool_calls(completions: DataFrame, requests: DataFrame, configs: DataFrame,
                          functions: DataFrame) -> DataFrame:
    """Every logged tool call with whether the tool was attached to its request."""
    return logged_tool_calls(completions, requests, configs, functions).drop("arguments", "step", "created_at")


def step_limit_report(completions: DataFrame, requests: DataFrame,
                      configs: DataFrame) -> DataFrame:
    """Requests that used up their step limit without a finished answer."""
    rows = completions.where(F.col("task") == "agent")
    steps = rows.groupBy("request_id").agg(
        F.max("step").alias("max_step"),
        F.max_by(F.struct("finish_reason", "content"),
                 F.struct("step", "created_at", "completion_id")).alias("r"))
    req = requests.select("request_id", "config_name").dropDuplicates(["request_id"])
    limits = configs.select("config_name", F.col("max_steps").cast("int"))
    joined = req.join(limits, "config_name").join(steps, "request_id")
    answered = F.coalesce((F.col("r.finish_reason") == "stop") & F.col("r.content").isNotNull(),
                          F.lit(False))
    return joined.select(
        "request_id", "config_name", F.col("max_step").cast("int"), "max_steps",
        answered.alias("answered"),
        (~answered & (F.col("max_step") >= F.col("max_steps"))).alias("hit_limit"))


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def health_report(completions: DataFrame) -> DataFrame:
    """Daily volume, errors, truncations, missing finish reasons and tokens per task."""
    rows = distinct_completions(completions)
    fr = F.col("finish_reason")
    return rows.groupBy("task", utc_day(F.col("created_at")).alias("day")).agg(
        F.count("*").alias("n_completions"),
        F.count_if(fr == "error").alias("n_error"),
        F.count_if(fr == "length").alias("n_truncated"),
        F.count_if(fr.isNull()).alias("n_no_finish"),
        F.sum("completion_tokens").cast("bigint").alias("total_tokens"),
        F.max("completion_tokens").cast("int").alias("max_tokens"))


def token_quantiles(completions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of reply tokens per task.

    ``percentile_approx`` keeps a bounded sketch per task (relative rank error
    1/accuracy) and returns values that occur in the data, so no task's
    values are ever gathered in one place.
    """
    rows = distinct_completions(completions)
    q = F.percentile_approx("completion_tokens", [0.5, 0.95], accuracy)
    return rows.groupBy("task").agg(F.count("*").alias("n_completions"), q.alias("q")).select(
        "task", "n_completions", F.col("q")[0].cast("int").alias("p50_tokens"),
        F.col("q")[1].cast("int").alias("p95_tokens"))


def tool_latency_report(completions: DataFrame, requests: DataFrame, configs: DataFrame,
                        functions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tool: logged calls, calls to unattached tools, and span duration quantiles.

    Calls come from the completions' tool_calls; durations from trace spans
    named 'tool:<name>'.  Quantiles are approximate (``percentile_approx``),
    so no tool's spans are gathered in one place.
    """
    calls = unattached_tool_calls(completions, requests, configs, functions).groupBy(
        "tool_name").agg(F.count("*").alias("n_calls"),
                         F.count_if(~F.col("attached")).alias("n_unattached"))
    spans = (trace_spans(completions).where(F.col("span_name").startswith("tool:"))
             .select(F.substring("span_name", 6, 1 << 20).alias("tool_name"), "duration_ms")
             .groupBy("tool_name")
             .agg(F.count("duration_ms").alias("n_spans"),
                  F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias("q")))
    return calls.join(spans, "tool_name", "full").select(
        "tool_name", F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls"),
        F.coalesce("n_unattached", F.lit(0)).cast("bigint").alias("n_unattached"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.col("q")[0].alias("p50_duration_ms"), F.col("q")[1].alias("p95_duration_ms"))
