"""Jobs over agent requests, configurations, the completion log and evaluation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmframe.operators import agents as ag
from lmframe.operators import agent_loop as al
from lmframe.operators import chat
from lmframe.operators.mail import current_state
from lmframe.operators import completions as cp
from lmframe.operators import evaluation as ev
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table, write_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def normalize_agent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests in one shape, with the caller context split from the messages."""
    return ag.normalize_requests(_t(spark, folder, "agent_requests"))


NORMALIZED_REQUESTS_SQL = """
SELECT request_id, config_name, messages,
  custom_inputs IS NOT NULL AND cardinality(custom_inputs) > 0 AS has_custom_inputs,
  custom_inputs['user_email'] AS user_email
FROM (SELECT DISTINCT ON (request_id) * FROM agent_requests)
"""


def normalize_conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered message list per conversation."""
    return ag.fold_turns(_t(spark, folder, "conversations"))


FOLDED_TURNS_SQL = """
SELECT conv_id,
  list({'role': role, 'content': text} ORDER BY turn ASC NULLS LAST, role ASC NULLS LAST,
       text ASC NULLS LAST) AS messages,
  CAST(count(*) AS INTEGER) AS n_messages
FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
GROUP BY conv_id
"""


def inject_user_context(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with the agent's system message, and the caller's address, prepended."""
    return ag.inject_user_context(_t(spark, folder, "agent_requests"),
                                  _t(spark, folder, "agent_configs"))


_REQ = "(SELECT DISTINCT ON (request_id) * FROM agent_requests)"

USER_CONTEXT_SQL = f"""
SELECT r.request_id,
  CASE WHEN c.config_name IS NULL THEN NULL ELSE
    list_concat([{{'role': 'system', 'content':
      CASE WHEN r.custom_inputs['user_email'] IS NOT NULL
           THEN coalesce(c.agent_prompt, '') || chr(10) || 'The user email is ' || r.custom_inputs['user_email']
           ELSE coalesce(c.agent_prompt, '') END}}], r.messages) END AS messages,
  CASE WHEN c.config_name IS NULL THEN 'unknown_config' END AS error
FROM {_REQ} r LEFT JOIN agent_configs c USING (config_name)
"""


def expand_tool_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured tool pattern expanded into the catalog functions it names."""
    return ag.expand_tool_patterns(_t(spark, folder, "agent_configs"),
                                   _t(spark, folder, "tool_functions")).drop("function_id")


_EXPANDED = """
WITH p AS (
  SELECT config_name, CAST(generate_subscripts(tool_patterns, 1) - 1 AS INTEGER) AS pattern_index,
         unnest(tool_patterns) AS pattern
  FROM agent_configs
), s AS (
  SELECT *, string_split(pattern, '.') AS parts FROM p
), e AS (
  SELECT config_name, pattern_index, pattern, NULL::VARCHAR AS tool_name, 'malformed_pattern' AS error,
         NULL::BIGINT AS function_id
  FROM s WHERE pattern IS NULL OR len(parts) <> 3
  UNION ALL
  SELECT config_name, pattern_index, pattern, pattern, NULL, NULL
  FROM s WHERE len(parts) = 3 AND NOT ends_with(parts[3], '*')
  UNION ALL
  SELECT s.config_name, s.pattern_index, s.pattern,
         f.catalog_name || '.' || f.schema_name || '.' || f.function_name, NULL, f.function_id
  FROM s JOIN tool_functions f ON f.catalog_name = s.parts[1] AND f.schema_name = s.parts[2]
  WHERE len(s.parts) = 3 AND ends_with(s.parts[3], '*')
)
"""

EXPANDED_TOOLS_SQL = _EXPANDED + "SELECT config_name, pattern_index, pattern, tool_name, error FROM e"

_CONFIG_TOOLS = _EXPANDED + """
, listed AS (
  SELECT config_name,
         list({'type': 'function', 'name': tool_name} ORDER BY pattern_index, tool_name, function_id) AS tools
  FROM e WHERE error IS NULL GROUP BY config_name
), ct AS (
  SELECT c.*, CASE WHEN c.tool_patterns IS NULL THEN []
                   WHEN len(c.tool_patterns) = 0 THEN NULL
                   ELSE coalesce(l.tools, []) END AS tools,
         c.tool_patterns IS NOT NULL AND len(c.tool_patterns) > 0 AS return_trace
  FROM agent_configs c LEFT JOIN listed l USING (config_name)
)
"""


def attach_tools(spark: SparkSession, folder: str) -> DataFrame:
    """The tool descriptors and trace flag of every request."""
    return ag.attach_tools(_t(spark, folder, "agent_requests"), _t(spark, folder, "agent_configs"),
                           _t(spark, folder, "tool_functions"))


ATTACHED_TOOLS_SQL = _CONFIG_TOOLS + f"""
SELECT r.request_id, c.tools, c.return_trace,
       CASE WHEN c.config_name IS NULL THEN 'unknown_config' END AS error
FROM {_REQ} r LEFT JOIN ct c USING (config_name)
"""


def prepare_agent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared request table; requests with an unknown config go to quarantine."""
    prepared = ag.prepare_requests(_t(spark, folder, "agent_requests"),
                                   _t(spark, folder, "agent_configs"),
                                   _t(spark, folder, "tool_functions"))
    out = write_table(prepared, fresh_path(spark, "prepared_requests"))
    write_table(out.where(F.col("error").isNotNull()), fresh_path(spark, "request_quarantine"))
    return out


PREPARED_REQUESTS_SQL = _CONFIG_TOOLS + f"""
SELECT r.request_id, r.config_name, c.llm_endpoint, c.max_steps,
  CASE WHEN c.config_name IS NULL THEN NULL ELSE
    list_concat([{{'role': 'system', 'content':
      CASE WHEN r.custom_inputs['user_email'] IS NOT NULL
           THEN coalesce(c.agent_prompt, '') || chr(10) || 'The user email is ' || r.custom_inputs['user_email']
           ELSE coalesce(c.agent_prompt, '') END}}], r.messages) END AS messages,
  c.tools, c.return_trace,
  CASE WHEN c.config_name IS NULL THEN 'unknown_config' END AS error
FROM {_REQ} r LEFT JOIN ct c USING (config_name)
"""


# ----------------------------------------------------------- completion log


def split_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Agent replies without their envelope; traces are written to their own table."""
    replies, traces = cp.split_traces(_t(spark, folder, "completions"))
    write_table(traces, fresh_path(spark, "agent_traces"))
    return replies


_AGENT = "(SELECT DISTINCT ON (completion_id) * FROM completions WHERE task = 'agent')"

SPLIT_TRACES_SQL = f"""
SELECT completion_id, request_id, step, content, finish_reason, tool_calls,
  coalesce(CASE WHEN json_valid(output_meta) THEN json_type(output_meta::JSON) = 'OBJECT'
           AND json_type(output_meta::JSON, '$.trace') IS NOT NULL
           AND json_type(output_meta::JSON, '$.trace') <> 'NULL' END, false) AS has_trace,
  coalesce(output_meta IS NOT NULL AND NOT json_valid(output_meta), false) AS meta_error
FROM {_AGENT}
"""


def trace_spans(spark: SparkSession, folder: str) -> DataFrame:
    """One row per span of every agent completion's trace."""
    return cp.trace_spans(_t(spark, folder, "completions"))


TRACE_SPANS_SQL = f"""
WITH t AS (
  SELECT completion_id, output_meta::JSON -> '$.trace' AS trace
  FROM (SELECT * FROM {_AGENT} WHERE json_valid(output_meta))
  WHERE CASE WHEN json_valid(output_meta) THEN json_type(output_meta::JSON) = 'OBJECT'
    AND json_type(output_meta::JSON, '$.trace') = 'OBJECT'
    AND json_type(output_meta::JSON, '$.trace.spans') = 'ARRAY' END
), s AS (
  SELECT completion_id, trace, unnest(range(CAST(json_array_length(trace, '$.spans') AS BIGINT))) AS i
  FROM t
)
SELECT completion_id, CAST(i AS INTEGER) AS span_index,
  CASE WHEN json_type(trace, '$.trace_id') = 'VARCHAR' THEN json_extract_string(trace, '$.trace_id') END
    AS trace_id,
  CASE WHEN json_type(trace, '$.spans[' || i || '].name') = 'VARCHAR'
       THEN json_extract_string(trace, '$.spans[' || i || '].name') END AS span_name,
  CASE WHEN json_type(trace, '$.spans[' || i || '].duration_ms') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(trace, '$.spans[' || i || '].duration_ms') AS BIGINT) END AS duration_ms
FROM s
"""


def final_agent_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent request's final logged reply and whether it is a finished answer."""
    return cp.final_replies(_t(spark, folder, "completions"))


_FINAL = f"""
WITH f AS (
  SELECT request_id, completion_id, step, content, finish_reason,
         finish_reason = 'stop' AND content IS NOT NULL AS answered,
         row_number() OVER (PARTITION BY request_id ORDER BY step DESC, created_at DESC,
                            completion_id DESC) AS rn
  FROM {_AGENT}
)
"""

FINAL_REPLIES_SQL = _FINAL + """
SELECT request_id, completion_id, step, content, finish_reason, coalesce(answered, false) AS answered
FROM f WHERE rn = 1
"""


def unattached_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged tool call, flagged when its tool was not attached to the request."""
    return cp.unattached_tool_calls(
        _t(spark, folder, "completions"), _t(spark, folder, "agent_requests"),
        _t(spark, folder, "agent_configs"), _t(spark, folder, "tool_functions"))


UNATTACHED_CALLS_SQL = _CONFIG_TOOLS + f"""
, calls AS (
  SELECT completion_id, request_id, CAST(generate_subscripts(tool_calls, 1) - 1 AS INTEGER) AS call_index,
         unnest(tool_calls) AS call
  FROM {_AGENT} WHERE tool_calls IS NOT NULL
)
SELECT k.completion_id, k.request_id, k.call_index, k.call.name AS tool_name,
  coalesce(list_contains(list_transform(c.tools, lambda t: t.name), k.call.name), false) AS attached
FROM calls k JOIN {_REQ} r USING (request_id) LEFT JOIN ct c ON c.config_name = r.config_name
"""


def step_limit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that used up their configured step limit without a finished answer."""
    return cp.step_limit_report(_t(spark, folder, "completions"),
                                _t(spark, folder, "agent_requests"),
                                _t(spark, folder, "agent_configs"))


STEP_LIMIT_SQL = _FINAL + f"""
, m AS (SELECT request_id, max(step) AS max_step FROM {_AGENT} GROUP BY request_id)
SELECT r.request_id, r.config_name, m.max_step, c.max_steps, coalesce(f.answered, false) AS answered,
       NOT coalesce(f.answered, false) AND m.max_step >= c.max_steps AS hit_limit
FROM {_REQ} r JOIN agent_configs c USING (config_name) JOIN m USING (request_id)
JOIN f ON f.request_id = r.request_id AND f.rn = 1
"""


def completion_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health of model replies per task."""
    return cp.health_report(_t(spark, folder, "completions"))


HEALTH_REPORT_SQL = """
SELECT task, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n_completions,
  count(*) FILTER (WHERE finish_reason = 'error') AS n_error,
  count(*) FILTER (WHERE finish_reason = 'length') AS n_truncated,
  count(*) FILTER (WHERE finish_reason IS NULL) AS n_no_finish,
  CAST(sum(completion_tokens) AS BIGINT) AS total_tokens, max(completion_tokens) AS max_tokens
FROM (SELECT DISTINCT ON (completion_id) * FROM completions)
GROUP BY ALL
"""


def completion_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of reply tokens per task."""
    return cp.token_quantiles(_t(spark, folder, "completions"))


def tool_call_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tool: calls, calls to unattached tools and p50/p95 span duration."""
    return cp.tool_latency_report(_t(spark, folder, "completions"),
                                  _t(spark, folder, "agent_requests"),
                                  _t(spark, folder, "agent_configs"),
                                  _t(spark, folder, "tool_functions"))


# --------------------------------------------------------------- evaluation


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    replies = cp.final_replies(_t(spark, folder, "completions")).select("request_id", "content")
    return ev.score_replies(_t(spark, folder, "eval_cases"), replies)


def evaluate_agent_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Score every evaluation case's logged reply against its expected response."""
    return _scored(spark, folder)


_SCORES = _FINAL + """
, c AS (
  SELECT e.case_id, e.topic, e.expected_response AS x, f.content AS y
  FROM eval_cases e LEFT JOIN f ON f.request_id = e.case_id AND f.rn = 1
), n AS (
  SELECT *, trim(regexp_replace(lower(x), '\\s+', ' ', 'g')) AS nx,
            trim(regexp_replace(lower(y), '\\s+', ' ', 'g')) AS ny,
            list_distinct(regexp_extract_all(lower(x), '[\\p{L}\\p{N}]+')) AS tx,
            list_distinct(regexp_extract_all(lower(y), '[\\p{L}\\p{N}]+')) AS ty
  FROM c
), k AS (
  SELECT *, len(list_intersect(tx, ty)) AS common, x IS NULL OR trim(x, E' \\t\\n\\r') = '' AS unscored FROM n
), scores AS (
  SELECT case_id, topic, y AS reply,
    CASE WHEN unscored THEN NULL WHEN y IS NULL THEN false ELSE nx = ny END AS exact_match,
    CASE WHEN unscored THEN NULL WHEN y IS NULL THEN false ELSE contains(ny, nx) END AS contains,
    CASE WHEN unscored THEN NULL WHEN y IS NULL OR common = 0 THEN 0.0
         ELSE 2.0 * (common / len(ty)) * (common / len(tx)) / ((common / len(ty)) + (common / len(tx)))
    END AS token_f1,
    CASE WHEN NOT unscored AND y IS NULL THEN 'no_reply' END AS error
  FROM k
)
"""

AGENT_SCORES_SQL = _SCORES + "SELECT * FROM scores"


def summarize_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Overall and per-topic summary; the per-case results are written first."""
    results = write_table(_scored(spark, folder), fresh_path(spark, "evaluation_results"))
    return ev.summarize(results)


EVALUATION_SUMMARY_SQL = _SCORES + """
SELECT CASE WHEN grouping(topic) = 1 THEN 'overall' ELSE 'topic' END AS scope, topic,
  count(*) AS n_cases, count(token_f1) AS n_scored,
  count(*) FILTER (WHERE error = 'no_reply') AS n_no_reply,
  avg(CASE WHEN exact_match THEN 1.0 ELSE 0.0 END) FILTER (WHERE token_f1 IS NOT NULL) AS exact_match_rate,
  avg(CASE WHEN contains THEN 1.0 ELSE 0.0 END) FILTER (WHERE token_f1 IS NOT NULL) AS contains_rate,
  avg(token_f1) AS mean_token_f1
FROM scores GROUP BY ROLLUP (topic)
"""


# ---------------------------------------------------- running the agent


def _current_mail(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(_t(spark, folder, "mail_messages"), with_revision_count=False)


def _tools(spark: SparkSession, folder: str) -> dict:
    """Every catalog function that ``tool_sources`` gives data: mail search and record lookups."""
    sources = _t(spark, folder, "tool_sources")
    kinds = {r.tool_name: r.record_kind for r in sources.select("tool_name", "record_kind").collect()}
    mail = al.MailSearchTool(_current_mail(spark, folder))
    lookup = al.RecordTool(_t(spark, folder, "service_records"), sources)
    return {name: mail if kind == "mail" else lookup for name, kind in kinds.items()}


def _answer_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt/answer pairs from the log: each request's last user message and its
    final finished reply, grouped by request id."""
    asks = ag.normalize_requests(_t(spark, folder, "agent_requests")).select(
        "request_id", chat.last_message(F.col("messages"), "user").alias("prompt"))
    answers = cp.final_replies(_t(spark, folder, "completions")).where("answered").select(
        "request_id", F.col("content").alias("answer"))
    return asks.join(answers, "request_id").select(
        "prompt", "answer", F.col("request_id").alias("group"))


def _agent_model(spark: SparkSession, folder: str) -> chat.ChatModel:
    """The built-in agent: tools first, then the answers logged for similar requests."""
    return chat.ToolFirstChat(chat.RetrievalChat(_answer_memory(spark, folder)))


def _run(spark: SparkSession, folder: str, prepared: DataFrame, model: chat.ChatModel | None) -> DataFrame:
    return al.run_agent(prepared, model or _agent_model(spark, folder), _tools(spark, folder), fresh_path(spark, "agent_steps"))


def _logged_calls(spark: SparkSession, folder: str) -> DataFrame:
    return cp.logged_tool_calls(
        _t(spark, folder, "completions"), _t(spark, folder, "agent_requests"),
        _t(spark, folder, "agent_configs"), _t(spark, folder, "tool_functions"))


def _call_results(spark: SparkSession, folder: str, calls: DataFrame) -> DataFrame:
    """Logged tool calls with their ``result`` or ``error``; calls to tools not attached are refused."""
    # Written before use, so that the numbers stay the same in every task.
    keyed = write_table(calls.withColumn("call_key", F.monotonically_increasing_id()),
                        fresh_path(spark, "tool_calls"))
    return keyed.join(al.execute_tools(keyed, _tools(spark, folder), attached=F.col("attached")), "call_key")


def execute_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Run every logged tool call with its JSON arguments; one result or error per call.

    Calls to tools that were not attached to their request are refused.
    """
    return _call_results(spark, folder, _logged_calls(spark, folder)).select(
        "completion_id", "request_id", "call_index", "tool_name", "arguments", "result", "error")


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return ag.prepare_requests(_t(spark, folder, "agent_requests"), _t(spark, folder, "agent_configs"),
                               _t(spark, folder, "tool_functions"))


def run_agent(spark: SparkSession, folder: str, model: chat.ChatModel | None = None) -> DataFrame:
    """Answer every prepared agent request with a tool-using agent, by default the built-in one."""
    return _run(spark, folder, _prepared(spark, folder), model)


def retry_unanswered_requests(spark: SparkSession, folder: str, model: chat.ChatModel | None = None) -> DataFrame:
    """Ask the agent again where the log has no finished answer, with what its tools had found.

    ``tool_results`` holds the result of every logged tool call of the request, in order; the model
    sees them after the conversation, may call further tools, and writes ``reply``.  It is null when
    there is again no final answer.
    """
    answered = cp.final_replies(_t(spark, folder, "completions")).where("answered").select("request_id")
    unanswered = _prepared(spark, folder).where("error is null").join(answered, "request_id", "left_anti")
    calls = _logged_calls(spark, folder).join(unanswered.select("request_id"), "request_id", "left_semi")
    results = _call_results(spark, folder, calls).groupBy("request_id").agg(F.array_sort(F.collect_list(
        F.struct("step", "created_at", "completion_id", "call_index", "tool_name", "result", "error"))).alias("found"))
    none = F.array().cast("array<struct<tool_name:string,result:string,error:string>>")
    carried = write_table(unanswered.join(results, "request_id", "left").withColumn("tool_results", F.coalesce(F.transform(
        "found", lambda r: F.struct(r["tool_name"].alias("tool_name"), r["result"].alias("result"), r["error"].alias("error"))), none)),
        fresh_path(spark, "unanswered_requests"))
    told = F.flatten(F.transform("tool_results", lambda r: F.array(
        ag.message("assistant", F.to_json(F.array(F.struct(r["tool_name"].alias("name"))))), al.tool_message(r["result"], r["error"]))))
    replies = _run(spark, folder, carried.withColumn("messages", F.concat("messages", told)), model)
    final = replies.where("finish_reason = 'stop'").select("request_id", F.col("content").alias("reply"))
    return carried.join(final, "request_id", "left").select("request_id", "messages", "tools", "tool_results", "reply")


def evaluation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation cases as agent requests.

    A case uses the configuration of the logged request with the same id,
    else the alphabetically first configuration.
    """
    cases = ev.evaluation_requests(_t(spark, folder, "eval_cases"))
    configs = _t(spark, folder, "agent_configs")
    default = configs.agg(F.min("config_name")).first()[0]
    logged = _t(spark, folder, "agent_requests").select(
        F.col("request_id").alias("case_id"), F.col("config_name").alias("_cfg")) \
        .dropDuplicates(["case_id"])
    return cases.join(logged, "case_id", "left").select(
        F.col("case_id").alias("request_id"), F.col("added_at").alias("received_at"),
        F.coalesce("_cfg", F.lit(default)).alias("config_name"),
        F.col("request.messages").alias("messages"),
        F.lit(None).cast("map<string,string>").alias("custom_inputs"))


def agent_evaluation_run(spark: SparkSession, folder: str, model: chat.ChatModel | None = None) -> DataFrame:
    """Whole evaluation: run the agent on every case, score, write results, summarise."""
    prepared = ag.prepare_requests(evaluation_requests(spark, folder),
                                   _t(spark, folder, "agent_configs"),
                                   _t(spark, folder, "tool_functions"))
    answers = _run(spark, folder, prepared, model)
    scored = ev.score_replies(_t(spark, folder, "eval_cases"),
                              answers.select("request_id", "content"))
    results = write_table(scored, fresh_path(spark, "agent_evaluation_results"))
    return ev.summarize(results)


def judge_agent_responses(spark: SparkSession, folder: str, judge: chat.ChatModel | None = None) -> DataFrame:
    """Rule-based scores and a judge's verdict (correct, grounded) for every logged reply.

    ``judge`` is any chat model; the built-in one judges by rule.
    """
    cases = ev.evaluation_requests(_t(spark, folder, "eval_cases"))
    context = F.array_join(F.transform(F.col("request.messages"), lambda m: m["content"]), "\n")
    joined = write_table(_scored(spark, folder).join(cases.select("case_id", "expected_response", context.alias("context")), "case_id"),
                         fresh_path(spark, "scored_replies"))
    expected = F.when(F.col("token_f1").isNotNull(), F.col("expected_response"))
    judged = al.judge_replies(joined, judge or al.RuleJudge(), fresh_path(spark, "verdicts"), F.col("reply"), expected, F.col("context"))
    return judged.select("case_id", "topic", "reply", "exact_match", "contains", "token_f1",
                         F.col("verdict.correct").alias("judge_correct"), F.col("verdict.grounded").alias("judge_grounded"),
                         F.coalesce("error", "judge_error").alias("error"))


def chat_complete(spark: SparkSession, folder: str, model: chat.ChatModel | None = None) -> DataFrame:
    """The first reply to every conversation, capped at 256 tokens.

    By default it is the one that followed the most similar user message in other
    conversations.
    """
    turns = _t(spark, folder, "conversations").distinct()
    w = Window.partitionBy("conv_id").orderBy("turn")
    pairs = (turns.withColumn("_next_role", F.lead("role").over(w))
             .withColumn("_next_text", F.lead("text").over(w))
             .where((F.col("role") == "user") & (F.col("_next_role") == "assistant"))
             .select(F.col("text").alias("prompt"), F.col("_next_text").alias("answer"),
                     F.col("conv_id").alias("group")))
    conversations = write_table(ag.fold_turns(turns), fresh_path(spark, "conversations"))
    return chat.chat_complete(conversations, model or chat.RetrievalChat(pairs), fresh_path(spark, "chat_replies"))
