"""Tool execution and the agent loop, as Spark jobs.

Tools are catalog functions implemented as DataFrame jobs (``Tool.run``),
so a tool call is a join or a search, never a per-row service call.  A tool
receives its arguments as JSON text, which is parsed and typed as data and
never spliced into SQL.

A chat model drives the agent: it is given the conversation and the attached tools, and
either calls tools or ends the run with its reply.  The loop runs a bounded number of
steps.  Each step works only on unfinished requests and writes its state to the shared
folder, which cuts the lineage; the Spark driver counts steps and holds no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmframe.functions.structured import ResponseFormat
from lmframe.operators.agents import message
from lmframe.operators.chat import CALL_TYPE, ChatModel, ask, chat_request, model_answers, opened_requests
from lmframe.operators.evaluation import token_f1
from lmframe.operators.models import Backend, HashingEmbedder, model_query
from lmframe.operators.search import knn
from lmframe.sources.schemas import MESSAGES
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import write_table

# ------------------------------------------------------------------- tools


class Tool:
    """A catalog function run as a DataFrame job over many calls at once.

    ``run`` receives rows (call_key, tool_name, args) with the arguments parsed to a
    variant and returns (call_key, result, error), one row per call.
    """

    name: str = ""

    def run(self, calls: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class MailSearchTool(Tool):
    """Finds messages: by ``id`` (a lookup) or by ``query`` text (nearest bodies).

    ``messages`` is the current mail state; its bodies are embedded with
    ``embedder`` once per run.
    """

    messages: DataFrame
    name: str = "ops.tools.search_mail"
    embedder: Backend = field(default_factory=lambda: HashingEmbedder(256))
    k: int = 3
    _corpus: DataFrame | None = field(default=None, repr=False)

    def materialize(self, path: str) -> None:
        """Embed the message bodies once and keep them at ``path`` for later calls."""
        self._corpus = None
        self._corpus = write_table(self._embedded_corpus(), path)

    def _embedded_corpus(self) -> DataFrame:
        if self._corpus is not None:
            return self._corpus
        mail = self.messages.select("id", "title", "from_email", "content")
        return mail.where(F.col("content").isNotNull()).withColumn(
            "_v", model_query(self.embedder, F.col("content")))

    def run(self, calls: DataFrame) -> DataFrame:
        mail = self.messages.select("id", "title", "from_email", "content")
        by_id = calls.select("call_key", F.try_variant_get("args", "$.id", "bigint").alias("id"))
        found = (by_id.where(F.col("id").isNotNull()).join(mail, "id", "left")
                 .select("call_key", F.when(F.col("title").isNotNull() | F.col("from_email")
                                            .isNotNull() | F.col("content").isNotNull(),
                                            F.to_json(F.struct("id", "title", "from_email")))
                         .alias("result")))
        found = found.withColumn("error", F.when(F.col("result").isNull(), F.lit("not_found")))
        texts = calls.select("call_key", F.try_variant_get("args", "$.query", "string")
                             .alias("query")).where(
            F.col("query").isNotNull() & F.try_variant_get("args", "$.id", "bigint").isNull())
        # Each different text is searched once; written first, so that the numbers stay the same.
        numbered = write_table(texts.select("query").distinct().withColumn("_number", F.monotonically_increasing_id()),
                               fresh_path(calls.sparkSession, "searched_texts"))
        queries = numbered.withColumn("_qv", model_query(self.embedder, F.col("query")))
        corpus = self._embedded_corpus()
        hits = knn(queries, corpus, k=self.k, query_key="_number", query_vector="_qv",
                   index_key="id", index_vector="_v", carry=["title"],
                   dimension=getattr(self.embedder, "dimension", None))
        listed = hits.groupBy("_number").agg(F.array_sort(F.collect_list(
            F.struct("rank", "id", "title"))).alias("_hits"))
        searched = texts.join(numbered.join(listed, "_number"), "query", "left").select(
            "call_key", F.to_json(F.transform(F.coalesce("_hits", F.array()), lambda h: F.struct(
                h["id"].alias("id"), h["title"].alias("title")))).alias("result"),
            F.lit(None).cast("string").alias("error"))
        neither = calls.where(
            F.try_variant_get("args", "$.id", "bigint").isNull()
            & F.try_variant_get("args", "$.query", "string").isNull()).select(
            "call_key", F.lit(None).cast("string").alias("result"),
            F.lit("bad_arguments").alias("error"))
        return found.unionByName(searched).unionByName(neither)


@dataclass
class RecordTool(Tool):
    """Looks up the current state of business records, for any number of catalog functions.

    ``sources`` has one row per function: ``tool_name``, the ``record_kind`` that it reads and
    the ``result_fields`` that it returns.  ``records`` holds states of records; of those of one
    kind and ``ref_no`` the latest counts, then the greater ``record_id``.  The number
    comes from the argument ``id``, else it is the first one in the text of ``query``.
    """

    records: DataFrame
    sources: DataFrame

    def run(self, calls: DataFrame) -> DataFrame:
        query = F.try_variant_get("args", "$.query", "string")
        number = F.coalesce(F.try_variant_get("args", "$.id", "bigint"),
                            F.regexp_extract(query, r"[0-9]+", 0).try_cast("bigint"))
        asked = calls.select("call_key", "tool_name", number.alias("ref_no")).join(self.sources, "tool_name")
        fields = [c for c in self.records.columns if c != "record_kind"]
        wanted = self.records.join(asked.select("record_kind", "ref_no").distinct(), ["record_kind", "ref_no"], "left_semi")
        newest = wanted.groupBy("record_kind", "ref_no").agg(
            F.max_by(F.struct(*fields), F.struct("recorded_at", "record_id")).alias("record"))
        found = F.to_json(F.struct(*[F.when(F.array_contains("result_fields", c), F.col(f"record.{c}")).alias(c)
                                     for c in fields]))
        return asked.join(newest, ["record_kind", "ref_no"], "left").select(
            "call_key", F.when(F.col("record").isNotNull(), found).alias("result"),
            F.when(F.col("ref_no").isNull(), F.lit("bad_arguments"))
            .when(F.col("record").isNull(), F.lit("not_found")).alias("error"))


def execute_tools(calls: DataFrame, tools: dict[str, Tool],
                  attached: Column | None = None) -> DataFrame:
    """Run every tool call: one row per call with ``result`` or ``error``.

    ``calls`` has call_key, tool_name and arguments (JSON text).  Errors:
    'not_attached' (when ``attached`` is given and false), 'bad_arguments'
    (not a JSON object), 'unknown_tool' (no implementation).  Each tool runs
    once, over all calls of the names that it stands for.
    """
    args = F.try_parse_json(F.col("arguments"))
    checked = calls.withColumn("args", args).withColumn(
        "error",
        F.when(F.lit(False) if attached is None else ~F.coalesce(attached, F.lit(False)),
               F.lit("not_attached"))
        .when(~F.coalesce(F.schema_of_variant(F.col("args")).startswith("OBJECT<"), F.lit(False)),
              F.lit("bad_arguments"))
        .when(~F.col("tool_name").isin(*tools) if tools else F.lit(True), F.lit("unknown_tool")))
    failed = checked.where(F.col("error").isNotNull()).select(
        "call_key", F.lit(None).cast("string").alias("result"), "error")
    results = failed
    ok = checked.where(F.col("error").isNull())
    for tool in {id(tool): tool for tool in tools.values()}.values():
        names = [name for name, other in tools.items() if other is tool]
        results = results.unionByName(tool.run(ok.where(F.col("tool_name").isin(names))
                                               .select("call_key", "tool_name", "args")))
    return results


# --------------------------------------------------------------- the agent


def run_agent(requests: DataFrame, model: ChatModel, tools: dict[str, Tool], work_dir: str) -> DataFrame:
    """Answer prepared requests by alternating model replies and tool calls.

    ``requests`` has request_id, messages, tools, max_steps and error; a row with an
    error takes no step and keeps its error, without a reply.  Returns request_id, steps, content,
    finish_reason ('stop' or 'length', or 'max_steps' when the limit is reached), the
    tool_calls made, and error, which also says why a model call failed.  Calls to tools that are
    not attached are refused; the model sees that as the call's result.

    State and replies are written to ``work_dir`` in each step; running again with the same
    ``work_dir`` resumes after the last completed step, and asks nothing twice.
    """
    step = _completed_steps(requests.sparkSession, work_dir)
    if step >= 0:
        state = requests.sparkSession.read.parquet(f"{work_dir}/step-{step}")
    else:
        step, state = 0, write_table(requests.select(
            "request_id", "messages", "tools", F.coalesce("max_steps", F.lit(1)).alias("max_steps"),
            F.lit(0).alias("steps"), F.col("error").isNotNull().alias("done"),
            F.lit(None).cast("string").alias("content"), F.lit(None).cast("string").alias("finish_reason"),
            F.array().cast(CALL_TYPE).alias("tool_calls"), F.col("error").cast("string").alias("error")), f"{work_dir}/step-0")
    for i, part in enumerate([model, *{id(tool): tool for tool in tools.values()}.values()]):
        if hasattr(part, "materialize"):
            part.materialize(f"{work_dir}/prepared-{i}")
    while not state.where("not done").isEmpty():
        step += 1
        state = write_table(_next_state(state, model, tools, work_dir, step), f"{work_dir}/step-{step}")
    return state.select("request_id", "steps", "content", "finish_reason", "tool_calls", "error")


def _completed_steps(spark, work_dir: str) -> int:
    """The last step whose state was written under ``work_dir`` (-1 for none)."""
    step = -1
    while True:
        try:
            spark.read.parquet(f"{work_dir}/step-{step + 1}")
        except AnalysisException:
            return step
        step += 1


def _next_state(state: DataFrame, model: ChatModel, tools: dict[str, Tool], work_dir: str, step: int) -> DataFrame:
    """One step of every unfinished request: a reply, or tool calls and their results."""
    request = chat_request(F.coalesce("messages", F.array().cast(MESSAGES)), tools=F.col("tools"), conversation=F.col("request_id"))
    decided = write_table(ask(state.where("not done").withColumn("request", request), model, f"{work_dir}/chat").drop("request"),
                          f"{work_dir}/replies-{step}")
    calling = F.coalesce(F.size("reply.tool_calls") > 0, F.lit(False))
    ended = (decided.where(~calling).withColumns({
        "content": F.col("reply.content"), "finish_reason": F.col("reply.finish_reason"), "error": F.col("reply.error"),
        "messages": F.concat("messages", F.array(message("assistant", F.col("reply.content")))),
        "steps": F.lit(step), "done": F.lit(True)}))
    asked = decided.where(calling)
    attached = F.exists("tools", lambda t: t["name"] == F.col("call.name"))
    calls = write_table(asked.select("request_id", "tools", F.posexplode("reply.tool_calls").alias("place", "call"))
                        .select("request_id", "place", F.col("call.name").alias("tool_name"), "call.arguments",
                                attached.alias("attached"), F.monotonically_increasing_id().alias("call_key")),
                        f"{work_dir}/calls-{step}")
    if calls.isEmpty():
        return state.where("done").unionByName(ended.select(state.columns))
    results = (calls.join(execute_tools(calls, tools, F.col("attached")), "call_key")
               .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("place", "result", "error"))).alias("results")))
    at_limit = F.lit(step) >= F.col("max_steps")
    told = F.concat(F.array(message("assistant", F.to_json("reply.tool_calls"))),
                    F.transform("results", lambda r: tool_message(r["result"], r["error"])))
    called = asked.join(results, "request_id").withColumns({
        "tool_calls": F.concat("tool_calls", "reply.tool_calls"), "messages": F.concat("messages", told), "steps": F.lit(step),
        "done": at_limit, "finish_reason": F.when(at_limit, F.lit("max_steps")), "error": F.when(at_limit, F.lit("max_steps"))})
    return reduce(DataFrame.unionByName, [part.select(state.columns) for part in (state.where("done"), ended, called)])


def tool_message(result: Column, error: Column) -> Column:
    """What the model is told about a tool call."""
    return message("tool", F.coalesce(result, F.concat(F.lit("error: "), error)))


# ------------------------------------------------------------------ judge


def numbers(text: Column) -> Column:
    """Distinct numbers written in the text (digits with an optional decimal part)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\d+(?:\.\d+)?"), 0))


JUDGE_INSTRUCTION = ("Judge the reply. correct: does it say the same as the expected answer? "
                     "grounded: does the context support it? Answer in JSON.")
VERDICT = ResponseFormat({"type": "object", "properties": {"correct": {"type": "boolean"}, "grounded": {"type": "boolean"}},
                          "required": ["correct", "grounded"]}, name="verdict")


def judge_replies(df: DataFrame, model: ChatModel, store: str, reply: Column, expected: Column,
                  context: Column) -> DataFrame:
    """Ask a judge model about each reply: adds ``verdict``, struct(correct, grounded), and ``judge_error``.

    Rows without a reply or an expected answer are not judged.  ``judge_error`` says why a call
    failed; it is 'invalid_verdict' where the judge's reply breaks the format.
    """
    facts = F.to_json(F.struct(reply.alias("reply"), expected.alias("expected"), context.alias("context")))
    request = chat_request(F.array(message("system", F.lit(JUDGE_INSTRUCTION)), message("user", facts)), response_format=VERDICT)
    asked = df.withColumn("_request", F.when(reply.isNotNull() & expected.isNotNull(), request))
    judged = ask(asked, model, store, "_request", "_judged").withColumn("verdict", VERDICT.value(F.col("_judged.content")))
    error = F.when(F.col("_request").isNotNull() & F.col("verdict").isNull(),
                   F.coalesce("_judged.error", F.lit("invalid_verdict")))
    return judged.withColumn("judge_error", error).drop("_request", "_judged")


@dataclass
class RuleJudge(ChatModel):
    """A judge by rule, not a language model.

    correct: the reply's token F1 against the expected answer reaches ``threshold``; grounded:
    every number in the reply also stands in the context.
    """

    threshold: float = 0.5

    def answer(self, requests: DataFrame) -> DataFrame:
        """See ``ChatModel.answer``."""
        facts = F.from_json("user", "reply string, expected string, context string")
        judged = opened_requests(requests).withColumn("facts", facts)
        correct = token_f1(F.col("facts.reply"), F.col("facts.expected")) >= self.threshold
        grounded = F.size(F.array_except(numbers(F.col("facts.reply")), numbers(F.col("facts.context")))) == 0
        return model_answers(judged, F.to_json(F.struct(correct.alias("correct"), grounded.alias("grounded"))))
