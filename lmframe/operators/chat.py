"""Chat models over tables of requests.

A request is JSON text with ``messages`` and ``max_tokens`` and, where they apply,
``tools``, ``response_format`` and ``conversation`` (see ``chat_request``).  ``ask`` sends
requests to a model and keeps the replies under a folder by the digest of the request:
equal requests are asked once, and a job that runs again asks only what has no reply yet.

To plug in a real model, subclass ``ChatModel`` and implement ``load``: it returns a
function from a list of requests to a list of replies, which runs in the tasks.  The
built-in models are classical methods, not language models:

* ``ExtractiveChat`` quotes the sentence of the conversation that fits the question best;
* ``RetrievalChat`` gives the stored answer of the most similar stored question;
* ``ClassifierChat`` (in ``classifier``) answers with the class that a trained classifier predicts;
* ``ToolFirstChat`` calls a fitting tool before it asks another model.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmframe.functions.structured import ResponseFormat
from lmframe.functions.text import word_tokens
from lmframe.operators.models import Backend, HashingEmbedder, _call_with_retries, model_query
from lmframe.operators.search import knn
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import write_table

MAX_TOKENS = 256
FALLBACK_REPLY = "I could not find that."
#: Requests whose replies are written together; an interrupted job asks no more than these again.
PART_ROWS = 100_000

CALL_TYPE = "array<struct<name:string,arguments:string>>"
REQUEST_TYPE = ("messages array<struct<role:string,content:string>>, max_tokens int, "
                "tools array<struct<type:string,name:string>>, conversation string")
ANSWER_TYPE = f"number long, content string, tool_calls {CALL_TYPE}, error string"
_STORED = f"digest string, content string, finish_reason string, tool_calls {CALL_TYPE}, n_tokens int, error string"
_ANSWER = pa.schema([("number", pa.int64()), ("content", pa.string()), ("tool_calls", pa.list_(pa.struct(
    [("name", pa.string()), ("arguments", pa.string())]))), ("error", pa.string())])


def chat_request(messages: Column, max_tokens: int = MAX_TOKENS, tools: Column | None = None,
                 response_format: ResponseFormat | None = None, conversation: Column | None = None) -> Column:
    """A chat request as JSON text; null messages give null, which is never sent.

    ``conversation`` names the conversation, so that a model that knows earlier answers can
    leave out those of the conversation itself.
    """
    all_fields = {"ignoreNullFields": "false"}
    parts = [F.lit('{"messages":'), F.to_json(messages, all_fields), F.lit(f',"max_tokens":{max_tokens}')]
    if tools is not None:
        parts.append(F.coalesce(F.concat(F.lit(',"tools":'), F.to_json(tools, all_fields)), F.lit("")))
    if response_format is not None:
        parts.append(F.lit(f',"response_format":{response_format.to_json()}'))
    if conversation is not None:
        parts.append(F.concat(F.lit(',"conversation":"'), conversation.cast("string"), F.lit('"')))
    return F.concat(*parts, F.lit("}"))


def last_message(messages: Column, role: str) -> Column:
    """Content of the last message with ``role`` (null when there is none)."""
    return F.try_element_at(F.filter(messages, lambda m: m["role"] == role), F.lit(-1))["content"]


def cap_tokens(text: Column, max_tokens: Column | int) -> Column:
    """struct(content, truncated, n_tokens): the first ``max_tokens`` white-space tokens of text."""
    limit = F.lit(max_tokens) if isinstance(max_tokens, int) else max_tokens
    pieces = F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)
    cut = F.size(pieces) > limit
    kept = F.rtrim(F.array_join(F.slice(pieces, F.lit(1), limit), ""))
    return F.struct(F.when(cut, kept).otherwise(text).alias("content"),
                    F.coalesce(cut, F.lit(False)).alias("truncated"),
                    F.when(text.isNotNull(), F.least(F.size(pieces), limit)).alias("n_tokens"))


class ChatModel:
    """Base class of chat models.

    Implement ``load``; or ``answer``, where the replies are better computed as a job of
    their own, such as a join.
    """

    batch_size: int = 16
    max_retries: int = 2

    def load(self) -> Callable[[list[dict]], list]:
        """A function from a list of requests to as many replies; called once per task.

        A reply is text, or a dict with ``content`` and ``tool_calls`` (a list of dicts with
        ``name`` and ``arguments``, the latter as JSON text).
        """
        raise NotImplementedError

    def answer(self, requests: DataFrame) -> DataFrame:
        """Replies to rows of ``number`` and ``request``: see ``ANSWER_TYPE``.

        A failing batch is tried again and then sent one by one, so a request that can't be
        answered costs no other its reply.  A wrong number of replies fails the job.
        """
        tasks = requests.sparkSession.sparkContext.defaultParallelism
        return requests.select("number", "request").repartition(tasks).mapInArrow(_replies_of(self), ANSWER_TYPE)


def _replies_of(model: ChatModel):
    def replies(function: Callable, requests: list[dict]) -> list[dict]:
        found, error = _call_with_retries(function, requests, model.max_retries)
        if error is not None:
            if len(requests) == 1:
                return [{"error": error}]
            return [reply for one in requests for reply in replies(function, [one])]
        if len(found) != len(requests):
            raise RuntimeError(f"the model gave {len(found)} replies to {len(requests)} requests")
        return [reply if isinstance(reply, dict) else {"content": reply} for reply in found]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = model.load()
        for batch in batches:
            for start in range(0, batch.num_rows, model.batch_size):
                part = batch.slice(start, model.batch_size)
                found = replies(function, [json.loads(text) for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_pylist([{"number": number, **reply} for number, reply in
                                                  zip(part.column(0).to_pylist(), found)], schema=_ANSWER)

    return task


def _stored_replies(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(_STORED).parquet(f"{store}/replies")
    except AnalysisException:
        return spark.createDataFrame([], _STORED)


def ask(df: DataFrame, model: ChatModel, store: str, request: str = "request", output: str = "reply",
        part_rows: int = PART_ROWS) -> DataFrame:
    """Add the reply to each row's request: struct(content, finish_reason, tool_calls, n_tokens, error).

    ``store`` is the folder of this model's replies; use the same one again to resume a job
    or to share its replies.  Requests that failed are asked again by the next job.  Replies
    are cut at the request's ``max_tokens``; ``finish_reason`` is 'tool_calls', 'length' or
    'stop'.  A null request has a null reply.  ``df`` is read twice.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_digest", F.sha2(F.col(request), 256))
    known = _stored_replies(spark, store).where("error is null").select(F.col("digest").alias("_digest"))
    # One row for each new request, numbered and written, so that every part sees the same numbers.
    new = write_table(keyed.where(F.col(request).isNotNull()).groupBy("_digest").agg(F.any_value(request).alias("request"))
                      .join(known, "_digest", "left_anti").withColumn("number", F.monotonically_increasing_id()),
                      f"{store}/requests/{uuid.uuid4().hex}")
    parts = math.ceil(new.count() / part_rows)
    for part in range(parts):
        some = new.where(F.pmod(F.xxhash64("_digest"), F.lit(parts)) == part)
        reply = cap_tokens(F.col("content"), F.get_json_object("request", "$.max_tokens").cast("int"))
        calls = F.coalesce("tool_calls", F.array().cast(CALL_TYPE))
        finish = (F.when(F.col("error").isNotNull(), None).when(F.size(calls) > 0, "tool_calls")
                  .when(F.col("_reply.truncated"), "length").otherwise("stop"))
        (some.join(model.answer(some), "number").withColumn("_reply", reply)
         .select(F.col("_digest").alias("digest"), "_reply.content", finish.alias("finish_reason"), calls.alias("tool_calls"),
                 F.col("_reply.n_tokens").cast("int").alias("n_tokens"), "error")
         .write.mode("append").parquet(f"{store}/replies"))
    stored = _stored_replies(spark, store)
    fields = F.struct("content", "finish_reason", "tool_calls", "n_tokens", "error")
    replies = stored.groupBy(F.col("digest").alias("_digest")).agg(
        F.max_by(fields, F.col("error").isNull()).alias(output))
    return keyed.join(replies, "_digest", "left").drop("_digest")


def chat_complete(conversations: DataFrame, model: ChatModel, store: str, max_tokens: int = MAX_TOKENS,
                  key: str = "conv_id") -> DataFrame:
    """The first model reply to each conversation, capped at ``max_tokens`` tokens.

    ``finish_reason`` is 'length' when the reply was cut at the cap, else 'stop'; a conversation
    without a user message gets no model call and a null reply.
    """
    asked = F.when(last_message(F.col("messages"), "user").isNotNull(),
                   chat_request(F.col("messages"), max_tokens, conversation=F.col(key)))
    replies = ask(conversations.select(key, asked.alias("request")), model, store)
    return replies.select(key, "reply.content", "reply.finish_reason", F.col("reply.n_tokens").alias("completion_tokens"))


# ---------------------------------------------------------------- built-in models

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


@dataclass
class ExtractiveChat(ChatModel):
    """Quotes the sentence of the other messages that shares most words with the last question."""

    fallback: str = FALLBACK_REPLY

    def load(self) -> Callable[[list[dict]], list]:
        """See ``ChatModel.load``."""
        words = lambda text: set(_WORD.findall(text.lower()))

        def reply(request: dict) -> str:
            messages = [(m["role"], m["content"] or "") for m in request["messages"]]
            asked = max((i for i, (role, _) in enumerate(messages) if role == "user"), default=None)
            if asked is None:
                return self.fallback
            question = words(messages[asked][1])
            sentences = [s for i, (_, text) in enumerate(messages) if i != asked for s in _SENTENCE_END.split(text)]
            best = max(sentences, key=lambda s: len(words(s) & question), default="")
            return best if words(best) & question else self.fallback

        return lambda requests: [reply(request) for request in requests]


def opened_requests(requests: DataFrame) -> DataFrame:
    """``number`` and ``request`` with the parsed request in ``r`` and its last question in ``user``."""
    return (requests.select("number", "request", F.from_json("request", REQUEST_TYPE).alias("r"))
            .withColumn("user", last_message(F.col("r.messages"), "user")))


def model_answers(df: DataFrame, content: Column, calls: Column | None = None) -> DataFrame:
    """The result of ``ChatModel.answer``: a reply or tool calls for each row's ``number``."""
    no_calls = F.lit(None).cast(CALL_TYPE)
    return df.select("number", content.cast("string").alias("content"),
                     (no_calls if calls is None else calls).alias("tool_calls"), F.lit(None).cast("string").alias("error"))


@dataclass
class RetrievalChat(ChatModel):
    """Replies with the answer of the nearest stored prompt (hashed words, exact search).

    ``memory`` has columns prompt, answer and an integer ``group``: answers of the request's
    own conversation are never used, so it can't be answered with its own logged reply.
    """

    memory: DataFrame
    embedder: Backend = field(default_factory=lambda: HashingEmbedder(256))
    fallback: str = FALLBACK_REPLY
    _embedded: DataFrame | None = field(default=None, repr=False)

    def materialize(self, path: str) -> None:
        """Embed the memory once and keep it at ``path`` for later replies."""
        self._embedded = None
        self._embedded = write_table(self._index(), path)

    def _index(self) -> DataFrame:
        if self._embedded is not None:
            return self._embedded
        known = self.memory.where(F.col("prompt").isNotNull() & F.col("answer").isNotNull())
        # Of equal prompts the smallest key is taken, or the next one of another group where the first is
        # the request's own: two rows serve all requests, however often a question was asked.
        first = known.groupBy("prompt", F.col("group").cast("long").alias("group")).agg(
            F.min(F.struct(F.xxhash64("group", "prompt", "answer").alias("_mid"), "answer")).alias("first"))
        place = F.row_number().over(Window.partitionBy("prompt").orderBy("first._mid"))
        return (first.withColumn("_place", place).where("_place <= 2").select("first._mid", "first.answer", "group", "prompt")
                .withColumn("_mv", model_query(self.embedder, F.col("prompt"))).drop("prompt"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """See ``ChatModel.answer``."""
        asked = opened_requests(requests).withColumn("group", F.col("r.conversation").try_cast("long"))
        # Written first, as the search reads its queries several times.
        queries = write_table(asked.where(F.col("user").isNotNull()).select("number", "group", "user")
                              .withColumn("_qv", model_query(self.embedder, F.col("user"))),
                              fresh_path(requests.sparkSession, "embedded_questions"))
        hits = knn(queries, self._index(), k=1, query_key="number", query_vector="_qv", index_key="_mid",
                   index_vector="_mv", carry=["answer"], dimension=getattr(self.embedder, "dimension", None),
                   exclude_group=("group", "group")).select("number", "answer")
        return model_answers(asked.join(hits, "number", "left"), F.coalesce("answer", F.lit(self.fallback)))


def pick_tool(tools: Column, text: Column) -> Column:
    """struct(score, name): the attached tool whose name shares most words with text."""
    words = word_tokens(text)
    start = F.struct(F.lit(0).alias("score"), F.lit(None).cast("string").alias("name"))

    def better(acc, t):
        score = F.size(F.array_intersect(F.split(F.lower(t["name"]), r"[._]"), words))
        take = (score > acc["score"]) | ((score == acc["score"]) & (score > 0)
                                          & (t["name"] < acc["name"]))
        return F.when(take, F.struct(score.alias("score"), t["name"].alias("name"))).otherwise(acc)

    return F.aggregate(F.coalesce(tools, F.array().cast("array<struct<type:string,name:string>>")),
                       start, better)


@dataclass
class ToolFirstChat(ChatModel):
    """Answers with a tool's result where there is one.

    Otherwise it calls the tool whose name shares the most words with the last question, and asks
    ``chat`` when there is none or when that call has failed.
    """

    chat: ChatModel

    def materialize(self, path: str) -> None:
        """Prepare ``chat`` for many calls."""
        if hasattr(self.chat, "materialize"):
            self.chat.materialize(path)

    def answer(self, requests: DataFrame) -> DataFrame:
        """See ``ChatModel.answer``."""
        messages = F.col("r.messages")
        called = F.exists(messages, lambda m: (m["role"] == "assistant") & F.contains(
            m["content"], F.concat(F.lit('"name":"'), F.col("pick.name"), F.lit('"'))))
        told = last_message(messages, "tool")
        asked = (opened_requests(requests).withColumn("told", F.when(~told.startswith("error:"), told))
                 .withColumn("pick", pick_tool(F.col("r.tools"), F.col("user"))))
        calling = F.col("told").isNull() & (F.col("pick.score") > 0) & ~F.coalesce(called, F.lit(False))
        # Written first, so that the choice is made once and not in each of the three cases.
        asked = write_table(asked.select("number", "request", "user", "told", "pick", F.coalesce(calling, F.lit(False)).alias("calling")),
                            fresh_path(requests.sparkSession, "tool_choices"))
        call = F.array(F.struct(F.col("pick.name").alias("name"), F.to_json(F.struct(F.col("user").alias("query"))).alias("arguments")))
        return (model_answers(asked.where("told is not null"), F.col("told"))
                .unionByName(model_answers(asked.where("calling"), F.lit(None), call))
                .unionByName(self.chat.answer(asked.where("told is null and not calling").select("number", "request"))))
