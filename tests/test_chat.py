"""Chat models over tables, and the jobs that ask them, with made-up models."""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from lmframe.operators import chat
from lmframe.operators.agents import message
from lmframe.operators.training import CLASSES
from lmframe.plans import agent_jobs, index_jobs, training_jobs
from tests.util import duck


class Recorder(chat.ChatModel):
    """Upper-cases the last message, fails where it holds 'fail', and notes every call in a folder."""

    max_retries = 0

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def reply(self, request: dict):
        return request["messages"][-1]["content"].upper()

    def load(self):
        def replies(requests):
            if any("fail" in r["messages"][-1]["content"] for r in requests):
                raise ValueError("made-up failure")
            for request in requests:
                with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as note:
                    json.dump(request, note)
            return [self.reply(request) for request in requests]

        return replies

    def asked(self) -> list[dict]:
        found = []
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name)) as note:
                found.append(json.load(note))
        return found


@pytest.fixture()
def recorder(workdir):
    os.makedirs(f"{workdir}/calls")
    return Recorder(f"{workdir}/calls")


def requests_of(spark, texts):
    rows = [(i, t if t is None else [{"role": "user", "content": t}]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, messages array<struct<role:string,content:string>>")
    return df.withColumn("request", chat.chat_request(F.col("messages"), max_tokens=3))


@pytest.mark.parametrize("part_rows", [2, 100])
def test_each_request_is_asked_once(spark, workdir, recorder, part_rows):
    df = requests_of(spark, ["a b", "a b", "fail", None, "one two  three four", ""])
    got = {r.id: r.reply for r in chat.ask(df, recorder, f"{workdir}/store", part_rows=part_rows).collect()}
    assert got[3] is None
    assert (got[2].content, got[2].finish_reason, got[2].error) == (None, None, "ValueError: made-up failure")
    assert [(got[i].content, got[i].finish_reason, got[i].n_tokens) for i in (0, 1, 4, 5)] == [
        ("A B", "stop", 2), ("A B", "stop", 2), ("ONE TWO  THREE", "length", 3), ("", "stop", 0)]
    assert len(recorder.asked()) == 3  # equal requests share a reply
    more = requests_of(spark, ["a b", "new", "fail"])
    got = {r.id: r.reply for r in chat.ask(more, recorder, f"{workdir}/store").collect()}
    assert (got[0].content, got[1].content, got[2].content) == ("A B", "NEW", None)
    assert len(recorder.asked()) == 4  # only what had no reply yet


def test_a_wrong_number_of_replies_fails_the_job(spark, workdir):
    class Short(chat.ChatModel):
        def load(self):
            return lambda requests: []

    with pytest.raises(Exception, match="0 replies to 1 requests"):
        chat.ask(requests_of(spark, ["a"]), Short(), f"{workdir}/store")


def test_retrieval_leaves_out_the_own_conversation(spark, workdir):
    memory = spark.createDataFrame([("when was my payment made", "Payment 5 arrived on day 3.", 1),
                                    ("how many tickets are open", "There are 4 open tickets.", 2)],
                                   "prompt string, answer string, group long")
    asks = spark.createDataFrame([(i, [{"role": role, "content": "payment made when"}]) for i, role in ((1, "user"), (2, "user"), (3, "system"))],
                                 "conv_id long, messages array<struct<role:string,content:string>>")
    got = {r.conv_id: r.content for r in chat.chat_complete(asks, chat.RetrievalChat(memory), workdir).collect()}
    assert got == {1: "There are 4 open tickets.", 2: "Payment 5 arrived on day 3.", 3: None}


def test_the_best_sentence_is_quoted():
    reply = chat.ExtractiveChat().load()
    messages = [{"role": "system", "content": "Mails:\n[1] The site opens in May. Bring boots."}, {"role": "user", "content": "When does the site open?"}]
    assert reply([{"messages": messages}, {"messages": messages[1:]}]) == ["[1] The site opens in May.", chat.FALLBACK_REPLY]


def test_token_cap(spark):
    df = spark.createDataFrame([("one two  three four",), ("short",), (None,)], "t string")
    got = [tuple(r[0]) for r in df.select(chat.cap_tokens(F.col("t"), 3)).collect()]
    assert got == [("one two  three", True, 3), ("short", False, 1), (None, False, None)]


def test_questions_are_answered_from_the_nearest_mails(spark, sf001, recorder):
    index = {r.id: r for r in index_jobs.upsert_index_batches(spark, sf001).collect()}
    ids = np.array(sorted(index))
    vectors = np.array([index[i].text_vector for i in ids], np.float64)
    requests = {r[0]: r[1:] for r in duck(sf001).sql("SELECT query_id, query_text, query_vector, num_results FROM search_requests").fetchall()}
    got = index_jobs.answer_from_mail(spark, sf001, recorder).collect()
    assert {r.query_id for r in got} == set(requests) and len(got) == len(requests)
    for r in got:
        text, vector, k = requests[r.query_id]
        bad = vector is None or len(vector) != 1024 or not np.isfinite(np.array(vector, np.float64)).all()
        error = ("no_text" if not (text or "").strip() else "bad_vector" if bad
                 else "bad_num_results" if not 1 <= (k or 0) <= 1000 else None)
        assert r.error == error
        if error:
            assert (r.source_ids, r.messages, r.reply) == (None, None, None)
            continue
        distance = ((vectors - np.array(vector, np.float64)) ** 2).sum(1)
        assert r.source_ids == ids[np.lexsort((ids, distance))][:k].tolist()
        mails = "".join(f"\n[{i}] {index[i].content or ''}" for i in r.source_ids)
        assert [tuple(m) for m in r.messages] == [("system", "Answer only from these mails:" + mails), ("user", text)]
        assert r.reply == text.upper()


class Guesser(Recorder):
    """Gives valid, bare and invalid classes in turn, by the length of the question."""

    def reply(self, request: dict):
        return ['"News"', "Music", "news", '{"class": "News"}'][len(request["messages"][1]["content"]) % 4]


def test_only_unclassified_questions_are_asked(spark, sf001, workdir):
    os.makedirs(f"{workdir}/calls")
    model = Guesser(f"{workdir}/calls")
    latest = {}
    replies = {r.completion_id: r for r in training_jobs.validate_class_replies(spark, sf001).collect() if r.valid}
    for i, at in duck(sf001).sql("SELECT DISTINCT completion_id, created_at FROM completions ORDER BY created_at, completion_id").fetchall():
        if i in replies:
            latest[replies[i].prompt_id] = replies[i].predicted
    questions = dict(duck(sf001).sql("SELECT DISTINCT prompt_id, question FROM tagged_prompts WHERE trim(question, ' \t\r\n') <> ''").fetchall())
    system = training_jobs.class_system_prompt(spark, sf001).first().system_prompt
    got = training_jobs.complete_classification(spark, sf001, model).collect()
    assert {r.prompt_id for r in got} == set(questions) and len(got) == len(questions)
    for r in got:
        assert r.logged_class == latest.get(r.prompt_id)
        if r.logged_class:
            assert (r.request, r["class"]) == (None, r.logged_class)
            continue
        assert json.loads(r.request) == {
            "messages": [{"role": "system", "content": system}, {"role": "user", "content": questions[r.prompt_id]}], "max_tokens": 256,
            "response_format": {"type": "json_schema", "json_schema": {
                "name": "class", "schema": {"type": "string", "enum": list(CLASSES)}, "strict": True}}}
        assert r["class"] == ["News", "Music", None, None][len(questions[r.prompt_id]) % 4]
    assert len(model.asked()) == len({r.request for r in got if r.request})


class Assistant(Recorder):
    """Gives up on every third conversation, otherwise tells how many tool results it has seen."""

    def reply(self, request: dict):
        told = [m for m in request["messages"] if m["role"] == "tool"]
        tools = request.get("tools") or []
        if tools and not any("another" in m["content"] for m in request["messages"]) and len(request["messages"]) % 3 == 0:
            return {"tool_calls": [{"name": tools[0]["name"], "arguments": '{"query": "another"}'}]}
        return f"{len(told)} results"


def test_only_unanswered_requests_are_retried(spark, sf001, workdir):
    os.makedirs(f"{workdir}/calls")
    model = Assistant(f"{workdir}/calls")
    answered = {r.request_id for r in agent_jobs.final_agent_replies(spark, sf001).collect() if r.answered}
    prepared = {r.request_id: r for r in agent_jobs.prepare_agent_requests(spark, sf001).collect() if r.error is None}
    order = {r[0]: r[1:] for r in duck(sf001).sql("SELECT DISTINCT completion_id, step, created_at FROM completions").fetchall()}
    calls = {}
    for r in agent_jobs.execute_tool_calls(spark, sf001).collect():
        calls.setdefault(r.request_id, []).append((*order[r.completion_id], r.completion_id, r.call_index, r.tool_name, r.result, r.error))
    got = agent_jobs.retry_unanswered_requests(spark, sf001, model).collect()
    assert {r.request_id for r in got} == prepared.keys() - answered and len(got) == len({r.request_id for r in got})
    for r in got:
        assert (r.messages, r.tools) == (prepared[r.request_id].messages, prepared[r.request_id].tools)
        want = [c[4:] for c in sorted(calls.get(r.request_id, []), key=lambda c: c[:4])]
        assert [tuple(t) for t in r.tool_results] == want
        assert r.reply is None or int(r.reply.split()[0]) >= len(want)
    assert any(r.reply for r in got) and any(r.tool_results for r in got)


def test_a_question_asked_often_is_stored_twice_at_most(spark):
    # Made-up questions: one that every conversation asked, and one that a single conversation asked.
    memory = spark.createDataFrame([("Who is my manager?", f"answer {i}", i) for i in range(50)] + [("Where is the plant?", "here", 7)],
                                   "prompt string, answer string, group long")
    model = chat.RetrievalChat(memory)
    assert model._index().count() == 3
    first = memory.where("prompt like 'Who%'").orderBy(F.xxhash64("group", "prompt", "answer")).limit(2).collect()
    asked = spark.createDataFrame([(r.group, "Who is my manager?") for r in first] + [(99, "Who is my manager?")], "number long, text string")
    request = chat.chat_request(F.array(message("user", F.col("text"))), conversation=F.col("number"))
    got = {r.number: r.content for r in model.answer(asked.withColumn("request", request)).collect()}
    assert got == {first[0].group: first[1].answer, first[1].group: first[0].answer, 99: first[0].answer}
