"""The agent loop and tool execution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lmframe.operators import agent_loop as al
from lmframe.operators import chat

T0 = dt.datetime(2026, 1, 1)


def _memory(spark):
    return spark.createDataFrame(
        [("when was my payment made", "Payment 5 arrived on day 3.", 1),
         ("how many tickets are open", "There are 4 open tickets.", 2)],
        "prompt string, answer string, group long")


def _mail(spark):
    # Made-up messages for the test.
    return spark.createDataFrame(
        [(10, "Invoice", "a@x.example", "invoice overdue for the wind farm"),
         (11, "Picnic", "b@x.example", "summer picnic plans")],
        "id long, title string, from_email string, content string")


def test_tools_and_agent_loop(spark, workdir):
    tool = al.MailSearchTool(_mail(spark), k=1)
    calls = spark.createDataFrame(
        [(1, tool.name, '{"query": "overdue invoice"}'), (2, tool.name, '{"id": 11}'),
         (3, tool.name, '{"id": 99}'), (4, tool.name, "not json"), (5, "x.y.z", "{}"),
         (6, tool.name, '{"other": 1}')],
        "call_key long, tool_name string, arguments string")
    got = {r.call_key: (r.result, r.error) for r in
           al.execute_tools(calls, {tool.name: tool}).collect()}
    assert '"id":10' in got[1][0] and got[1][1] is None
    assert '"title":"Picnic"' in got[2][0]
    assert got[3] == (None, "not_found")
    assert got[4] == (None, "bad_arguments")
    assert got[5] == (None, "unknown_tool")
    assert got[6] == (None, "bad_arguments")

    tools = [{"type": "function", "name": tool.name}]
    requests = spark.createDataFrame(
        [(1, [{"role": "user", "content": "search my mail for the invoice"}], tools, 3, None),
         (2, [{"role": "user", "content": "when was my payment made"}], [], 3, None),
         (3, [{"role": "user", "content": "search mail please"}], tools, 1, None),
         (4, [], None, 2, None), (5, None, None, 2, "unknown_config")],
        "request_id long, messages array<struct<role:string,content:string>>, "
        "tools array<struct<type:string,name:string>>, max_steps int, error string")
    model = chat.ToolFirstChat(chat.RetrievalChat(_memory(spark)))
    out = {r.request_id: r for r in al.run_agent(requests, model, {tool.name: tool}, workdir).collect()}
    assert out[1].steps == 2 and out[1].finish_reason == "stop" and '"id":10' in out[1].content
    assert [c.name for c in out[1].tool_calls] == [tool.name]
    assert out[2].content == "Payment 5 arrived on day 3." and out[2].tool_calls == []
    assert out[3].finish_reason == "max_steps" and out[3].error == "max_steps"
    assert out[4].content == chat.FALLBACK_REPLY
    assert (out[5].content, out[5].steps) == (None, 0) and out[5].error
    # A second run over the same work folder resumes from the written steps.
    again = {r.request_id: r for r in al.run_agent(requests, model, {tool.name: tool}, workdir).collect()}
    assert again == out


def test_record_lookups_serve_many_functions(spark):
    records = spark.createDataFrame(
        [(1, "invoice", 7, T0, "open", 5), (2, "invoice", 7, T0, "paid", None), (3, "site", 7, T0, "new", 1)],
        "record_id long, record_kind string, ref_no long, recorded_at timestamp, status string, quantity long")
    sources = spark.createDataFrame([("a.b.invoice", "invoice", ["status", "quantity"]), ("a.b.site", "site", ["quantity"])],
                                    "tool_name string, record_kind string, result_fields array<string>")
    lookup, mail = al.RecordTool(records, sources), al.MailSearchTool(_mail(spark), k=1)
    calls = spark.createDataFrame(
        [(1, "a.b.invoice", '{"id": 7}'), (2, "a.b.site", '{"query": "how large is site 7?"}'), (3, "a.b.site", '{"id": 8}'),
         (4, "a.b.site", '{"query": "none"}'), (5, "mail", '{"query": "overdue invoice"}')],
        "call_key long, tool_name string, arguments string")
    found = {r.call_key: (r.result, r.error) for r in al.execute_tools(
        calls, {"a.b.invoice": lookup, "a.b.site": lookup, "mail": mail}).collect()}
    assert found == {1: ('{"status":"paid"}', None), 2: ('{"quantity":1}', None), 3: (None, "not_found"),
                     4: (None, "bad_arguments"), 5: ('[{"id":10,"title":"Invoice"}]', None)}


class Planner(chat.ChatModel):
    """A made-up model: calls two tools at once, then tells what it was told."""

    def load(self):
        def reply(request):
            told = [m["content"] for m in request["messages"] if m["role"] == "tool"]
            if "endless" in request["messages"][0]["content"] or not told:
                return {"tool_calls": [{"name": "mail", "arguments": '{"id": 11}'}, {"name": "other", "arguments": "{}"}]}
            return " | ".join(told)

        return lambda requests: [reply(request) for request in requests]


def test_the_model_drives_the_agent(spark, workdir):
    tools = [{"type": "function", "name": "mail"}]
    requests = spark.createDataFrame(
        [(1, [{"role": "user", "content": "who wrote?"}], tools, 4, None), (2, [{"role": "user", "content": "endless"}], tools, 2, None),
         (3, [{"role": "user", "content": "no tools"}], None, 3, None)],
        "request_id long, messages array<struct<role:string,content:string>>, tools array<struct<type:string,name:string>>, "
        "max_steps int, error string")
    out = {r.request_id: r for r in al.run_agent(requests, Planner(), {"mail": al.MailSearchTool(_mail(spark))}, workdir).collect()}
    assert (out[1].content, out[1].steps) == ('{"id":11,"title":"Picnic","from_email":"b@x.example"} | error: not_attached', 2)
    assert [c.name for c in out[1].tool_calls] == ["mail", "other"]
    assert (out[2].steps, out[2].finish_reason, out[2].content, len(out[2].tool_calls)) == (2, "max_steps", None, 4)
    assert out[3].content == "error: not_attached | error: not_attached"
