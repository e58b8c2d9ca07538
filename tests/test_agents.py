"""Agent request preparation, completion-log reports and evaluation scoring."""

from __future__ import annotations

import datetime as dt

import pytest

from lmframe.operators import agents as ag
from lmframe.operators import completions as cp
from lmframe.operators import evaluation as ev
from lmframe.sources.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 1, 1)
USER = [{"role": "user", "content": "hi"}]


def _configs(spark):
    rows = [("tools", "llm", "Help.", ["c.s.*", "c.s.get_*", "c.t.f", "bad.pattern", "c.none.*"], 3),
            ("none", "llm", None, None, 2), ("empty", "llm", "", [], 2)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["agent_configs"])


def _functions(spark):
    rows = [(1, "c", "s", "get_a", "d"), (2, "c", "s", "b", "d"), (3, "c", "s", "get_a", "dup"),
            (4, "x", "s", "z", "d")]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["tool_functions"])


def _requests(spark, rows):
    return spark.createDataFrame([(i, T0, cfg, msgs, ci) for i, cfg, msgs, ci in rows],
                                 TABLE_SCHEMAS["agent_requests"])


def test_user_context_cases(spark):
    # Made-up caller addresses for the test.
    sys_first = [{"role": "system", "content": "old"}] + USER
    rows = [(1, "tools", USER, None), (2, "tools", USER, {}),
            (3, "tools", USER, {"user_email": "a@b.example"}), (4, "tools", USER, {"user_email": ""}),
            (5, "tools", USER, {"user_email": None}), (6, "tools", USER, {"email": "a@b.example"}),
            (7, "tools", sys_first, None), (8, "none", [], {"user_email": "x@y.example"}),
            (9, "gone", USER, None), (9, "gone", USER, None)]
    out = {r.request_id: r for r in ag.inject_user_context(_requests(spark, rows),
                                                            _configs(spark)).collect()}
    assert len(out) == 9
    first = {k: v.messages[0].content if v.messages else None for k, v in out.items()}
    assert first[1] == first[2] == first[5] == first[6] == first[7] == "Help."
    assert first[3] == "Help.\nThe user email is a@b.example"
    assert first[4] == "Help.\nThe user email is "
    assert first[8] == "\nThe user email is x@y.example"
    assert [m.content for m in out[7].messages] == ["Help.", "old", "hi"]
    assert len(out[8].messages) == 1
    assert out[9].messages is None and out[9].error == "unknown_config"


def test_tool_pattern_expansion(spark):
    rows = ag.expand_tool_patterns(_configs(spark), _functions(spark)).collect()
    got = sorted((r.pattern_index, r.tool_name or "", r.error or "") for r in rows
                 if r.config_name == "tools")
    assert got == [(0, "c.s.b", ""), (0, "c.s.get_a", ""), (0, "c.s.get_a", ""),
                   (1, "c.s.b", ""), (1, "c.s.get_a", ""), (1, "c.s.get_a", ""),
                   (2, "c.t.f", ""), (3, "", "malformed_pattern")]


def test_attach_tools_outcomes(spark):
    reqs = _requests(spark, [(1, "tools", USER, None), (2, "none", USER, None),
                             (3, "empty", USER, None), (4, "gone", USER, None)])
    out = {r.request_id: r for r in ag.attach_tools(reqs, _configs(spark),
                                                    _functions(spark)).collect()}
    assert [t.name for t in out[1].tools][:3] == ["c.s.b", "c.s.get_a", "c.s.get_a"]
    assert len(out[1].tools) == 7 and out[1].return_trace is True
    assert out[2].tools == [] and out[2].return_trace is False
    assert out[3].tools is None and out[3].return_trace is False
    assert out[4].tools is None and out[4].error == "unknown_config"


def _completions(spark, rows):
    base = dict(task="agent", request_id=1, prompt_id=None, message_id=None, step=1,
                created_at=T0, logged_at=T0, content=None, finish_reason="stop",
                tool_calls=None, output_meta=None, completion_tokens=5)
    full = []
    for i, extra in enumerate(rows):
        r = dict(base, completion_id=i + 1, **extra)
        full.append(tuple(r[c.split()[0]] for c in TABLE_SCHEMAS["completions"].split(", ")))
    return spark.createDataFrame(full, TABLE_SCHEMAS["completions"])


def test_traces_and_spans(spark):
    metas = [None, "{}", '{"trace": null}', '{"trace": {', '{"trace": {"trace_id": "t1", '
             '"spans": [{"name": "llm", "duration_ms": 5}, {"name": 3, "duration_ms": 1.5}]}}',
             '{"trace": {"trace_id": 7, "spans": "no"}}', '[1, 2]']
    comps = _completions(spark, [{"output_meta": m} for m in metas])
    replies, traces = cp.split_traces(comps)
    flags = {r.completion_id: (r.has_trace, r.meta_error) for r in replies.collect()}
    assert flags == {1: (False, False), 2: (False, False), 3: (False, False), 4: (False, True),
                     5: (True, False), 6: (True, False), 7: (False, False)}
    assert traces.count() == 2
    spans = sorted(tuple(r) for r in cp.trace_spans(comps).collect())
    assert spans == [(5, 0, "t1", "llm", 5), (5, 1, "t1", None, None)]


def test_final_replies_and_health(spark):
    comps = _completions(spark, [
        {"step": 1, "content": None, "finish_reason": "tool_calls"},
        {"step": 2, "content": "done", "finish_reason": "stop"},
        {"request_id": 2, "step": 1, "content": "cut", "finish_reason": "length"},
        {"request_id": 3, "step": 1, "content": "x", "finish_reason": None}])
    final = {r.request_id: (r.completion_id, r.answered) for r in cp.final_replies(comps).collect()}
    assert final == {1: (2, True), 2: (3, False), 3: (4, False)}
    health = cp.health_report(comps.unionByName(comps)).first()
    assert (health.n_completions, health.n_truncated, health.n_no_finish) == (4, 1, 1)


def test_evaluation_scores_and_summary(spark):
    cases = spark.createDataFrame(
        [(1, {"messages": USER}, "Paid on Day 5.", "a", T0), (2, {"messages": USER}, "x y", "a", T0),
         (3, {"messages": USER}, None, None, T0), (4, {"messages": USER}, "  ", None, T0)],
        TABLE_SCHEMAS["eval_cases"])
    replies = spark.createDataFrame([(1, "  paid on   day 5. "), (3, "z")],
                                    "request_id long, content string")
    got = {r.case_id: r for r in ev.score_replies(cases, replies).collect()}
    assert (got[1].exact_match, got[1].contains, got[1].token_f1) == (True, True, 1.0)
    assert (got[2].exact_match, got[2].token_f1, got[2].error) == (False, 0.0, "no_reply")
    assert got[3].token_f1 is None and got[4].exact_match is None
    summary = {(r.scope, r.topic): r for r in ev.summarize(ev.score_replies(cases, replies)).collect()}
    assert summary[("overall", None)].n_cases == 4
    assert summary[("topic", None)].n_scored == 0 and summary[("topic", None)].mean_token_f1 is None
    assert summary[("topic", "a")].n_no_reply == 1


def test_evaluation_column_names(spark):
    cases = spark.createDataFrame([(1, {"messages": USER}, "x", "a", T0)],
                                  TABLE_SCHEMAS["eval_cases"])
    assert "request" in ev.evaluation_requests(cases).columns
    assert "request" in ev.evaluation_requests(cases.withColumnRenamed("inputs", "request")).columns
    with pytest.raises(ValueError):
        ev.evaluation_requests(cases.drop("inputs"))
