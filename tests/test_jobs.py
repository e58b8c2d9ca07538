"""Jobs without equivalent SQL, checked by round trips, brute force and held-out quality."""

from __future__ import annotations

import json
import re

import numpy as np
from lmframe.operators.training import CLASSES
from lmframe.plans import agent_jobs, index_jobs, mail_jobs, stream_jobs, \
    training_jobs, translation_jobs
from tests.util import duck


def test_index_export_round_trip(spark, sf001):
    rows = {r.id: r for r in index_jobs.upsert_index_batches(spark, sf001).collect()}
    records = index_jobs.export_index_records(spark, sf001).collect()
    assert len(records) == len(rows)
    for r in records:
        obj = json.loads(r.record)
        assert list(obj) == ["id", "from_email", "to_email", "title", "content", "text_vector"]
        want = rows[r.id]
        assert obj["id"] == r.id and obj["content"] == want.content
        assert obj["to_email"] == want.to_email
        assert np.allclose(obj["text_vector"], want.text_vector, rtol=1e-6)


def test_approximate_search_recall(spark, sf001):
    exact = index_jobs.knn_search_requests(spark, sf001).where("error is null").collect()
    approx = index_jobs.approx_knn_search(spark, sf001).collect()
    truth, found = {}, {}
    for r in exact:
        truth.setdefault(r.query_id, set()).add(r.id)
    for r in approx:
        if r.error is None:
            found.setdefault(r.query_id, set()).add(r.id)
    assert set(found) == set(truth)
    recalls = [len(found[q] & truth[q]) / len(truth[q]) for q in truth]
    assert all(len(found[q]) == len(truth[q]) for q in truth)
    assert np.mean(recalls) >= 0.9 and min(recalls) >= 0.5


def test_training_jsonl_round_trip(spark, sf001):
    prepared = training_jobs.prepare_training_data(spark, sf001).where("reject_reason is null")
    want = sorted(json.dumps([m.asDict() for m in r.messages]) for r in prepared.collect())
    lines = training_jobs.export_training_jsonl(spark, sf001).collect()
    got = sorted(json.dumps(json.loads(r.line)["messages"]) for r in lines)
    assert got == want


def test_classifier_held_out_quality(spark, data_dir):
    out = training_jobs.finetune_prompt_classifier(spark, f"{data_dir}/sf0.1").collect()
    assert {r.predicted for r in out} <= set(CLASSES)
    assert np.mean([r.label == r.predicted for r in out]) >= 0.85


def test_classify_prompts_is_total_and_consistent(spark, sf001):
    preds = {r.prompt_id: r.predicted for r in training_jobs.classify_prompts(spark, sf001).collect()}
    con = duck(sf001)
    questions = dict(con.sql("SELECT DISTINCT ON (prompt_id) prompt_id, question "
                             "FROM tagged_prompts").fetchall())
    assert set(preds) == set(questions)
    by_text = {}
    for pid, q in questions.items():
        usable = q is not None and q.strip() != ""
        assert (preds[pid] in CLASSES) if usable else preds[pid] is None
        if usable:
            by_text.setdefault(q.strip(), set()).add(preds[pid])
    assert all(len(v) == 1 for v in by_text.values())


def test_token_quantiles_within_rank_tolerance(spark, sf001):
    out = agent_jobs.completion_token_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for r in out:
        values = sorted(v for (v,) in con.sql(
            "SELECT completion_tokens FROM (SELECT DISTINCT ON (completion_id) * FROM completions) "
            f"WHERE task = '{r.task}'").fetchall())
        n = len(values)
        assert r.n_completions == n
        for q, got in ((0.5, r.p50_tokens), (0.95, r.p95_tokens)):
            lo, hi = values.index(got), n - 1 - values[::-1].index(got)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_translation_matches_plain_python(spark, sf001):
    glossary = {}
    for src, tgt, word, target in duck(sf001).sql("SELECT src_lang, tgt_lang, source_word, target_word FROM glossary_entries "
                                                  "WHERE source_word IS NOT NULL ORDER BY updated_at, entry_id").fetchall():
        glossary[src, tgt, word.strip().lower()] = (target or "").strip() and target
    pairs = {key[:2] for key, target in glossary.items() if target}

    def word(run, *pair):
        target = glossary.get((*pair, run.lower()))
        return run if not target else target[0].upper() + target[1:] if run[0] != run[0].lower() else target

    resolved = {r.req_id: r for r in translation_jobs.resolve_translation_params(spark, sf001).collect()}
    out = translation_jobs.translate_requests(spark, sf001).collect()
    assert {r.req_id for r in out} == resolved.keys() and len(out) == len(resolved)
    for r in out:
        pair = r.src_lang, r.tgt_lang
        assert pair == (resolved[r.req_id].src_lang, resolved[r.req_id].tgt_lang)
        error = resolved[r.req_id].error or (None if pair in pairs or r.src_lang == r.tgt_lang else "unsupported_pair")
        want = None if error or r.text is None else re.sub(r"[^\W\d_]+", lambda m: word(m[0], *pair), r.text)
        assert (r.error, r.translation) == (error, want)
    assert any(r.translation != r.text for r in out if r.translation)


def test_sync_index_equals_batch_state(spark, sf0001):
    synced = {r.id: r for r in stream_jobs.sync_index_from_mail(spark, sf0001).collect()}
    con = duck(sf0001)
    want = con.sql("SELECT id, revised_at, content FROM (SELECT *, row_number() OVER (PARTITION BY "
                   "id ORDER BY revised_at DESC) rn FROM mail_messages WHERE content IS NOT NULL) "
                   "WHERE rn = 1").fetchall()
    assert set(synced) == {i for i, _, _ in want}
    for i, _, content in want:
        assert synced[i].content == content
        v = np.asarray(synced[i].text_vector)
        assert v.shape == (1024,) and np.isfinite(v).all()


def test_agent_runs_answer_every_request(spark, sf001):
    out = agent_jobs.run_agent(spark, sf001).collect()
    con = duck(sf001)
    known = {r for (r,) in con.sql("SELECT DISTINCT request_id FROM agent_requests").fetchall()}
    limits = dict(con.sql("SELECT DISTINCT r.request_id, c.max_steps FROM agent_requests r "
                          "JOIN agent_configs c USING (config_name)").fetchall())
    assert {r.request_id for r in out} == known
    for r in out:
        if r.request_id not in limits:
            assert (r.error, r.content, r.steps) == ("unknown_config", None, 0)
            continue
        assert r.finish_reason in ("stop", "max_steps")
        assert 1 <= r.steps <= limits[r.request_id]
        assert (r.content is not None) == (r.finish_reason == "stop")


def test_chat_complete_caps_replies(spark, sf001):
    out = agent_jobs.chat_complete(spark, sf001).collect()
    assert len({r.conv_id for r in out}) == len(out) == 100
    for r in out:
        if r.content is not None:
            assert len(r.content.split()) <= 256
            if r.finish_reason == "length":
                assert r.completion_tokens == 256


def test_judge_agrees_with_token_f1(spark, sf001):
    for r in agent_jobs.judge_agent_responses(spark, sf001).collect():
        if r.reply is None or r.token_f1 is None:
            assert r.judge_correct is None
        else:
            assert r.judge_correct == (r.token_f1 >= 0.5)


def test_evaluation_run_summary(spark, sf001):
    rows = agent_jobs.agent_evaluation_run(spark, sf001).collect()
    overall = [r for r in rows if r.scope == "overall"]
    assert len(overall) == 1
    assert sum(r.n_cases for r in rows if r.scope == "topic") == overall[0].n_cases == 20


def test_model_query_from_sql(spark, sf0001):
    rows = mail_jobs.model_query_sql(spark, sf0001).collect()
    expected = {r.id: r.json for r in mail_jobs.extract_email_json(spark, sf0001).collect()}
    for r in rows:
        assert (r.json is None and expected[r.id] is None) or \
            json.loads(r.json) == json.loads(expected[r.id])
        assert r.dims in (1024, None)


def test_tool_calls_get_a_result_or_an_error(spark, sf001):
    out = agent_jobs.execute_tool_calls(spark, sf001).collect()
    assert out and all((r.result is None) != (r.error is None) for r in out)
    attached = {(r.completion_id, r.call_index): r.attached for r in
                agent_jobs.unattached_tool_calls(spark, sf001).collect()}
    for r in out:
        if not attached[(r.completion_id, r.call_index)]:
            assert r.error == "not_attached"
    kinds = {r.tool_name: (r.record_kind, r.result_fields) for r in
             spark.read.parquet(f"{sf001}/tool_sources.parquet").collect() if r.record_kind != "mail"}
    newest = {}
    for r in spark.read.parquet(f"{sf001}/service_records.parquet").orderBy("recorded_at", "record_id").collect():
        newest[r.record_kind, r.ref_no] = r
    looked_up = [r for r in out if attached[(r.completion_id, r.call_index)] and r.tool_name in kinds]
    assert sum(r.result is not None for r in looked_up) > len(looked_up) / 2
    for r in looked_up:
        kind, fields = kinds[r.tool_name]
        record = newest.get((kind, json.loads(r.arguments)["id"]))
        want = record and {f: record[f] for f in fields if record[f] is not None}
        assert (json.loads(r.result) if r.result else None, r.error) == (want, None if record else "not_found")


def test_index_bucket_report_covers_the_index(spark, sf001):
    report = index_jobs.index_bucket_report(spark, sf001).collect()
    index = index_jobs.upsert_index_batches(spark, sf001).collect()
    assert sum(r.n_rows for r in report) == len(index)
    assert all(0 <= r.bucket < 16 and r.oldest_batch_ts <= r.newest_batch_ts for r in report)
    assert max(r.n_batches for r in report) <= len({r.batch_id for r in index})


def test_tool_latency_report_counts(spark, sf001):
    report = {r.tool_name: r for r in agent_jobs.tool_call_latency_report(spark, sf001).collect()}
    calls = agent_jobs.unattached_tool_calls(spark, sf001).collect()
    for name in {c.tool_name for c in calls}:
        mine = [c for c in calls if c.tool_name == name]
        assert report[name].n_calls == len(mine)
        assert report[name].n_unattached == sum(not c.attached for c in mine)
    spans = [s for s in agent_jobs.trace_spans(spark, sf001).collect()
             if s.span_name and s.span_name.startswith("tool:") and s.duration_ms is not None]
    for name, r in report.items():
        durations = sorted(s.duration_ms for s in spans if s.span_name == "tool:" + name)
        assert r.n_spans == len(durations)
        if durations:
            assert r.p50_duration_ms in durations and r.p95_duration_ms in durations


def test_index_drift_matches_replay(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r.batch_id: r for r in index_jobs.index_drift_report(spark, folder).collect()}
    con = duck(folder)
    rows = con.sql("SELECT id, batch_id, batch_ts, row_ts, text_vector FROM index_batches "
                   "WHERE id IS NOT NULL AND text_vector IS NOT NULL AND len(text_vector) = 1024 "
                   "AND NOT list_bool_or(list_transform(text_vector, "
                   "lambda x: x IS NULL OR isnan(x) OR isinf(x)))").fetchall()
    best = {}
    for key, batch, bts, rts, vec in rows:
        cur = best.get((key, batch))
        if cur is None or rts > cur[1]:
            best[(key, batch)] = (bts, rts, np.asarray(vec, dtype=np.float64))
    by_key = {}
    for (key, batch), (bts, _, vec) in best.items():
        by_key.setdefault(key, []).append((bts, batch, vec))
    want = {}
    for steps in by_key.values():
        steps.sort(key=lambda s: (s[0], s[1]))
        for i, (_, batch, vec) in enumerate(steps):
            entry = want.setdefault(batch, [0, []])
            if i == 0:
                entry[0] += 1
            else:
                entry[1].append(float(((vec - steps[i - 1][2]) ** 2).sum()))
    assert set(got) == set(want)
    for batch, (n_new, dists) in want.items():
        r = got[batch]
        assert (r.n_new, r.n_replaced) == (n_new, len(dists))
        if dists:
            assert abs(r.mean_distance - np.mean(dists)) < 1e-6
            assert abs(r.max_distance - max(dists)) < 1e-6
