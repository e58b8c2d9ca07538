"""Labelled prompt cleaning, chat examples, trainer rules and the classifier."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lmframe.operators import classifier as clf
from lmframe.operators import training as tr

T0 = dt.datetime(2026, 1, 1)
DDL = "prompt_id long, question string, tagged_category string, tagged_by string, tagged_at timestamp"


def _tagged(spark, rows):
    return spark.createDataFrame([(i, q, c, "tester", T0) for i, q, c in rows], DDL)


def test_clean_tagged_prompts(spark):
    rows = [(1, "  Who won the match? ", " sports "), (2, "Vote today?", "POLITICS"),
            (3, None, "News"), (4, "   ", "News"), (5, "Song?", None), (6, "Song?", "  "),
            (7, "Rain?", "Weather"), (8, "12345", "music"), (8, "12345", "music")]
    got = {r.prompt_id: (r.question, r.label, r.reject_reason)
           for r in tr.clean_tagged_prompts(_tagged(spark, rows)).collect()}
    assert got == {1: ("Who won the match?", "Sports", None), 2: ("Vote today?", "Politics", None),
                   3: (None, None, "no_question"), 4: ("", None, "no_question"),
                   5: ("Song?", None, "no_label"), 6: ("Song?", None, "no_label"),
                   7: ("Rain?", None, "unknown_label"), 8: ("12345", "Music", None)}


def test_class_prompt(spark):
    good = tr.accepted(tr.clean_tagged_prompts(_tagged(spark, [(1, "a", "News"), (2, "b", "music"),
                                                                (3, "c", "News")])))
    row = tr.class_system_prompt(good, "Pick one.").first()
    assert row.classes == ["Music", "News"]
    assert row.system_prompt == "Pick one.\n\nClasses:\nMusic\nNews"
    empty = tr.class_system_prompt(good.where("false"), "Pick one.").first()
    assert empty.classes == [] and empty.system_prompt == "Pick one.\n\nClasses:\n"


def test_chat_rules(spark):
    def conv(*msgs):
        return [{"role": r, "content": c} for r, c in msgs]

    cases = [
        (conv(("system", "s"), ("user", "u"), ("assistant", "a")), None),
        (conv(("user", "u"), ("assistant", "a")), None),
        ([], "empty"),
        (conv(("user", "u"), ("robot", "a")), "unknown_role"),
        (conv(("User", "u"), ("assistant", "a")), "unknown_role"),
        (conv(("user", None), ("assistant", "a")), "null_content"),
        (conv(("user", " \n"), ("assistant", "a")), "blank_content"),
        (conv(("assistant", "a"), ("user", "u")), "bad_order"),
        (conv(("user", "u"), ("user", "u2"), ("assistant", "a")), "bad_order"),
        (conv(("system", "s"), ("user", "u")), "not_assistant_last"),
        (conv(("system", "s")), "not_assistant_last"),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)],
                               "i int, messages array<struct<role:string,content:string>>")
    got = [r[0] for r in df.orderBy("i").select(tr.chat_reject_reason(F.col("messages"))).collect()]
    assert got == [want for _, want in cases]


def test_prepare_and_export(spark, workdir):
    rows = [(1, "Who won?", "Sports"), (2, None, "News"), (3, "Vote?", None), (4, 7, "News")]
    tagged = spark.createDataFrame([(i, None if q is None else str(q), c, "t", T0)
                                    for i, q, c in rows], DDL)
    prepared = tr.prepare_training_data(tagged, "SYS")
    reasons = {r.prompt_id: r.reject_reason for r in prepared.collect()}
    assert reasons == {1: None, 2: "null_content", 3: "null_content", 4: None}
    lines = [json.loads(r.line) for r in tr.training_jsonl(prepared).collect()]
    assert {json.dumps(x, sort_keys=True) for x in lines} == {json.dumps(x, sort_keys=True) for x in [
        {"messages": [{"role": "system", "content": "SYS"}, {"role": "user", "content": "Who won?"},
                      {"role": "assistant", "content": "Sports"}]},
        {"messages": [{"role": "system", "content": "SYS"}, {"role": "user", "content": "7"},
                      {"role": "assistant", "content": "News"}]}]}


def test_classifier_learns_and_is_deterministic(spark):
    sports = ["goal match team", "match score goal", "team coach goal", "score team match"]
    music = ["album song band", "song guitar album", "band concert song", "guitar album band"]
    rows = [(i, q, "Sports") for i, q in enumerate(sports)] + \
           [(10 + i, q, "Music") for i, q in enumerate(music)]
    train = spark.createDataFrame(rows, "prompt_id long, question string, label string")
    model = clf.train_classifier(train)
    test = spark.createDataFrame([(1, "the goal of the team"), (2, "a new album"), (3, "  "),
                                  (4, None), (5, "the goal of the team")],
                                 "prompt_id long, question string")
    got = {r.prompt_id: r.predicted for r in clf.predict(model, test).collect()}
    assert got == {1: "Sports", 2: "Music", 3: None, 4: None, 5: "Sports"}
    metrics = clf.training_metrics(model, train, train)
    assert metrics.where("scope = 'epoch'").count() == 2
    assert {r["class"] for r in metrics.where("scope = 'class'").collect()} == set(tr.CLASSES)


def test_class_report_keeps_every_class(spark):
    df = spark.createDataFrame([("News", "News"), ("News", "Music"), ("Sports", None)],
                               "label string, predicted string")
    got = {r["class"]: tuple(r)[1:] for r in clf.class_report(df, "label", "predicted").collect()}
    assert got["News"] == (2, 1, 1, 1.0, 0.5)
    assert got["Music"] == (0, 1, 0, 0.0, None)
    assert got["Politics"] == (0, 0, 0, None, None)
