"""Nothing is dropped or let through silently: feeds in folders, split batches, ties, replies."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lmframe.functions.structured import EMAIL_SCHEMA, ResponseFormat
from lmframe.operators.evaluation import summarize
from lmframe.operators.index import IndexSpec, VectorIndex
from lmframe.operators.translation import valid_code
from lmframe.plans.mail_jobs import mail_current_state
from lmframe.plans.stream_jobs import mail_ingest_stream

SPEC = IndexSpec(dimension=2)
ROW = ("id long, from_email string, to_email string, title string, content string, "
       "text_vector array<float>, batch_id long, batch_ts timestamp, row_ts timestamp")


def index_row(id_, title, row_second=0, from_email=None):
    at = datetime(2026, 1, 1)
    return id_, from_email, None, title, "c", [1.0, 0.0], 1, at, at.replace(second=row_second)


def test_streams_read_tables_that_are_folders(spark, sf0001, workdir):
    spark.read.parquet(f"{sf0001}/mail_messages.parquet").repartition(3).write.parquet(f"{workdir}/mail_messages.parquet")
    batch, stream = mail_current_state(spark, workdir), mail_ingest_stream(spark, workdir)
    assert batch.count() == stream.count() == mail_current_state(spark, sf0001).count() > 0


def test_both_parts_of_a_batch_are_applied(spark, workdir):
    index = VectorIndex.create(spark, f"{workdir}/index", SPEC)
    for part in ([index_row(1, "a")], [index_row(2, "b")], [index_row(1, "a")]):
        index.upsert(spark.createDataFrame(part, ROW))
    assert {r.id: r.title for r in index.rows().collect()} == {1: "a", 2: "b"}


TIED = [index_row(1, "z"), index_row(1, None, from_email="a"), index_row(1, "b", from_email="a"), index_row(1, "é", from_email="a"),
        index_row(2, "a"), index_row(2, "b"), index_row(2, "A", 5)]


@pytest.mark.parametrize("parts", [[TIED], [TIED[::-1]], [[row] for row in TIED], [[row] for row in TIED[::-1]]])
def test_the_greater_of_tied_rows_stays(spark, workdir, parts):
    index = VectorIndex.create(spark, f"{workdir}/index", SPEC)
    for part in parts:
        index.upsert(spark.createDataFrame(part, ROW))
    assert {r.id: (r.from_email, r.title) for r in index.rows().collect()} == {1: ("a", "é"), 2: (None, "A")}


def test_text_after_a_json_value_is_invalid(spark):
    numbers = ResponseFormat({"type": "integer", "enum": [1, 2]}, name="numbers")
    rows = [('{"email":"a@b.example"}', True, False), ('{"email":"a@b.example"} hope this helps', False, False),
            (' {"email":"a@b.example"}\n', True, False), ("2", False, True), ("2 is it", False, False), ("3", False, False),
            ("1, 2", False, False), ("1] , [2", False, False), ("", False, False)]
    df = spark.createDataFrame(rows, "reply string, email boolean, number boolean")
    for reply_format, want in ((EMAIL_SCHEMA, "email"), (numbers, "number")):
        found = df.select("reply", want, reply_format.valid(F.col("reply")).alias("valid"),
                          F.expr(reply_format.valid_sql("reply")).alias("by_sql")).collect()
        assert [(r.reply, r.valid, r.by_sql) for r in found] == [(r.reply, r[want], r[want]) for r in found]


def test_language_codes_are_matched_whole(spark):
    codes = spark.createDataFrame([("eng_Latn",), ("eng_Latn\n",), (" eng_Latn",)], "code string")
    assert [r[0] for r in codes.select(valid_code(F.col("code"))).collect()] == [True, False, False]


def test_no_cases_still_have_an_overall_row(spark):
    none = spark.createDataFrame([], "topic string, token_f1 double, error string, exact_match boolean, contains boolean")
    assert [(r.scope, r.n_cases) for r in summarize(none).collect()] == [("overall", 0)]
