"""Reply checking against JSON Schemas, e-mail extraction and model backends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lmframe.functions.structured import EMAIL_SCHEMA, ResponseFormat
from lmframe.functions.text import build_prompt, first_email
from lmframe.operators.classifier import class_reply
from lmframe.operators.mail import extract_structured
from lmframe.operators.models import Backend, RegexExtractor, model_reply


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_email_schema_validity(spark):
    values = ['{"email": "a@b.co"}', "{}", '{"email": 5}', '{"email": "x"', None, '["a@b.co"]',
              '{"email": null}', ' {"email": "a@b.co", "name": "x"} ', "no address", '"a@b.co"']
    assert _one(spark, values, EMAIL_SCHEMA.valid) == [
        True, True, False, False, None, False, False, True, False, False]
    emails = _one(spark, values, lambda c: EMAIL_SCHEMA.value(c)["email"])
    assert emails == ["a@b.co", None, None, None, None, None, None, "a@b.co", None, None]


def test_class_replies(spark):
    values = ['"Sports"', "Sports", '"sports"', "News!", '{"class": "News"}', None,
              ' "Music" ', "Weather", '"Politics"']
    got = _one(spark, values, class_reply)
    assert [r["valid"] for r in got] == [True, True, False, False, False, None, True, False, True]
    assert [r["predicted"] for r in got] == [
        "Sports", "Sports", None, None, None, None, "Music", None, "Politics"]


def test_nested_schema_keywords(spark):
    fmt = ResponseFormat({"type": "object", "required": ["n"], "additionalProperties": False,
                          "properties": {"n": {"type": "integer"},
                                         "tags": {"type": "array", "items": {"type": "string"}}}})
    values = ['{"n": 1}', '{"n": 1, "tags": ["a"]}', '{"tags": []}', '{"n": 1, "x": 2}',
              '{"n": 1.5}', '{"n": 1, "tags": [1]}']
    assert _one(spark, values, fmt.valid) == [True, True, False, False, False, False]


def test_unsupported_keyword_is_rejected():
    with pytest.raises(ValueError):
        ResponseFormat({"type": "string", "pattern": "x"})


def test_first_email_rules(spark):
    # Made-up addresses for the test.
    values = ["none here", "write to Ann.Lee@Mail.Example.com today",
              "a@b.co and c@d.org", "spelt out: x at y dot z", None, "tail a@b.c9d.io.",
              "bad x@y.z"]
    assert _one(spark, values, first_email) == [
        None, "Ann.Lee@Mail.Example.com", "a@b.co", None, None, "a@b.c9d.io", None]


def test_prompt_law(spark):
    values = ["body", "", None, "  spaced \n"]
    prompts = _one(spark, values, lambda c: build_prompt("Do: ", c))
    assert prompts == ["Do: body", "Do: ", None, "Do:   spaced \n"]


def test_extraction_outputs_json(spark):
    df = spark.createDataFrame([(1, "mail me at a@b.co or c@d.org"), (2, "nothing"), (3, None)],
                               "id long, content string")
    out = {r.id: r.json for r in extract_structured(df, "content").collect()}
    assert out == {1: '{"email":"a@b.co"}', 2: "{}", 3: None}


def test_python_and_expression_extractors_agree(spark):
    texts = ["x a@b.co", "none", None, "two c@d.org e@f.net"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")

    class PythonOnly(Backend):
        def load(self):
            return RegexExtractor().load()

    a = [r[0] for r in df.select(model_reply(RegexExtractor(), "t")["content"]).collect()]
    b = [r[0] for r in df.select(model_reply(PythonOnly(), "t")["content"]).collect()]
    assert [x and x.replace(" ", "") for x in a] == [x and x.replace(" ", "") for x in b]


class Flaky(Backend):
    """Fails on the first call of every task, then answers."""

    def load(self):
        state = {"calls": 0}

        def run(items):
            state["calls"] += 1
            if state["calls"] == 1:
                raise RuntimeError("temporary failure")
            return [s.upper() for s in items]

        return run


class Broken(Backend):
    max_retries = 1

    def load(self):
        def run(items):
            raise RuntimeError("always down")
        return run


class Short(Backend):
    def load(self):
        return lambda items: items[:-1]


def test_backend_retries_then_succeeds(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "p string").coalesce(1)
    got = df.select(model_reply(Flaky(), "p").alias("r")).collect()
    assert [r.r["content"] for r in got] == ["A", "B", None]
    assert all(r.r["error"] is None for r in got)


def test_backend_failure_is_a_row_error(spark):
    df = spark.createDataFrame([("a",), (None,)], "p string").coalesce(1)
    got = df.select(model_reply(Broken(), "p").alias("r")).collect()
    assert got[0].r["content"] is None and "always down" in got[0].r["error"]
    assert got[1].r["error"] is None


def test_backend_wrong_count_fails_job(spark):
    df = spark.createDataFrame([("a",), ("b",)], "p string").coalesce(1)
    with pytest.raises(Exception, match="results for"):
        df.select(model_reply(Short(), "p")).collect()


def test_generate_and_project(spark):
    from lmframe.sources.tables import generate_records, project_columns

    rows = generate_records(spark, 3, {"to_email": "user%d@example.com", "title": "note %d"})
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [
        (1, "user1@example.com", "note 1"), (2, "user2@example.com", "note 2"),
        (3, "user3@example.com", "note 3")]
    out = project_columns(rows, {"n": "id * 2"}, {"title": "subject"}, keep=["id", "title"])
    assert out.columns == ["id", "subject", "n"]
    with pytest.raises(ValueError):
        project_columns(rows, renames={"nope": "x"})


def test_conform_schema(spark):
    from lmframe.functions.vectors import conform_schema

    df = spark.createDataFrame(
        [("1", "a", [0.1, 0.2]), (None, "b", [0.1, 0.2]), ("x", "c", [0.1, 0.2]),
         ("3", "d", [0.1]), ("99999999999999999999", "e", [0.1, 0.2])],
        "id string, body string, v array<double>")
    out = conform_schema(df, "id bigint, body string, v array<float>", vector_column="v",
                         dimension=2, key="id").collect()
    assert [r.error for r in out] == [None, "null_key", "bad_id", "wrong_dimension", "bad_id"]
    assert out[0].id == 1 and out[0].v == pytest.approx([0.1, 0.2])
    with pytest.raises(ValueError):
        conform_schema(df, "id bigint, missing string")


def test_sql_checks_agree_with_column_checks(spark):
    from lmframe.operators.classifier import class_enum

    nested = ResponseFormat({"type": "object", "required": ["n"], "additionalProperties": False,
                             "properties": {"n": {"type": "integer"},
                                            "tags": {"type": "array", "items": {"type": "string"}}}},
                            name="nested")
    values = ['{"email": "a@b.co"}', "{}", '{"email": 5}', '{"email": "x"', None, '["a@b.co"]',
              '{"email": null}', ' {"n": 1, "tags": ["a"]} ', '{"n": 1, "x": 2}', '"Sports"',
              '"sports"', '{"n": 1.5}', "Sports", '{"n": 1, "tags": [1]}']
    df = spark.createDataFrame([(v,) for v in values], "c string")
    df.createOrReplaceTempView("replies_under_test")
    for fmt in (EMAIL_SCHEMA, class_enum(), nested):
        name = fmt.register_sql(spark)
        by_sql = [r[0] for r in spark.sql(f"SELECT {name}(c) FROM replies_under_test").collect()]
        by_column = [r[0] for r in df.select(fmt.valid(F.col("c"))).collect()]
        assert by_sql == by_column


def test_sql_model_functions(spark):
    from lmframe.operators.models import HashingEmbedder, ModelRegistry

    ModelRegistry().add("extractor", RegexExtractor()).add("embedder", HashingEmbedder(8)) \
        .register_sql(spark, formats={"mailbox": EMAIL_SCHEMA})
    # Made-up message bodies for the test.
    spark.createDataFrame([(1, "to a@b.co"), (2, None), (3, "")], "id long, body string") \
        .createOrReplaceTempView("bodies_under_test")
    rows = {r.id: r for r in spark.sql(
        "SELECT id, model_query('extractor', body) AS reply, model_embed('embedder', body) AS v, "
        "mailbox_valid(model_query('extractor', body)) AS ok FROM bodies_under_test").collect()}
    assert rows[1].ok is True and "a@b.co" in rows[1].reply and len(rows[1].v) == 8
    assert rows[2].reply is None and rows[2].v is None and rows[2].ok is None
    assert rows[3].reply == "{}" and rows[3].v == [0.0] * 8
    with pytest.raises(Exception, match="unknown model"):
        spark.sql("SELECT model_query('nobody', body) FROM bodies_under_test").collect()


def test_sql_calls_ask_again_for_invalid_replies(spark, workdir):
    import os
    import uuid

    from lmframe.operators.models import Backend, ModelRegistry

    class Unsteady(Backend):
        """A made-up model: 'later' is answered rightly at the third call, 'broken' never, 'down' fails."""

        batch_size = 1

        def load(self):
            open(f"{workdir}/loaded-{uuid.uuid4().hex}", "w").close()
            calls = {}

            def run(prompts):
                if "down" in prompts:
                    raise ValueError("made-up failure")
                for prompt in prompts:
                    calls[prompt] = calls.get(prompt, 0) + 1
                return ['{"n": 1}' if p == "good" or p == "later" and calls[p] == 3 else '{"n": "x"}' for p in prompts]

            return run

    ModelRegistry().add("unsteady", Unsteady()).register_sql(spark)
    spark.createDataFrame([(p,) for p in ("good", "later", "broken", None, "down")], "prompt string").coalesce(1).createOrReplaceTempView("prompts")
    fmt = '{"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"]}'
    with_format = f"SELECT prompt, r.* FROM (SELECT prompt, model_reply('unsteady', prompt, '{fmt}') AS r FROM prompts WHERE prompt IS DISTINCT FROM 'down')"
    got = {r.prompt: (r.content, r.valid, r.error) for r in spark.sql(with_format).collect()}
    assert got == {"good": ('{"n": 1}', True, None), "later": ('{"n": 1}', True, None), "broken": ('{"n": "x"}', False, None), None: (None, None, None)}
    assert len(os.listdir(workdir)) == 1
    down = spark.sql("SELECT r.* FROM (SELECT model_reply('unsteady', prompt) AS r FROM prompts WHERE prompt = 'down')").first()
    assert tuple(down) == (None, None, "ValueError: made-up failure")
