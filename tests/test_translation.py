"""Translation parameter resolution and the saved glossary model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lmframe.operators import translation as tl

T0 = datetime(2026, 1, 1)


def test_resolution_order(spark):
    df = spark.createDataFrame(
        [(1, "Hello", None, None), (2, "x", "ita_Latn", None), (3, "x", None, ""),
         (4, "x", " fra_Latn", None), (5, "x", None, "klingon"), (6, None, "xx", "deu_Latn")],
        "req_id long, text string, src_lang string, tgt_lang string")
    got = {r.req_id: (r.src_lang, r.tgt_lang, r.error) for r in
           tl.resolve_params(df, tl.DEFAULT_PARAMS, {"tgt_lang": "fra_Latn"}).collect()}
    assert got == {1: ("eng_Latn", "fra_Latn", None), 2: ("ita_Latn", "fra_Latn", None),
                   3: ("eng_Latn", "", "bad_tgt_lang"), 4: (" fra_Latn", "fra_Latn", "bad_src_lang"),
                   5: ("eng_Latn", "klingon", "bad_tgt_lang"), 6: ("xx", "deu_Latn", "bad_src_lang")}


def entries(spark, rows):
    """Glossary entries from (src, tgt, word, target), each a day later than the one before."""
    table = [(i, T0 + timedelta(days=i), *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(table, "entry_id long, updated_at timestamp, src_lang string, tgt_lang string, "
                                        "source_word string, target_word string")


def test_saved_model_round_trip_and_overrides(spark, workdir):
    eng, ita, fra = "eng_Latn", "ita_Latn", "fra_Latn"
    glossary = entries(spark, [(eng, ita, "budget", "old"), (eng, ita, " Budget ", "bilancio"), (eng, ita, "meeting", "riunione"),
                               (eng, ita, "please", "per favore"), (eng, fra, "meeting", "réunion"), (eng, fra, "zebra", "zèbre"),
                               (eng, fra, "ZEBRA", " "), (eng, fra, None, "x"), (ita, eng, "è", "is")])
    tl.GlossaryTranslator(tl.glossary_model(glossary)).save(f"{workdir}/m")
    model = tl.GlossaryTranslator.load(spark, f"{workdir}/m")
    df = spark.createDataFrame(
        [(1, "Budget meeting, please!", None, None), (2, "Budget meeting", None, fra), (3, None, None, None),
         (4, "budget zebra", eng, "por_Latn"), (5, "\n 1, È", ita, eng), (6, "Budget", eng, eng), (7, "", None, None),
         (8, "zebra", None, fra), (9, "x", "bad", None), (1, "Budget meeting, please!", None, None), (10, "...", None, None)],
        "req_id long, text string, src_lang string, tgt_lang string")
    rows = tl.batch_predict(df, model).collect()
    assert len(rows) == 11
    assert {r.req_id: (r.translation, r.error) for r in rows} == {
        1: ("Bilancio riunione, per favore!", None), 2: ("Budget réunion", None), 3: (None, None), 4: (None, "unsupported_pair"),
        5: ("\n 1, Is", None), 6: ("Budget", None), 7: ("", None), 8: ("zebra", None), 9: (None, "bad_src_lang"), 10: ("...", None)}
    target_only = {r.req_id: r.tgt_lang for r in tl.batch_predict(df, model, params={"tgt_lang": "spa_Latn"}).collect()}
    assert target_only[1] == "spa_Latn" and target_only[2] == fra


def test_a_million_entries(spark, workdir):
    made = spark.range(1_000_000).select(
        F.col("id").alias("entry_id"), F.lit(T0).alias("updated_at"), F.lit("eng_Latn").alias("src_lang"), F.lit("ita_Latn").alias("tgt_lang"),
        F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("source_word"), F.lit("x").alias("target_word"))
    tl.GlossaryTranslator(tl.glossary_model(made)).save(f"{workdir}/m")
    model = tl.GlossaryTranslator.load(spark, f"{workdir}/m")
    df = spark.createDataFrame([(1, "jjjjjj zz", None, None)], "req_id long, text string, src_lang string, tgt_lang string")
    assert tl.batch_predict(df, model).first().translation == "x zz"
    assert tuple(model.coverage(tl.resolve_params(df, model.defaults)).first())[2:] == (1, 2, 1, 0.5)
