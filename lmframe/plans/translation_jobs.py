"""Jobs that translate requests with a saved translation model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmframe.operators import translation as tl
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table

# Call parameters of this run: the target is overridden, the source is not.
CALL_PARAMS = {"tgt_lang": "fra_Latn"}


def resolve_translation_params(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved language pair of every request, with invalid codes flagged."""
    requests = read_table(spark, folder, "translation_requests")
    return tl.resolve_params(requests, tl.DEFAULT_PARAMS, CALL_PARAMS).select(
        "req_id", "src_lang", "tgt_lang", "error")


RESOLVED_PARAMS_SQL = """
WITH r AS (
  SELECT req_id, coalesce(src_lang, 'eng_Latn') AS src_lang, coalesce(tgt_lang, 'fra_Latn') AS tgt_lang
  FROM translation_requests
)
SELECT req_id, src_lang, tgt_lang,
  CASE WHEN NOT regexp_full_match(src_lang, '[a-z]{3}_[A-Z][a-z]{3}') THEN 'bad_src_lang'
       WHEN NOT regexp_full_match(tgt_lang, '[a-z]{3}_[A-Z][a-z]{3}') THEN 'bad_tgt_lang' END AS error
FROM r
"""


def _saved_model(spark: SparkSession, folder: str) -> tl.GlossaryTranslator:
    """Build the translation model from ``glossary_entries``, save it and read it back."""
    path = fresh_path(spark, "translation_model")
    tl.GlossaryTranslator(tl.glossary_model(read_table(spark, folder, "glossary_entries"))).save(path)
    return tl.GlossaryTranslator.load(spark, path)


def translate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Translate every request with the saved model and each row's resolved pair."""
    requests = read_table(spark, folder, "translation_requests")
    return tl.batch_predict(requests, _saved_model(spark, folder), params=CALL_PARAMS).select(
        "req_id", "src_lang", "tgt_lang", "text", "translation", "error")


def batch_predict_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests with the saved model, its defaults overridden by call parameters."""
    return translate_requests(spark, folder).drop("text")


def translation_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per language pair, the share of requested words that the saved model translates."""
    model = _saved_model(spark, folder)
    requests = tl.resolve_params(read_table(spark, folder, "translation_requests"), model.defaults, CALL_PARAMS)
    return model.coverage(requests.where("error is null"))


TRANSLATION_COVERAGE_SQL = RESOLVED_PARAMS_SQL.replace("WITH r AS", "WITH requests AS (WITH r AS").rstrip() + """
), pairs AS (
  SELECT q.src_lang, q.tgt_lang, t.text FROM requests q JOIN translation_requests t USING (req_id) WHERE q.error IS NULL
), entries AS (
  SELECT src_lang, tgt_lang, lower(regexp_replace(source_word, '^\\s+|\\s+$', '', 'g')) AS word,
         arg_max({'target': target_word}, (updated_at, entry_id)).target AS target
  FROM glossary_entries WHERE source_word IS NOT NULL GROUP BY ALL
), words AS (
  SELECT src_lang, tgt_lang, lower(unnest(regexp_extract_all(text, '\\p{L}+'))) AS word FROM pairs
), counted AS (
  SELECT w.src_lang, w.tgt_lang, count(*) AS n_words, count(*) FILTER (WHERE trim(e.target) <> '') AS n_translated
  FROM words w LEFT JOIN entries e ON e.src_lang = w.src_lang AND e.tgt_lang = w.tgt_lang AND e.word = w.word
  GROUP BY ALL
)
SELECT p.src_lang, p.tgt_lang, p.n_requests, coalesce(c.n_words, 0) AS n_words, coalesce(c.n_translated, 0) AS n_translated,
  CAST(c.n_translated AS DOUBLE) / c.n_words AS coverage
FROM (SELECT src_lang, tgt_lang, count(*) AS n_requests FROM pairs GROUP BY ALL) p LEFT JOIN counted c USING (src_lang, tgt_lang)
"""
