"""Translating text with a saved model whose default parameters can be overridden.

A translation request names its languages with codes such as ``eng_Latn``
(three lower-case letters, underscore, a capitalised four-letter script).
The pair for a row is resolved key by key: the row's own value when present,
else the value given to this call, else the saved model's default.  An empty
string is a value, not an absence.

The built-in model, ``GlossaryTranslator``, translates word by word from a glossary table
and leaves unknown words as they are.  It is not a neural translation model.  The glossary
is built from the entries as they were edited, saved as a table and joined to the words of the
texts, so it may have millions of entries.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.functions.text import is_blank, strip_ws

LANG_CODE = r"^[a-z]{3}_[A-Z][a-z]{3}\z"
PARAM_KEYS = ("src_lang", "tgt_lang")
DEFAULT_PARAMS = {"src_lang": "eng_Latn", "tgt_lang": "ita_Latn"}

def valid_code(code: Column) -> Column:
    """True when ``code`` is a language code such as 'eng_Latn' (no trimming)."""
    return F.coalesce(F.regexp_like(code, F.lit(LANG_CODE)), F.lit(False))


def resolve_params(df: DataFrame, defaults: dict[str, str],
                   call_params: dict[str, str] | None = None) -> DataFrame:
    """Replace src_lang and tgt_lang by the resolved pair and add ``error``.

    Per key: the row value if non-null, else the call value if given, else the
    default.  error is 'bad_src_lang', else 'bad_tgt_lang', else null.
    """
    call_params = call_params or {}
    for key in PARAM_KEYS:
        if key not in defaults:
            raise ValueError(f"the model has no default for {key}")
        fallback = call_params.get(key, defaults[key])
        row = F.col(key) if key in df.columns else F.lit(None).cast("string")
        df = df.withColumn(key, F.coalesce(row, F.lit(fallback)))
    error = (F.when(~valid_code(F.col("src_lang")), F.lit("bad_src_lang"))
             .when(~valid_code(F.col("tgt_lang")), F.lit("bad_tgt_lang")))
    return df.withColumn("error", error)


def glossary_model(entries: DataFrame) -> DataFrame:
    """The current translation of each word of each language pair.

    ``entries`` has src_lang, tgt_lang, source_word and target_word, with updated_at and entry_id.
    Of one pair and word, whatever its case and outer white space, the latest entry counts, then the
    one with the larger id; a null or blank target withdraws the word.
    """
    latest = F.max_by("target_word", F.struct("updated_at", "entry_id")).alias("target")
    return (entries.groupBy("src_lang", "tgt_lang", F.lower(strip_ws(F.col("source_word"))).alias("word")).agg(latest)
            .where(F.col("word").isNotNull() & ~is_blank(F.col("target"))))


@dataclass
class GlossaryTranslator:
    """Word-by-word translation from a saved glossary of any size.

    ``glossary`` has src_lang, tgt_lang, word and target (see ``glossary_model``); the words of
    the texts are joined to it.
    """

    glossary: DataFrame
    defaults: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_PARAMS))

    def save(self, path: str) -> None:
        """Write the default parameters and the glossary under ``path``."""
        self.glossary.sparkSession.createDataFrame([(json.dumps(self.defaults),)], "params string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/params")
        self.glossary.write.mode("overwrite").parquet(f"{path}/glossary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GlossaryTranslator":
        """Read a saved model."""
        params = json.loads(spark.read.text(f"{path}/params").first()[0])
        return cls(spark.read.parquet(f"{path}/glossary"), params)

    def translate(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``translation`` and ``supported`` to rows with src_lang and tgt_lang.

        A pair is supported if the glossary has words for it, or if both languages are the same;
        other rows have no translation.  Unknown words stay as they are, and a capital first letter
        stays one.
        """
        pairs = self.glossary.select("src_lang", "tgt_lang", F.lit(True).alias("_pair")).distinct()
        known = df.join(pairs, ["src_lang", "tgt_lang"], "left")
        same = F.col("src_lang") == F.col("tgt_lang")
        supported = F.coalesce(F.col("_pair") | same, same, F.lit(False))
        # Each piece is a word with all that stands before the next one.  The row itself travels with
        # its first piece only.
        pieces = F.regexp_extract_all(F.col(text), F.lit(r"\p{L}+[^\p{L}]*|[^\p{L}]+"), 0)
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns], supported.alias("supported"))
        first = F.coalesce(F.col("_at"), F.lit(0)) == 0
        known = known.select(row.alias("_df"), F.when(supported & ~same, pieces).when(supported, F.array(F.col(text))).alias("_pieces"),
                             F.monotonically_increasing_id().alias("_row"))
        words = (known.select("_row", "_df", F.posexplode_outer("_pieces").alias("_at", "_piece"))
                 .select("_row", F.when(first, F.col("_df")).alias("_df"), "_at", "_piece", F.col("_df.src_lang").alias("src_lang"),
                         F.col("_df.tgt_lang").alias("tgt_lang"), F.regexp_extract("_piece", r"^\p{L}+", 0).alias("_word"))
                 .withColumn("word", F.lower("_word")))
        capital = F.substring("_word", 1, 1) != F.substring("word", 1, 1)
        target = F.when(capital, F.concat(F.upper(F.substring("target", 1, 1)), F.expr("substring(target, 2)"))).otherwise(F.col("target"))
        out = F.when(F.col("target").isNull(), F.col("_piece")).otherwise(F.concat(target, F.expr("substring(_piece, length(_word) + 1)")))
        joined = words.join(self.glossary, ["src_lang", "tgt_lang", "word"], "left").groupBy("_row").agg(
            F.any_value("_df", F.lit(True)).alias("_df"), F.array_sort(F.collect_list(F.struct("_at", out.alias("out")))).alias("_out"))
        text_of = F.array_join(F.transform("_out", lambda piece: piece["out"]), "")
        has_text = F.col("_df.supported") & F.col(f"_df.`{text}`").isNotNull()
        return joined.select("_df.*", F.when(has_text, text_of).alias("translation"))

    def coverage(self, requests: DataFrame, text: str = "text") -> DataFrame:
        """Per language pair of the requests, how many of their words the glossary translates.

        Returns src_lang, tgt_lang, n_requests, n_words, n_translated and coverage, null without
        words.  Words are counted before they are joined, so a frequent one is one row.
        """
        pair = ["src_lang", "tgt_lang"]
        words = requests.select(*pair, F.explode(F.regexp_extract_all(F.col(text), F.lit(r"\p{L}+"), 0)).alias("word"))
        counted = words.groupBy(*pair, F.lower("word").alias("word")).agg(F.count("*").alias("n"))
        found = counted.join(self.glossary, [*pair, "word"], "left").groupBy(*pair).agg(
            F.sum("n").alias("n_words"), F.sum(F.when(F.col("target").isNotNull(), F.col("n"))).alias("n_translated"))
        number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
        return (requests.groupBy(*pair).agg(F.count("*").alias("n_requests")).join(found, pair, "left")
                .select(*pair, "n_requests", number("n_words"), number("n_translated"))
                .withColumn("coverage", F.try_divide("n_translated", "n_words")))


def batch_predict(df: DataFrame, model: GlossaryTranslator, text: str = "text",
                  params: dict[str, str] | None = None) -> DataFrame:
    """Translate ``text`` with the resolved language pair of every row.

    Adds src_lang, tgt_lang, translation and error ('bad_src_lang',
    'bad_tgt_lang' or 'unsupported_pair').  Null text gives a null
    translation.
    """
    translated = model.translate(resolve_params(df, model.defaults, params), text)
    error = F.coalesce("error", F.when(~F.col("supported"), F.lit("unsupported_pair")))
    return (translated.withColumn("translation", F.when(F.col("error").isNull(), F.col("translation")))
            .withColumn("error", error).drop("supported"))
