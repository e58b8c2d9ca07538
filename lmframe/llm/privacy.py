"""Personal data in texts, and the words that give it away.

Addresses, numbers and the like are found by pattern and check digits.  Removing them
may not be enough: a word that hardly occurs without a certain person's address still
points to that person.  How much it tells is its pointwise mutual information with the
address, against the information of the address itself, both estimated from how often
they occur together and alone in the whole corpus.  Words above a threshold are found
as well, as spans of the kind ``term``.

The whole job is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.common import stored
from lmframe.sources.tables import read_table

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Patterns by kind.  Possessive repeats and tests before the start keep each scan linear
#: in the length of the text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Share of an address's information that a word may disclose.
DISCLOSURE = 0.9
#: Different texts in which a word and an address meet before an estimate counts.
SUPPORT = 3
_AROUND = 80
#: Matches whose places are gathered together.
_RUN = 256
_SPAN = "array<struct<start:int,kind_no:int,kind:string,end:int,value:string,around:string>>"


def _luhn(digits: Column) -> Column:
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    parts = F.transform(F.sequence(F.lit(1), F.length(digits)),
                        lambda i: F.when(i % 2 == 0, F.get(doubled, value(i))).otherwise(value(i)))
    return F.aggregate(parts, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _starts(parts: Column) -> Column:
    """Where each match starts, from pairs of the text before a match and the match.

    Places are gathered in runs, as adding to an array copies it.
    """
    number = F.array().cast("array<int>")
    step = lambda a, part: F.struct(
        (a["at"] + F.length(part["0"]) + F.coalesce(F.length(part["1"]), F.lit(0))).alias("at"), a["runs"].alias("runs"),
        F.array_append(a["run"], a["at"] + F.length(part["0"])).alias("run"))
    run = lambda a, first: F.aggregate(
        F.slice(parts, first, F.lit(_RUN)), F.struct(a["at"].alias("at"), a["runs"].alias("runs"), number.alias("run")), step,
        lambda b: F.struct(b["at"].alias("at"), F.array_append(b["runs"], b["run"]).alias("runs")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("runs"))
    return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(_RUN)), none, run, lambda a: F.flatten(a["runs"]))


def _spans(text: Column, pattern: Column, kind: str) -> Column:
    """Matches of a pattern with their places in code points and the text around them."""
    def spans(parts: Column, starts: Column) -> Column:
        return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part, i: F.struct(
            F.get(starts, i).alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), F.lit(kind).alias("kind"),
            (F.get(starts, i) + F.length(part["1"])).alias("end"), part["1"].alias("value"),
            F.concat_ws(" ", F.right(part["0"], F.lit(_AROUND)), F.left(F.get(parts, i + 1)["0"], F.lit(_AROUND))).alias("around")))

    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)))
    return _let(parts, lambda parts: _let(_starts(parts), lambda starts: spans(parts, starts)))


def _valid_spans(text: Column, kind: str) -> Column:
    spans = F.filter(_spans(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(F.array().cast(_SPAN))


def base_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers of a text, in order of place."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_valid_spans(text, kind) for kind in PATTERNS]))


def _words(text: Column) -> Column:
    """Distinct words outside of e-mail addresses, in lower case."""
    rest = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_remove(F.array_distinct(F.split(F.lower(rest), r"[^\p{L}]+")), "")


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _with_weight(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``digest`` of the text, and ``weight``: one over the number of rows with the same text.

    The weights of copies add up to one.
    """
    docs = docs.withColumn("digest", _digest(F.col(text_col)))
    copies = stored(docs.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    return docs.join(copies, "digest", "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1))).drop("copies")


def disclosing_terms(found: DataFrame, texts: DataFrame, disclosure: float = DISCLOSURE,
                     support: int = SUPPORT, text_col: str = "text") -> DataFrame:
    """Words that give an address or number away: ``(value, term, share)``.

    ``texts`` has the column ``weight``, and ``found`` has ``row``, ``weight``, ``words``
    and the ``spans`` of :func:`base_spans`.  All counts are numbers of different texts.
    ``share`` is the mutual information of word and value over the information of the value.
    """
    different = F.round(F.sum("weight")).cast("long")
    total = float(max(2, texts.where(F.col(text_col).isNotNull()).agg(different).first()[0] or 0))
    rarity = F.greatest(total / F.col("n_value"), F.lit(2.0))
    # A word in more texts can't reach the threshold, even if it is in all texts with the value.
    most = F.col("n_value") * F.pow(rarity, F.lit(1 - disclosure)) * (1 + 1e-9)
    values = found.select("row", "weight", F.explode(F.array_distinct("spans.value")).alias("value"))
    often = stored(values.groupBy("value").agg(different.alias("n_value")).where(F.col("n_value") >= support)
                   .withColumn("most", most), "frequent-values")
    limit = often.agg(F.max("most")).first()[0] or 0.0
    terms = stored(texts.select("weight", F.explode(_words(F.col(text_col))).alias("term")).groupBy("term")
                   .agg(different.alias("n_term")).where(F.col("n_term").between(support, limit)), "rare-words")
    near = found.where(F.size("spans") > 0).select("row", F.explode("words").alias("term")).join(terms, "term")
    both = (values.join(often, "value").join(near, "row").where("n_term <= most")
            .groupBy("value", "n_value", "term", "n_term").agg(different.alias("n_both")).where(F.col("n_both") >= support))
    given = F.log(F.least(F.lit(1.0), F.col("n_both") / F.col("n_term")))
    return both.select("value", "term", (1 + given / F.log(rarity)).alias("share")).where(F.col("share") >= disclosure)


def personal_spans(docs: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data and disclosing words in every text.

    Returns one row per input row: ``<id>`` and ``spans``, an array of ``start``,
    ``kind_no``, ``kind``, ``end``, ``value`` and ``around`` ordered by place.  Places are
    code points, with the end exclusive.  Null and empty texts have no spans.
    """
    texts = _with_weight(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    found = texts.select("id", "digest", "text", "weight", base_spans(F.col("text")).alias("spans"))
    found = stored(found.select("id", "digest", F.monotonically_increasing_id().alias("row"), "weight", "spans",
                                F.when(F.size("spans") > 0, _words(F.col("text"))).alias("words")), "personal-data")
    terms = disclosing_terms(found, texts, disclosure, support)
    told = (found.select("id", "digest", F.explode("spans.value").alias("value")).distinct().join(terms, "value")
            .groupBy("id", "digest").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    told = stored(told.withColumnsRenamed({"id": "of_id", "digest": "of_digest"}), "disclosing-terms")
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))
    any_of = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    more = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _digest(F.col(text_col)).alias("digest"))
            .join(told, same).dropDuplicates(["of_id", "of_digest"])
            .select("of_id", "of_digest", _spans(F.col("text"), any_of, "term").alias("more")))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(_SPAN))))
    return found.join(more, same, "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind in brackets; of spans that overlap, the first counts."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                                       F.lit("["), s["kind"], F.lit("]")).alias("out")))
    return F.aggregate(spans, begin, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, as counts and lists of places."""
    found = personal_spans(read_table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(of_kind, PATTERNS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
