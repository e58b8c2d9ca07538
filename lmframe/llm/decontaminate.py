"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of consecutive words.  Hashes of five words of
each window form a small set that is sent to all tasks with the plan; every window
of every document is looked up in it without leaving its row.  Windows found this
way are compared word for word with the items by a join, and the words that they
cover are counted or cut out.  The windows of a large benchmark form several sets,
for which the documents are read again.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case.  The whole job is DataFrame expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.common import stored
from lmframe.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmark windows looked up in one reading of the documents, about.
MAX_SET_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text in order, in their own case; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _OTHER), "")


def _window_text(start: Column, length: int) -> Column:
    return F.translate(F.array_join(F.slice("words", start, length), " "), _UPPER, _LOWER)


def benchmark_windows(benchmark: DataFrame, size: int = 13, item_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Every distinct ``(item_id, length, window)``: so many words joined by spaces.

    An item with fewer words is one shorter window; one without words has none.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words"))
    items = items.where("size(words) > 0 and item_id is not null")
    windows = F.transform(F.expr(f"sequence(1, greatest(size(words) - {size - 1}, 1))"),
                          lambda i: _window_text(i, size))
    return items.select("item_id", F.least(F.size("words"), F.lit(size)).alias("length"),
                        F.explode(windows).alias("window")).distinct()


def _anchor_hash(hashes: str, start: str, length: int) -> str:
    """SQL for a hash of five words spread over the window that begins at ``start``."""
    at = [i * (length - 1) // 4 for i in range(5)]
    return f"xxhash64({', '.join(f'{hashes}[{start} + {i}]' for i in at)})"


def _readings(windows: DataFrame) -> list[list[tuple[int, int, int]]]:
    """Which windows to look up in each reading: ``(length, part, parts)``, parts being taken by hash."""
    readings, room = [[]], MAX_SET_WINDOWS
    for length, n in windows.groupBy("length").count().orderBy("length").collect():
        parts = math.ceil(n / MAX_SET_WINDOWS)
        for part in range(parts):
            if n / parts > room:
                readings.append([])
                room = MAX_SET_WINDOWS
            readings[-1].append((length, part, parts))
            room -= n / parts
    return readings


def _window_set(windows: DataFrame, length: int, part: int, parts: int) -> tuple[Column, int]:
    """Anchor hashes of windows as a constant hash set: buckets of longs, and their number."""
    # Filters may run in any order, so only a condition keeps shorter windows from being hashed.
    hashes = (windows.select("length", F.expr("transform(split(window, ' '), w -> xxhash64(lower(w)))").alias("h"))
              .select(F.when(F.col("length") == length, F.expr(_anchor_hash("h", "0", length))).alias("h"))
              .where(F.pmod("h", F.lit(parts)) == part).distinct().collect())
    buckets: list[list[int]] = [[] for _ in range(2 * len(hashes) + 1)]
    for row in hashes:
        buckets[row.h % len(buckets)].append(row.h)
    return F.from_json(F.lit(json.dumps(buckets)), "array<array<bigint>>"), len(buckets)


def _possible_windows(length: int, table: Column, buckets: int) -> Column:
    """The windows of a document whose anchor hash is in the set."""
    hashed = F.expr(f"transform(if(size(words) >= {length}, sequence(0, size(words) - {length}), array()),"
                    f" i -> {_anchor_hash('hashes', 'i', length)})")
    bucket = lambda h: F.get(table, F.pmod(h, F.lit(buckets)).cast("int"))
    starts = F.filter(F.transform(hashed, lambda h, i: F.when(F.array_contains(bucket(h), h), i)),
                      lambda i: i.isNotNull())
    return F.transform(starts, lambda i: F.struct(i.cast("int").alias("at"), F.lit(length).alias("length"),
                                                  _window_text(i + 1, length).alias("window")))


def _possible_spans(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows of ``docs`` that may be in ``windows``: ``(row, id, n_words, at, length, window)``.

    A document without any has one row with nulls.
    """
    readings = _readings(windows)
    if len(readings) > 1:  # the numbers of the rows must stay the same
        docs = stored(docs, "numbered-texts")
    docs = docs.select("row", "id", words_of(F.col("text")).alias("words"))
    docs = docs.select("*", F.expr("transform(words, w -> xxhash64(lower(w)))").alias("hashes"))
    spans = None
    for reading in readings:
        found = F.array().cast("array<struct<at:int,length:int,window:string>>")
        for length, part, parts in reading:
            found = F.concat(found, _possible_windows(length, *_window_set(windows, length, part, parts)))
        each = F.explode(found) if spans else F.explode_outer(found)
        some = docs.select("row", "id", F.size("words").cast("long").alias("n_words"), each.alias("span"))
        some = some.select("row", "id", "n_words", "span.*")
        if len(readings) > 1:  # only one set at a time is held
            some = stored(some, "possible-windows")
        spans = spans.unionByName(some) if spans else some
    return spans


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 13, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Count the words of each document that lie in a benchmark window.

    Returns one row per document: ``<id>``, ``n_words``, ``n_hit``, ``n_items``,
    ``items`` (sorted ids of the items found) and ``hit_words`` (positions from 0).
    A repeated row gives a repeated result; null and empty texts have no words; an
    empty benchmark hits nothing.
    """
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    spans = _possible_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                        F.monotonically_increasing_id().alias("row")), windows)
    # Without a window, the number of the row stands in, so that these rows don't meet in one task.
    key = F.coalesce("window", F.concat(F.lit(" "), F.col("row")))
    hits = spans.withColumn("window", key).join(windows.select("item_id", "window"), "window", "left")
    covered = F.when(F.col("item_id").isNotNull(), F.sequence("at", F.col("at") + F.col("length") - 1))
    return (hits.groupBy("row", "id", "n_words")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hit_words"),
                 F.array_sort(F.collect_set("item_id")).alias("items"))
            .select(F.col("id").alias(id_col), "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"), "items", "hit_words"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """True where at least a twentieth of a document's words are benchmark words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, size: int = 13,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove contaminated documents, or with ``spans_only`` just the benchmark words.

    Returns the columns of ``docs``.  Of rows that share an id, all go if one is
    contaminated, and those without an id stay; words are cut from each text by itself.
    """
    if not spans_only:
        hits = benchmark_hits(docs, benchmark, size, id_col, text_col)
        found = hits.where(is_contaminated(F.col("n_hit"), F.col("n_words")))
        return docs.join(found.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
    key = F.struct(F.col(id_col).alias("id"), F.md5(F.col(text_col)).alias("digest")).alias("key")
    hits = benchmark_hits(docs.select(key, F.col(text_col).alias("text")), benchmark, size, "key").where("n_hit > 0")
    cuts = hits.groupBy("key").agg(F.any_value("hit_words").alias("cuts"))
    joined = docs.select(key, F.col(text_col).alias("text"), F.struct("*").alias("doc")).join(cuts, "key", "left")
    pieces = F.regexp_extract_all("text", F.lit(f"{_WORD}|{_OTHER}"), F.lit(0))
    starts_with_word = F.col("text").rlike("^" + _WORD)
    keep = lambda p, i: ~((i % 2 == F.when(starts_with_word, 0).otherwise(1))
                          & F.array_contains("cuts", (i / 2).cast("int")))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(F.filter(pieces, keep), ""))
    return joined.select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in each row of the whole ``documents`` table."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
