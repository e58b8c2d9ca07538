"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass counts the cells that the text digests hit and keeps those hit
more than once as a bitmap.  The second pass tests every row against the bitmap:
a row with a cell that no other row hit is unique and passes straight through;
only possible repeats are shuffled and compared on their full digest.  The bitmap
decides only which rows are shuffled, never the result.

Texts are equal when identical after each run of ASCII white space became one
space; a null text counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.common import stored
from lmframe.sources.tables import read_table

#: Largest bitmap, in bits: 32 MB to broadcast.
MAX_FILTER_BITS = 1 << 28
_HASHES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with runs of white space made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def repeated_cells(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """Bitmap pages ``(page, bitmap)`` of the cells that more than one row hits."""
    cells = digests.select(F.explode(F.array(*_cells(digest, bits))).alias("cell"))
    return _pages(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"))


def _pages(cells: DataFrame) -> DataFrame:
    return (cells.groupBy(F.expr("bitmap_bucket_number(cell)").alias("page"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bitmap")))


def possible_matches(df: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """The rows of ``df`` whose key may be among the known ones: all that are, and few others.

    Only a bitmap of the known keys is broadcast, so a join that follows shuffles few rows in vain.
    """
    bits = filter_bits(known.count())
    cells = _pages(known.select(F.explode(F.array(*_cells(known_key, bits))).alias("cell")).distinct())
    return mark_possible_repeats(df, key, cells, bits, "_maybe").where("_maybe").drop("_maybe")


def _cells(digest: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.col(digest)), F.lit(bits)) for seed in range(_HASHES)]


def filter_bits(rows: int, largest: int = MAX_FILTER_BITS) -> int:
    """Bits for so many rows: 16 a row as a power of two, within the broadcast limit."""
    return min(largest, 1 << max(15, math.ceil(math.log2(max(1, rows) * 16))))


def mark_possible_repeats(df: DataFrame, digest: str, pages: DataFrame, bits: int,
                          name: str = "possible_repeat") -> DataFrame:
    """Add a boolean column: false only where no other row has the same digest."""
    test = F.lit(True)
    for i, cell in enumerate(_cells(digest, bits)):
        page = F.broadcast(pages.select(F.col("page").alias(f"_page{i}"), F.col("bitmap").alias(f"_bitmap{i}")))
        df = df.withColumn(f"_cell{i}", cell)
        df = df.join(page, F.expr(f"bitmap_bucket_number(_cell{i}) = _page{i}"), "left")
        byte = F.expr(f"cast(conv(hex(substring(_bitmap{i}, cast(bitmap_bit_position(_cell{i}) div 8 as int) + 1, 1)),"
                      f" 16, 10) as bigint)")
        bit = F.expr(f"cast(bitmap_bit_position(_cell{i}) % 8 as int)")
        test = test & F.coalesce(F.getbit(byte, bit) == 1, F.lit(False))
    return df.withColumn(name, test).drop(
        *[f"{c}{i}" for i in range(_HASHES) for c in ("_page", "_bitmap", "_cell")])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Report the group of equal texts that each row belongs to.

    Returns one row per input row: ``<id>``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  A row given twice counts
    twice and has the same ``kept`` both times.  Rows without an id count in
    ``group_size`` and are kept only where no row of the group has an id.  An
    empty table gives an empty result.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")),
                     "text-digests")
    bits = filter_bits(digests.count())
    marked = mark_possible_repeats(digests, "digest", repeated_cells(digests, "digest", bits), bits)
    unique = marked.where("not possible_repeat").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    maybe = marked.where("possible_repeat").select("id", "digest")
    groups = maybe.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = maybe.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return unique.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one whole row of each group of equal texts: the one with the smallest id.

    All columns are returned.  Of rows that tie on the smallest id one stays; rows
    without an id come last.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         text_digest(F.col(text_col)).alias("digest"))
    digests = stored(packed.select("digest"), "text-digests")
    bits = filter_bits(digests.count())
    marked = mark_possible_repeats(packed, "digest", repeated_cells(digests, "digest", bits), bits)
    key = F.col(f"row.`{id_col}`")
    first = (marked.where("possible_repeat").groupBy("digest")
             .agg(F.min_by("row", F.struct(key.isNull(), key)).alias("row")))
    return marked.where("not possible_repeat").select("row").unionByName(first.select("row")).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_copies(read_table(spark, folder, "documents"))
