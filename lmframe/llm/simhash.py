"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each text becomes a 64-bit fingerprint: the majority of the bits of its shingle
hashes.  Two fingerprints within a distance of 2r bits have a common point at most r
bits from both.  So every distinct fingerprint is sent to all points within r bits, and
those that meet at a point are linked.  Any two that meet there are within 2r bits, so
it is enough to link each with the next: no pairs are listed, and copies of a text are
one fingerprint from the start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmframe.llm.common import batched, join_counted, rows, stored
from lmframe.llm.graph import components
from lmframe.sources.tables import read_table

#: Seed of the shingle hashes.
SEED = 42
_PRINT = pa.schema([("id", pa.int64()), ("fingerprint", pa.int64())])


def fingerprint(text: bytes, size: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are divided by ASCII white space, with A-Z in lower case.  Every run of
    ``size`` words, joined by spaces, is hashed with XXH64, repeats included; a bit is set
    if it is set in over half of the hashes.  A text of fewer words is one run; one
    without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(line[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())), "<u8", len(starts))
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(size: int):
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(((id_, fingerprint(text or b"", size)) for id_, text in rows(batches)), _PRINT)

    return compute


def points_near(distance: int) -> list[int]:
    """All 64-bit masks with at most so many bits set, as signed integers."""
    masks = [sum(1 << bit for bit in bits) for n in range(distance + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within an even ``distance`` of each other.

    ``prints`` has the columns ``id`` and ``fingerprint``, each fingerprint once.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = F.explode(F.array(*map(F.lit, points_near(distance // 2))))
    near = (prints.select("id", "fingerprint", masks.alias("mask"))
            .select("id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point")))
    here = Window.partitionBy("point").orderBy("id")
    met = near.select("id", "fingerprint", F.lag("id").over(here).alias("other"),
                      F.lag("fingerprint").over(here).alias("other_print"))
    return met.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print"))) <= distance).select(
        F.col("id").alias("a"), F.col("other").alias("b"))


def similar_fingerprints(docs: DataFrame, size: int = 3, distance: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Group documents that are linked by near-equal fingerprints.

    Returns one row per input row: ``<id>`` (long), ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id that can be reached.  Null, empty and
    blank texts have the fingerprint 0 and are linked like any other.  A row without an id
    gets the group of its fingerprint, and links no others; repeated rows get equal
    results.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
                    .mapInArrow(_fingerprints(size), "id long, fingerprint long"), "fingerprints")
    # One row for each distinct fingerprint: its smallest id and the number of its documents.
    groups = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n")), "fingerprint-groups")
    found = components(fingerprint_links(groups.where("id is not null").select("id", "fingerprint"), distance))
    labels = groups.join(found, "id", "left").select("fingerprint", "n", F.coalesce("component", "id").alias("component_id"))
    return join_counted(prints, labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and groups of the whole ``documents`` table: three words, two bits."""
    return similar_fingerprints(read_table(spark, folder, "documents"))
