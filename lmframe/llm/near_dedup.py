"""Near-duplicate documents with an LSH forest.

Each text becomes the set of its word shingles and a MinHash signature of that set.
Texts with equal sets are merged first.  The signatures are then sorted in several
orders, each of which begins with other values.  In such an order the nearest rows
are those with the longest common prefix, so each row is compared with its
neighbours as long as they share the first values.  Rows whose signatures agree well
enough form loose groups.

Where more rows share the first values than a row is compared with, as in texts made
from one template, a second search leaves no pair out: two texts that are similar
enough share at least one of their rarest shingles, so the crowded texts are brought
together by these.

Within a loose group, all pairs are counted exactly on the full shingle sets with
matrix products, in blocks of bounded size; only links that join parts of a group
leave a task.  Components of these links are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.common import batched, rows, stored
from lmframe.llm.exact_dedup import possible_matches
from lmframe.llm.graph import components, local_roots
from lmframe.sources.tables import read_table

#: Values of a signature, sort orders, and leading values that neighbours share.
VALUES, ORDERS, SHARED = 128, 16, 3
#: Rows that a row is compared with in each order, at most.
REACH = 256
#: Counters by which shingles are ordered from rare to common.
CELLS = 1 << 18
#: Shingles and texts of a group that one task compares at once.
BLOCK_SHINGLES, BLOCK_TEXTS = 2_000_000, 2_000

_SKETCH = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                     ("signature", pa.binary()), ("orders", pa.list_(pa.int64()))])
_SKETCH_DDL = "id long, n_shingles long, set_a long, set_b long, signature binary, orders array<long>"
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_CELL = pa.schema([("cell", pa.int64()), ("n", pa.int64())])
_RARE = pa.schema([("shingle", pa.int64()), ("id", pa.int64()), ("loose", pa.int64())])


class WordHashes(dict):
    """Hashes of words, kept while they are few enough."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = value
        return value


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words.

    Words are divided by ASCII white space, with A-Z in lower case.  A text of fewer
    words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketcher(size: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rng = np.random.default_rng(7)
        factor = rng.integers(1, 1 << 63, (VALUES, 1), np.uint64) * np.uint64(2) + np.uint64(1)

        def one(id_: int | None, text: str | None) -> tuple:
            found = shingles(text, size, hashes)
            if id_ is None or not len(found):
                return id_, len(found), None, None, None, None
            least = np.full(VALUES, np.iinfo(np.uint64).max)
            for start in range(0, len(found), 512):
                np.minimum(least, (factor * found[None, start:start + 512]).min(axis=1), out=least)
            values = least >> np.uint64(16)
            lead = values.reshape(ORDERS, -1)[:, :SHARED].astype("<u8")
            orders = [xxhash.xxh3_64_intdigest(x.tobytes(), seed=i) - (1 << 63) for i, x in enumerate(lead)]
            twice = (int(found.sum()), int((found * (found >> np.uint64(7))).sum()))
            return id_, len(found), *(x - (1 << 63) for x in twice), (values & np.uint64(255)).astype(np.uint8).tobytes(), orders

        yield from batched((one(*row) for row in rows(batches)), _SKETCH)

    return sketch


def _neighbour_links(agree: int):
    """Link rows of one sort order whose signatures agree in at least so many values."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, signatures = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, VALUES), np.uint8)
        for batch in batches:
            keys = np.concatenate([keys[-REACH:], batch.column(0).to_numpy()])
            ids = np.concatenate([ids[-REACH:], batch.column(1).to_numpy()])
            new = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, VALUES)
            signatures = np.concatenate([signatures[-REACH:], new])
            root, found = np.arange(len(ids)), [np.empty((0, 2), np.int64)]
            near = np.arange(len(ids))
            for step in range(1, REACH + 1):
                near = near[near + step < len(ids)]
                near = near[keys[near] == keys[near + step]]
                if not len(near):
                    break
                apart = near[root[near] != root[near + step]]
                apart = apart[(signatures[apart] == signatures[apart + step]).sum(axis=1) >= agree]
                if len(apart):
                    found.append(np.stack([ids[apart], ids[apart + step]], axis=1))
                    root = root[local_roots(root[apart], root[apart + step], len(ids))[root]]
            links = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], schema=_LINK)

    return scan


def _shingle_counts(size: int):
    """Count shingles in a fixed number of cells."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, cells = WordHashes(), np.zeros(CELLS, np.int64)
        for (text,) in rows(batches):
            np.add.at(cells, shingles(text, size, hashes) % np.uint64(CELLS), 1)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], schema=_CELL)

    return count


def _rarest_shingles(size: int, percent: int, counts: Broadcast):
    """The rarest shingles of each text, so many that similar texts share one.

    Of n shingles, a similar text has at least ``percent`` per cent.  In any common order
    the first shingle that both have is therefore among the first of each, before which
    only the shingles that the other may lack can stand.
    """
    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for id_, loose, text in rows(batches):
            found = shingles(text, size, hashes)
            order = np.lexsort((found, counts.value[found % np.uint64(CELLS)]))
            rare = found[order[:len(found) + (-percent * len(found) // 100) + 1]]
            yield pa.RecordBatch.from_arrays([pa.array(rare.view(np.int64)), pa.array(np.full(len(rare), id_, np.int64)),
                                              pa.array(np.full(len(rare), loose, np.int64))], schema=_RARE)

    return select


def _block_links(agree: int):
    """Link rows of a block that are in different loose groups and whose signatures agree."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[tuple]:
            for _, group in groupby(rows(batches), key=lambda row: row[:2]):
                _, _, ids, loose, signatures = zip(*group)
                root = np.array(loose)
                signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, VALUES)
                for i in range(len(ids) - 1):
                    apart = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
                    if len(apart):
                        near = apart[(signatures[apart] == signatures[i]).sum(axis=1) >= agree]
                        yield from ((ids[i], ids[j]) for j in near)
                        if len(near):
                            root[np.isin(root, root[near])] = root[i]

        yield from batched(links(), _LINK)

    return compare


def _crowded_links(crowded: DataFrame, texts: DataFrame, size: int, percent: int, agree: int, tasks: int) -> DataFrame:
    """Links between loose groups of crowded texts, from all pairs that share a rare shingle.

    ``crowded`` has the columns ``id``, ``loose`` and ``signature``.
    """
    spark = crowded.sparkSession
    known = stored(crowded.select("id", "loose").join(possible_matches(texts, "id", crowded, "id"), "id"), "crowded-texts")
    found = (known.select("text").mapInArrow(_shingle_counts(size), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    rare = stored(known.select("id", "loose", "text").mapInArrow(
        _rarest_shingles(size, percent, spark.sparkContext.broadcast(counts)), "shingle long, id long, loose long"), "rare-shingles")
    # A shingle within one loose group can't link anything new.
    open_ = (rare.groupBy("shingle").agg(F.min("loose").alias("low"), F.max("loose").alias("high"))
             .where("low <> high").select("shingle"))
    shared = stored(rare.join(open_, "shingle").select(F.col("shingle").alias("component"), "id",
                                                       F.lit(1).alias("n_shingles")).distinct(), "shared-shingles")
    return (_blocks(shared).join(crowded, "id").select("component", "block", "id", "loose", "signature")
            .repartition(tasks, "component", "block").sortWithinPartitions("component", "block")
            .mapInArrow(_block_links(agree), "a long, b long"))


def _exact_links(size: int, percent: int):
    """Link the texts of each group whose shingle sets are similar enough."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def links() -> Iterator[tuple]:
            for _, group in groupby(rows(batches), key=lambda row: row[:2]):
                members = sorted({row[2]: shingles(row[3], size, hashes) for row in group}.items())
                root = similar_sets([x for _, x in members], percent)
                for i in np.flatnonzero(root != np.arange(len(root))):
                    yield members[i][0], members[root[i]][0]

        yield from batched(links(), _LINK)

    return compare


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest index reachable over pairs whose Jaccard similarity is at least ``percent``."""
    sizes = np.array([len(x) for x in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[value] > 1
    place = np.cumsum(count > 1)[value[shared]] - 1
    owner, n = owner[shared], int((count > 1).sum())
    by_place = np.argsort(place, kind="stable")
    place, owner = place[by_place], owner[by_place]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 4_000_000 // len(sets))
    for start in range(0, n, width):
        low, high = np.searchsorted(place, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[low:high], place[low:high] - start] = 1
        common += has @ has.T
    a, b = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), 1))
    return local_roots(a, b, len(sets))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Two texts are linked when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``percent`` per cent.  Returns one row per input row:
    ``<id>`` (long), ``n_shingles``, ``component_id`` (smallest id reachable) and
    ``kept`` (true for that id).  Texts without words are linked with nothing, not even
    with each other; rows without an id stay alone, with a null component, and are
    kept.  Repeated rows get equal results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketcher(size), _SKETCH_DDL), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = stored(sketches.where("signature is not null").groupBy(same).agg(
        F.min("id").alias("first_id"), F.any_value("signature").alias("signature"),
        F.any_value("orders").alias("orders")), "shingle-sets")

    part = VALUES // ORDERS
    ordered = (sets.select(F.col("first_id").alias("id"), "signature", F.posexplode("orders").alias("at", "key"))
               .select("key", "id", F.expr(f"concat(substring(signature, at * {part} + 1), "
                                           f"substring(signature, 1, at * {part}))").alias("signature")))
    tasks = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # The expected share of equal values is the similarity; allow four standard deviations less.
    p = percent / 100
    agree = int(VALUES * (p - 4 * (p * (1 - p) / VALUES) ** 0.5))
    keys = sets.select(F.col("first_id").alias("id"), F.explode("orders").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    full = shared.where(F.col("n") > REACH).select(F.col("key").alias("full_key"))
    is_full = F.col("key") == F.col("full_key")
    # Rows with an equal key stay in one task, unless they are many: these are searched again below.
    dealt = possible_matches(ordered, "key", shared, "key").join(full, is_full, "left").select(
        "key", "id", "signature", F.when(F.col("full_key").isNotNull(), F.col("signature")).alias("spread"))
    loose = components(dealt.repartitionByRange(tasks, "key", "spread").sortWithinPartitions("key", "signature")
                       .select("key", "id", "signature").mapInArrow(_neighbour_links(agree), "a long, b long"))
    if not full.isEmpty():
        loose = stored(loose, "near-neighbours")
        crowded = stored(keys.join(full, is_full, "left_semi").select("id").distinct()
                         .join(sets.select(F.col("first_id").alias("id"), "signature"), "id").join(loose, "id", "left")
                         .select("id", F.coalesce("component", "id").alias("loose"), "signature"), "crowded")
        more = _crowded_links(crowded, texts.where("id is not null"), size, percent, agree, tasks)
        loose = components(loose.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    members = stored(sets.select(F.col("first_id").alias("id"), "n_shingles").join(loose, "id"), "loose-groups")
    links = components(_blocks(members).join(possible_matches(texts.where("id is not null"), "id", members, "id"), "id")
                       .select("component", "block", "id", "text")
                       .repartition(tasks, "component", "block").sortWithinPartitions("component", "block")
                       .mapInArrow(_exact_links(size, percent), "a long, b long"))

    labels = sets.join(links.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *[F.col(c).alias(f"of_{c}") for c in same], F.coalesce("component", "first_id").alias("component"))
    joined = sketches.join(labels, [F.col(c) == F.col(f"of_{c}") for c in same], "left")
    found = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", found.alias("component_id"),
                         F.col("id").eqNullSafe(found).alias("kept"))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal large groups out in parts, with one block for each pair of parts.

    Every pair of texts meets in a block, and no block outgrows a task.
    """
    size = members.groupBy("component").agg(F.greatest(
        F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(2 * F.count("*") / BLOCK_TEXTS)).alias("parts"))
    size = size.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")).cast("int"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = members.join(size, "component").withColumn("part", part)
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.concat_ws(
        "-", F.least(other, "part"), F.greatest(other, "part")))
    return dealt.select("component", "id", F.explode(blocks).alias("block"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with all columns."""
    dropped = near_copies(docs, size, percent, id_col, text_col).where("not kept").select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped.distinct(), F.col(id_col) == F.col("_dropped"), "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the whole ``documents`` table: three-word shingles, similarity 0.85."""
    return near_copies(read_table(spark, folder, "documents"), size=3, percent=85)
