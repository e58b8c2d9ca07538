"""Ranked lexical search of a whole corpus for a set of items, without an index.

All terms of the items form one automaton, which is sent to every task and finds them
in each text in a single scan.  Both ends of a term are guarded by a space, so it
matches whole words only.  The counts found this way give the corpus statistics; then
they are scored against the items in each task, which keeps the best documents of each
item.  Items are searched in blocks, so that an automaton never outgrows a task.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
A-Z in lower case.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmframe.llm.common import batched, built_once, rows, stored, worker_state
from lmframe.llm.decontaminate import words_of
from lmframe.sources.tables import read_table

#: Pairs of item and term in a block, at most, unless one item alone has more.
BLOCK_PAIRS = 100_000
#: Cells of the score tables that a task fills at once.
CELLS = 4_000_000

_COUNTS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                     ("counts", pa.list_(pa.int64()))])
_BEST = pa.schema([("item", pa.string()), ("id", pa.int64()), ("score", pa.int64())])
#: Bytes of a text as the automaton sees them: what divides terms is a space, A-Z is lower case.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def item_terms(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``(item, term)``; rows that share an id are one item, those without one are none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (items.where(F.col(item_col).isNotNull())
            .select(F.col(item_col).cast("string").alias("item"), F.explode(words_of(F.col(text_col))).alias("term"))
            .select("item", F.translate("term", upper, lower).alias("term")).distinct())


def item_blocks(terms: DataFrame, largest: int) -> Iterator[list[tuple[str, str]]]:
    """The pairs of ``item_terms`` in blocks of whole items."""
    parts, total = 1, terms.count()
    block = F.lit(0)
    while total > largest:
        parts = max(2 * parts, math.ceil(2 * total / largest))
        block = F.pmod(F.xxhash64("item"), F.lit(parts))
        full = (terms.groupBy(block.alias("block"), "item").count().groupBy("block")
                .agg(F.sum("count").alias("pairs"), F.count("*").alias("items"))
                .where((F.col("pairs") > largest) & (F.col("items") > 1)))
        if full.isEmpty():
            break
    for part in range(parts if total else 0):
        pairs = [tuple(row) for row in terms.where(block == part).collect()]
        if pairs:
            yield sorted(pairs)


def _automaton(settings: dict) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, term in enumerate(settings["terms"]):
        found.add_word(f" {term} ".encode().decode("latin-1"), i)
    found.make_automaton()
    return found


def _term_counts(state: Broadcast):
    """Count all terms of each text, and each term of the automaton."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = built_once(state, _automaton)

        def one(id_: int | None, text: bytes | None) -> tuple:
            plain = b" " + (text or b"").translate(_PLAIN) + b" "
            space = np.frombuffer(plain, np.uint8) == 32
            hits = Counter(map(itemgetter(1), automaton.iter(plain.decode("latin-1"))))
            return id_, int((space[:-1] & ~space[1:]).sum()), list(hits), list(hits.values())

        yield from batched((one(*row) for row in rows(batches)), _COUNTS, 500)

    return count


def _best_documents(state: Broadcast, k: int):
    """The ``k`` best documents of each item among the rows of a task."""
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = state.value
        of_item, term, weight = s["of_item"], s["term"], s["weight"]
        first = np.flatnonzero(np.diff(of_item, prepend=-1))
        least = np.ones(len(first), np.int64)  # the score that a document needs to be among the best
        item, ids, scores = np.empty((3, 0), np.int64)
        width = max(1, CELLS // len(term))
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                part = batch.slice(start, width)
                length = 10 + 90 * part.column(1).to_numpy() * s["n_docs"] // s["n_terms"]
                sizes = part.column(2).value_lengths().to_numpy()
                at, hit, tf = np.repeat(np.arange(len(sizes)), sizes), *(part.column(i).flatten().to_numpy() for i in (2, 3))
                worth = np.zeros((len(weight), len(sizes)), np.int64)
                worth[hit, at] = weight[hit] * (1_000_000_000 * tf // (1000 * tf + 8 * length[at]))
                score = np.add.reduceat(worth[term], first, axis=0)
                i, d = np.nonzero(score >= least[:, None])
                item, ids = np.concatenate([item, i]), np.concatenate([ids, part.column(0).to_numpy()[d]])
                scores = np.concatenate([scores, score[i, d]])
                order = np.lexsort((ids, -scores, item))
                item, ids, scores = item[order], ids[order], scores[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                full = place == k - 1
                least[item[full]] = scores[full]
                item, ids, scores = item[place < k], ids[place < k], scores[place < k]
        yield from batched(((s["items"][i], int(d), int(x)) for i, d, x in zip(item, ids, scores)), _BEST)

    return rank


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``<item>``, ``rank``, ``<id>``, ``score``.

    A document's score sums, over the distinct terms of the item, a weight that falls
    with the number of documents holding the term, times a share that grows with its
    occurrences and falls with the document's length.  All is integer arithmetic, so
    results don't depend on how the rows are dealt.  Documents that score 0 are left
    out; equal scores are ordered by id.

    Null and empty texts have no terms.  Rows without an id count in the statistics but
    are not returned; a repeated row is a document of its own.  Items without terms, and
    items without an id, have no results.  Items with up to ``block_pairs`` terms in all are
    searched in one scan.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    best = spark.createDataFrame([], "item string, id long, score long")
    for pairs in item_blocks(stored(item_terms(items, item_col, item_text_col), "item-terms"), block_pairs):
        names, terms = sorted({i for i, _ in pairs}), sorted({t for _, t in pairs})
        number_of = {t: i for i, t in enumerate(terms)}
        number_of_item = {name: i for i, name in enumerate(names)}
        counts = stored(texts.mapInArrow(_term_counts(worker_state(spark, terms=terms)),
                                         "id long, n long, terms array<int>, counts array<long>"), "term-counts")
        n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weight = np.zeros(len(terms), np.int64)
        for term, df in held:
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        state = spark.sparkContext.broadcast({
            "items": names, "weight": weight, "n_docs": n_docs, "n_terms": n_terms,
            "of_item": np.array([number_of_item[i] for i, _ in pairs]), "term": np.array([number_of[t] for _, t in pairs])})
        best = best.unionByName(counts.where("id is not null and size(terms) > 0")
                                .mapInArrow(_best_documents(state, k), "item string, id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").cast(items.schema[item_col].dataType).alias(item_col), "rank",
                    F.col("id").alias(id_col), "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of the ``benchmark`` table."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
