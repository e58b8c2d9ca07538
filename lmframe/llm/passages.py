"""Removal of passages that repeat, by sliding runs of sentences.

Long sentences, and text without closing marks, are cut at words that copies have in
common.  From each piece on, and back from each, the shortest run of at least two pieces
that holds enough words is hashed.  The hashes of the whole corpus are compared by an aggregation and a
join, and every piece covered by a run that also occurs earlier is removed: the
occurrence with the smallest document id and place stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmframe.llm.common import rows, stored
from lmframe.llm.exact_dedup import filter_bits
from lmframe.sources.tables import read_table

#: Words that a run of sentences holds at least.
RUN_WORDS = 12
#: Longest sentence that stays whole, and the words of which one ends a piece in longer ones.
#: With these, any 50 words in a row hold a whole run that depends on no word outside.
WHOLE, WINDOW = 9, 8
#: Bits of the bitmaps that Spark makes.
_PAGE = 32768
#: Characters of the texts that are cut into runs together.
_CHARACTERS = 1_000_000
#: Runs that more than one row in so many holds are compared by a broadcast of their first places.
_OFTEN = 1000
_CLOSING = np.isin(np.arange(256), list(b".!?;:|")).astype(np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_RUN = pa.schema([("run", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


_FACTOR = 0x9E3779B97F4A7C15


class MarkedHashes:
    """Hashes of words that are odd where a closing mark ends the word.

    Also keeps the powers of a fixed factor, and of its inverse, for the most words so far.
    """

    powers = np.empty((2, 0), np.uint64)

    def powers_to(self, n: int) -> np.ndarray:
        """Both rows of powers, for exponents below ``n`` at least."""
        if n > self.powers.shape[1]:
            factors = np.array([[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64)
            self.powers = np.cumprod(np.repeat(factors, 2 * n, axis=1), axis=1)
        return self.powers

    def of(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts, and the number of words before each text and in all."""
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        joined = b" ".join([*encoded, b""]).lower()
        split = pc.ascii_split_whitespace(pa.array([joined.strip()], pa.binary()).view(pa.string()))
        words = split.values.dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[words.indices.to_numpy()]
        letters = np.frombuffer(joined, np.uint8)
        space = _SPACE[letters]
        last = np.flatnonzero(space[1:] & ~space[:-1])
        ends = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return h[:len(last)] & ~np.uint64(1) | _CLOSING[letters[last]], np.searchsorted(last, ends)


def _lowest(h: np.ndarray) -> np.ndarray:
    """Place of the smallest value, the first of equal ones, in each window."""
    at, size = np.arange(len(h)), 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        at = np.where(h[step:] < h[:-step], at[step:], at[:-step])
        h = np.minimum(h[step:], h[:-step])
        size += step
    return at


def sentence_runs(texts: str | None | Sequence[str | None], hashes: MarkedHashes,
                  least: int = RUN_WORDS) -> tuple[np.ndarray, ...]:
    """Hash, number of the text, first word and end word of the runs that begin or end at each piece.

    ``texts`` is one text or several.  A sentence ends after a word with a closing mark.  A
    long one is also cut after the word with the smallest hash of each window, so that
    copies are cut alike.
    """
    h, bounds = hashes.of([texts] if texts is None or isinstance(texts, str) else texts)
    sizes = np.diff(bounds)
    of, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(h))
    first, stop = bounds[of], bounds[of + 1]
    marked = (h & np.uint64(1)).astype(bool)
    low = _lowest(h)
    low = low[(at[:len(low)] + WINDOW <= stop[:len(low)]) & (sizes[of[:len(low)]] > WHOLE)]
    before = np.maximum.accumulate(np.where(marked, at, -1))[low]
    after = np.minimum.accumulate(np.where(marked, at, len(h))[::-1])[::-1][low]
    marked[low[(after - before > WHOLE) | (before < first[low]) | (after >= stop[low])]] = True
    ends = np.flatnonzero(marked | (at + 1 == stop)) + 1
    starts = np.concatenate([[0], ends])[:len(ends)].astype(np.int64)
    piece = np.arange(len(ends))
    until = np.append(ends, len(h) + 1)[np.maximum(np.searchsorted(ends, starts + least), piece + 1)]
    since = np.minimum(np.searchsorted(starts, ends - least, "right"), piece) - 1
    on = until <= stop[starts]
    back = (np.append(starts, -1)[since] >= first[starts]) & (np.append(until, 0)[since] != ends)
    starts, stops = np.concatenate([starts[on], starts[since[back]]]), np.concatenate([until[on], ends[back]])
    power, inverse = hashes.powers_to(len(h) + 1)
    total = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(h * power[:len(h)], out=total[1:])
    return (total[stops] - total[starts]) * inverse[starts], of[starts], starts - first[starts], stops - first[starts]


def _together(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Columns of some rows at a time, with texts in the last one."""
    held, size = [], 0
    for row in rows(batches):
        held.append(row)
        size += len(row[-1] or "")
        if size >= _CHARACTERS:
            yield tuple(zip(*held))
            held, size = [], 0
    if held:
        yield tuple(zip(*held))


def _bitmap(runs: DataFrame) -> np.ndarray:
    """One bit for each value that the last bits of a run hash can take, set where a run has it.

    The bitmap has 16 bits for each run, as far as the largest one allows.
    """
    bits = filter_bits(runs.count())
    cell = F.pmod("run", F.lit(bits))
    found = (runs.groupBy(F.floor(cell / _PAGE).alias("page"))
             .agg(F.bitmap_construct_agg(cell % _PAGE).alias("bitmap")).toArrow())
    bitmap = np.zeros((max(1, bits // _PAGE), _PAGE // 8), np.uint8)
    bitmap[found["page"].to_numpy()] = [np.frombuffer(page, np.uint8) for page in found["bitmap"].to_pylist()] or 0
    return bitmap.ravel()


def repeated_passages(docs: DataFrame, least: int = RUN_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Word ranges that repeat earlier text: ``id`` and ``ranges``, an array of ``start`` and ``end``.

    Only documents with such ranges are returned.  Rows without an id are left out.
    """
    def hash_only(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = MarkedHashes()
        for (texts,) in _together(batches):
            yield pa.RecordBatch.from_arrays([pa.array(sentence_runs(texts, hashes, least)[0].view(np.int64))], names=["run"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bitmap = MarkedHashes(), known.value
        for ids, texts in _together(batches):
            run, of, start, end = sentence_runs(texts, hashes, least)
            cell = run & np.uint64(8 * len(bitmap) - 1)
            maybe = (bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            yield pa.RecordBatch.from_arrays([pa.array(run[maybe].view(np.int64)), pa.array(np.array(ids, np.int64)[of[maybe]]),
                                              pa.array(start[maybe].astype(np.int32)), pa.array(end[maybe].astype(np.int32))], schema=_RUN)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col).where("id is not null")
    # Most runs occur once.  So only the hashes are counted first, and then the places of those are
    # written that the bitmap of the repeated ones lets through.
    repeated = stored(texts.select(text_col).mapInArrow(hash_only, "run long").groupBy("run").count().where("count > 1"),
                      "repeated-runs")
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(repeated))
    runs = stored(texts.mapInArrow(find, "run long, id long, start int, end int"), "sentence-runs")
    # All rows of a run meet in one task to be ranked, but for the few runs that very many rows hold:
    # these are compared with their first place before, and then dealt by their own places.
    total = repeated.agg(F.sum("count")).first()[0] or 0
    often = [r.run for r in repeated.where(F.col("count") * _OFTEN > total).select("run").collect()]
    first = runs.where(F.col("run").isin(often)).groupBy("run").agg(F.min(F.struct("id", "start")).alias("first"))
    compared = (runs.join(F.broadcast(first), "run", "left")
                .select("run", "id", "start", "end", (F.struct("id", "start") != F.col("first")).alias("later")))
    dealt = F.when(F.col("later").isNotNull(), F.xxhash64("id", "start"))
    place = F.rank().over(Window.partitionBy("run", dealt).orderBy("id", "start"))
    later = compared.withColumn("place", place).where("coalesce(later, place > 1)")
    return later.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def drop_repeated_passages(docs: DataFrame, least: int = RUN_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of every text and add ``n_removed``, the words cut.

    All columns are returned.  Null texts stay null, and texts without repeats stay as
    they are.  Of rows that share an
    id, the later repeat the first and are cut alike.
    """
    found = stored(repeated_passages(docs, least, id_col, text_col), "repeated-passages")

    @F.pandas_udf("text string, n_removed long")
    def cut(texts, ranges):
        import pandas as pd

        out = []
        for text, spans in zip(texts, ranges):
            if text is None or spans is None:
                out.append((text, 0))
                continue
            words = _WORD.findall(text)
            keep = np.ones(len(words), bool)
            for span in spans:
                keep[span["start"]:span["end"]] = False
            lead = text[:len(text) - sum(map(len, words))]
            out.append((lead + "".join(w for w, k in zip(words, keep) if k), int((~keep).sum())))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    known = docs.join(found.select(F.col("id").alias("_of"), F.col("ranges").alias("_ranges")),
                      F.col(id_col) == F.col("_of"), "left")
    return (known.withColumn("_cut", cut(F.col(text_col), F.col("_ranges")))
            .withColumn(text_col, F.col("_cut.text")).withColumn("n_removed", F.col("_cut.n_removed"))
            .select(*docs.columns, "n_removed"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table."""
    return drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
