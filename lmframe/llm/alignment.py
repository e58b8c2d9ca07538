"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so each gives a rising list of the byte offsets at
which its tokens end.  The offsets in both lists are found by a galloping search: the
shorter list drives, and each of its offsets is looked for in the longer one in steps
that double, then by halving the last step.  The common offsets cut both token lists
into groups that cover equal bytes; the differences of the positions found give, for
each token, the range of tokens on the other side that overlap it.  Two tokens that end
together are linked; on request, all that overlap are.

How often two token ids are linked in the whole corpus tells which token of one
vocabulary stands for a token of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.bpe import byte_letters
from lmframe.llm.common import batched, built_once, join_counted, rows, stored, worker_state
from lmframe.sources.tables import read_table

#: How the byte-level tokenizer divides a text.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Every so many offsets of the driving list, a search begins; the others continue from there.
STRIDE = 32
#: Characters of the texts that are aligned together.
TOGETHER = 200_000
#: Id pairs whose counts are broadcast, at most: the frequent ones.
FREQUENT_PAIRS = 100_000

_ALIGNED = pa.schema([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups_sha256", pa.string()), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())),
                      ("times", pa.list_(pa.int32()))])
_ALIGNED_DDL = ("id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, "
                "times array<int>")


def gallop(wanted: np.ndarray, among: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value, the first position in rising ``among`` that isn't below it.

    ``start`` has a position for each value at or before the result.  All values step
    ahead together, in steps that double, until each has passed its place.
    """
    low, step = start - 1, np.ones(len(wanted), np.int64)  # among[low] < wanted always holds
    moving = np.arange(len(wanted))
    while len(moving):
        ahead = low[moving] + step[moving]
        moving = moving[(ahead < len(among)) & (among[np.minimum(ahead, len(among) - 1)] < wanted[moving])]
        low[moving] += step[moving]
        step[moving] *= 2
    high = np.minimum(low + step, len(among))
    while (apart := high - low > 1).any():
        middle = (low + high) // 2
        below = apart & (among[np.minimum(middle, len(among) - 1)] < wanted)
        low, high = np.where(below, middle, low), np.where(apart & ~below, middle, high)
    return high


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compare two lists of rising end offsets that end alike.

    Returns the positions in ``a`` and in ``b`` of the offsets that both hold, and then
    the positions in ``a`` and in ``b`` of every two tokens that share a byte.
    """
    if len(a) > len(b):
        last_b, last_a, of_b, of_a = overlaps(b, a)
        return last_a, last_b, of_a, of_b
    anchors = gallop(a[::STRIDE], b, np.zeros(len(a[::STRIDE]), np.int64))
    last = gallop(a, b, np.repeat(anchors, STRIDE)[:len(a)])
    same = b[last] == a
    # A token meets those of the longer list from where the one before it ended.
    first = np.concatenate([[0], (last + same)[:-1]])
    met = last - first + 1
    into = np.cumsum(met)
    return (np.flatnonzero(same), last[same], np.repeat(np.arange(len(a)), met),
            np.arange(into[-1]) + np.repeat(first - into + met, met))


class TokenizerPair:
    """A byte-level tokenizer (``tokenizer.json`` text) beside a sentence-piece model."""

    def __init__(self, byte_level: str, pieces: bytes, overlapping: bool = False) -> None:
        self.overlapping = overlapping
        spec = json.loads(byte_level)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        first = _table(ranks.items())
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.second.get_piece_size())
        self.second_bytes = _table((bytes([int(self.second.id_to_piece(i)[3:-1], 16)]) if self.second.is_byte(i)
                                    else self.second.id_to_piece(i).replace("▁", " ").encode(), i) for i in ids)
        self.first_sizes, self.second_sizes = (np.array([len(x) for x in table]) for table in (first, self.second_bytes))
        # How each token is written in the description of the groups, within and at the end of a group's part.
        self.written = [f"{i}{mark}".encode() for marks, table in ((",|", first), (",;", self.second_bytes))
                        for i in range(len(table)) for mark in marks]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none where the second doesn't keep the bytes of the text.

        A byte-level tokenizer always keeps them.
        """
        ids = self.second.encode(text, num_threads=1) if text else []
        if not ids or b"".join(map(self.second_bytes.__getitem__, ids)) != (" " + text).encode():
            return [], []
        return self.first.encode_ordinary(" " + text), ids

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: numbers of tokens and of groups, digest of the groups, and linked ids.

        The texts are aligned as one: each end of a text is common to both lists.
        """
        found = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(ids[i]) for ids in found]) for i in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(ids[i] for ids in found), np.int64, n.sum()) for i, n in ((0, n_a), (1, n_b)))
        if not len(a):
            yield from ((0, 0, 0, "", [], [], []) for _ in texts)
            return
        last_a, last_b, of_a, of_b = overlaps(np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b]))
        if not self.overlapping:
            of_a, of_b = last_a, last_b
        doc = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(doc[last_a], minlength=len(texts))
        written = self.described(a, b, last_a, last_b)
        size_a, size_b = len(self.first_sizes), len(self.second_sizes)
        pairs, times = np.unique((doc[of_a] * size_a + a[of_a]) * size_b + b[of_b], return_counts=True)
        linked_a, linked_b = pairs // size_b % size_a, pairs % size_b
        bounds = np.searchsorted(pairs // size_b // size_a, np.arange(len(texts) + 1))
        start = 0
        for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
            end = start + int(n_a[i] + n_b[i])
            digest = hashlib.sha256(b"".join(written[start:end])[:-1]).hexdigest() if end > start else ""
            yield int(n_a[i]), int(n_b[i]), int(n_groups[i]), digest, linked_a[low:high], linked_b[low:high], times[low:high]
            start = end

    def described(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[bytes]:
        """The groups in parts that join to ``a1,a2|b1;a3|b2,b3;``, with decimal ids."""
        end_a, end_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        end_a[last_a], end_b[last_b] = 1, 1
        # Tokens of the other list that stand before each token: those of the groups before, or up to its own.
        before_a = np.concatenate([[0], last_b + 1])[np.cumsum(end_a) - end_a]
        before_b = (last_a + 1)[np.cumsum(end_b) - end_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a] = 2 * a + end_a
        order[np.arange(len(b)) + before_b] = 2 * (len(self.first_sizes) + b) + end_b
        return list(map(self.written.__getitem__, order.tolist()))


def _table(tokens: Iterable[tuple[bytes, int]]) -> list[bytes]:
    """Token bytes by id."""
    known = {i: token for token, i in tokens}
    return [known.get(i, b"") for i in range(max(known) + 1)]


def pair_state(spark: SparkSession, byte_level: str | None = None, pieces: str | None = None,
               overlapping: bool = False) -> Broadcast:
    """Send two vocabulary files to all tasks, and which tokens are linked.

    By default these are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = lambda given, name: Path(given or os.path.join(os.environ["TOKENIZER_DIR"], name))
    return worker_state(spark, byte_level=path(byte_level, "byte_bpe_50k.json").read_text(),
                        pieces=path(pieces, "piece_bpe_32k.model").read_bytes(), overlapping=overlapping)


def _align(state: Broadcast):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = built_once(state, lambda s: TokenizerPair(**s))

        def aligned() -> Iterator[tuple]:
            ids, texts, size = [], [], 0
            for id_, text in rows(batches):
                ids.append(id_)
                texts.append(text or "")
                size += len(texts[-1])
                if size > TOGETHER:
                    yield from ((i, *row) for i, row in zip(ids, pair.align(texts)))
                    ids, texts, size = [], [], 0
            yield from ((i, *row) for i, row in zip(ids, pair.align(texts)))

        yield from batched(aligned(), _ALIGNED, 200)

    return align


def align_texts(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                text_col: str = "text", overlapping: bool = False) -> DataFrame:
    """Tokens of each text by both tokenizers, and the token ids that are linked.

    Returns one row per input row: ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups_sha256`` (over ``a1,a2|b1;a3|b2,b3``), and the arrays ``a``, ``b`` and
    ``times``: each pair of linked ids once, with its number of links in the text.  Tokens
    that end at the same byte are linked, or with ``overlapping`` all that share a byte.  The
    byte-level tokenizer sees the text after a space, which the other adds by itself.
    Special tokens written in a text are plain text.  Null and empty texts, and those whose
    bytes a tokenizer changes, have no tokens.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_align(pair_state(docs.sparkSession, byte_level, pieces, overlapping)), _ALIGNED_DDL))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links and texts of each id pair over all texts: ``(a, b, count, n, best)``.

    ``best`` is true for the pairs with the highest count of their ``b``, ties included.
    """
    counts = stored(aligned.select(F.explode(F.arrays_zip("a", "b", "times")).alias("p")).groupBy("p.a", "p.b")
                    .agg(F.sum("p.times").alias("count"), F.count("*").alias("n")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", "n", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per row of ``aligned``, by its column ``row``: ``n_links``, ``n_best`` and ``count_sum``."""
    pair = F.struct("a", "b").alias("pair")
    links = (aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("p"))
             .select("row", F.struct("p.a", "p.b").alias("pair"), "p.times"))
    known = join_counted(links, stored(counts.select(pair, "count", "n", "best"), "best-pairs"), "pair", FREQUENT_PAIRS)
    return known.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.expr("if(best, times, 0)")).alias("n_best"),
                                    F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def aligned_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", overlapping: bool = False) -> DataFrame:
    """How the tokens of each text align, and how typical its links are of the corpus.

    Returns one row per input row: ``<id>``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the token most often linked with that piece), ``count_sum`` (over
    the links, how often their ids are linked in all texts) and ``groups_sha256``.  Links
    are those of :func:`align_texts`.  Texts
    without tokens have zeros and an empty digest; repeated rows count again.
    """
    aligned = stored(align_texts(docs, byte_level, pieces, id_col, text_col, overlapping)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    scores = score_links(aligned, pair_counts(aligned))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return aligned.join(scores, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", number("n_links"), number("n_best"), number("count_sum"),
        "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over the whole ``documents`` table."""
    return aligned_tokens(read_table(spark, folder, "documents"))
