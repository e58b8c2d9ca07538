"""Exact byte-pair encoding with a backtracking encoder, and decoding.

The merge rules of byte-pair encoding fix one sequence of tokens for a text.  That
sequence is the only one in which every two neighbouring tokens are compatible:
encoding their joined bytes gives the same two tokens again.  So the encoder takes
the longest token at each position (all matches come from one Aho-Corasick scan),
checks it against the table of compatible pairs, and tries shorter tokens or steps
back where it fails.  Positions that failed are remembered, which keeps the work
linear in the length of the text.

Decoding looks each id up in a table of offsets into the joined token bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from lmframe.llm.common import batched, built_once, rows, worker_state
from lmframe.sources.tables import read_table

#: How byte-level tokenizers divide a text before encoding.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WIDE_SPACE = regex.compile(r" (?:\s|$)")
_WORD_STARTS = regex.compile(r"(?= \S)", regex.V1)
#: Encoded words that a worker remembers.
_REMEMBERED = 500_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _SpacedWords(dict):
    """Ids of words that follow a space."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < _REMEMBERED and len(word) < 64:
            self[word] = ids
        return ids


class BytePairCoder:
    """Encoder and decoder of one byte-level vocabulary (``tokenizer.json`` text)."""

    def __init__(self, model: str) -> None:
        spec = json.loads(model)
        self.letters = byte_letters()
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.matches = ahocorasick.Automaton()
        for token in self.ids.keys() - self.special.keys():
            self.matches.add_word(token, (len(token), token))
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.words = _SpacedWords(self.encode_word)
        byte_of = {letter: byte for byte, letter in self.letters.items()}
        table = {i: bytes(byte_of[c] for c in t) for t, i in self.ids.items() if t not in self.special}
        table |= {i: t.encode() for t, i in self.special.items()}
        parts = [table.get(i, b"") for i in range(max(table) + 1)]
        self.offsets = np.cumsum([0, *map(len, parts)])
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by applying the merge rules one by one."""
        tokens = list(text)
        while len(tokens) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == len(self.ranks):
                break
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
        return tokens

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` may follow ``before`` (empty at the start of a piece)."""
        pair = before, token
        known = self.compatible.get(pair)
        if known is None:
            known = self.merged(before + token) == [*([before] if before else []), token]
            if len(self.compatible) < 2 * _REMEMBERED:
                self.compatible[pair] = known
        return known

    def tokens(self, piece: str) -> list[str]:
        """Tokens of one piece, written in the letters of the vocabulary."""
        greedy = [token for _, (_, token) in self.matches.iter_long(piece)]
        if all(map(self.fits, ["", *greedy], greedy)):
            return greedy
        at: list[list[tuple[int, str]]] = [[] for _ in piece]
        for end, match in self.matches.iter(piece):  # shorter tokens come first
            at[end + 1 - match[0]].append(match)
        taken, start, end, failed = [""], 0, len(piece), set()
        while start < end:
            while at[start]:
                length, token = at[start].pop()
                if start + length not in failed and self.fits(taken[-1], token):
                    taken.append(token)
                    start += length
                    break
            else:
                failed.add(start)
                start -= len(taken.pop())
        return taken[1:]

    def encode_word(self, text: str) -> bytes:
        """Ids of a short text without special tokens, as little-endian 32-bit integers."""
        found = []
        for piece in _PIECES.findall(text):
            known = self.pieces.get(piece)
            if known is None:
                tokens = self.tokens(piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters))
                known = np.array([self.ids[t] for t in tokens], "<u4").tobytes()
                if len(self.pieces) < _REMEMBERED and len(piece) < 64:
                    self.pieces[piece] = known
            found.append(known)
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token written in the text is that token."""
        parts = self.split_special.split(text) if self.split_special else [text]
        found: list[bytes] = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            # A new piece begins at each space before another character, so words are
            # encoded with their leading space, each by itself.
            if _WIDE_SPACE.search(part):
                found.extend(map(self.encode_word, _WORD_STARTS.split(part)))
            else:
                first, *words = part.split(" ")
                found.append(self.encode_word(first))
                found.extend(map(self.words.__getitem__, words))
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special ones included."""
        if not len(ids):
            return ""
        start, length = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        into = np.cumsum(length)
        where = np.repeat(start - into + length, length) + np.arange(into[-1])
        return self.bytes[where].tobytes().decode("utf-8", "replace")


def coder_state(spark: SparkSession, tokenizer: str | None = None) -> Broadcast:
    """Send a vocabulary file to all tasks; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return worker_state(spark, model=Path(path).read_text())


def _with_coder(state: Broadcast, one: Callable, schema: pa.Schema):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = built_once(state, lambda settings: BytePairCoder(settings["model"]))
        yield from batched((one(coder, *row) for row in rows(batches)), schema, 200)

    return task


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of each text: ``<id>`` (long), ``n_tokens`` and ``ids`` (array of int).

    Null and empty texts have no tokens; repeated rows are encoded again.
    """
    schema = pa.schema([(id_col, pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def one(coder: BytePairCoder, id_: int, text: str | None) -> tuple:
        ids = coder.encode(text or "")
        return id_, len(ids), ids.astype(np.int32)

    return (docs.selectExpr(f"cast(`{id_col}` as long)", f"`{text_col}`")
            .mapInArrow(_with_coder(coder_state(docs.sparkSession, tokenizer), one, schema),
                        f"`{id_col}` long, n_tokens long, ids array<int>"))


def decode_ids(tokens: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: ``<id>`` and ``text``.  Null ids give an empty text."""
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])

    def one(coder: BytePairCoder, id_: int, ids: list[int] | None) -> tuple:
        return id_, coder.decode(np.array(ids or [], np.int64))

    return (tokens.selectExpr(f"cast(`{id_col}` as long)", f"`{ids_col}`")
            .mapInArrow(_with_coder(coder_state(tokens.sparkSession, tokenizer), one, schema),
                        f"`{id_col}` long, text string"))


def coding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode each text and return digests of both results.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over
    the decoded text in UTF-8.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])

    def one(coder: BytePairCoder, id_: int, text: str | None) -> tuple:
        ids = coder.encode(text or "")
        return (id_, len(ids), hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids.astype(np.int64)).encode()).hexdigest())

    return docs.select("doc_id", "text").mapInArrow(
        _with_coder(coder_state(docs.sparkSession, tokenizer), one, schema),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table."""
    return coding_digests(read_table(spark, folder, "documents"))
