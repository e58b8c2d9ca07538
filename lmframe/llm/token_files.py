"""Token ids of a corpus in Simple-8b files.

Each 64-bit word holds a 4-bit selector and 60 bits of payload: 1 to 60 numbers, all of
the width that the selector names.  The numbers are ranks of token ids by frequency in
their block, so common ids take few bits; the widest selector is the escape for rare ids.

A file is a sequence of blocks, one for some hundred documents in ascending order of
id.  A block is

* ``TOK8`` and the size of the rest in bytes,
* the number of documents, distinct ids, and words,
* the document ids (signed 64-bit),
* the offset of each document's first id from the block's first, so that a reader can
  take out one document,
* the distinct ids, most frequent first,
* the words (unsigned 64-bit), and a line feed.

Other numbers are unsigned 32-bit, and all are little-endian.  Spark's text writer puts
the blocks into files, so they can lie in any store that Spark reaches, and a task that
is repeated leaves no torn file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmframe.llm.bpe import byte_letters
from lmframe.llm.common import batched, built_once, rows, stored, worker_state
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table

#: Ids per word for each selector, from 0 on; the width of an id is 60 over it.
PACKED = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_MAGIC = b"TOK8"
#: Characters after which a block ends with the text that reaches them, and blocks in a file at most.
BLOCK_CHARACTERS, FILE_BLOCKS = 1_000_000, 32
#: Characters after which the texts read so far are encoded, so that a word is looked up once for many texts.
ENCODED_CHARACTERS = 8_000_000
#: Words that a worker remembers, the letters of a plain word, and the marks that may follow it.
_REMEMBERED = 800_000
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_MARKS = ".,;:!?*#$%&"


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words (unsigned 64-bit) of ids below 2**60."""
    n = len(ids)
    if not n:
        return np.empty(0, "<u8")
    selector = np.full(n, len(PACKED) - 1, np.int8)
    for s in range(len(PACKED) - 2, -1, -1):
        count = PACKED[s]
        if count > n:
            continue
        large = np.zeros(n + 1, np.int32)
        np.cumsum(ids >> (60 // count) != 0, out=large[1:])
        fits = large[count:] == large[:-count]
        if not fits.any():
            break
        np.putmask(selector[:len(fits)], fits, s)
    following = (np.arange(n) + np.array(PACKED).take(selector)).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts, ids = np.array(starts), ids.astype(np.uint64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        mine, width = np.flatnonzero(chosen == s), 60 // PACKED[s]
        for i in range(PACKED[s]):
            words[mine] |= ids[starts[mine] + i] << np.uint64(i * width)
    return words.astype("<u8")


def unpack(words: np.ndarray) -> np.ndarray:
    """Ids (unsigned 64-bit) of Simple-8b words."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array(PACKED)[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for s in np.unique(chosen):
        mine, width = np.flatnonzero(chosen == s), 60 // PACKED[s]
        mask = np.uint64((1 << width) - 1)
        for i in range(PACKED[s]):
            ids[starts[mine] + i] = (words[mine] >> np.uint64(i * width)) & mask
    return ids


def block(documents: list[tuple[int, np.ndarray]]) -> bytes:
    """One block of a token file from ``(id, token ids)`` pairs."""
    counts = np.array([len(ids) for _, ids in documents])
    ids = np.concatenate([ids for _, ids in documents])
    uses = np.bincount(ids)
    ranked = np.argsort(-uses, kind="stable")[:np.count_nonzero(uses)]
    rank = np.zeros(len(uses), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    words = pack(rank[ids])
    rest = (struct.pack("<3I", len(documents), len(ranked), len(words))
            + np.array([i for i, _ in documents], "<i8").tobytes()
            + (np.cumsum(counts) - counts).astype("<u4").tobytes() + ranked.astype("<u4").tobytes() + words.tobytes())
    return _MAGIC + struct.pack("<I", len(rest)) + rest


def read_blocks(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The ``(id, token ids)`` pairs of a token file."""
    at = 0
    while at < len(content):
        if content[at:at + 4] != _MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        size, n, distinct, words = struct.unpack_from("<4I", content, at + 4)
        documents = np.frombuffer(content, "<i8", n, at + 20)
        starts = np.frombuffer(content, "<u4", n, at + 20 + 8 * n)
        ranked = np.frombuffer(content, "<u4", distinct, at + 20 + 12 * n)
        ids = ranked[unpack(np.frombuffer(content, "<u8", words, at + 20 + 12 * n + 4 * distinct)).astype(np.int64)]
        yield from zip(documents.tolist(), np.split(ids, starts[1:]))
        at += 8 + size + 1


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once.

    For vocabularies that lower-case words and drop white space, so that words are encoded
    independently.  A plain word, Latin letters and then maybe punctuation, needs none of
    the library's preparation: its letters go straight to the model, many words at a time.
    """

    def __init__(self, model: str, end: int) -> None:
        self.library = Tokenizer.from_str(model)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = Tokenizer(self.library.model)
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self.end = np.array([end], "<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text and the end id; the distinct words of all texts are encoded together."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found = self._words(words.dictionary).take(words.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[split.offsets.to_numpy()] // 4
        ids = np.frombuffer(found.buffers()[2] or b"", "<u4", ends[-1])
        return [np.concatenate([ids[a:b], self.end]) for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of words, as bytes: those of the letters of a plain word, then those of its marks."""
        core = pc.utf8_rtrim(words, characters=_MARKS)
        plain = pc.match_substring_regex(core, f"^[{_LETTERS}]+$")
        parts = (pc.if_else(plain, pc.utf8_lower(core), words),
                 pc.if_else(plain, pc.utf8_ltrim(words, characters=_LETTERS), pa.scalar("", words.type)))
        ids = []
        for part in map(pa.Array.dictionary_encode, parts):
            ids.append(pa.array(self._ids(part.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(part.indices))
        return pc.binary_join_element_wise(*ids, pa.scalar(b"", pa.large_binary()))

    def _ids(self, parts: list[str]) -> list[bytes]:
        found = list(map(self.known.get, parts))
        new = [i for i, ids in enumerate(found) if ids is None]
        plain = [i for i in new if parts[i].isalpha() and (parts[i].isascii() or max(parts[i]) < "\u0100")]
        if plain:
            pieces = [parts[i] if parts[i].isascii() else parts[i].encode().decode("latin-1").translate(self.letters)
                      for i in plain]
            encoded = self.model.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            ends = np.cumsum(np.bincount(encoded.word_ids, minlength=len(plain)) * 4).tolist()
            ids = np.array(encoded.ids, "<u4").tobytes()
            for i, a, b in zip(plain, [0, *ends], ends):
                found[i] = ids[a:b]
        for i in new:
            if found[i] is None:
                found[i] = np.array(self.library.encode(parts[i], add_special_tokens=False).ids, "<u4").tobytes()
        self.known.update((parts[i], found[i]) for i in new[:max(0, _REMEMBERED - len(self.known))])
        return found


def _block_writer(state: Broadcast):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = built_once(state, lambda s: WordTokenizer(s["model"], s["end"]))

        def encoded() -> Iterator[tuple]:
            ids, texts, size = [], [], 0
            for id_, text in rows(batches):
                ids.append(id_)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= ENCODED_CHARACTERS:
                    yield from zip(ids, map(len, texts), tokenizer.encode(texts))
                    ids, texts, size = [], [], 0
            if ids:
                yield from zip(ids, map(len, texts), tokenizer.encode(texts))

        def blocks() -> Iterator[tuple]:
            held, size = [], 0
            for id_, length, ids in encoded():
                held.append((id_, ids))
                size += length
                if size >= BLOCK_CHARACTERS:
                    yield (block(held),)
                    held, size = [], 0
            if held:
                yield (block(held),)

        yield from batched(blocks(), pa.schema([("value", pa.binary())]), 8)

    return task


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode the texts and write their ids, each text's followed by ``end_id``.

    Files follow each other in ascending order of id, as do the documents in them.
    ``tokenizer`` names a file of the tokenizers library whose vocabulary drops white
    space (default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``).  Null texts are empty;
    rows without an id are not written.
    """
    spark = docs.sparkSession
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    state = worker_state(spark, model=Path(file).read_text(), end=end_id)
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    (texts.repartitionByRange(tasks, "id").sortWithinPartitions("id")
     .mapInArrow(_block_writer(state), "value binary")
     .select(F.col("value").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(path))


def read_token_files(spark: SparkSession, path: str, one: Callable, schema: pa.Schema, ddl: str) -> DataFrame:
    """Apply ``one(file, id, token ids)`` to each document of the files in ``path``."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((name, content) for batch in batches for i in range(batch.num_rows)
                 for name, content in zip(*(c.to_pylist() for c in batch.slice(i, 1).columns)))
        yield from batched((one(name, id_, ids) for name, content in files
                            for id_, ids in read_blocks(content)), schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(task, ddl)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of the files in ``path`` lies: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids
    as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    digest = lambda file, id_, ids: (file, id_, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
    found = stored(read_token_files(spark, path, digest, schema,
                                    "file string, doc_id long, n_tokens long, ids_crc32 long")
                   .withColumn("at", F.monotonically_increasing_id()), "token-index")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("first", "file")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("within", F.coalesce(within, F.lit(0))).join(F.broadcast(before), "file")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table to token files and index what they hold."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return token_file_index(spark, path)
