"""Web archives (WARC 1.1) written from and read into tables.

Each record is a gzip member of its own, as the format asks, so a reader can begin at
any record.  A payload seen before is not stored again: its record is a ``revisit``
that names the first one.  The reader goes through a file in order, unpacks it bit by
bit, takes each record by its stated length and checks the digest of its block.

Spark's text writer puts the records into files: it ends each row with a byte of
choice, and the last byte of a gzip member below 16 MB is always zero.  The files hold
nothing but gzip members and can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.llm.common import batched, rows
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import read_table

#: Records in one file, at most: a file is read whole by one task.
FILE_RECORDS = 5_000
_RECORD = "urn:page:"
_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("payload", pa.binary())])
_READ_DDL = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
             "payload_digest string, payload binary")


def base32_sha1(data: bytes) -> str:
    """SHA-1 digest in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as gzip members whose last byte is zero."""
    kind = "response" if refers_to is None else "revisit"
    block = b"" if kind == "revisit" else payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{_RECORD}{page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<{_RECORD}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"WARC-Payload-Digest": "sha1:" + base32_sha1(payload), "WARC-Block-Digest": "sha1:" + base32_sha1(block),
               "Payload-Length": len(payload), "Content-Type": "text/html", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    id is a response and the others revisit it.  A null html is an empty payload.  Rows
    without an id are not written.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    first = (pages.where(F.length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("digest").alias("of_digest"), "first_id"))
    known = pages.join(first, F.col("digest") == F.col("of_digest"), "left").select(
        "page_id", "url", "payload", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to"))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(((record(*row, date)[:-1],) for row in rows(batches)), pa.schema([("value", pa.binary())]), 200)

    (known.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_records(content: bytes, piece: int = 1 << 16) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file, gzipped by record.

    Raises ``ValueError`` where a record is cut short or its block digest differs.
    """
    at = 0
    while at < len(content):
        unzip, parts = zlib.decompressobj(31), []
        while not unzip.eof:
            if at >= len(content):
                raise ValueError("the last record is cut short")
            parts.append(unzip.decompress(content[at:at + piece]))
            at += piece
        at = min(at, len(content)) - len(unzip.unused_data)
        if not (data := b"".join(parts)):
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        if len(block) < int(fields["Content-Length"]) or rest[len(block):] != b"\r\n\r\n":
            raise ValueError(f"{fields['WARC-Record-ID']}: its length is not the one stated")
        if fields["WARC-Block-Digest"] != "sha1:" + base32_sha1(block):
            raise ValueError(f"{fields['WARC-Record-ID']}: its block does not match its digest")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, one row each.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` describe the
    full payload of either kind.
    """
    def number(uri: str | None) -> int | None:
        return int(uri[len(_RECORD) + 1:-1]) if uri else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (batch.column(0)[i].as_py() for batch in batches for i in range(batch.num_rows))
        yield from batched(((number(f["WARC-Record-ID"]), f.get("WARC-Target-URI"), f["WARC-Type"],
                             number(f.get("WARC-Refers-To")), int(f["Payload-Length"]),
                             f["WARC-Payload-Digest"].removeprefix("sha1:"),
                             block if f["WARC-Type"] == "response" else None)
                            for content in files for f, block in read_records(content)), _READ, 200)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _READ_DDL)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``pages`` table to archives and read them back."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
