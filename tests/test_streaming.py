"""Streaming jobs: micro-batch boundaries, restarts and replays do not change results."""

from __future__ import annotations

import shutil

from lmframe.operators import index as ix
from lmframe.operators.mail import current_state
from lmframe.sources.tables import read_table
from lmframe.streaming import jobs
from tests.util import rows


def _split(spark, source_dir, name, target, parts):
    """Write table ``name`` as ``parts`` files in ``target``; return their paths."""
    df = read_table(spark, source_dir, name)
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        path = f"{target}/stage-{i}"
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _deliver(paths, feed_dir, name, start=0):
    """Move written files into the feed folder under the feed's name."""
    import glob
    import os

    os.makedirs(feed_dir, exist_ok=True)
    for i, path in enumerate(paths):
        for f in glob.glob(f"{path}/*.parquet"):
            shutil.copy(f, f"{feed_dir}/{name}-{start + i:03d}.parquet")


def test_mail_ingest_equals_batch_state(spark, sf0001, workdir):
    pieces = _split(spark, sf0001, "mail_messages", f"{workdir}/pieces", 4)
    feed = f"{workdir}/feed"
    _deliver(pieces[:2], feed, "mail_messages")
    jobs.mail_ingest(spark, feed, f"{workdir}/sink", files_per_batch=1)
    _deliver(pieces[2:], feed, "mail_messages", start=2)
    _deliver(pieces[:1], feed, "mail_messages", start=10)  # a replayed file
    table = jobs.mail_ingest(spark, feed, f"{workdir}/sink", files_per_batch=1)
    want = current_state(read_table(spark, sf0001, "mail_messages"), with_revision_count=False)
    assert rows(table.read().collect()) == rows(want.collect())
    again = jobs.mail_ingest(spark, feed, f"{workdir}/sink")
    assert rows(again.read().collect()) == rows(want.collect())


def test_index_stream_equals_batch_upsert(spark, sf0001, workdir):
    pieces = _split(spark, sf0001, "index_batches", f"{workdir}/pieces", 3)
    feed = f"{workdir}/feed"
    _deliver(pieces[:1], feed, "index_batches")
    jobs.upsert_index(spark, feed, f"{workdir}/idx", files_per_batch=1)
    _deliver(pieces[1:], feed, "index_batches", start=1)
    streamed = jobs.upsert_index(spark, feed, f"{workdir}/idx", files_per_batch=1)
    batch = ix.VectorIndex.create(spark, f"{workdir}/batch")
    batch.upsert(read_table(spark, sf0001, "index_batches"))
    assert rows(streamed.rows().collect()) == rows(batch.rows().collect())
    quarantined = spark.read.parquet(f"{workdir}/idx/quarantine").count()
    assert quarantined == ix.conform_rows(read_table(spark, sf0001, "index_batches")) \
        .where("error is not null").count()
