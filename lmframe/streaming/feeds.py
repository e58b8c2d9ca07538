"""Reading feeds as streams and running jobs to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lmframe.sources.schemas import TABLE_SCHEMAS


def read_feed(spark: SparkSession, folder: str, name: str,
              files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of its Parquet files.

    Tables named ``<name>*.parquet`` under ``folder``, each a file or a folder of
    part files, are the feed; new files arriving there are picked up by later
    micro-batches.
    ``files_per_batch`` bounds the files read per micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    ``handle(batch, batch_id)`` runs once per micro-batch.  Starting again
    with the same ``checkpoint`` resumes after the last committed batch.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
