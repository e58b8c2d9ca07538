"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.sources.storage import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return a reader of the files.

    Cuts the lineage of a long job: a lost executor costs the running stage,
    not the work before it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(df: DataFrame, lookup: DataFrame, key: str, most: int = 1000, total: int | None = None) -> DataFrame:
    """Join each row of ``df`` with the row that ``lookup`` has for its key.

    ``lookup`` has one row per key and, in column ``n``, how many rows of ``df`` hold it.
    Keys of more than one row in ``most`` would meet in few tasks; there are at most
    ``most`` of them, so they are broadcast, and only the others are shuffled.  ``df`` is
    read twice; rows whose key isn't in ``lookup`` are left out.  ``total`` is the sum of ``n``,
    where it is known.
    """
    if total is None:
        total = lookup.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(lookup.where(F.col("n") * most > total))
    seldom = df.join(often.select(key), key, "left_anti").join(lookup.where(F.col("n") * most <= total), key)
    return df.join(often, key).unionByName(seldom).drop("n")


def worker_state(spark: SparkSession, **settings) -> Broadcast:
    """Broadcast settings of fixed size from which tasks build their tables."""
    return spark.sparkContext.broadcast(dict(settings))


def built_once(state: Broadcast, build: Callable[[dict], object]) -> object:
    """The object that ``build`` makes from broadcast settings, once per Python worker.

    A worker keeps a broadcast value for all tasks that it runs, so tables and
    caches kept with it are not built anew for each task.
    """
    settings = state.value
    if "built" not in settings:
        settings["built"] = build(settings)
    return settings["built"]


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, some at a time, so that long texts don't pile up."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part.column(i).to_pylist() for i in range(part.num_columns)))


def batched(values: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` rows made from tuples in the order of ``schema``."""
    held: list[tuple] = []
    for value in values:
        held.append(value)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(values: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, type=field.type)
                                       for column, field in zip(zip(*values), schema)], schema=schema)
