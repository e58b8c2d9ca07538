"""Exact nearest neighbours of all rows of an index among themselves.

Comparing every row with every other costs rows x rows.  Most of it can be left out,
with the same results:

1. rows with equal vectors are equally far from everything, so one search serves them
   all, and only the ``k + 1`` smallest keys of each vector can be among the neighbours;
2. rows are placed in cells around centres.  A search of a row's own cell bounds how far
   its neighbours can be.  By the triangle inequality, a cell can't hold a nearer row if
   the distance to its centre exceeds the cell's radius by more than this bound;
3. the cells that are left pass by blocks of rows as in the search for other queries
   (``search_in_blocks``), so that a row is read once for each block and not for each cell.

Where the vectors form no groups, few cells can be left out, and the cost is that of
comparing all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmframe.operators.search import CANDIDATE, HELD_BYTES, _matrix, _topk_function, rank_candidates, search_in_blocks
from lmframe.sources.storage import fresh_path
from lmframe.sources.tables import write_table


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    vectors, centres = vectors.astype(np.float64), centres.astype(np.float64)
    squares = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", centres, centres)
    return np.sqrt(np.maximum(squares - 2 * vectors @ centres.T, 0))


def place_in_cells(rows: DataFrame, cell_rows: int = 1000, max_cells: int = 4096, block_bytes: int = 64 << 20,
                   dimension: int = 1024) -> tuple[DataFrame, np.ndarray, DataFrame]:
    """Place rows (``_id``, ``_v`` and others) in the cells of the centres nearest to them.

    Returns the rows with ``_cell`` and ``_block``, the centres, and one row per cell with
    its number of rows and of blocks, and the least and greatest distance from its centre.
    Centres are rows picked by a hash of their key, one for about ``cell_rows`` rows and
    ``max_cells`` at most.
    """
    spark = rows.sparkSession
    wanted = min(max_cells, math.ceil(rows.count() / cell_rows))
    picked = rows.orderBy(F.xxhash64("_id"), "_id").limit(wanted).select("_v").toArrow()
    centres = _matrix(picked.column("_v"), picked.num_rows)
    shared = spark.sparkContext.broadcast(centres)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
            away = _distances(_matrix(batch.column("_v"), batch.num_rows), shared.value)
            yield batch.append_column("_cell", pa.array(away.argmin(axis=1), pa.int32())).append_column(
                "_away", pa.array(away.min(axis=1)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", _cell int, _away double"
    placed = write_table(rows.mapInArrow(place, schema), fresh_path(spark, "placed_rows"))
    blocks = F.ceil(F.count("*") * dimension * 8 / block_bytes).cast("int")
    cells = write_table(placed.groupBy("_cell").agg(F.count("*").alias("n"), blocks.alias("blocks"), F.min("_away").alias("least"),
                                                    F.max("_away").alias("most")), fresh_path(spark, "cells"))
    block = F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int").alias("_block")
    placed = placed.join(F.broadcast(cells.select("_cell", "blocks")), "_cell").select(*rows.columns, "_cell", block)
    return placed, centres, cells


def search_own_blocks(placed: DataFrame, centres: np.ndarray, cells: DataFrame, k: int, chunk_cells: int = 1 << 20) -> DataFrame:
    """For each row marked ``_first``, the cells that may hold its ``k`` nearest rows, judged by its own block.

    Returns ``_qid``, ``_qv``, ``others`` (the cells, mostly with the own one) and ``bound``, a
    squared distance within which there are ``k`` rows (infinite where there are fewer).
    """
    size, least, most = np.zeros(len(centres), np.int64), np.full(len(centres), np.inf), np.full(len(centres), -np.inf)
    for cell in cells.collect():  # one row per centre at most
        size[cell["_cell"]], least[cell["_cell"]], most[cell["_cell"]] = cell["n"], cell["least"], cell["most"]
    shared = placed.sparkSession.sparkContext.broadcast((centres, size, least, most))
    nearest = _topk_function("squared_euclidean", False, chunk_cells, [])

    def search(block: pa.Table) -> pa.Table:
        centres, size, least, most = shared.value
        asked = block.filter(block.column("_first"))
        bound, reach, others = np.zeros(asked.num_rows), np.zeros(0), []
        if asked.num_rows:
            queries = pa.table({"_id": asked.column("_id"), "_v": asked.column("_v"), "_k": pa.array(np.full(asked.num_rows, k))})
            found = nearest(queries, block.to_batches())
            place = {qid: i for i, qid in enumerate(asked.column("_id").to_pylist())}
            rows = np.array([place[qid] for qid in found.column("_qid").to_pylist()])
            farthest = np.zeros(asked.num_rows)
            np.maximum.at(farthest, rows, found.column("_dist").to_numpy())
            vectors = _matrix(asked.column("_v"), asked.num_rows)
            away = _distances(vectors, centres)
            # Rounding of the distances grows with the length of the vectors.
            slack = 1e-6 * (np.linalg.norm(vectors, axis=1) + np.linalg.norm(centres, axis=1).max())
            for i, n in enumerate(np.bincount(rows, minlength=asked.num_rows)):
                if n == k:
                    bound[i] = math.sqrt(farthest[i])
                else:  # cells that hold enough rows, all of them within this distance
                    order = np.argsort(away[i] + most)
                    enough = np.searchsorted(np.cumsum(size[order]), k)
                    bound[i] = (away[i] + most)[order[enough]] if enough < len(order) else np.inf
            reach = bound + slack
            possible = np.maximum(away - most, least - away) <= reach[:, None]
            others = [np.flatnonzero(row & (size > 0)).tolist() for row in possible]
        return pa.table({"_qid": asked.column("_id"), "_qv": asked.column("_v"), "bound": pa.array(reach ** 2),
                         "others": pa.array(others, pa.list_(pa.int32()))})

    vector = placed.schema["_v"].dataType.simpleString()
    return placed.groupBy("_cell", "_block").applyInArrow(search, f"_qid long, _qv {vector}, bound double, others array<int>")


def nearest_of_all(index: DataFrame, k: int, key: str = "id", vector: str = "text_vector", result_key: str = "neighbor_id",
                   cell_rows: int = 1000, max_cells: int = 4096, block_bytes: int = 64 << 20, dimension: int = 1024,
                   chunk_cells: int = 1 << 20) -> DataFrame:
    """For every row of ``index``, the ``k`` other rows nearest to it by squared Euclidean distance.

    Returns ``key``, ``rank`` from 1, ``result_key`` and ``distance``; ties go to the smaller
    key.  Keys are unique, and vectors are of one length and finite.  There are fewer results
    where the index has at most ``k`` rows, and none for an empty one.
    """
    spark = index.sparkSession
    same = F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")).alias("_same")
    rows = index.select(F.col(key).cast("long").alias("_id"), F.col(vector).alias("_v"), same)
    copy = F.row_number().over(Window.partitionBy("_same").orderBy("_id"))
    different = write_table(rows.withColumn("_copy", copy).where(F.col("_copy") <= k + 1)
                            .select("_id", "_v", "_same", (F.col("_copy") == 1).alias("_first")), fresh_path(spark, "different_rows"))
    placed, centres, cells = place_in_cells(different.drop("_same"), cell_rows, max_cells, block_bytes, dimension)
    own = write_table(search_own_blocks(placed, centres, cells, k + 1, chunk_cells), fresh_path(spark, "own_blocks"))

    asked = own.select(F.col("_qid").alias("_id"), F.col("_qv").alias("_v"), F.lit(k + 1).cast("long").alias("_k"),
                       F.col("bound").alias("_bound"), F.col("others").alias("_cells"))
    near = search_in_blocks(asked, placed.select("_id", "_v", "_cell", F.col("_block").alias("_sub")),
                            _topk_function("squared_euclidean", False, chunk_cells, []), CANDIDATE, n_queries=own.count(),
                            n_rows=different.count(), max_k=k + 1, dimension=dimension, held_bytes=min(block_bytes, HELD_BYTES))
    best = rank_candidates(near, "squared_euclidean", "_id", "_near", [], k + 1)
    answers = (best.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("distance", "_near"))).alias("near"))
               .join(different.where("_first").select("_id", "_same"), "_id").select("_same", "near"))
    others = F.slice(F.filter("near", lambda n: n["_near"] != F.col("_id")), 1, k)
    return (rows.select("_id", "_same").join(answers, "_same").select("_id", F.posexplode(others).alias("rank", "near"))
            .select(F.col("_id").alias(key), (F.col("rank") + 1).alias("rank"), F.col("near._near").alias(result_key),
                    F.col("near.distance").alias("distance")))
