"""Nearest neighbours of all rows among themselves, against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lmframe.operators import neighbours

DDL = "id long, text_vector array<float>"


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame([(3 * i, v.tolist()) for i, v in enumerate(vectors)], DDL)


def by_hand(vectors: np.ndarray, k: int) -> list[tuple]:
    vectors, found = vectors.astype(np.float32).astype(float), []
    for i, v in enumerate(vectors):
        away = ((vectors - v) ** 2).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(len(vectors)), away)) if j != i][:k]
        found += [(3 * i, rank, 3 * int(j), round(float(away[j]), 6)) for rank, j in enumerate(order, 1)]
    return found


def grouped(rng: np.random.Generator, groups: int, n: int) -> np.ndarray:
    """Made-up vectors in groups far apart, at whole steps so that distances tie."""
    return np.repeat(rng.integers(-1000, 1000, (groups, 6)), n, axis=0) + rng.integers(0, 4, (groups * n, 6)).astype(float)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_neighbours_equal_brute_force(spark, block_bytes):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([grouped(rng, 12, 25), np.full((90, 6), 7.0), rng.normal(size=(40, 6)), np.zeros((1, 6))])
    rng.shuffle(vectors)
    got = neighbours.nearest_of_all(table(spark, vectors), 5, cell_rows=20, block_bytes=block_bytes, dimension=6)
    assert got.columns == ["id", "rank", "neighbor_id", "distance"]
    assert sorted((*r[:3], round(r.distance, 6)) for r in got.collect()) == by_hand(vectors, 5)


@pytest.mark.parametrize("n", [0, 1, 4])
def test_neighbours_in_small_indexes(spark, n):
    vectors = np.arange(n * 6.0).reshape(n, 6)
    got = neighbours.nearest_of_all(table(spark, vectors), 5, cell_rows=2, dimension=6)
    assert sorted((*r[:3], round(r.distance, 6)) for r in got.collect()) == by_hand(vectors, 5)


def test_most_cells_are_left_out(spark):
    rows = table(spark, grouped(np.random.default_rng(5), 30, 40)).select(
        F.col("id").alias("_id"), F.col("text_vector").alias("_v"), F.lit(True).alias("_first"))
    placed, centres, cells = neighbours.place_in_cells(rows, cell_rows=20, dimension=6)
    searched = neighbours.search_own_blocks(placed, centres, cells, 6).select("_qid", F.explode("others").alias("_cell"))
    pairs = searched.join(cells, "_cell").agg(F.sum("n")).first()[0]
    assert pairs < 0.15 * rows.count() ** 2
