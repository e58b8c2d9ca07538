"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmframe.llm.common import join_counted, stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index reachable from each of ``n`` points over the links ``(a, b)``."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``(id, component)``.

    ``links`` has the columns ``a`` and ``b``.  Alternates two steps until nothing
    changes: link every larger neighbour of an id to its smallest neighbour, then
    every smaller one.  Each step is one aggregation and one join on ids; the number
    of links never grows, and each state is written before the next begins.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("count_if(a = b)")).first()
        if now == state:
            return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct())
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
        # The smallest id of a large component has most of the links.
        links = (join_counted(both.where("b > a"), lowest, "a", total=2 * now[0]).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(lowest, "a").select(
            F.explode(F.expr("if(b = low, array(struct(a, low)), array(struct(b as a, low)))")).alias("link")).select(
            F.col("link.a").alias("a"), F.col("link.low").alias("b")).distinct()
        links = stored(links, "links")
