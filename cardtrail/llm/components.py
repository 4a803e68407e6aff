"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from cardtrail.llm.shared import saved


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``) but the smallest of its component.

    ``component`` is the smallest node reachable. Each pass points the larger
    neighbours of every node, then the smaller ones, at the smallest it knows;
    passes grow with the logarithm of the longest chain. Edges stay in Spark,
    and the join on a node with very many neighbours can be split at run time.
    """
    def tidy(e: DataFrame) -> DataFrame:
        return saved(e.filter("u != v").distinct(), "edges")

    def mark(e: DataFrame):
        return e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

    now = tidy(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    seen = mark(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = tidy(rest.unionByName(lowest.withColumnRenamed("m", "v")))
        before, seen = seen, mark(now)
        if seen == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` items over the links ``a[k] - b[k]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
