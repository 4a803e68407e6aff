"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are sorted by one random projection and cut into blocks of equal size.
Similar vectors lie close on every projection, so only blocks within a window of
each other are compared. Blocks grow with the table, so that no vector is sent to
many more tasks in a large table than in a small one; inside a task, runs of the
blocks are held against the same window. Two vectors collide on a projection when one lies in a
window around the other; pairs with enough collisions are verified by their
cosine. How many collisions are enough follows from the wanted recall at the
similarity bound.

Pairs never leave their task: it returns how many partners each vector has, and
links that join the similar ones into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.components import connected, labels
from cardtrail.llm.shared import ranked, saved
from cardtrail.session import ship_package
from cardtrail.sources.tables import read_table

PROJECTIONS = 16
RECALL = 0.9999  # of pairs exactly at the bound; closer pairs are found more surely
BLOCKS = 16  # that a table is cut into, within the sizes below
LEAST, MOST = 2048, 131_072  # vectors in a block; two blocks fit into a task's memory
ROWS, COLUMNS = 256, 2048  # vectors compared at once


def projections(size: int, count: int, seed: int = 42) -> np.ndarray:
    """Random unit directions as columns, perpendicular as far as the dimensions go."""
    rng = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, min(size, count))))[0] for _ in range(-(-count // size))], axis=1)[:, :count]


def collision_rule(size: int, cosine: float) -> tuple[float, int, float]:
    """Half width of a window, collisions wanted, half width that no similar pair leaves on one projection."""
    spread = sqrt(2 - 2 * cosine) / sqrt(size)  # of the difference of two vectors at the bound
    hit = erf(2 / sqrt(2))
    chance = lambda least: sum(comb(PROJECTIONS, k) * hit ** k * (1 - hit) ** (PROJECTIONS - k) for k in range(least, PROJECTIONS + 1))
    return 2 * spread, max(k for k in range(PROJECTIONS + 1) if chance(k) >= RECALL), 4.5 * spread


def similar(a: np.ndarray, b: np.ndarray, directions: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and in ``b`` of similar vectors, run by run."""
    width, enough, reach = collision_rule(a.shape[1], cosine)
    pa_, pb = (a @ directions).astype(np.float32), (b @ directions).astype(np.float32)
    rows, columns = np.argsort(pa_[:, 0], kind="stable"), np.argsort(pb[:, 0], kind="stable")
    runs = [columns[first:first + COLUMNS] for first in range(0, len(b), COLUMNS)]
    for start in range(0, len(a), ROWS):
        x = rows[start:start + ROWS]
        for y in runs:
            if pb[y[0], 0] - pa_[x[-1], 0] > reach or pa_[x[0], 0] - pb[y[-1], 0] > reach:
                continue
            hits = np.zeros((len(x), len(y)), dtype=np.uint8)
            for k in range(PROJECTIONS):
                hits += np.abs(pa_[x, k, None] - pb[None, y, k]) <= np.float32(width)
            passed = hits >= enough
            if passed.any():
                i, j = np.nonzero(passed & (a[x] @ b[y].T >= cosine))
                yield x[i], y[j]


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` for rows of ``vec_id, embedding``.

    ``n_links`` counts other vectors with at least this cosine, ``component_id``
    is the smallest vec_id reachable over them. Vectors that are null, zero,
    hold null or non-finite numbers, or differ in length from most link with nothing.
    """
    ship_package(vectors.sparkSession)
    size = vectors.groupBy(F.size("embedding").alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    size = size["n"]
    directions = projections(size, PROJECTIONS)
    reach = collision_rule(size, cosine)[2]
    number = vectors.schema["embedding"].dataType.elementType.simpleString()  # vectors travel as they are stored
    stored = np.dtype(np.float32 if number == "float" else np.float64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(), batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            norm = np.linalg.norm(rows.astype(np.float64), axis=1)
            good = np.isfinite(norm) & (norm > 0)
            unit = rows[good].astype(np.float64) / norm[good, None]
            yield pa.RecordBatch.from_arrays([pa.array(ids[good]), pa.array([x.tobytes() for x in rows[good].astype(stored)], pa.binary()), pa.array(unit @ directions[:, 0])],
                                             names=["vec_id", "vector", "at"])

    whole = vectors.filter((F.size("embedding") == size) & F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    placed = saved(ranked(whole.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if number == "float" else "array<double>")).mapInArrow(project, "vec_id long, vector binary, at double"),
                          ["at", "vec_id"]), "vectors")
    block = min(MOST, max(LEAST, -(-placed.count() // BLOCKS)))
    placed = placed.withColumn("block", F.floor(F.col("rank") / block))
    ends = placed.groupBy("block").agg(F.min("at").alias("low"), F.max("at").alias("high")).orderBy("block").toPandas()  # a row for each block
    last = np.searchsorted(ends["low"].to_numpy(), ends["high"].to_numpy() + reach, side="right") - 1
    first = np.searchsorted(ends["high"].to_numpy(), ends["low"].to_numpy() - reach, side="left")
    spans = placed.sparkSession.createDataFrame(pd.DataFrame({"block": ends["block"], "first": first, "last": last}), "block long, first long, last long")
    # Each block meets itself and the blocks in reach after it.
    spread = placed.join(F.broadcast(spans), "block")
    one = spread.withColumn("other", F.explode(F.sequence("block", "last"))).select(F.col("block").alias("a"), F.col("other").alias("b"), F.lit(0).alias("side"), "vec_id", "vector")
    two = spread.filter("first < block").withColumn("other", F.explode(F.sequence(F.col("first"), F.col("block") - 1))).select(
        F.col("other").alias("a"), F.col("block").alias("b"), F.lit(1).alias("side"), "vec_id", "vector")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, unit = rows["vec_id"].to_numpy(), np.frombuffer(b"".join(rows["vector"]), dtype=stored).reshape(-1, size).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        left = np.flatnonzero(rows["side"] == 0)
        right = left if rows["a"].iloc[0] == rows["b"].iloc[0] else np.flatnonzero(rows["side"] == 1)
        links, every = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        found, held = [(every, every)], 0  # links not yet joined into components
        for x, y in similar(unit[left], unit[right], directions, cosine):
            x, y = left[x], right[y]
            x, y = x[x != y], y[x != y]
            links += np.bincount(x, minlength=len(ids))
            if right is not left:
                links += np.bincount(y, minlength=len(ids))
            found.append((x, y))
            held += len(x)
            if held > max(len(ids), COLUMNS * ROWS):
                found, held = [(every, labels(len(ids), *map(np.concatenate, zip(*found))))], 0
        root = labels(len(ids), *map(np.concatenate, zip(*found)))
        keep = links > 0
        return pd.DataFrame({"vec_id": ids[keep], "links": links[keep], "to": ids[root[keep]]})

    found = saved(one.unionByName(two).groupBy("a", "b").applyInPandas(compare, "vec_id long, links long, to long"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "vec_id")
    return (vectors.select("vec_id").join(counts.join(groups, "vec_id", "left"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every stored vector at cosine 0.95: ``vec_id, n_links, component_id, kept``."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
