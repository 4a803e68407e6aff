"""Distributed k-modes building blocks (Huang 1998; Cao et al. 2009 seeding).

Rows are categorical vectors (``features``, an array of equal width).  The
jobs first collapse them to *weighted distinct vectors* ``(model, features,
w)``: many rows share a vector, and the collapse runs with map-side combine,
so a vector repeated in a third of all rows costs one row per partition.
``model`` identifies an independent fit (an explicit seed set, a restart, an
ensemble shard); one pass serves all active models at once.

A round assigns every vector to its nearest centroid of its model and counts
``(model, cluster, attr, value)``.  Only the resulting modes, sizes, cost and
number of moved rows (``models × k × m`` rows) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtrail.functions.matching import (centroid_map_literal, centroids_literal, matching_distance,
                                          nearest_centroid)


def element_type_of(df: DataFrame, col: str = "features") -> str:
    dtype = df.schema[col].dataType
    if not isinstance(dtype, T.ArrayType):
        raise TypeError(f"{col} must be an array, got {dtype.simpleString()}")
    return dtype.elementType.simpleString()


def weighted_vectors(rows: DataFrame, model_col: str | None = None) -> DataFrame:
    """``(model, features, w)``: distinct vectors with their row counts."""
    model = F.col(model_col).cast("long") if model_col else F.lit(0).cast("long")
    return (rows.select(model.alias("model"), "features")
            .groupBy("model", "features").agg(F.count(F.lit(1)).alias("w")))


def attach_centroids(df: DataFrame, centroids: dict, etype: str, name: str) -> DataFrame:
    """Adds column ``name``: the centroid set of each row's ``model``."""
    if len(centroids) == 1:
        (key, cents), = centroids.items()
        return df.withColumn(name, centroids_literal(cents, etype))
    lookup = centroid_map_literal(centroids, etype)
    return df.withColumn(name, F.element_at(lookup, F.col("model").cast("string")))


def models_for_all(wv: DataFrame, keys) -> DataFrame:
    """Gives every vector to every listed model (restarts, explicit seed sets)."""
    return wv.drop("model").withColumn("model", F.explode(F.array(*[F.lit(k).cast("long") for k in keys])))


@dataclass
class RoundStats:
    modes: dict          # cluster -> mode vector (clusters with rows only)
    sizes: dict          # cluster -> weighted size
    cost: int            # summed distance to the round's centroids
    moves: int           # weighted rows whose cluster differs from the previous centroids'


def kmodes_round(wv: DataFrame, current: dict, previous: dict | None, etype: str) -> dict:
    """One batch pass for every model in ``current``: ``{model: RoundStats}``."""
    df = wv.where(F.col("model").isin(list(current)))
    df = attach_centroids(df, current, etype, "cents")
    df = df.withColumn("near", nearest_centroid(F.col("features"), F.col("cents")))
    if previous is not None:
        df = attach_centroids(df, {k: previous[k] for k in current}, etype, "pcents")
        df = df.withColumn("pnear", nearest_centroid(F.col("features"), F.col("pcents")))
        prev = F.col("pnear.c")
    else:
        prev = F.col("near.c")
    flat = df.select("model", F.col("near.c").alias("cluster"), prev.alias("prev"), "w",
                     F.col("near.d").alias("d"), F.posexplode("features").alias("attr", "value"))
    first = F.col("attr") == 0
    level1 = (flat.groupBy("model", "cluster", "attr", "value")
              .agg(F.sum("w").alias("n"),
                   F.sum(F.when(first, F.col("w") * F.col("d"))).alias("cost"),
                   F.sum(F.when(first & (F.col("cluster") != F.col("prev")), F.col("w"))).alias("moves")))
    level2 = (level1.groupBy("model", "cluster", "attr")
              .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("best"),
                   F.sum("n").alias("size"),
                   F.sum("cost").alias("cost"),
                   F.sum("moves").alias("moves")))
    out: dict = {}
    for r in level2.select("model", "cluster", "attr", F.col("best.v").alias("v"), "size",
                           "cost", "moves").collect():
        st = out.setdefault(r["model"], {"modes": {}, "sizes": {}, "cost": 0, "moves": 0})
        st["modes"].setdefault(r["cluster"], {})[r["attr"]] = r["v"]
        if r["attr"] == 0:
            st["sizes"][r["cluster"]] = int(r["size"])
        st["cost"] += int(r["cost"] or 0)
        st["moves"] += int(r["moves"] or 0)
    result = {}
    for model, st in out.items():
        modes = {c: [vals[j] for j in range(len(vals))] for c, vals in st["modes"].items()}
        result[model] = RoundStats(modes, st["sizes"], st["cost"], st["moves"])
    for model in current:
        result.setdefault(model, RoundStats({}, {}, 0, 0))
    return result


def assign_rows(rows: DataFrame, centroids: list, etype: str) -> DataFrame:
    """Every row with ``cluster`` (nearest centroid, lowest index on ties) and ``cost``."""
    near = nearest_centroid(F.col("features"), centroids_literal(centroids, etype))
    return (rows.withColumn("_near", near)
            .withColumn("cluster", F.col("_near.c").cast("int"))
            .withColumn("cost", F.col("_near.d").cast("int")).drop("_near"))


def attribute_frequencies(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """``(attr, value, n)``: how often each value occurs at each position (null included)."""
    w = weight if weight is not None else F.lit(1)
    return (rows.select(w.cast("long").alias("w"), F.posexplode("features").alias("attr", "value"))
            .groupBy("attr", "value").agg(F.sum("w").alias("n")))


def density_numerators(vectors: DataFrame, freqs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per key: the sum over positions of the frequency of the vector's value there.

    The join with the frequency table is null-safe on the value, so a missing
    answer counts with the other missing answers at its position. Pass stored
    frequencies: Spark knows their size then, looks them up in every task if they
    are few, and shuffles values only if there are too many different ones.
    """
    exploded = vectors.select(*key_cols, F.posexplode("features").alias("attr", "value"))
    f = freqs.select(F.col("attr").alias("f_attr"), F.col("value").alias("f_value"), F.col("n").alias("f_n"))
    joined = exploded.join(f, (exploded["attr"] == f["f_attr"]) & exploded["value"].eqNullSafe(f["f_value"]))
    return joined.groupBy(*key_cols).agg(F.sum("f_n").alias("dens"))


def distance_to_nearest(features: Column, seeds: list, etype: str) -> Column:
    """Distance from ``features`` to the closest of the given seed vectors."""
    return F.array_min(F.transform(centroids_literal(seeds, etype), lambda s: matching_distance(features, s)))
