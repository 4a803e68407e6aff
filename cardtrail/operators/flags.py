"""Per-card POI flags and the decoding of flag clusters into POI sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.matching import json_literal


def visited_sets(clean: DataFrame) -> DataFrame:
    """``(card_id, seen)``: the set of POIs each card visited.

    A set has at most P entries whatever the card's activity, and it is built
    with partial aggregation, so even the busiest card stays small.
    """
    return clean.groupBy("card_id").agg(F.collect_set("poi").alias("seen"))


def vocabulary_of(sets: DataFrame) -> list[str]:
    """The sorted POI names found in visited sets (P values)."""
    pois = (sets.select(F.explode("seen").alias("poi")).distinct().orderBy("poi").collect())
    return [r["poi"] for r in pois]


def flags_from_sets(sets: DataFrame, vocab: list[str], wide: bool = False) -> DataFrame:
    """``(card_id, features)`` with one 0/1 flag per POI of ``vocab``; with
    ``wide``, one integer column per POI instead of the array."""
    if not vocab:
        return sets.sparkSession.createDataFrame([], "card_id string, features array<int>")
    v = json_literal(list(vocab), "array<string>")
    out = sets.select("card_id", F.transform(v, lambda p: F.array_contains(F.col("seen"), p).cast("int"))
                      .alias("features"))
    if wide:
        out = out.select("card_id", *[F.col("features")[j].alias(p) for j, p in enumerate(vocab)])
    return out


def card_poi_flags(clean: DataFrame, vocab: list[str], wide: bool = False) -> DataFrame:
    """``(card_id, features)``: one 0/1 flag per POI of ``vocab`` (sorted by the caller)."""
    return flags_from_sets(visited_sets(clean), vocab, wide)


def cluster_subsets(spark, centroids: list, vocab: list[str]) -> DataFrame:
    """``(cluster, poi)`` for every flag set to 1 in a centroid; all-zero centroids give no row."""
    rows = [(c, vocab[j]) for c, cen in enumerate(centroids) for j, f in enumerate(cen) if f == 1]
    return spark.createDataFrame(rows, "cluster int, poi string")


def clusters_separated(subsets: DataFrame) -> DataFrame:
    """One row: true when no POI is in more than one cluster's set."""
    per_poi = subsets.groupBy("poi").agg(F.count_distinct("cluster").alias("k"))
    return per_poi.agg(F.coalesce(F.bool_and(F.col("k") <= 1), F.lit(True)).alias("separated"))


def clusters_complete(subsets: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: true when every POI of the vocabulary is in some cluster's set."""
    covered = vocab.join(subsets.select("poi").distinct().withColumn("hit", F.lit(True)), "poi", "left")
    return covered.agg(F.coalesce(F.bool_and(F.col("hit").isNotNull()), F.lit(True)).alias("complete"))
