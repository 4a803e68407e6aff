"""Where a visitor goes next, from the transitions of earlier visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR = 20  # transitions that the habits of all visitors at a POI count for beside those who came the same way


def _likeliest(options: Column, score) -> Column:
    """The POI of ``options`` with the highest score; the smallest name on ties."""
    return F.array_min(F.transform(options, lambda o: F.struct((-score(o)).alias("s"), o["next_poi"].alias("p"))))["p"]


def next_poi(seq: DataFrame, since: str) -> DataFrame:
    """``card_id, datetime, poi, predicted, actual`` for every swipe from ``since`` on.

    Transitions that ended before ``since`` are counted by POI, and by POI and the
    stop before it. A stop's successor is the likeliest by both: those who came the
    same way, smoothed with ``PRIOR`` transitions spread like those of everybody at
    the POI. A POI that nobody left before gets the most visited one. The tables of
    counts have at most one row for each pair of POIs. ``seq`` is read four times.
    """
    cut = F.lit(since).cast("timestamp_ntz")
    moves = (seq.where(F.col("next_time") < cut).groupBy("prev_poi", "poi", "next_poi").agg(F.count(F.lit(1)).alias("n")))
    by_poi = (moves.groupBy("poi", "next_poi").agg(F.sum("n").alias("n"))
              .groupBy("poi").agg(F.collect_list(F.struct("next_poi", "n")).alias("options"), F.sum("n").alias("total")))
    by_way = (moves.groupBy("prev_poi", "poi").agg(F.map_from_entries(F.collect_list(F.struct("next_poi", "n"))).alias("same_way"))
              .join(by_poi, "poi")
              .select(F.col("poi").alias("at"), F.col("prev_poi").alias("came_from"), _likeliest(
                  F.col("options"), lambda o: F.coalesce(F.col("same_way")[o["next_poi"]], F.lit(0)) + PRIOR * o["n"] / F.col("total")).alias("by_way")))
    plain = by_poi.select("poi", _likeliest(F.col("options"), lambda o: o["n"]).alias("by_poi"))
    top = seq.where(F.col("datetime") < cut).groupBy("poi").count().orderBy(F.desc("count"), "poi").first()
    asked = seq.where(F.col("datetime") >= cut)
    return (asked.join(by_way, (F.col("poi") == F.col("at")) & F.col("prev_poi").eqNullSafe(F.col("came_from")), "left").join(plain, "poi", "left")
            .select("card_id", "datetime", "poi", F.coalesce("by_way", "by_poi", F.lit(top["poi"] if top else None)).cast("string").alias("predicted"),
                    F.col("next_poi").alias("actual")))
