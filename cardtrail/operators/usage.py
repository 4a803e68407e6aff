"""Profiling and card usage over clean swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def swipe_count(clean: DataFrame) -> DataFrame:
    """One row: the number of swipes (0 on empty input)."""
    return clean.agg(F.count(F.lit(1)).alias("n"))


def swipes_per_poi(clean: DataFrame) -> DataFrame:
    return clean.groupBy("poi").agg(F.count(F.lit(1)).alias("n"))


def swipes_per_card(clean: DataFrame) -> DataFrame:
    return clean.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))


def distinct_pois(clean: DataFrame) -> DataFrame:
    """The POI vocabulary, which is also the vertex set of the transition graph."""
    return clean.select("poi").distinct()


def poi_count(clean: DataFrame) -> DataFrame:
    """Vocabulary size P, as one row."""
    return distinct_pois(clean).agg(F.count(F.lit(1)).alias("n"))


def daily_visits(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Swipes per card per calendar day, repeats included."""
    out = (clean.groupBy("card_id", F.to_date("datetime").alias("date"))
           .agg(F.count(F.lit(1)).alias("visited_pois_count")))
    return out.orderBy(F.desc("card_id"), F.asc("date")) if ordered else out


def usage_histogram(clean: DataFrame) -> DataFrame:
    """Number of card-days at each daily swipe count, ascending; empty bins absent.

    Both aggregations run partially on the map side; the second one sees one
    row per card-day, and its output is one row per distinct daily count.
    """
    per_day = daily_visits(clean, ordered=False)
    return (per_day.groupBy("visited_pois_count")
            .agg(F.count(F.lit(1)).alias("cards_count"))
            .orderBy("visited_pois_count"))


def hour_of_day_profile(clean: DataFrame) -> DataFrame:
    """Per POI and hour of the day: swipes, days with any swipe then, and swipes per such day.

    Swipes are first counted per ``(poi, hour, date)`` with map-side combine,
    so a busy POI never gathers its rows in one task.
    """
    per_day = (clean.groupBy("poi", F.hour("datetime").alias("hour"), F.to_date("datetime").alias("d"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("poi", "hour")
            .agg(F.sum("n").alias("swipes"), F.count(F.lit(1)).alias("active_days"))
            .select("poi", "hour", "swipes", "active_days",
                    (F.col("swipes") / F.col("active_days")).alias("per_active_day")))
