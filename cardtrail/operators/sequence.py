"""Skew-safe ordering of each card's swipes.

Path operators need, for every swipe, its 0-based position in the card's
itinerary and the POIs just before and after it. Gathering a card's whole
history would put a service card with a large share of all swipes into one
task. The order is therefore made in two levels:

1. Loaded rows are grouped by card and day. Copies collapse before this
   shuffle, which is the only one of all rows; the winning row of each moment is
   picked inside the group. A card-day holds at most 86,400 moments when times
   have second precision.
2. One summary row for each card-day (size, first and last stop) goes through a
   window per card, ordered by day. It gives each day its offset and the stops
   that border it on the neighbouring days. A card has one such row for each
   calendar day, so this stays small even for the busiest card.

Joining the two gives the exact position and neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def settled(rows: str) -> Column:
    """Of the sorted loaded rows of each moment the last: the latest load, then the greatest POI."""
    return F.filter(rows, lambda row, i: F.coalesce(F.get(rows, i + 1)["datetime"] != row["datetime"], F.lit(True)))


def day_stops(swipes: DataFrame, batch_col: str = "loaded_at") -> DataFrame:
    """``card_id, day, stops``: the clean swipes of each card-day as ``(datetime, batch, poi)``, in time order."""
    rows = swipes.where(F.col("card_id").isNotNull() & F.col("datetime").isNotNull() & F.col("poi").isNotNull())
    loaded = rows.groupBy("card_id", F.to_date("datetime").alias("day")).agg(
        F.sort_array(F.collect_set(F.struct("datetime", F.col(batch_col).alias("batch"), "poi"))).alias("rows"))
    # The join below implies the filter for one of its sides; stated here, both share one shuffle.
    return loaded.where(F.col("day").isNotNull()).select("card_id", "day", settled("rows").alias("stops"))


def sequence_from_swipes(swipes: DataFrame, batch_col: str = "loaded_at") -> DataFrame:
    """Clean swipes with ``day``, ``pos``, ``prev_poi``, ``next_poi`` and ``next_time``, straight from loaded rows.

    ``pos`` is the 0-based index in the card's time-ordered path; ``prev_poi``
    is null at the first stop, ``next_poi`` and ``next_time`` at the last.
    """
    days = day_stops(swipes, batch_col)
    by_day = Window.partitionBy("card_id").orderBy("day")
    borders = (days.select("card_id", "day", F.size("stops").alias("n"), F.get("stops", F.lit(0)).alias("first"), F.element_at("stops", -1)["poi"].alias("last"))
               .select("card_id", "day", F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
                       F.lag("last").over(by_day).alias("before"), F.lead("first").over(by_day).alias("after")))
    stop = lambda s, i: F.struct(s["datetime"].alias("datetime"), s["poi"].alias("poi"), i.alias("i"),
                                 F.when(i > 0, F.get("stops", i - 1)["poi"]).alias("prev"), F.get("stops", i + 1).alias("next"))
    return (days.select("card_id", "day", F.transform("stops", stop).alias("stops")).join(borders, ["card_id", "day"])
            # No day is empty; the plain form would check that by making the stops twice.
            .select("card_id", "day", "offset", "before", "after", F.inline_outer("stops"))
            .select("card_id", "datetime", "poi", "day", (F.col("offset") + F.col("i")).cast("int").alias("pos"),
                    F.coalesce("prev", "before").alias("prev_poi"), F.coalesce("next.poi", "after.poi").alias("next_poi"),
                    F.coalesce("next.datetime", "after.datetime").alias("next_time")))


def sequence_swipes(clean: DataFrame) -> DataFrame:
    """What :func:`sequence_from_swipes` returns, for swipes that are clean already."""
    return sequence_from_swipes(clean.withColumn("_batch", F.lit(0)), "_batch")
