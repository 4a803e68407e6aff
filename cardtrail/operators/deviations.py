"""Where itineraries leave a route, and how busy the skipped POI was.

A route is an ordered list of POIs.  Position ``i`` of a card's path is
expected to be the route's ``i``-th stop, or ``END`` past the route's end; the
first position where the path differs is the card's deviation index (``-1``
when the path is a prefix of the route).  The route is a short list known on
the driver, so it enters the plan as an array literal and each swipe's
expected POI is a constant-folded lookup: no join with the route and no
Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.matching import json_literal
from cardtrail.functions.timefmt import clock_label, hour_floor

END = "END"
START = "start"


def route_literal(route: list[str]) -> Column:
    return json_literal(list(route), "array<string>")


def expected_at(route: list[str], pos: Column) -> Column:
    """The POI the route calls for at 0-based position ``pos``; ``END`` past its end."""
    return F.coalesce(F.get(route_literal(route), pos), F.lit(END))


def up_to_leaving(seq: DataFrame, route: list[str]) -> DataFrame:
    """Every stop of a card up to the one where it leaves ``route``, and some later ones.

    Kept are first stops and stops right after the one the route calls for there, so
    a card has at most one more of them than the route has. Rows are only filtered.
    """
    return seq.where((F.col("pos") == 0) | (F.col("prev_poi") == F.get(route_literal(route), F.col("pos") - 1)))


def first_deviation(seq: DataFrame, route: list[str]) -> DataFrame:
    """Per card, the first stop that differs from the route, with its context.

    Returns ``card_id, deviation_index`` plus ``d`` (a struct of the deviating
    stop: ``pos, datetime, poi, prev_poi, expected``), null for conforming
    cards.  One partial aggregation per card; the busiest card needs no more
    than one row per map-side partition.
    """
    expected = expected_at(route, F.col("pos"))
    mism = F.col("poi") != expected
    d = F.struct(F.col("pos"), F.col("datetime"), F.col("poi"), F.col("prev_poi"),
                 expected.alias("expected"))
    return (seq.groupBy("card_id").agg(F.min(F.when(mism, d)).alias("d"))
            .select("card_id", F.coalesce(F.col("d.pos"), F.lit(-1)).cast("int").alias("deviation_index"),
                    "d"))


def deviation_index(seq: DataFrame, route: list[str]) -> DataFrame:
    return first_deviation(seq, route).select("card_id", "deviation_index")


def deviating_cards(seq: DataFrame, route: list[str]) -> DataFrame:
    return deviation_index(seq, route).where(F.col("deviation_index") >= 0)


def card_deviations(seq: DataFrame, route: list[str]) -> DataFrame:
    """One record per deviating card: hour slot, expected POI, POI visited instead."""
    return (first_deviation(seq, route).where(F.col("d").isNotNull())
            .select("card_id",
                    hour_floor(F.col("d.datetime")).alias("deviation_timeslot"),
                    F.col("d.expected").alias("deviation_original"),
                    F.col("d.poi").alias("deviation_poi")))


DEVIATION_KEYS = ["deviation_timeslot", "deviation_original", "deviation_poi"]


def deviation_counts(records: DataFrame, keys=DEVIATION_KEYS) -> DataFrame:
    """Cards making the same substitution in the same hour (``END`` kept)."""
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("deviation_count"))


def hourly_occupancy(clean: DataFrame) -> DataFrame:
    """Swipes per POI per clock hour."""
    return (clean.groupBy(hour_floor("datetime").alias("timeslot"), "poi")
            .agg(F.count(F.lit(1)).alias("original_count")))


def deviation_delta(counts: DataFrame, occupancy: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the expected POI's swipes in that hour; ``delta = original - deviations``.

    With the default inner join, groups whose expected POI had no swipe in the
    hour (every ``END`` group among them) drop out; ``how="left"`` keeps them
    with a count of 0.  Both sides are aggregates, keyed on the same two
    columns, so the join is an equi-join of two bounded tables.
    """
    occ = occupancy.select(F.col("timeslot").alias("deviation_timeslot"),
                           F.col("poi").alias("deviation_original"), "original_count")
    joined = counts.join(occ, ["deviation_timeslot", "deviation_original"], how)
    original = F.coalesce(F.col("original_count"), F.lit(0)).cast("long")
    extra = [c for c in counts.columns if c not in DEVIATION_KEYS + ["deviation_count"]]
    return joined.select(*extra, *DEVIATION_KEYS, "deviation_count", original.alias("original_count"),
                         (original - F.col("deviation_count")).alias("delta"))


def deviation_totals(deltas: DataFrame) -> DataFrame:
    """Cards lost by each expected POI per hour, over the surviving groups."""
    return (deltas.groupBy("deviation_original", "deviation_timeslot")
            .agg(F.sum("deviation_count").cast("long").alias("total_deviations")))


def timeslot_label(deltas: DataFrame) -> DataFrame:
    """Adds ``hour``: the slot's time of day as ``HH:mm:ss``; rows are not regrouped."""
    return deltas.withColumn("hour", clock_label("deviation_timeslot"))


def conforming_cards(seq: DataFrame, route: list[str]) -> DataFrame:
    """Cards that never leave the route, with their itineraries.

    A conforming itinerary is a prefix of the route, so only those cards'
    swipes are gathered and no array is longer than the route.
    """
    ok = deviation_index(seq, route).where(F.col("deviation_index") == -1).select("card_id")
    stops = seq.join(ok, "card_id", "left_semi")
    return (stops.groupBy("card_id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "poi"))).alias("p"))
            .select("card_id", F.col("p.poi").alias("pois")))


def deviation_steps(seq: DataFrame, route: list[str]) -> DataFrame:
    """The move off the route: where from (``start`` at index 0), where to, what was expected."""
    return (first_deviation(seq, route).where(F.col("d").isNotNull())
            .select("card_id",
                    F.coalesce(F.col("d.prev_poi"), F.lit(START)).alias("from_poi"),
                    F.col("d.poi").alias("dest"),
                    F.col("d.expected").alias("expected")))


def first_arrival(clean: DataFrame) -> DataFrame:
    """When each card first reached each POI it visited."""
    return clean.groupBy("card_id", "poi").agg(F.min("datetime").alias("arrived"))
