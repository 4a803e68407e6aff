"""Deviation from published itineraries.

``tour_routes`` is a small lookup table (a handful of itineraries, no
growth with the swipes).  It is read once on the driver and enters the plan as an array literal of ``(route_id, stops)``;
every sequenced swipe is compared with each itinerary by a generator in the
projection, so there is no join between swipes and routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.matching import json_literal
from cardtrail.functions.timefmt import hour_floor
from cardtrail.operators.deviations import END


def collect_tours(routes: DataFrame) -> dict[int, list[str]]:
    """``{route_id: stops in step order}``; repeated rows collapse, gaps in steps are allowed."""
    stops = routes.select("route_id", "step", "poi").distinct()
    rows = stops.collect()  # published itineraries: they do not grow with the swipes
    tours: dict[int, list[tuple[int, str]]] = {}
    for r in rows:
        tours.setdefault(r["route_id"], []).append((r["step"], r["poi"]))
    return {rid: [p for _, p in sorted(st)] for rid, st in tours.items()}


def tours_literal(tours: dict[int, list[str]]) -> Column:
    items = [{"route_id": int(rid), "stops": list(stops)} for rid, stops in sorted(tours.items())]
    return json_literal(items, "array<struct<route_id:bigint,stops:array<string>>>")


def _against_tours(seq: DataFrame, routes: DataFrame) -> DataFrame:
    tours = collect_tours(routes)
    if not tours:
        return None
    t = seq.select("card_id", "pos", "datetime", "poi", F.explode(tours_literal(tours)).alias("t"))
    expected = F.coalesce(F.get(F.col("t.stops"), F.col("pos")), F.lit(END))
    return t.select("card_id", "pos", "datetime", "poi", F.col("t.route_id").alias("route_id"),
                    expected.alias("expected"), (F.col("poi") != expected).alias("mism"))


def _empty(seq: DataFrame, schema: str) -> DataFrame:
    return seq.sparkSession.createDataFrame([], schema)


def tour_deviation_index(seq: DataFrame, routes: DataFrame) -> DataFrame:
    """``(route_id, card_id, deviation_index)`` for every itinerary and card."""
    t = _against_tours(seq, routes)
    if t is None:
        return _empty(seq, "route_id long, card_id string, deviation_index int")
    return (t.groupBy("route_id", "card_id")
            .agg(F.coalesce(F.min(F.when(F.col("mism"), F.col("pos"))), F.lit(-1))
                 .cast("int").alias("deviation_index")))


def conformance_summary(index: DataFrame) -> DataFrame:
    """Cards per itinerary and deviation position (``-1``: never left it)."""
    return index.groupBy("route_id", "deviation_index").agg(F.count(F.lit(1)).alias("cards"))


def day_deviation_records(days: DataFrame, tours: dict[int, list[str]]) -> DataFrame:
    """What :func:`tour_deviation_records` returns, from card-days (``card_id, day, stops``).

    A card leaves an itinerary at the latest one stop after its end, so only as many
    stops of a day are passed on. They are compared inside the day's row.
    """
    most = max(map(len, tours.values())) + 1
    earlier = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    heads = (days.select("card_id", "day", F.size("stops").alias("n"), F.slice("stops", 1, most).alias("stops"))
             .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("offset") < most))

    def first_off(tour: Column) -> Column:
        stop = lambda s, i: F.struct((F.col("offset") + i).alias("pos"), s["datetime"].alias("datetime"), s["poi"].alias("poi"),
                                     F.coalesce(F.get(tour["stops"], (F.col("offset") + i).cast("int")), F.lit(END)).alias("expected"))
        return F.get(F.filter(F.transform("stops", stop), lambda s: s["poi"] != s["expected"]), F.lit(0))

    off = F.transform(tours_literal(tours), lambda t: F.struct(t["route_id"].alias("route_id"), first_off(t).alias("d")))
    return (heads.select("card_id", F.inline(off)).where(F.col("d").isNotNull())
            .groupBy("card_id", "route_id").agg(F.min("d").alias("d"))
            .select("route_id", "card_id", hour_floor(F.col("d.datetime")).alias("deviation_timeslot"),
                    F.col("d.expected").alias("deviation_original"), F.col("d.poi").alias("deviation_poi")))


def tour_deviation_records(seq: DataFrame, routes: DataFrame) -> DataFrame:
    """Per itinerary and deviating card: hour slot, expected stop, POI visited instead.

    ``seq`` holds sequenced swipes, or card-days with their ``stops``.
    """
    if "stops" in seq.columns:
        tours = collect_tours(routes)
        if tours:
            return day_deviation_records(seq, tours)
    t = _against_tours(seq, routes)
    if t is None:
        return _empty(seq, "route_id long, card_id string, deviation_timeslot timestamp_ntz, "
                           "deviation_original string, deviation_poi string")
    d = F.struct("pos", "datetime", "poi", "expected")
    first = t.groupBy("route_id", "card_id").agg(F.min(F.when(F.col("mism"), d)).alias("d"))
    return (first.where(F.col("d").isNotNull())
            .select("route_id", "card_id", hour_floor(F.col("d.datetime")).alias("deviation_timeslot"),
                    F.col("d.expected").alias("deviation_original"), F.col("d.poi").alias("deviation_poi")))
