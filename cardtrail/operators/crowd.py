"""How crowded was a POI around a moment: an interval join without a nested loop.

A probe asks for the swipes at one POI within ``[t - r, t + r]`` minutes, both
ends inclusive. That is the difference of two running totals: the swipes up to
the window's end less those before its start. So every probe is answered by two
lookups, however long its window is.

A running total is the sum of the days before and of the moments of its own day
before it. No task orders more than one POI's day, and a day has one row for each
moment at which something happened or was asked, so a busy POI is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.timefmt import clock_label, plus_minutes
from cardtrail.operators.deviations import expected_at, route_literal, up_to_leaving

BEFORE, AT, AFTER = 0, 1, 2  # order of what has the same time: a window's start, swipes, a window's end


def running_totals(clean: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``asked`` (``poi, at, turn`` and others) with ``total``.

    ``total`` counts the swipes at the POI before ``at`` (``turn`` is ``BEFORE``)
    or up to and including it (``AFTER``).
    """
    swipes = clean.groupBy("poi", F.col("datetime").alias("at")).agg(F.count(F.lit(1)).alias("n")).withColumn("turn", F.lit(AT))
    moments = (swipes.unionByName(asked.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
               # The join below implies the filter for one of its sides; stated here, both share the shuffle of swipes.
               .withColumn("day", F.to_date("at")).where(F.col("day").isNotNull()))
    in_day = F.sum("n").over(Window.partitionBy("poi", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0))
    earlier = F.sum("n").over(Window.partitionBy("poi").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = moments.groupBy("poi", "day").agg(F.sum("n").alias("n")).select("poi", "day", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return (moments.withColumn("in_day", in_day).where(F.col("turn") != AT).join(days, ["poi", "day"])
            .select(*asked.columns, (F.col("earlier") + F.col("in_day")).alias("total")))


def crowd_in_window(probes: DataFrame, clean: DataFrame) -> DataFrame:
    """Every probe row with ``people``: swipes at its POI within ``radius_minutes``.

    Probe rows with a null POI, time or radius, or at a POI without swipes, get 0.
    Other probe columns are copied. What several probes ask is counted once, and
    the totals at both ends of a window come from the same pass over the swipes.
    """
    window = ["poi", "probe_time", "radius_minutes"]
    end = lambda turn: F.struct(plus_minutes("probe_time", F.col("radius_minutes") * (turn - AT)).alias("at"), F.lit(turn).alias("turn"))
    asked = probes.select(*window).dropna().distinct().select("poi", "radius_minutes", F.inline(F.array(end(BEFORE), end(AFTER))))
    sign = F.col("turn") - AT
    # An end and the radius give the probe's time back, so it is not shuffled with them.
    people = (running_totals(clean, asked).withColumn("probe_time", plus_minutes("at", F.col("radius_minutes") * -sign))
              .groupBy(*window).agg(F.sum(sign * F.col("total")).alias("_people")))
    return (probes.join(people, window, "left")
            .select(*probes.columns, F.greatest(F.coalesce("_people", F.lit(0)), F.lit(0)).cast("long").alias("people")))


def crowd_difference(steps: DataFrame, arrivals: DataFrame, clean: DataFrame,
                     minutes: int = 30) -> DataFrame:
    """Crowd at the expected POI minus crowd at the chosen one, around the arrival.

    ``steps`` holds ``card_id, from_poi, dest, expected`` (one row per deviating
    card); ``arrivals`` holds ``card_id, poi, arrived``.  ``arrived`` is the
    card's earliest time at ``dest``; the crowd of ``END`` is 0.  Positive means
    the card chose the quieter place.
    """
    arr = arrivals.select("card_id", F.col("poi").alias("dest"), "arrived")
    side = lambda poi, part: F.struct(poi.alias("poi"), F.lit(part).alias("part"))
    expected = F.when(F.col("expected") != "END", F.col("expected"))
    probes = (steps.join(arr, ["card_id", "dest"])
              .select("card_id", "from_poi", "dest", F.col("arrived").alias("probe_time"), F.lit(minutes).alias("radius_minutes"),
                      F.inline(F.array(side(expected, 1), side(F.col("dest"), -1)))))
    return (crowd_in_window(probes, clean).groupBy("card_id", "from_poi", "dest", "probe_time")
            .agg(F.sum(F.col("part") * F.col("people")).alias("difference"))
            .select("card_id", "from_poi", "dest", clock_label("probe_time").alias("time"), "difference"))


def crowd_effect(seq: DataFrame, clean: DataFrame, route: list[str], minutes: int = 30) -> DataFrame:
    """How often cards leave ``route``, by the number of people at the POI it calls for.

    A card decides at each stop up to the one where it leaves the route. ``people``
    counts the swipes of other cards at the ``expected`` POI around the card's first
    arrival at the POI it chose. Returns ``expected, people, decisions, deviations,
    share``. Only the first stops of a card, as many as the route has, are ordered.
    """
    leaves = F.col("poi") != F.col("expected")
    before = Window.partitionBy("card_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    # All earlier stops of a decision are decisions too, so the first arrival is among them.
    decisions = (up_to_leaving(seq.where(F.col("pos") < len(route)), route)
                 .select("card_id", "pos", "datetime", "poi", expected_at(route, F.col("pos")).alias("expected"))
                 .withColumn("left", F.count(F.when(leaves, 1)).over(before)).where(F.col("left") == 0)
                 .select("card_id", "pos", F.min("datetime").over(Window.partitionBy("card_id", "poi")).alias("probe_time"),
                         F.col("expected").alias("poi"), leaves.cast("long").alias("leaves"), F.lit(minutes).alias("radius_minutes")))
    # Before the route calls for a POI, a card that follows it has not been there.
    stops = (seq.where(F.array_position(route_literal(route), F.col("poi")).between(1, F.col("pos") + 1))
             .select(F.col("card_id").alias("card"), F.col("poi").alias("place"), "datetime"))
    near = F.col("datetime").between(plus_minutes("probe_time", F.lit(-minutes)), plus_minutes("probe_time", F.lit(minutes)))
    asked = (decisions.join(stops, (F.col("card_id") == F.col("card")) & (F.col("poi") == F.col("place")) & near, "left")
             .groupBy(*decisions.columns).agg(F.count("datetime").alias("own")).drop("card_id", "pos"))
    return (crowd_in_window(asked, clean)
            .groupBy(F.col("poi").alias("expected"), (F.col("people") - F.col("own")).alias("people"))
            .agg(F.count(F.lit(1)).alias("decisions"), F.sum("leaves").alias("deviations"))
            .withColumn("share", F.col("deviations") / F.col("decisions")))
