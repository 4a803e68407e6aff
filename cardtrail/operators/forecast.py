"""Expected swipes per POI and day, from the calendar patterns of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _days(first: str, last: str):
    return F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date")


def daily_forecast(clean: DataFrame, learn_from: str, first: str, last: str) -> DataFrame:
    """``poi, date, expected, actual`` for every known POI and every day from ``first`` to ``last``.

    A POI is known if it has a swipe before ``first``; numbers are learnt from the
    days from ``learn_from`` up to the day before ``first``. A POI's mean swipes per day in the same
    calendar month is scaled by how busy that weekday is over all POIs. Days
    without swipes count as 0.
    """
    spark = clean.sparkSession
    per_day = clean.groupBy("poi", F.to_date("datetime").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    past = per_day.where(F.col("date").between(F.lit(learn_from).cast("date"), F.date_sub(F.lit(first).cast("date"), 1)))
    learnt = spark.range(1).select(_days(learn_from, first)).where(F.col("date") < F.lit(first).cast("date"))

    by_month = (past.groupBy("poi", F.month("date").alias("month")).agg(F.sum("n").alias("swipes"))
                .join(learnt.groupBy(F.month("date").alias("month")).agg(F.count(F.lit(1)).alias("days")), "month")
                .select("poi", "month", (F.col("swipes") / F.col("days")).alias("per_day")))
    by_weekday = (learnt.join(past.groupBy("date").agg(F.sum("n").alias("n")), "date", "left")
                  .groupBy(F.dayofweek("date").alias("weekday")).agg((F.coalesce(F.sum("n"), F.lit(0)) / F.count(F.lit(1))).alias("level")))
    mean = F.avg("level").over(Window.partitionBy(F.lit(0)))  # over seven rows
    busy = by_weekday.withColumn("mean", mean).select(
        "weekday", F.when(F.col("mean") > 0, F.col("level") / F.col("mean")).otherwise(F.lit(1.0)).alias("busy"))

    rows = per_day.where(F.col("date") < F.lit(first).cast("date")).select("poi").distinct().select("poi", _days(first, last))
    rows = rows.withColumn("month", F.month("date")).withColumn("weekday", F.dayofweek("date"))
    return (rows.join(by_month, ["poi", "month"], "left").join(busy, "weekday").join(per_day, ["poi", "date"], "left")
            .select("poi", "date", (F.coalesce("per_day", F.lit(0.0)) * F.col("busy")).alias("expected"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("actual")))
