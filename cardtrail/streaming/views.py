"""Incrementally maintained swipe views over a stream of loaded swipes.

Three streaming queries keep their state in tables beside their checkpoint:

* ``card_days``: the clean swipes of each card-day. Gives hourly occupancy, the
  usage histogram and transitions within a day;
* ``cross_days``: first and last POI of each card-day, read from the state of
  ``card_days``. Gives transitions from one active day to the next;
* ``deviations``: the clean swipes of each card-day. Gives the first deviation of
  each card from a fixed route.

A micro-batch reads the state of the keys it touches, merges its rows with the
store's rule (per ``(card_id, datetime)`` the latest load wins, ties to the
greatest POI), and writes the new state and by how much each count of a view
changed. Views are sums of these changes, so any arrival order, batching or late
row gives the same final view. Each micro-batch has its own folders, which it
replaces when it runs again after a stop: nothing is counted twice.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtrail.functions.timefmt import hour_floor
from cardtrail.operators.deviations import DEVIATION_KEYS
from cardtrail.operators.sequence import day_stops, settled
from cardtrail.operators.tours import day_deviation_records

STOPS = "array<struct<datetime:timestamp_ntz,batch:timestamp_ntz,poi:string>>"
DAY_STATE = f"card_id string, day date, stops {STOPS}, before {STOPS}, epoch long"
BORDER_STATE = "card_id string, day date, first string, last string, epoch long"
CHANGES = "kind string, slot timestamp_ntz, a string, b string, n long, delta long, epoch long"
KEY = ["card_id", "day"]
WHOLE = 50  # every so many micro-batches the state is written whole, so that older ones are not read any more


def _held(state: DataFrame, epoch: int) -> DataFrame:
    """The entries of ``state`` that hold what was known before micro-batch ``epoch``, older versions included."""
    return state.where((F.col("epoch") >= (epoch - 1) // WHOLE * WHOLE) & (F.col("epoch") < epoch))


def _latest(entries: DataFrame, *columns: str) -> DataFrame:
    """The last version of each card-day."""
    return entries.groupBy(*KEY).agg(F.max_by(F.struct(*columns), "epoch").alias("s")).select(*KEY, "s.*")


def _parts(sides: DataFrame) -> DataFrame:
    """What card-days (``stops, delta``) add to the views, as ``kind, slot, a, b, n, delta``: two rows for each stop."""
    def part(kind: str, **given: Column) -> Column:
        fields = {"slot": "timestamp_ntz", "a": "string", "b": "string", "n": "long"}
        return F.struct(F.lit(kind).alias("kind"), *[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in fields.items()])

    size = F.size("stops")
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), "stops.poi"), F.lit(1), size)
    stops = sides.where(F.col("stops").isNotNull()).select("delta", size.alias("n"), F.inline(
        F.arrays_zip(F.col("stops.datetime").alias("at"), F.col("stops.poi").alias("poi"), before.alias("before"))))
    day_or_move = F.when(F.col("before").isNull(), part("use", n=F.col("n"))).otherwise(part("edge", a=F.col("before"), b=F.col("poi")))
    return stops.select("delta", F.inline(F.array(part("occ", slot=hour_floor("at"), a=F.col("poi")), day_or_move)))


def _crossings(days: DataFrame, sign: int) -> DataFrame:
    """Moves from the last stop of each active day to the first of the card's next."""
    after = F.lead("first").over(Window.partitionBy("card_id").orderBy("day"))
    return days.select(F.col("last").alias("a"), after.alias("b"), F.lit(sign).alias("delta")).where(F.col("b").isNotNull())


class SwipeViews:
    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base = base_path.rstrip("/")

    def _out(self, name):
        return f"{self.base}/{name}"

    def _start(self, stream: DataFrame, name: str, load, available_now: bool = True, processing_time: str | None = None):
        writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", self._out(name + "_checkpoint"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._out(name)}/epoch={epoch}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._out(name))

    def _write_changes(self, parts: DataFrame, name: str, epoch: int) -> None:
        """Sum up ``delta`` for each part of a view; ``parts`` may lack columns that are null in all its rows."""
        fields = [f.split() for f in CHANGES.split(", ")[:5]]
        parts = parts.select(*[F.col(c) if c in parts.columns else F.lit(None).cast(t).alias(c) for c, t in fields], "delta")
        self._write(parts.groupBy(*[c for c, _ in fields]).agg(F.sum("delta").alias("delta")).where("delta != 0"), f"{name}_changes", epoch)

    def _merge_days(self, batch: DataFrame, name: str, epoch: int) -> DataFrame:
        """Merge the swipes of a micro-batch into the card-days; returns the entries written, ``before`` being their last version."""
        new = day_stops(batch)
        if epoch:
            held = _held(batch.sparkSession.read.schema(DAY_STATE).parquet(self._out(name)), epoch)
            whole = epoch % WHOLE == 0
            if not whole:
                held = held.join(new.select(*KEY), KEY, "left_semi")
            merged = F.sort_array(F.concat("before", "new"))
            new = (new.withColumnRenamed("stops", "new").join(_latest(held, "stops").withColumnRenamed("stops", "before"), KEY, "full" if whole else "left")
                   .withColumn("rows", F.coalesce(merged, "new", "before")).select(*KEY, settled("rows").alias("stops"), "before"))
        else:
            new = new.withColumn("before", F.lit(None).cast(STOPS))
        self._write(new, name, epoch)
        return self._read(name, DAY_STATE).where(F.col("epoch") == epoch)

    def start_card_days(self, stream: DataFrame, **trigger):
        def load(batch: DataFrame, epoch: int) -> None:
            changed = self._merge_days(batch, "card_days", epoch).where(~F.col("stops").eqNullSafe(F.col("before")))
            sides = changed.select(F.inline(F.array(F.struct(F.col("stops").alias("stops"), F.lit(1).alias("delta")),
                                                    F.struct(F.col("before").alias("stops"), F.lit(-1).alias("delta")))))
            self._write_changes(_parts(sides), "card_days", epoch)

        return self._start(stream.select("card_id", "datetime", "poi", "loaded_at"), "card_days", load, **trigger)

    def start_cross_days(self, **trigger):
        def load(batch: DataFrame, epoch: int) -> None:
            if not epoch:
                # One shuffle by card gives the last version of each day and the move to the card's next day.
                by_day = Window.partitionBy("card_id")
                newest = F.coalesce(F.lead("day").over(by_day.orderBy("day", "epoch")) != F.col("day"), F.lit(True))
                new = batch.withColumn("newest", newest).where("newest").select(*KEY, "first", "last", F.lead("first").over(by_day.orderBy("day")).alias("after"))
                self._write(new, "cross_days", epoch)
                parts = (self._read("cross_days", BORDER_STATE + ", after string").where("epoch = 0 and after is not null")
                         .select(F.col("last").alias("a"), F.col("after").alias("b"), F.lit(1).alias("delta")))
            else:
                new = _latest(batch, "first", "last")
                held = _held(batch.sparkSession.read.schema(BORDER_STATE).parquet(self._out("cross_days")), epoch)
                fresh = new.withColumn("epoch", F.lit(epoch).cast("long"))
                self._write(_latest(held.unionByName(fresh), "first", "last") if epoch % WHOLE == 0 else new, "cross_days", epoch)
                state = self._read("cross_days", BORDER_STATE)
                cards = state.where(F.col("epoch") == epoch).select("card_id").distinct()
                old = _held(state, epoch).join(cards, "card_id", "left_semi")
                now = old.unionByName(state.where(F.col("epoch") == epoch))
                parts = _crossings(_latest(now, "first", "last"), 1).unionByName(_crossings(_latest(old, "first", "last"), -1))
            self._write_changes(parts.withColumn("kind", F.lit("edge")), "cross_days", epoch)

        # A micro-batch of card-days that ran again has replaced its files; the new ones are read instead.
        days = (self.spark.readStream.schema(DAY_STATE).option("ignoreMissingFiles", True).parquet(self._out("card_days"))
                .select(*KEY, F.get("stops", F.lit(0))["poi"].alias("first"), F.element_at("stops", -1)["poi"].alias("last"), "epoch"))
        return self._start(days, "cross_days", load, **trigger)

    def start_deviations(self, stream: DataFrame, route: list[str], **trigger):
        def load(batch: DataFrame, epoch: int) -> None:
            written = self._merge_days(batch, "deviations", epoch)
            records = lambda days, sign: day_deviation_records(days, {0: route}).withColumn("delta", F.lit(sign))
            if not epoch:
                parts = records(written, 1)
            else:
                cards = written.where(~F.col("stops").eqNullSafe(F.col("before"))).select("card_id").distinct()
                old = _held(self._read("deviations", DAY_STATE), epoch).join(cards, "card_id", "left_semi")
                now = old.unionByName(written.join(cards, "card_id", "left_semi"))
                parts = records(_latest(now, "stops"), 1).unionByName(records(_latest(old, "stops"), -1))
            slot, expected, visited = DEVIATION_KEYS
            self._write_changes(parts.select(F.lit("dev").alias("kind"), F.col(slot).alias("slot"), F.col(expected).alias("a"),
                                             F.col(visited).alias("b"), "delta"), "deviations", epoch)

        return self._start(stream.select("card_id", "datetime", "poi", "loaded_at"), "deviations", load, **trigger)

    def _changes(self, name: str) -> DataFrame:
        return self._read(f"{name}_changes", CHANGES)

    def hourly_occupancy(self) -> DataFrame:
        d = self._changes("card_days").where(F.col("kind") == "occ")
        return (d.groupBy(F.col("slot").alias("timeslot"), F.col("a").alias("poi"))
                .agg(F.sum("delta").alias("original_count")).where(F.col("original_count") > 0))

    def usage_histogram(self) -> DataFrame:
        d = self._changes("card_days").where(F.col("kind") == "use")
        return (d.groupBy(F.col("n").alias("visited_pois_count"))
                .agg(F.sum("delta").alias("cards_count")).where(F.col("cards_count") > 0))

    def transition_counts(self) -> DataFrame:
        d = (self._changes("card_days").where(F.col("kind") == "edge")
             .unionByName(self._changes("cross_days")))
        return (d.groupBy(F.col("a").alias("src"), F.col("b").alias("dst"))
                .agg(F.sum("delta").alias("cnt")).where(F.col("cnt") != 0))

    def deviation_counts(self) -> DataFrame:
        d = self._changes("deviations")
        return (d.groupBy(F.col("slot").alias("deviation_timeslot"), F.col("a").alias("deviation_original"),
                          F.col("b").alias("deviation_poi"))
                .agg(F.sum("delta").alias("deviation_count")).where(F.col("deviation_count") > 0))


def upsert_stream(store, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Upsert a swipe stream into a ``SwipeStore``: each micro-batch is one named batch.

    A micro-batch that is run again after a restart keeps its name and replaces
    its own partition, so the store never doubles a batch. The name holds the
    lasting id that Spark gives each checkpoint, so streams never overwrite each
    other's batches.
    """
    def load(df: DataFrame, epoch: int) -> None:
        stream_id = json.loads(df.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        store.load_batch(df, f"stream-{stream_id}-{epoch:012d}")

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(load))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
