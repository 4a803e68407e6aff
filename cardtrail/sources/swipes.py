"""The swipe table and its key semantics.

A swipe is one card presented at one POI at one moment.  The store is keyed by
``(card_id, datetime)``: rows with a null field are never stored, and for a key
loaded more than once the row of the latest load wins, ties going to the
greatest POI name in binary order.  Every analysis starts from these *clean
swipes*, so time is a strict total order within a card.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SWIPE_COLUMNS = ["card_id", "datetime", "poi"]


def clean_swipes(swipes: DataFrame, batch_col: str = "loaded_at") -> DataFrame:
    """One row per ``(card_id, datetime)``: the latest load wins, then the greatest POI.

    The winner is kept while rows are grouped, before the shuffle and after it, so
    each task sends one row for a key, however many copies it has read.
    """
    return (swipes.where(F.col("card_id").isNotNull() & F.col("datetime").isNotNull() & F.col("poi").isNotNull())
            .groupBy("card_id", "datetime").agg(F.max_by("poi", F.struct(batch_col, "poi")).alias("poi")))


def swipe_versions(swipes: DataFrame) -> DataFrame:
    """Every POI the store held for a key, with the loads between which it did.

    Returns ``card_id, datetime, poi, valid_from, valid_to``; ``valid_to`` is null
    for the current version. Within a load the greatest POI wins; a load that
    repeats the stored POI, or lacks the key, starts no version. The rows of a key
    meet in one shuffle, without their copies.
    """
    rows = swipes.where(F.col("card_id").isNotNull() & F.col("datetime").isNotNull() & F.col("poi").isNotNull())
    loaded = rows.groupBy("card_id", "datetime").agg(F.sort_array(F.collect_set(F.struct("loaded_at", "poi"))).alias("rows"))
    last_of_load = lambda row, i: F.coalesce(F.get("rows", i + 1)["loaded_at"] != row["loaded_at"], F.lit(True))
    changed = lambda row, i: F.coalesce(F.get("held", i - 1)["poi"] != row["poi"], F.lit(True))
    version = lambda row, i: F.struct(row["poi"].alias("poi"), row["loaded_at"].alias("valid_from"), F.get("versions", i + 1)["loaded_at"].alias("valid_to"))
    return (loaded.withColumn("held", F.filter("rows", last_of_load)).withColumn("versions", F.filter("held", changed))
            .select("card_id", "datetime", F.inline(F.transform("versions", version))))


def clean_keys(swipes: DataFrame) -> DataFrame:
    """The distinct ``(card_id, datetime)`` keys of the clean swipes.

    Counting jobs need only the keys, which any non-null row establishes, so
    this avoids choosing the winning POI: a plain hash aggregation with
    map-side combine.
    """
    return (swipes.where(F.col("card_id").isNotNull() & F.col("datetime").isNotNull()
                         & F.col("poi").isNotNull())
            .select("card_id", "datetime").distinct())


def upsert_swipes(*batches: DataFrame) -> DataFrame:
    """Apply swipe batches in order; a later batch replaces an earlier one per key.

    Each argument holds ``card_id, datetime, poi``; its position is its load
    order.  Within a batch the greatest POI wins.  Loading a batch twice, or in
    another order with the same positions, gives the same table.
    """
    tagged = [b.select(*SWIPE_COLUMNS).withColumn("_batch", F.lit(i)) for i, b in enumerate(batches)]
    return clean_swipes(reduce(DataFrame.unionByName, tagged), batch_col="_batch")


def multi_file_load(spark, paths: list[str]) -> DataFrame:
    """Load several processed CSV files (header ``card_id,datetime,poi``) as one table."""
    from cardtrail.sources.exports import EXACT_CSV, PROCESSED_SCHEMA
    return spark.read.schema(PROCESSED_SCHEMA).options(header=True, multiLine=True, **EXACT_CSV).csv(paths)
