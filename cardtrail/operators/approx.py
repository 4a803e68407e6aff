"""Approximate answers for quick looks at large swipe tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.timefmt import hour_floor

# Resolution of the key hash used for sampling.
HASH_BUCKETS = 1 << 30


def key_sample(swipes: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keeps each ``(card_id, datetime)`` key with probability ``fraction``.

    The decision is a seeded hash of the key, so every copy and correction of
    a key is kept or dropped together: sampling commutes with the store's key
    resolution and can run before it, on the raw rows, pruning the shuffle.
    It does not depend on partitioning or row order.
    """
    h = F.pmod(F.xxhash64(F.col("card_id"), F.col("datetime"), F.lit(seed)), F.lit(HASH_BUCKETS))
    return swipes.where(h < F.lit(int(fraction * HASH_BUCKETS)))


def sampled_hourly_occupancy(sampled_clean: DataFrame, fraction: float) -> DataFrame:
    """Estimated swipes per POI and hour from a uniform key sample."""
    return (sampled_clean.groupBy(hour_floor("datetime").alias("timeslot"), "poi")
            .agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_count")))


def approx_distinct_cards(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per POI and calendar day (HyperLogLog++)."""
    return (clean.groupBy("poi", F.to_date("datetime").alias("date"))
            .agg(F.greatest(F.approx_count_distinct("card_id", rsd), F.lit(1)).cast("long").alias("cards")))


def approx_quantiles(values: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` per requested quantile; rank error about 1/accuracy."""
    pct = F.percentile_approx(col, list(qs), accuracy)
    return (values.agg(pct.alias("v"))
            .select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("value").cast("long").alias("value")))
