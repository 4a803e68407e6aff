"""Approximate swipe statistics: sampled occupancy, distinct cards, daily quantiles."""

from __future__ import annotations

from cardtrail.operators import approx
from cardtrail.operators.usage import daily_visits
from cardtrail.sources.swipes import clean_keys, clean_swipes
from cardtrail.sources.tables import read_table

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def approx_hourly_poi_occupancy(spark, data_dir):
    """Swipes per POI per hour estimated from a 10% key sample taken before cleaning."""
    sampled = approx.key_sample(read_table(spark, data_dir, "swipes"), SAMPLE_FRACTION, SAMPLE_SEED)
    return approx.sampled_hourly_occupancy(clean_swipes(sampled), SAMPLE_FRACTION)


def approx_distinct_cards_per_poi_day(spark, data_dir):
    return approx.approx_distinct_cards(clean_swipes(read_table(spark, data_dir, "swipes")))


def approx_daily_visit_quantiles(spark, data_dir):
    per_day = daily_visits(clean_keys(read_table(spark, data_dir, "swipes")), ordered=False)
    return approx.approx_quantiles(per_day, "visited_pois_count")
