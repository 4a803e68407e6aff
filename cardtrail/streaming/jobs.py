"""Streaming jobs of ``(spark, data_dir)``: each reads ``swipes`` as a stream to
completion and returns the view it maintains."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardtrail.operators.tours import collect_tours
from cardtrail.session import scratch_path
from cardtrail.sources.store import SwipeStore
from cardtrail.sources.tables import read_table, table_path
from cardtrail.streaming.source import swipe_stream
from cardtrail.streaming.views import SwipeViews, upsert_stream

# The fixed published itinerary whose substitutions are counted.
STREAM_ROUTE_ID = 101


def _stream(spark, data_dir, max_files_per_trigger=None):
    return swipe_stream(spark, table_path(data_dir, "swipes"), max_files_per_trigger=max_files_per_trigger)


def incremental_swipe_upsert(spark, data_dir, base_path: str | None = None):
    base = base_path or scratch_path(spark, "upsert")
    store = SwipeStore(spark, f"{base}/store")
    upsert_stream(store, _stream(spark, data_dir), f"{base}/checkpoint").awaitTermination()
    return store.table()


def _views(spark, base_path):
    return SwipeViews(spark, base_path or scratch_path(spark, "views"))


def streaming_hourly_occupancy(spark, data_dir, base_path: str | None = None):
    views = _views(spark, base_path)
    views.start_card_days(_stream(spark, data_dir)).awaitTermination()
    return views.hourly_occupancy()


def streaming_daily_usage(spark, data_dir, base_path: str | None = None):
    views = _views(spark, base_path)
    views.start_card_days(_stream(spark, data_dir)).awaitTermination()
    return views.usage_histogram().orderBy("visited_pois_count")


def streaming_transition_counts(spark, data_dir, base_path: str | None = None):
    views = _views(spark, base_path)
    views.start_card_days(_stream(spark, data_dir)).awaitTermination()
    views.start_cross_days().awaitTermination()
    return views.transition_counts()


def streaming_deviation_counts(spark, data_dir, base_path: str | None = None):
    views = _views(spark, base_path)
    route = collect_tours(read_table(spark, data_dir, "tour_routes").where(F.col("route_id") == STREAM_ROUTE_ID))
    views.start_deviations(_stream(spark, data_dir), route.get(STREAM_ROUTE_ID, [])).awaitTermination()
    return views.deviation_counts()
