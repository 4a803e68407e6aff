"""Streaming views equal their batch counterparts under any batching, order and restart."""

import os
import random
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

from cardtrail.operators import deviations as dev
from cardtrail.operators.paths import edge_counts
from cardtrail.operators.sequence import sequence_from_swipes
from cardtrail.operators.tours import collect_tours, tour_deviation_records
from cardtrail.operators.usage import usage_histogram
from cardtrail.sources.store import SwipeStore
from cardtrail.sources.swipes import clean_swipes
from cardtrail.streaming import views
from cardtrail.streaming.source import swipe_stream
from cardtrail.streaming.views import SwipeViews, upsert_stream

ROUTE_ID = 101


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def pieces(spark):
    """The small swipe table split into five files with rows in shuffled order."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    swipes = spark.read.parquet(f"{data_dir}/swipes.parquet")
    pdf = swipes.toPandas()
    order = list(range(len(pdf)))
    random.Random(3).shuffle(order)
    pdf = pdf.iloc[order].reset_index(drop=True)
    folder = tempfile.mkdtemp(prefix="pieces-")
    parts = []
    for i in range(5):
        part = pdf.iloc[i::5].reset_index(drop=True)
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path, coerce_timestamps="us")
        parts.append(path)
    return data_dir, swipes, parts


def _stage(spark, parts, n):
    folder = tempfile.mkdtemp(prefix="landing-")
    for p in parts[:n]:
        shutil.copy(p, os.path.join(folder, os.path.basename(p)))
    return folder


def _add(spark, folder, part):
    shutil.copy(part, os.path.join(folder, "late-" + os.path.basename(part)))


def test_views_survive_restart_and_small_batches(spark, pieces):
    data_dir, swipes, parts = pieces
    landing = _stage(spark, parts, 3)
    views = SwipeViews(spark, tempfile.mkdtemp(prefix="views-"))
    route = collect_tours(spark.read.parquet(f"{data_dir}/tour_routes.parquet")
                          .where(F.col("route_id") == ROUTE_ID))[ROUTE_ID]
    schema = swipes.schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    views.start_card_days(stream()).awaitTermination()
    views.start_deviations(stream(), route).awaitTermination()
    for p in parts[3:]:
        _add(spark, landing, p)
    # Started again on the same folders: only the new files are read.
    views.start_card_days(stream()).awaitTermination()
    views.start_deviations(stream(), route).awaitTermination()
    views.start_cross_days().awaitTermination()

    clean = clean_swipes(swipes)
    seq = sequence_from_swipes(swipes)
    assert rows(views.hourly_occupancy()) == rows(dev.hourly_occupancy(clean))
    assert rows(views.usage_histogram()) == rows(usage_histogram(clean))
    assert rows(views.transition_counts()) == rows(edge_counts(seq))
    want = dev.deviation_counts(
        tour_deviation_records(seq, spark.read.parquet(f"{data_dir}/tour_routes.parquet")
                               .where(F.col("route_id") == ROUTE_ID)).drop("route_id", "card_id"))
    assert rows(views.deviation_counts()) == rows(want)


def test_replayed_input_changes_nothing(spark, pieces):
    data_dir, swipes, parts = pieces
    landing = _stage(spark, parts, 5)
    _add(spark, landing, parts[0])
    views = SwipeViews(spark, tempfile.mkdtemp(prefix="views-"))
    views.start_card_days(spark.readStream.schema(swipes.schema).parquet(landing)).awaitTermination()
    assert rows(views.hourly_occupancy()) == rows(dev.hourly_occupancy(clean_swipes(swipes)))


def test_upsert_stream_restarts(spark, pieces):
    _, swipes, parts = pieces
    landing = _stage(spark, parts, 2)
    base = tempfile.mkdtemp(prefix="upsert-")
    store = SwipeStore(spark, f"{base}/store")
    stream = lambda: swipe_stream(spark, landing, swipes.schema, max_files_per_trigger=1)
    upsert_stream(store, stream(), f"{base}/checkpoint").awaitTermination()
    for p in parts[2:]:
        _add(spark, landing, p)
    upsert_stream(store, stream(), f"{base}/checkpoint").awaitTermination()
    assert rows(store.table()) == rows(clean_swipes(swipes))


@pytest.fixture(scope="module")
def rewritten(spark, pieces):
    """Views after five micro-batches, the state being written whole at every second one."""
    data_dir, swipes, parts = pieces
    landing = _stage(spark, parts, 5)
    views_ = SwipeViews(spark, tempfile.mkdtemp(prefix="views-"))
    stream = lambda: swipe_stream(spark, landing, swipes.schema, max_files_per_trigger=1)
    tours = spark.read.parquet(f"{data_dir}/tour_routes.parquet").where(F.col("route_id") == ROUTE_ID)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(views, "WHOLE", 2)
        views_.start_card_days(stream()).awaitTermination()
        views_.start_cross_days().awaitTermination()
        views_.start_deviations(stream(), collect_tours(tours)[ROUTE_ID]).awaitTermination()
    return views_, swipes, tours


def test_usage_changes_are_summed_before_they_are_written(rewritten):
    made, swipes, _ = rewritten
    assert rows(made.usage_histogram()) == rows(usage_histogram(clean_swipes(swipes)))
    written = made._changes("card_days").where("kind = 'use'")
    assert written.count() == written.select("epoch", "n").distinct().count()


def test_deviations_after_the_state_was_written_whole(rewritten):
    made, swipes, tours = rewritten
    want = dev.deviation_counts(tour_deviation_records(sequence_from_swipes(swipes), tours).drop("route_id", "card_id"))
    assert rows(made.deviation_counts()) == rows(want)


def test_occupancy_after_the_state_was_written_whole(rewritten):
    made, swipes, _ = rewritten
    assert rows(made.hourly_occupancy()) == rows(dev.hourly_occupancy(clean_swipes(swipes)))


def test_transitions_after_the_state_was_written_whole(rewritten):
    made, swipes, _ = rewritten
    assert rows(made.transition_counts()) == rows(edge_counts(sequence_from_swipes(swipes)))


def test_first_micro_batch_keeps_each_day_with_the_next_ones_first_stop(rewritten):
    """No second shuffle by card is needed to count moves between days."""
    made, swipes, _ = rewritten
    day = F.to_date("datetime")
    want = (sequence_from_swipes(swipes).where(F.col("next_time").isNull() | (F.to_date("next_time") != day))
            .select("card_id", day.alias("day"), F.col("poi").alias("last"), F.col("next_poi").alias("after")))
    written = made.spark.read.parquet(f"{made.base}/cross_days/epoch=0").select("card_id", "day", "last", "after")
    assert sorted(map(str, written.collect())) == sorted(map(str, want.collect()))


def test_a_card_day_adds_two_parts_for_each_stop(spark):
    day = "array(named_struct('datetime', timestamp_ntz'2020-05-01 09:10:00', 'poi', 'A'), named_struct('datetime', timestamp_ntz'2020-05-01 10:20:00', 'poi', 'B'))"
    parts = views._parts(spark.sql(f"select {day} as stops, 1 as delta union all select null, -1"))
    assert sorted(tuple(map(str, r)) for r in parts.select("kind", "slot", "a", "b", "n", "delta").collect()) == [
        ("edge", "None", "A", "B", "None", "1"), ("occ", "2020-05-01 09:00:00", "A", "None", "None", "1"),
        ("occ", "2020-05-01 10:00:00", "B", "None", "None", "1"), ("use", "None", "None", "None", "2", "1")]
