"""Physical plans: no Python evaluation in the swipe jobs, an equi-join for crowd windows,
pushed-down filters and pruned columns at the scan."""

import os

import pytest
from datetime import datetime

from pyspark.sql import functions as F

from cardtrail.operators import crowd
from cardtrail.operators.paths import complete_graph, path_edges
from cardtrail.operators.sequence import day_stops, sequence_from_swipes
from cardtrail.operators.tours import tour_deviation_records
from cardtrail.plans import kmodes_jobs, swipe_jobs
from cardtrail.plans.best_route import greedy_route
from cardtrail.sources.swipes import clean_swipes


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", [swipe_jobs.card_usage_report, swipe_jobs.path_edges, swipe_jobs.transition_matrix,
                                 swipe_jobs.crowd_in_window, swipe_jobs.route_deviation_report,
                                 swipe_jobs.tour_deviation_deltas, kmodes_jobs.nearest_mode_assignment])
def test_no_python_in_plan(spark, data_dir, job):
    p = plan(job(spark, data_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_crowd_window_is_an_equi_join(spark, data_dir):
    p = plan(swipe_jobs.crowd_in_window(spark, data_dir))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_both_ends_of_crowd_windows_share_their_running_totals(spark, data_dir):
    """One window orders each POI's day, one adds up the days before."""
    assert plan(swipe_jobs.crowd_in_window(spark, data_dir)).count("Window [") == 2


def test_crowd_windows_clean_and_count_swipes_once(spark):
    """The totals of a day and of the days before it come from one shuffle of the swipes, also at POIs of odd names."""
    at = lambda day, hour: datetime(2020, 5, day, hour)
    swipes = spark.createDataFrame([("a", at(1, 23), "x", at(9, 0)), ("a", at(1, 23), "x", at(9, 0)), ("b", at(2, 0), "x", at(9, 0)), ("b", at(4, 0), "", at(9, 0)),
                                    (None, at(2, 0), "x", at(9, 0)), ("c", None, "x", at(9, 0)), ("c", at(2, 0), None, at(9, 0))],
                                   "card_id string, datetime timestamp_ntz, poi string, loaded_at timestamp_ntz")
    probes = spark.createDataFrame([(1, "x", at(2, 0), 60), (1, "x", at(2, 0), 60), (2, "x", at(3, 0), 60), (3, "x", at(3, 0), 2000), (4, "", at(4, 0), 0), (5, None, at(2, 0), 60),
                                    (6, "x", None, 60), (7, "y", at(2, 0), 60)], "probe_id long, poi string, probe_time timestamp_ntz, radius_minutes int")
    found = crowd.crowd_in_window(probes, clean_swipes(swipes))
    assert sorted((r["probe_id"], r["people"]) for r in found.collect()) == [(1, 2), (1, 2), (2, 0), (3, 2), (4, 1), (5, 0), (6, 0), (7, 0)]
    p = final_plan(found)
    assert p.count("partial_max_by") == 1 and p.count("partial_count") == 1 and "ReusedExchange" in p


def test_ends_of_crowd_windows_are_ordered_without_other_columns(spark, monkeypatch):
    at = lambda second, micro: datetime(2020, 5, 1, 0, 30, second, micro)
    swipes = spark.createDataFrame([("a", at(0, 1), "x"), ("b", at(1, 0), "x"), ("c", at(1, 2), "x")], "card_id string, datetime timestamp_ntz, poi string")
    # Windows that share an end, or reach back over midnight, or end before they start.
    probes = spark.createDataFrame([(1, "x", at(1, 1), 0), (2, "x", at(1, 0), 0), (3, "x", at(0, 0), 1), (4, "x", datetime(2020, 4, 30, 23, 30, 1), 60), (5, "x", at(0, 0), -1)],
                                   "probe_id long, poi string, probe_time timestamp_ntz, radius_minutes int")
    asked = []
    totals = crowd.running_totals
    monkeypatch.setattr(crowd, "running_totals", lambda clean, ends: asked.append(ends.columns) or totals(clean, ends))
    found = crowd.crowd_in_window(probes, swipes).collect()
    assert {r["probe_id"]: r["people"] for r in found} == {1: 0, 2: 1, 3: 3, 4: 2, 5: 0}
    assert asked == [["poi", "radius_minutes", "at", "turn"]]


def test_scan_prunes_and_pushes(spark, data_dir):
    p = plan(swipe_jobs.swipe_total(spark, data_dir))
    assert "IsNotNull(card_id)" in p and "source_file" not in p.split("ReadSchema")[1].split("\n")[0]


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_cleaning_shuffles_rows_once(spark, data_dir):
    swipes = spark.read.parquet(f"{data_dir}/swipes.parquet")
    p = plan(clean_swipes(swipes))
    assert p.count("Exchange") == 1 and "partial_max_by" in p


def test_edges_scan_and_shuffle_rows_once(spark, data_dir):
    """The second exchange carries one summary row for each card-day."""
    p = final_plan(path_edges(sequence_from_swipes(spark.read.parquet(f"{data_dir}/swipes.parquet"))))
    assert p.count("FileScan parquet") == 1 and p.count("partial_collect_set") == 1 and "ReusedExchange" in p


def test_route_takes_the_same_number_of_jobs_for_any_number_of_pois(spark):
    def jobs(n_pois):
        swipes = spark.range(n_pois).select(F.lit("c").alias("card_id"), F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int))").alias("datetime"),
                                            F.format_string("P%03d", "id").alias("poi"), F.lit(0).alias("loaded_at"))
        group = f"route-{n_pois}"
        spark.sparkContext.setJobGroup(group, group)
        route = greedy_route(clean_swipes(swipes), sequence_from_swipes(swipes))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [poi for _, poi, _ in route] == [f"P{i:03d}" for i in range(n_pois)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    assert abs(jobs(40) - jobs(4)) <= 1


def test_poi_pairs_are_made_in_several_tasks(spark):
    pairs = complete_graph(spark.range(200).select(F.format_string("P%03d", "id").alias("poi")))
    p = plan(pairs)
    assert pairs.count() == 40_000 and p.index("Generate") < p.index("Exchange hashpartitioning(src")


def test_frequencies_are_looked_up_without_a_shuffle_of_values(spark, data_dir):
    assert "BroadcastHashJoin" in plan(kmodes_jobs.cao_densities(spark, data_dir))


def test_deviations_from_card_days_equal_those_from_single_swipes(spark):
    # Made-up swipes: cards leave the itineraries within a day, on a later day, after the end, or never.
    paths = {"a": ["xy", "z"], "b": ["x", "yq"], "c": ["xyz", "x"], "d": ["x"], "e": ["q" * 9, "xyz"], "f": ["x", "y", "", "z", "z"]}
    rows = [(card, datetime(2020, 5, 1 + day, 9, k), poi, datetime(2021, 1, 1)) for card, days in paths.items()
            for day, stops in enumerate(days) for k, poi in enumerate(stops)]
    swipes = spark.createDataFrame(rows, "card_id string, datetime timestamp_ntz, poi string, loaded_at timestamp_ntz")
    routes = spark.createDataFrame([(1, k, p) for k, p in enumerate("xyz")] + [(2, 0, "x")], "route_id long, step int, poi string")
    single = tour_deviation_records(sequence_from_swipes(swipes), routes).collect()
    assert sorted(tour_deviation_records(day_stops(swipes), routes).collect()) == sorted(single) and len(single) == 9
