"""Queries without SQL of their result: flag clustering against plain Python, approximate
statistics against their error bounds, and the one-scan run against the single jobs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cardtrail.plans import analysis, approx_jobs, flag_jobs, swipe_jobs, swipe_sql
from tests import kmodes_plain as ref
from tests.compare import duck, spark_rows


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    clean, vocab, fl, model = flag_jobs.fit_flag_clusters(spark, data_dir)
    rows = [list(r["features"]) for r in fl.collect()]
    return vocab, rows, model


def test_flag_fit_matches_plain_python(fitted):
    vocab, rows, model = fitted
    assert vocab == sorted(vocab) and len(rows[0]) == len(vocab)
    cents, cost, n_iter = ref.fit(rows, ref.cao(rows, 3), 10)
    assert model.centroids == cents and model.cost == cost and model.n_iter == n_iter


def test_flag_sets_labels_and_checks(spark, data_dir, fitted):
    vocab, rows, model = fitted
    sets = sorted((r["cluster"], r["poi"]) for r in flag_jobs.card_flag_clusters(spark, data_dir).collect())
    assert sets == sorted((c, vocab[j]) for c, cen in enumerate(model.centroids) for j, f in enumerate(cen) if f)
    labels = flag_jobs.card_flag_cluster_labels(spark, data_dir)
    assert labels.agg(F.sum("cost")).collect()[0][0] == model.cost
    per_poi = [sum(c[j] for c in model.centroids) for j in range(len(vocab))]
    assert flag_jobs.clusters_separated(spark, data_dir).collect()[0][0] == all(n <= 1 for n in per_poi)
    assert flag_jobs.clusters_complete(spark, data_dir).collect()[0][0] == all(n >= 1 for n in per_poi)


def test_poi_cluster_report_is_near_the_deterministic_fit(spark, data_dir, fitted, tmp_path):
    vocab, rows, model = fitted
    sets = flag_jobs.poi_cluster_report(spark, data_dir, f"{tmp_path}/checks")
    got = sets.collect()
    assert len(got) == len({(r["cluster"], r["poi"]) for r in got})
    modes = {c: [0] * len(vocab) for c in range(3)}
    for r in got:
        modes[r["cluster"]][vocab.index(r["poi"])] = 1
    cost = sum(ref.nearest(v, [modes[c] for c in range(3)])[0] for v in rows)
    assert cost <= 1.05 * model.cost
    per_poi = [sum(modes[c][j] for c in modes) for j in range(len(vocab))]
    checks = spark.read.parquet(f"{tmp_path}/checks").collect()
    assert [tuple(r) for r in checks] == [(max(per_poi) <= 1, min(per_poi) >= 1)]


def test_approximate_statistics_within_bounds(spark, data_dir):
    con = duck(data_dir)
    exact = {(r[0], r[1]): r[2] for r in con.execute(swipe_sql.HOURLY_POI_OCCUPANCY_SQL).fetchall()}
    est = approx_jobs.approx_hourly_poi_occupancy(spark, data_dir).collect()
    n = sum(exact.values())
    assert abs(sum(r["estimated_count"] for r in est) - n) <= 4 * math.sqrt(9 * n)
    for r in est:
        c = exact[(r["timeslot"], r["poi"])]
        assert abs(r["estimated_count"] - c) <= 4 * math.sqrt(9 * c) + 10
    distinct_sql = swipe_sql.with_ctes(*swipe_sql.BASE, body="""SELECT poi, CAST(datetime AS DATE),
        count(DISTINCT card_id) FROM clean GROUP BY 1, 2""")
    ex = {(r[0], r[1]): r[2] for r in con.execute(distinct_sql).fetchall()}
    got = approx_jobs.approx_distinct_cards_per_poi_day(spark, data_dir).collect()
    assert len(got) == len(ex)
    close = [math.floor(ex[(r["poi"], r["date"])] * 0.95) <= r["cards"] <= math.ceil(ex[(r["poi"], r["date"])] * 1.05)
             for r in got]
    assert sum(close) >= 0.95 * len(got)
    assert all(r["cards"] >= 1 for r in got)
    counts_sql = swipe_sql.with_ctes(*swipe_sql.BASE, body="""SELECT count(*) FROM clean
        GROUP BY card_id, CAST(datetime AS DATE)""")
    counts = sorted(r[0] for r in con.execute(counts_sql).fetchall())
    for r in approx_jobs.approx_daily_visit_quantiles(spark, data_dir).collect():
        lo = max(1, math.ceil((r["q"] - 0.01) * len(counts)))
        hi = min(len(counts), math.floor((r["q"] + 0.01) * len(counts)))
        assert r["value"] in counts[lo - 1:hi]


def test_one_scan_run_equals_single_jobs(spark, data_dir):
    from cardtrail.sources.tables import read_table
    results = analysis.run_all(spark, read_table(spark, data_dir, "swipes"))
    assert spark_rows(results["usage_histogram"]) == spark_rows(swipe_jobs.card_usage_report(spark, data_dir))
    assert spark_rows(results["best_route"]) == spark_rows(swipe_jobs.best_route_report(spark, data_dir))
    assert spark_rows(results["deviation_totals"]) == spark_rows(swipe_jobs.deviation_totals(spark, data_dir))
    assert spark_rows(results["poi_clusters"]) == spark_rows(flag_jobs.card_flag_clusters(spark, data_dir))
    summary = analysis.full_analysis_run(spark, data_dir).collect()
    assert {r["analysis"]: r["result_rows"] for r in summary} == {name: df.count() for name, df in results.items()}
    combined = analysis.combined_run_results(spark, data_dir)
    route = combined.where("analysis = 'route'").selectExpr("cast(number as int)", "poi", "value")
    assert spark_rows(route) == spark_rows(results["best_route"])
    lost = combined.where("analysis = 'deviations'").select("slot", "poi", "other_poi", "number", "value")
    assert spark_rows(lost) == spark_rows(results["route_deviations"].select(
        "deviation_timeslot", "deviation_original", "deviation_poi", "deviation_count", "delta"))
