"""Small worked examples with hand-checked answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardtrail.operators import crowd, deviations as dev, flags, graph, paths, usage
from cardtrail.operators.sequence import sequence_from_swipes, sequence_swipes
from cardtrail.plans.best_route import greedy_route, route_pois
from cardtrail.sources.swipes import clean_swipes, upsert_swipes

D1 = dt.datetime(2020, 1, 1)

# Sixteen swipes on 2020-01-01 (or the next day where marked +1):
# c1 follows a prefix of the route, c2 crosses midnight, c3 skips a stop, c4 has
# one stop, c5 revisits A, c6 is alone at E, c7 loops on A.
SWIPES = [
    ("c1", "09:00", "A"), ("c1", "10:00", "B"), ("c1", "11:00", "C"),
    ("c2", "09:10", "A"), ("c2", "10:10", "B"), ("c2", "11:10", "C"), ("c2", "+09:00", "D"),
    ("c3", "09:20", "A"), ("c3", "10:30", "C"),
    ("c4", "09:40", "B"),
    ("c5", "09:50", "A"), ("c5", "10:50", "B"), ("c5", "11:50", "A"),
    ("c6", "+15:00", "E"),
    ("c7", "09:55", "A"), ("c7", "10:05", "A"),
]


def _ts(s):
    day = D1 + dt.timedelta(days=1) if s.startswith("+") else D1
    h, m = s.lstrip("+").split(":")
    return day.replace(hour=int(h), minute=int(m))


@pytest.fixture(scope="module")
def swipes(spark):
    rows = [(c, _ts(t), p, "visits_2020.csv", dt.datetime(2021, 1, 1)) for c, t, p in SWIPES]
    # An exact copy and a superseded earlier load of the same key must not change anything.
    rows.append(("c1", _ts("09:00"), "A", "visits_2020.csv", dt.datetime(2021, 1, 1)))
    rows.append(("c4", _ts("09:40"), "Z", "visits_2019.csv", dt.datetime(2020, 1, 1)))
    rows.append((None, _ts("09:40"), "A", "visits_2020.csv", dt.datetime(2021, 1, 1)))
    return spark.createDataFrame(
        rows, "card_id string, datetime timestamp_ntz, poi string, source_file string, loaded_at timestamp_ntz")


@pytest.fixture(scope="module")
def clean(swipes):
    return clean_swipes(swipes).cache()


@pytest.fixture(scope="module")
def seq(swipes):
    return sequence_from_swipes(swipes).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_usage_histogram(clean):
    assert rows(usage.usage_histogram(clean), "visited_pois_count", "cards_count") == [(1, 3), (2, 2), (3, 3)]


def test_sequence_variants_agree(clean, seq):
    cols = ["card_id", "datetime", "poi", "pos", "prev_poi", "next_poi"]
    assert rows(sequence_swipes(clean), *cols) == rows(seq, *cols)


def test_first_stops(seq):
    assert rows(paths.first_poi_counts(seq), "first_poi", "n") == [("A", 5), ("B", 1), ("E", 1)]


def test_edges(seq):
    assert rows(paths.edge_counts(seq), "src", "dst", "cnt") == [
        ("A", "A", 1), ("A", "B", 3), ("A", "C", 1), ("B", "A", 1), ("B", "C", 2), ("C", "D", 1)]


def test_dense_matrix(clean, seq):
    m = paths.transition_matrix(seq, usage.distinct_pois(clean)).collect()
    assert len(m) == 25 and sum(1 for r in m if r["cnt"] == 0) == 19
    check = paths.matrix_check(paths.transition_matrix(seq, usage.distinct_pois(clean)),
                               usage.distinct_pois(clean)).collect()[0]
    assert check["ok"] and check["n_pois"] == 5


def test_routes(clean, seq):
    assert greedy_route(clean, seq) == [(0, "A", None), (1, "B", 3), (2, "C", 2), (3, "D", 1), (4, "E", 0)]
    assert route_pois(greedy_route(clean, seq, observed_only=True)) == ["A", "B", "C", "D"]


ROUTE = ["A", "B", "C", "D", "E"]


def test_deviation_index(seq):
    got = dict(rows(dev.deviation_index(seq, ROUTE), "card_id", "deviation_index"))
    assert got == {"c1": -1, "c2": -1, "c3": 1, "c4": 0, "c5": 2, "c6": 0, "c7": 1}
    short = dict(rows(dev.deviation_index(seq, ["A", "B"]), "card_id", "deviation_index"))
    assert short == {"c1": 2, "c2": 2, "c3": 1, "c4": 0, "c5": 2, "c6": 0, "c7": 1}
    ends = dict(rows(dev.card_deviations(seq, ["A", "B"]), "card_id", "deviation_original"))
    assert ends["c1"] == ends["c2"] == ends["c5"] == "END"


def test_stops_after_leaving_are_dropped(seq):
    kept = dev.up_to_leaving(seq, ["A", "C"])
    assert rows(kept, "card_id", "pos") == [("c1", 0), ("c1", 1), ("c2", 0), ("c2", 1), ("c3", 0), ("c3", 1), ("c4", 0),
                                            ("c5", 0), ("c5", 1), ("c6", 0), ("c7", 0), ("c7", 1)]
    for route in (ROUTE, ["A", "B"], ["A", "C"], ["Q"]):
        few = dev.up_to_leaving(seq, route)
        assert rows(dev.deviation_steps(few, route), "card_id", "from_poi", "dest", "expected") == rows(
            dev.deviation_steps(seq, route), "card_id", "from_poi", "dest", "expected")


def test_deviation_deltas_and_totals(clean, seq):
    counts = dev.deviation_counts(dev.card_deviations(seq, ROUTE))
    deltas = dev.deviation_delta(counts, dev.hourly_occupancy(clean))
    got = rows(deltas.select(F.hour("deviation_timeslot").alias("h"), "deviation_original", "deviation_poi",
                             "deviation_count", "original_count", "delta"),
               "h", "deviation_original", "deviation_poi", "deviation_count", "original_count", "delta")
    assert got == [(9, "A", "B", 1, 5, 4), (10, "B", "A", 1, 3, 2), (10, "B", "C", 1, 3, 2), (11, "C", "A", 1, 2, 1)]
    totals = rows(dev.deviation_totals(deltas).select("deviation_original", F.hour("deviation_timeslot").alias("h"),
                                                      "total_deviations"), "deviation_original", "h",
                  "total_deviations")
    assert totals == [("A", 9, 1), ("B", 10, 2), ("C", 11, 1)]
    kept = dev.deviation_delta(counts, dev.hourly_occupancy(clean), how="left")
    assert kept.count() == counts.count()


def test_crowd_difference(clean, seq):
    out = crowd.crowd_difference(dev.deviation_steps(seq, ROUTE), dev.first_arrival(clean), clean)
    assert rows(out, "card_id", "from_poi", "dest", "time", "difference") == [
        ("c3", "A", "C", "10:30:00", 1), ("c4", "start", "B", "09:40:00", 2), ("c5", "B", "A", "09:50:00", -4),
        ("c6", "start", "E", "15:00:00", -1), ("c7", "A", "A", "09:55:00", 0)]


def test_crowd_window_edges(spark, clean):
    probes = spark.createDataFrame([
        (1, "A", _ts("09:30"), 30),     # 09:00 and 10:00 are both on the edges of A's window
        (2, "A", _ts("09:30"), 0),
        (3, None, _ts("09:30"), 30),
        (4, "Q", _ts("09:30"), 30),
        (4, "A", None, 30),
        (5, "A", _ts("09:30") + dt.timedelta(seconds=30), 30),
        (6, "A", _ts("10:17"), 200),    # spans whole clock hours
        (7, "C", _ts("+00:00"), 24 * 60),
        (8, "D", _ts("+09:00") + dt.timedelta(seconds=1), 24 * 60),
    ], "probe_id long, poi string, probe_time timestamp_ntz, radius_minutes int")
    got = rows(crowd.crowd_in_window(probes, clean), "probe_id", "poi", "people")
    brute = {}
    swipes = [(r["poi"], r["datetime"]) for r in clean.collect()]
    for r in probes.collect():
        n = 0
        if r["poi"] is not None and r["probe_time"] is not None:
            lo = r["probe_time"] - dt.timedelta(minutes=r["radius_minutes"])
            hi = r["probe_time"] + dt.timedelta(minutes=r["radius_minutes"])
            n = sum(1 for p, t in swipes if p == r["poi"] and lo <= t <= hi)
        brute.setdefault((r["probe_id"], r["poi"]), n)
    assert got == sorted((k[0], k[1], v) for k, v in brute.items())
    assert dict(((a, b), c) for a, b, c in got)[(1, "A")] == 5


def test_graph_nodes_and_neighbourhood(spark, clean, seq):
    nodes = graph.graph_nodes(paths.first_poi_counts(seq, ordered=False), ROUTE)
    got = rows(nodes, "node_id", "poi", "size")
    assert [(a, b) for a, b, _ in got] == [(0, "A"), (1, "B"), (2, "E"), (3, "C"), (4, "D")]
    assert math.isclose(got[0][2], math.log2(5)) and [c for _, _, c in got[1:]] == [0.0, 0.0, 1.0, 1.0]
    hood = graph.neighbourhood(paths.edge_counts(seq), usage.distinct_pois(clean)).where(F.col("center") == "D")
    assert rows(hood, "poi", "hops") == [("A", 2), ("B", 2), ("C", 1), ("D", 0)]
    picked = graph.filter_nodes(nodes, "size", ["0.0"])
    assert rows(picked, "poi") == [("B",), ("E",)]


def test_upsert_batches(spark):
    schema = "card_id string, datetime timestamp_ntz, poi string"
    t = _ts("09:00")
    b0 = spark.createDataFrame([("c1", t, "Z"), ("c2", t, "A"), ("c2", t, "B")], schema)
    b1 = spark.createDataFrame([("c1", t, "A")], schema)
    assert rows(upsert_swipes(b0, b1), "card_id", "poi") == [("c1", "A"), ("c2", "B")]
    assert rows(upsert_swipes(b0, b1, b1), "card_id", "poi") == [("c1", "A"), ("c2", "B")]


def test_flag_encoding_and_checks(spark, clean):
    vocab = sorted(r["poi"] for r in usage.distinct_pois(clean).collect())
    fl = dict(rows(flags.card_poi_flags(clean, vocab), "card_id", "features"))
    assert fl["c2"] == [1, 1, 1, 1, 0] and fl["c6"] == [0, 0, 0, 0, 1]
    subsets = flags.cluster_subsets(spark, [[1, 1, 0, 0, 0], [0, 0, 1, 1, 0], [0, 0, 0, 0, 0]], vocab)
    assert flags.clusters_separated(subsets).collect()[0]["separated"] is True
    assert flags.clusters_complete(subsets, usage.distinct_pois(clean)).collect()[0]["complete"] is False


def test_wide_flags_and_best_exit_from_one_poi(spark, clean, seq):
    vocab = sorted(r["poi"] for r in usage.distinct_pois(clean).collect())
    wide = flags.card_poi_flags(clean, vocab, wide=True)
    assert wide.columns == ["card_id"] + vocab
    assert rows(wide.where(F.col("card_id") == "c2"), "A", "B", "C", "D", "E") == [(1, 1, 1, 1, 0)]
    matrix = paths.transition_matrix(seq, usage.distinct_pois(clean))
    assert rows(paths.best_exit(matrix, poi="A"), "src", "dst", "cnt") == [("A", "B", 3)]
    visited = spark.createDataFrame([("B",)], "poi string")
    assert rows(paths.best_exit(matrix, poi="A", visited=visited), "src", "dst", "cnt") == [("A", "C", 1)]


def test_processed_files_load_as_one_table(spark, tmp_path):
    from cardtrail.sources.swipes import multi_file_load
    for year, line in [(2019, "007,2019-05-01 10:00:00,A"), (2020, "008,2020-05-01 11:00:00,B")]:
        (tmp_path / f"visits_{year}.csv").write_text("card_id,datetime,poi\n" + line + "\n")
    df = multi_file_load(spark, [str(tmp_path / "visits_2019.csv"), str(tmp_path / "visits_2020.csv")])
    assert rows(df, "card_id", "datetime", "poi") == [
        ("007", dt.datetime(2019, 5, 1, 10), "A"), ("008", dt.datetime(2020, 5, 1, 11), "B")]


def test_ml_estimator(spark):
    from cardtrail.plans.ml import KModesEstimator
    data = spark.createDataFrame([(i, list(w)) for i, w in enumerate(["aax", "aax", "bbz", "bby"])],
                                 "row_id long, features array<string>")
    model = KModesEstimator(k=2, init="cao").fit(data)
    out = model.transform(data)
    assert set(out.columns) >= {"cluster", "cost"} and out.count() == 4


def test_crowd_long_radii_match_sql(spark):
    import os
    from cardtrail.plans.swipe_sql import CROWD_IN_WINDOW_SQL
    from tests.compare import duck
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    probes = (spark.read.parquet(f"{data_dir}/crowd_probes.parquet")
              .withColumn("radius_minutes", (F.col("radius_minutes") * (F.col("probe_id") % 41)).cast("int"))
              .withColumn("probe_time", F.col("probe_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                                (F.col("probe_id") % 7) * 9.5)))
    got = crowd.crowd_in_window(probes, clean_swipes(spark.read.parquet(f"{data_dir}/swipes.parquet")))
    con = duck(data_dir)
    con.register("crowd_probes_long", probes.toPandas())
    want = con.execute(CROWD_IN_WINDOW_SQL.replace("FROM crowd_probes p", "FROM crowd_probes_long p")).fetchall()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want), key=repr)


def test_incomplete_matrix_is_refused(spark):
    import pytest
    from cardtrail.plans.best_route import require_full_matrix
    vocab = spark.createDataFrame([("A",), ("B",)], "poi string")
    edge = ("A", "B", 3)
    require_full_matrix(spark.createDataFrame([edge], "src string, dst string, cnt long"), vocab)
    with pytest.raises(RuntimeError):
        require_full_matrix(spark.createDataFrame([edge, edge], "src string, dst string, cnt long"), vocab)
