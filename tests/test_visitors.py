"""What visitors share, forecasts and saved clusters, against plain Python on small and stored rows."""

import math
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardtrail.operators import archetypes, forecast, patterns, prediction
from cardtrail.operators.sequence import sequence_swipes
from cardtrail.plans import kmodes_jobs, swipe_sql, visitor_jobs
from cardtrail.plans.kmodes import KModes
from cardtrail.sources.tables import read_table
from tests.compare import duck


def test_sequences_equal_counting_all_subsequences(spark):
    # Made-up paths, with repeats; 3 of 7 cards is the smallest number above 30 percent.
    paths = ["ABCA", "ABA", "CAB", "AAB", "BCA", "C", "BBAC"]
    found = patterns.frequent_sequences(spark.createDataFrame([(str(k), list(p)) for k, p in enumerate(paths)], "card_id string, pois array<string>"), 30)
    want = Counter(s for p in paths for s in {tuple(p[i] for i in at) for n in range(2, 5) for at in combinations(range(len(p)), n)})
    assert {tuple(r["pois"]): r["cards"] for r in found.collect()} == {s: n for s, n in want.items() if n >= 3}


def test_a_set_of_exactly_the_least_share_makes_rules(spark):
    # 700 made-up cards: 7 are exactly one percent.
    rows = [(str(k), ["a", "b"] if k < 7 else ["a", "c"] if k < 13 else ["a"]) for k in range(700)]
    rules = patterns.association_rules(spark.createDataFrame(rows, "card_id string, seen array<string>")).collect()
    assert {(tuple(r["antecedent"]), r["consequent"], r["cards"]) for r in rules} == {(("a",), "b", 7), (("b",), "a", 7)}
    assert all(math.isclose(r["lift"], 1.0) for r in rules)


@pytest.mark.parametrize("mine,schema", [(patterns.frequent_sequences, "card_id string, pois array<string>"),
                                         (patterns.association_rules, "card_id string, seen array<string>")])
def test_no_cards_have_no_patterns(spark, mine, schema):
    assert mine(spark.createDataFrame([], schema)).count() == 0


def test_quantiles_lie_within_one_percent_of_their_rank(spark, sf001):
    times = defaultdict(list)
    sql = swipe_sql.with_ctes(*swipe_sql.SEQ, body="""SELECT poi, next_poi, epoch(next_time - datetime) / 60.0
        FROM seq WHERE next_poi IS NOT NULL""")
    for src, dst, minutes in duck(sf001).execute(sql).fetchall():
        times[src, dst].append(minutes)
    rows = visitor_jobs.transition_time_quantiles(spark, sf001).collect()
    assert {(r["src"], r["dst"]): r["traversals"] for r in rows} == {k: len(v) for k, v in times.items()}
    for r in rows:
        t = sorted(times[r["src"], r["dst"]])
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            low, high = max(1, math.floor((q - 0.01) * len(t))), min(len(t), math.ceil((q + 0.01) * len(t)))
            assert t[low - 1] - 1e-6 <= got <= t[high - 1] + 1e-6


def test_forecast_is_no_worse_than_monthly_means_and_ignores_the_season(spark, sf001):
    rows = visitor_jobs.poi_demand_forecast(spark, sf001).collect()
    sql = swipe_sql.with_ctes(*swipe_sql.BASE, body="""SELECT poi, month(datetime), count(*) FROM clean
        WHERE datetime < '2022-01-01' GROUP BY 1, 2""")
    swipes = {(p, m): n for p, m, n in duck(sf001).execute(sql).fetchall()}
    days = {m: 6 * n for m, n in zip(range(1, 13), (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31))}
    days[2] += 2  # 2016 and 2020
    assert len(rows) == 365 * len({p for p, _ in swipes}) == len({(r["poi"], r["date"]) for r in rows})
    plain = sum((swipes.get((r["poi"], r["date"].month), 0) / days[r["date"].month] - r["actual"]) ** 2 for r in rows)
    assert sum((r["expected"] - r["actual"]) ** 2 for r in rows) <= 1.05 * plain

    few = "SELECT poi, cast(t AS timestamp_ntz) AS datetime FROM VALUES ('a', '2021-03-01 10:00:00'), ('a', '2021-07-05 10:00:00') AS v(poi, t)"
    more = few + " UNION ALL SELECT 'a', timestamp_ntz'2022-03-02 09:00:00'"
    one, two = ({(r["poi"], r["date"]): r["expected"] for r in forecast.daily_forecast(spark.sql(q), "2021-01-01", "2022-01-01", "2022-12-31").collect()} for q in (few, more))
    assert one == two and min(one.values()) == 0


def test_new_cards_get_the_nearest_saved_mode(spark, sf001, tmp_path):
    rows = visitor_jobs.new_card_cluster_labels(spark, sf001, f"{tmp_path}/model").collect()
    sql = swipe_sql.with_ctes(*swipe_sql.BASE, body="SELECT card_id, list(DISTINCT poi), min(datetime) < '2022-01-01' FROM clean GROUP BY 1")
    cards = duck(sf001).execute(sql).fetchall()
    known = {p for _, pois, earlier in cards if earlier for p in pois}
    new = {card: set(pois) & known for card, pois, earlier in cards if not earlier}
    modes = {r["cluster"]: set(r["mode_pois"]) for r in rows}
    assert len(rows) == len(new) and {r["card_id"] for r in rows} == set(new)
    for r in rows:
        assert set(r["mode_pois"]) == modes[r["cluster"]] and r["mode_pois"] == sorted(r["mode_pois"])
        assert r["cost"] == len(modes[r["cluster"]] ^ new[r["card_id"]]) == min(len(m ^ new[r["card_id"]]) for m in modes.values())


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_archetypes_are_walked_paths_and_sum_up_better_than_the_most_common(spark, sf001):
    sql = swipe_sql.with_ctes(*swipe_sql.BASE, body="SELECT card_id, list(poi ORDER BY datetime) FROM clean GROUP BY 1")
    paths = {card: tuple(p) for card, p in duck(sf001).execute(sql).fetchall()}
    rows = visitor_jobs.itinerary_archetypes(spark, sf001).collect()
    chosen = {tuple(r["itinerary"]) for r in rows}
    assert len(rows) == len(paths) and len(chosen) <= 10 and chosen <= set(paths.values())
    for r in rows[::10]:
        assert r["distance"] == _edits(paths[r["card_id"]], r["itinerary"]) == min(_edits(paths[r["card_id"]], c) for c in chosen)
    walked = Counter(paths.values())
    common = sorted(walked, key=lambda p: (-walked[p], [x.encode() for x in p]))[:10]
    plain = sum(n * min(_edits(p, c) for c in common) for p, n in walked.items())
    assert sum(r["distance"] for r in rows) <= 0.95 * plain


def test_a_path_is_not_held_stop_by_stop_against_a_much_longer_one(spark):
    # Made-up paths of a service card: comparing all their stops would take minutes.
    start = time.monotonic()
    near = spark.createDataFrame([("ab" * 100_000,)], "path string").select(archetypes._nearest("path", ["a", "b" * 400_000]).alias("near")).first()["near"]
    assert (near["d"], near["i"]) == (199_999, 0) and time.monotonic() - start < 60


def test_few_paths_are_all_archetypes(spark):
    # Made-up cards: 4 different paths.
    rows = [(str(k), list(p)) for k, p in enumerate(["ab", "ab", "ba", "c", "abc"])]
    found = archetypes.itinerary_archetypes(spark.createDataFrame(rows, "card_id string, pois array<string>")).collect()
    assert {r["card_id"]: (r["itinerary"], r["distance"]) for r in found} == {c: (p, 0) for c, p in rows}
    assert archetypes.itinerary_archetypes(spark.createDataFrame([], "card_id string, pois array<string>")).count() == 0


def test_predictions_beat_the_most_common_successor(spark, sf001):
    rows = visitor_jobs.next_poi_prediction(spark, sf001).collect()
    sql = swipe_sql.with_ctes(*swipe_sql.SEQ, body="SELECT card_id, datetime, poi, next_poi, next_time < '2022-01-01', datetime >= '2022-01-01' FROM seq")
    seq = duck(sf001).execute(sql).fetchall()
    moves = Counter((poi, after) for _, _, poi, after, learnt, _ in seq if learnt)
    usual = {}
    for (poi, after), n in sorted(moves.items(), key=lambda m: (-m[1], m[0][1].encode())):
        usual.setdefault(poi, after)
    asked = {(card, at): (poi, after) for card, at, poi, after, _, later in seq if later}
    assert {(r["card_id"], r["datetime"]): (r["poi"], r["actual"]) for r in rows} == asked and len(rows) == len(asked)
    plain = sum(after is not None and usual.get(poi) == after for poi, after in asked.values())
    assert sum(r["predicted"] == r["actual"] for r in rows) >= 0.98 * plain
    assert all(r["predicted"] for r in rows)


def test_predictions_follow_the_way_taken_and_ignore_the_season(spark):
    # Made-up visits: after b, those who came from a go to c, all others to d. x is new in the season.
    past = [(f"{w}{k}", w) for k in range(40) for w in ("abc", "ebd", "fbd")]
    clean = lambda cards: spark.createDataFrame(
        [(card, f"{year}-05-01 1{i}:00:00", poi) for year, some in cards for card, way in some for i, poi in enumerate(way)],
        "card_id string, t string, poi string").select("card_id", F.col("t").cast("timestamp_ntz").alias("datetime"), "poi")
    season = [("new", "abx"), ("other", "eb")]
    got = lambda *more: {(r["card_id"], r["poi"]): r["predicted"] for r in prediction.next_poi(
        sequence_swipes(clean([("2021", past), ("2022", season), *more])), "2022-01-01").collect() if r["card_id"] in ("new", "other")}
    assert got() == {("new", "a"): "b", ("new", "b"): "c", ("new", "x"): "b", ("other", "e"): "b", ("other", "b"): "d"}
    assert got(("2023", [(f"later{k}", "abd") for k in range(200)])) == got()
    assert [r["predicted"] for r in prediction.next_poi(sequence_swipes(clean([("2022", season[:1])])), "2022-01-01").collect()] == [None] * 3


def test_open_profiles_get_the_answers_of_the_nearest_kept_mode(spark, sf001, tmp_path):
    rows = kmodes_jobs.profile_completion(spark, sf001, f"{tmp_path}/model").collect()
    profiles = dict(duck(sf001).execute("SELECT row_id, features FROM category_rows").fetchall())
    modes = {r["cluster"]: r["mode"] for r in rows}
    assert {r["row_id"] for r in rows} == {k for k, f in profiles.items() if None in f}
    differ = lambda a, b: sum(x != y for x, y in zip(a, b))
    for r in rows:
        given = profiles[r["row_id"]]
        assert r["mode"] == modes[r["cluster"]] and (r["cost"], r["cluster"]) == min((differ(given, m), c) for c, m in modes.items())
        assert r["completed"] == [m if g is None else g for g, m in zip(given, r["mode"])]
    complete = read_table(spark, sf001, "category_rows").where(~F.exists("features", lambda x: x.isNull()))
    fitted = KModes(k=3, init="cao", max_iter=10).fit(complete).centroids
    assert sum(r["cost"] for r in rows) <= 1.10 * sum(min(differ(profiles[r["row_id"]], m) for m in fitted) for r in rows)
