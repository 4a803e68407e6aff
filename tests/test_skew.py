"""Hot keys: one card with a third of all swipes and a large group of exact copies."""

import datetime as dt
import random

import duckdb
import pytest

from cardtrail.operators import crowd, paths, usage
from cardtrail.operators import deviations as dev
from cardtrail.operators.sequence import sequence_from_swipes
from cardtrail.plans import swipe_jobs, swipe_sql
from cardtrail.plans.visitor_sql import CROWD_EFFECT_ON_DEVIATION_SQL
from cardtrail.sources.swipes import clean_keys, clean_swipes
from tests.compare import duck_rows, spark_rows

SCHEMA = "card_id string, datetime timestamp_ntz, poi string, source_file string, loaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up swipes: 40 ordinary cards, one service card holding a third of all rows
    # across many days, 400 exact copies of one row and a later correction of it.
    rng = random.Random(11)
    pois = ["P%02d" % i for i in range(12)]
    base = dt.datetime(2019, 3, 1, 8)
    load = dt.datetime(2020, 1, 1)
    rows = []
    for c in range(40):
        t = base + dt.timedelta(days=rng.randrange(30), minutes=rng.randrange(600))
        for _ in range(rng.randrange(1, 30)):
            rows.append((f"C{c:03d}", t, rng.choice(pois), "visits_2019.csv", load))
            t += dt.timedelta(minutes=rng.randrange(1, 200))
    n_hot = len(rows) // 2
    t = base
    for _ in range(n_hot):
        rows.append(("HOT", t, rng.choice(pois), "visits_2019.csv", load))
        t += dt.timedelta(minutes=rng.randrange(1, 90))
    copy = ("C000", base - dt.timedelta(days=1), "P01", "visits_2019.csv", load)
    rows += [copy] * 400
    rows.append(("C000", copy[1], "P00", "visits_2019_rev1.csv", load + dt.timedelta(days=30)))
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    con = duckdb.connect()
    con.register("swipes", df.toPandas())
    return df, con


def test_skewed_paths_match_sql(skewed):
    df, con = skewed
    seq = sequence_from_swipes(df)
    assert spark_rows(paths.path_edges(seq)) == duck_rows(con, swipe_sql.PATH_EDGES_SQL)
    assert spark_rows(paths.first_poi(seq)) == duck_rows(con, swipe_sql.CARD_FIRST_POI_SQL)
    route = [r[1] for r in sorted(con.execute(swipe_sql.BEST_ROUTE_REPORT_SQL).fetchall())]
    assert spark_rows(dev.deviation_index(seq, route)) == duck_rows(con, swipe_sql.ROUTE_DEVIATION_INDEX_SQL)


@pytest.fixture(scope="module")
def following(skewed):
    """The skewed swipes with cards that follow the best route for a while, and that route."""
    df, con = skewed
    route = [r[1] for r in sorted(con.execute(swipe_sql.BEST_ROUTE_REPORT_SQL).fetchall())]
    # Made-up cards: after some stops of the route they swipe again at the last, and end there, go back or skip a stop.
    start, load = dt.datetime(2019, 3, 20, 9), dt.datetime(2020, 1, 1)
    ways = [route[:k] + route[k - 1:k] * 2 + extra for k in range(1, 6) for extra in ([], route[:1], route[k + 1:k + 3] + route[k:k + 1])]
    ways += [route[:k] + extra for k in range(1, 6) for extra in ([], route[:1], route[k + 1:k + 3] + route[k:k + 1])]
    more = [(f"W{c:02d}", start + dt.timedelta(minutes=7 * i + c), poi, "visits_2019.csv", load) for c, way in enumerate(ways) for i, poi in enumerate(way)]
    both = df.unionByName(df.sparkSession.createDataFrame(more, SCHEMA))
    con = duckdb.connect()
    con.register("swipes", both.toPandas())
    return both, con, [r[1] for r in sorted(con.execute(swipe_sql.BEST_ROUTE_REPORT_SQL).fetchall())]


def test_skewed_crowds_at_decisions_match_sql(following):
    df, con, route = following
    assert spark_rows(crowd.crowd_effect(sequence_from_swipes(df), clean_swipes(df), route)) == duck_rows(con, CROWD_EFFECT_ON_DEVIATION_SQL)


def test_skewed_crowd_differences_need_only_arrivals_up_to_leaving(spark, following, tmp_path, monkeypatch):
    df, con, route = following
    df.write.parquet(f"{tmp_path}/swipes.parquet")
    used = []
    inner = crowd.crowd_difference
    monkeypatch.setattr(crowd, "crowd_difference", lambda steps, arrivals, clean: used.append(arrivals) or inner(steps, arrivals, clean))
    assert spark_rows(swipe_jobs.crowd_difference_report(spark, str(tmp_path))) == duck_rows(con, swipe_sql.CROWD_DIFFERENCE_REPORT_SQL)
    # The service card has been at all 12 POIs.
    assert used[0].where("card_id = 'HOT'").count() < 12 == dev.first_arrival(clean_swipes(df)).where("card_id = 'HOT'").count()


def test_skewed_counts_match_sql(skewed):
    df, con = skewed
    assert spark_rows(usage.usage_histogram(clean_keys(df))) == duck_rows(con, swipe_sql.CARD_USAGE_REPORT_SQL)
    assert spark_rows(dev.hourly_occupancy(clean_swipes(df))) == duck_rows(con, swipe_sql.HOURLY_POI_OCCUPANCY_SQL)
    hot = [r for r in clean_swipes(df).where("card_id = 'C000'").collect() if r["poi"] == "P00"]
    assert len(hot) >= 1
