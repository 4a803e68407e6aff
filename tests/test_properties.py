"""Properties on random small inputs: the skew-safe sequence equals a plain ordering,
and results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardtrail.operators.paths import edge_counts
from cardtrail.operators.sequence import sequence_from_swipes
from cardtrail.operators.usage import usage_histogram
from cardtrail.sources.swipes import clean_keys

SCHEMA = "card_id string, datetime timestamp_ntz, poi string, source_file string, loaded_at timestamp_ntz"
BASE = dt.datetime(2020, 3, 1)

row = st.tuples(st.sampled_from(["a", "b", "c", None]),
                st.integers(min_value=0, max_value=4 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m * 7)),
                st.sampled_from(["P", "Q", "R", "Ñ", None]),
                st.integers(min_value=0, max_value=2))


def plain_sequence(rows):
    best = {}
    for card, t, poi, load in rows:
        if card is None or poi is None:
            continue
        key = (card, t)
        if key not in best or (load, poi) > best[key]:
            best[key] = (load, poi)
    out = {}
    by_card = {}
    for (card, t), (_, poi) in best.items():
        by_card.setdefault(card, []).append((t, poi))
    for card, stops in by_card.items():
        stops.sort()
        for i, (t, poi) in enumerate(stops):
            prev = stops[i - 1][1] if i else None
            nxt = stops[i + 1][1] if i + 1 < len(stops) else None
            out[(card, t)] = (poi, i, prev, nxt)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=60))
def test_sequence_equals_plain_ordering(spark, rows):
    data = [(c, t, p, f"f{load}", dt.datetime(2021, 1, 1) + dt.timedelta(days=load)) for c, t, p, load in rows]
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r["card_id"], r["datetime"]): (r["poi"], r["pos"], r["prev_poi"], r["next_poi"])
           for r in sequence_from_swipes(df).collect()}
    assert got == plain_sequence(rows)
    shuffled = df.repartition(5)
    assert sorted(map(tuple, edge_counts(sequence_from_swipes(shuffled)).collect())) == \
        sorted(map(tuple, edge_counts(sequence_from_swipes(df)).collect()))
    assert sorted(map(tuple, usage_histogram(clean_keys(shuffled)).collect())) == \
        sorted(map(tuple, usage_histogram(clean_keys(df)).collect()))
