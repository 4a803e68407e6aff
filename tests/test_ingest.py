"""Raw exports, processed files, the keyed store and result files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardtrail import session
from cardtrail.plans import ingest_jobs
from cardtrail.sources import exports
from cardtrail.sources.results import EDGE_SCHEMA, result_csv_scan, result_csv_sink
from cardtrail.sources.store import SwipeStore
from cardtrail.sources.swipes import swipe_versions

# Made-up export lines: valid dates with one- and two-digit fields, the 68/69
# century pivot, an impossible date and an impossible time.
RAW = """31-12-14,09:05:00,A,1,007,30-12-14,0,0,24h
1-2-15,9:05:00,B,1,04AB,01-02-15,0,0,48h
31-12-69,23:59:59,C,1,04AC,31-12-69,0,0,24h
31-12-68,00:00:00,C,1,04AD,31-12-68,0,0,24h
31-02-15,10:00:00,A,1,04AE,01-02-15,0,0,24h
01-02-15,25:00:00,A,1,04AF,01-02-15,0,0,24h
"""


@pytest.fixture()
def export_dir():
    d = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(d, "export_2015.csv"), "w") as f:
        f.write(RAW)
    with open(os.path.join(d, "processed_x.csv"), "w") as f:
        f.write("card_id,datetime,poi\nX,2015-01-01 00:00:00,A\n")
    return d


def test_raw_folder_scan_and_cleaning(spark, export_dir):
    lines = exports.raw_dir_scan(spark, export_dir)
    assert lines.count() == 6
    got = {r["line_no"]: (r["card_id"], r["datetime"]) for r in exports.clean_exports(lines).collect()}
    assert got[1] == ("007", dt.datetime(2014, 12, 31, 9, 5))
    assert got[2][1] == dt.datetime(2015, 2, 1, 9, 5)
    assert got[3][1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[4][1] == dt.datetime(2068, 12, 31, 0, 0)
    assert got[5][1] is None and got[6][1] is None
    reasons = {r["line_no"]: r["reason"] for r in exports.validation_reasons(lines).collect()}
    assert reasons == {5: "bad_date", 6: "bad_time"}
    with pytest.raises(Exception):
        exports.clean_exports(lines, strict=True).collect()


@pytest.mark.parametrize("date, time, ok", [("1-2-15", "9:05:00", True), ("1-2-15\n", "9:05:00", False), ("1-2-15", "9:05:00\n", False), ("\n1-2-15", "9:05:00", False)])
def test_line_feeds_make_a_date_or_time_bad(spark, date, time, ok):
    raw = spark.createDataFrame([(date, time)], "date string, time string")
    assert (exports.normalize_datetime(raw).collect()[0]["datetime"] is not None) == ok


def test_csv_scan_keeps_leading_zeros(spark, export_dir):
    raw = exports.raw_csv_scan(spark, os.path.join(export_dir, "export_2015.csv"))
    assert raw.where(F.col("date") == "31-12-14").collect()[0]["card_id"] == "007"


def test_processed_files_one_per_source(spark, export_dir):
    lines = exports.raw_dir_scan(spark, export_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="processed-"), "out")
    exports.processed_csv_sink(exports.clean_exports(lines), out)
    folders = [d for d in os.listdir(out) if d.startswith("processed_file=")]
    assert folders == ["processed_file=processed_export_2015.csv"]
    back = spark.read.option("header", True).csv(os.path.join(out, folders[0]))
    assert back.columns == ["card_id", "datetime", "poi"] and back.count() == 6
    with pytest.raises(Exception):
        exports.processed_csv_sink(exports.clean_exports(lines), out)


def test_result_files_round_trip(spark):
    # Made-up names with commas, quotes and accents.
    edges = spark.createDataFrame([('Città, "Sotterranea"', "Ñandú", 3), ("A", "B", 1)], EDGE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="results-"), "edges")
    result_csv_sink(edges.repartition(2), path)
    assert sorted(result_csv_scan(spark, path).collect()) == sorted(edges.collect())
    with pytest.raises(Exception):
        result_csv_sink(edges, path)


def _swipes(spark, rows):
    return spark.createDataFrame(rows, "card_id string, datetime timestamp_ntz, poi string, source_file string, "
                                       "loaded_at timestamp_ntz")


def test_store_resumes_without_doubling(spark):
    t = dt.datetime(2020, 1, 1, 9)
    first = _swipes(spark, [("c1", t, "A", "f1", dt.datetime(2021, 1, 1)), ("c2", t, "B", "f1", dt.datetime(2021, 1, 1))])
    second = _swipes(spark, [("c1", t, "Z", "f2", dt.datetime(2022, 1, 1)), ("c3", t, None, "f2", dt.datetime(2022, 1, 1))])
    store = SwipeStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.load(first) == ["f1"]
    store.load_batch(second.withColumnRenamed("source_file", "x").drop("x"), "f2")
    # The manifest of "f2" exists now; loading everything again adds nothing and doubles nothing.
    assert store.load(first.unionByName(second)) == []
    got = sorted((r["card_id"], r["poi"]) for r in store.table().collect())
    assert got == [("c1", "Z"), ("c2", "B")]


def test_store_compaction_keeps_the_table(spark):
    t = dt.datetime(2020, 1, 1, 9)
    store = SwipeStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.load(_swipes(spark, [("c1", t, "A", "f1", dt.datetime(2021, 1, 1)),
                               ("c2", t, "B", "f1", dt.datetime(2021, 1, 1))]))
    store.load(_swipes(spark, [("c1", t, "Z", "f2", dt.datetime(2022, 1, 1))]))
    before = sorted(map(tuple, store.table().collect()))
    name = store.compact()
    assert name and sorted(map(tuple, store.table().collect())) == before
    assert [r["batch"] for r in store.active_batches().collect()] == [name]
    # An older load of a key arriving after compaction still loses to the newer row.
    store.load(_swipes(spark, [("c1", t, "Q", "f0", dt.datetime(2020, 1, 1)),
                               ("c3", t, "C", "f0", dt.datetime(2020, 1, 1))]))
    got = sorted((r["card_id"], r["poi"]) for r in store.table().collect())
    assert got == [("c1", "Z"), ("c2", "B"), ("c3", "C")]
    assert store.load(_swipes(spark, [("c1", t, "A", "f1", dt.datetime(2021, 1, 1))])) == []


def test_result_files_keep_odd_names(spark, tmp_path):
    """Made-up names with blanks, quotes, line breaks and nothing at all."""
    from cardtrail.sources.results import EDGE_SCHEMA, result_csv_scan, result_csv_sink
    names = [" A ", "A", "", None, 'say "hi"', "back\\slash", "two\nlines", "a,b", "\\", '"']
    rows = [(n, names[-1 - i], i) for i, n in enumerate(names)]
    result_csv_sink(spark.createDataFrame(rows, EDGE_SCHEMA), str(tmp_path / "out"))
    got = {r["cnt"]: (r["src"], r["dst"]) for r in result_csv_scan(spark, str(tmp_path / "out")).collect()}
    assert got == {i: (a, b) for a, b, i in rows}


def test_two_streams_share_a_store(spark, tmp_path):
    """A second stream into one store adds its rows, also after compaction."""
    import datetime as dt
    from cardtrail.sources.store import SwipeStore
    from cardtrail.streaming.views import upsert_stream
    schema = "card_id string, datetime timestamp_ntz, poi string, source_file string, loaded_at timestamp_ntz"
    store, day = SwipeStore(spark, str(tmp_path / "store")), dt.datetime(2020, 1, 1)
    for k in range(3):
        spark.createDataFrame([(f"C{k}", day, "A", "f", day)], schema).write.parquet(str(tmp_path / f"in{k}"))
        upsert_stream(store, spark.readStream.schema(schema).parquet(str(tmp_path / f"in{k}")), str(tmp_path / f"ckpt{k}")).awaitTermination()
        if k == 1:
            store.compact()
    assert {r["card_id"] for r in store.table().collect()} == {"C0", "C1", "C2"}


def test_versions_by_hand(spark):
    # Made-up loads of one key: a, a again, then b and c at once, then a; the rows without a POI count for nothing.
    loads = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, "a"), (5, None)]
    rows = spark.createDataFrame([("k", f"2020-01-0{n}", p) for n, p in loads], "card_id string, day string, poi string").select(
        "card_id", F.lit("2019-05-05 10:00:00").cast("timestamp_ntz").alias("datetime"), "poi", F.col("day").cast("timestamp_ntz").alias("loaded_at"))
    got = [(r["poi"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in swipe_versions(rows).orderBy("valid_from").collect()]
    assert got == [("a", 1, 3), ("c", 3, 4), ("a", 4, None)]


def test_right_names_by_hand(spark):
    # Made-up spellings; the no-break space counts as white space.
    spellings = ["Arena"] * 2 + [" Arena", "ARENA", "ARENA\u00a0", "ARENA\t", "Arèna", "duomo", "Duomo", " ", None]
    lines = spark.createDataFrame([("e.csv", s) for s in spellings] + [("processed_e.csv", "Arena")] * 5, "file_name string, poi string")
    got = {r["poi"]: (r["name"], r["lines"]) for r in exports.right_names(lines).collect()}
    assert got == {"Arena": ("ARENA", 2), " Arena": ("ARENA", 1), "ARENA": ("ARENA", 1), "ARENA\u00a0": ("ARENA", 1), "ARENA\t": ("ARENA", 1),
                   "Arèna": ("Arèna", 1), "duomo": ("Duomo", 1), "Duomo": ("Duomo", 1)}


def test_stored_swipes_lie_in_files_of_limited_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "LOADED_ROWS", 7)
    # Made-up export lines.
    lines = [("a.csv", k, "01-05-20", f"9:{k:02}:00", "poi", "0", f"c{k}", "", "", "", "24h") for k in range(50)]
    spark.createDataFrame(lines, "file_name string, line_no long, date string, time string, poi string, u1 string, card_id string, "
                                 "activation string, u2 string, u3 string, duration string").write.parquet(f"{tmp_path}/swipe_exports.parquet")
    assert ingest_jobs.export_to_store(spark, str(tmp_path), f"{tmp_path}/out").count() == 50
    files = spark.read.parquet(f"{tmp_path}/out/store/data").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert files <= 7
