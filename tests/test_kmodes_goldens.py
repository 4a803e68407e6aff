"""k-modes on small worked examples, and on the test tables against a plain-Python version."""

import os

import pytest
from pyspark.sql import functions as F

from cardtrail.operators import kmodes as km
from cardtrail.plans import kmodes_jobs
from cardtrail.plans.ensemble import EnsembleKModes, EnsembleKModesModel, shard_rows
from cardtrail.plans.kmodes import KModes, KModesModel, _reseed, cao_seeds, fit_models, huang_seeds, random_seeds
from tests import kmodes_plain as ref

FLAGS = ["11000", "11000", "11000", "11100", "10000", "00110", "00110", "00111", "00010"]
WORDS = ["aax", "aax", "aay", "abx", "bbz", "bcz", "cbz", "bby"]


def frame(spark, vectors, as_int):
    data = [(i, [int(c) if as_int else c for c in v]) for i, v in enumerate(vectors)]
    etype = "int" if as_int else "string"
    return spark.createDataFrame(data, f"row_id long, features array<{etype}>")


@pytest.mark.parametrize("vectors,as_int,dens,seeds,seed_cost,final,labels,cost", [
    (FLAGS, True, [27, 27, 27, 26, 28, 25, 25, 18, 26], ["10000", "00110"], 7,
     ["11000", "00110"], [0, 0, 0, 0, 0, 1, 1, 1, 1], 4),
    (WORDS, False, [10, 10, 9, 11, 10, 7, 8, 9], ["abx", "bcz"], 9,
     ["aax", "bbz"], [0, 0, 0, 0, 1, 1, 1, 1], 5),
])
def test_cao_fit(spark, vectors, as_int, dens, seeds, seed_cost, final, labels, cost):
    rows = frame(spark, vectors, as_int)
    conv = (lambda s: [int(c) for c in s]) if as_int else list
    freqs = km.attribute_frequencies(rows)
    got = dict((r["row_id"], r["dens"]) for r in km.density_numerators(rows, freqs, ["row_id"]).collect())
    assert [got[i] for i in range(len(vectors))] == dens
    etype = "int" if as_int else "string"
    wv = km.weighted_vectors(rows)
    assert cao_seeds(wv, 2, etype) == [conv(s) for s in seeds]
    model = KModes(k=2, init="cao").fit(rows)
    assert model.centroids == [conv(s) for s in final]
    assert model.cost == cost and model.fit_result.history[0][0] == seed_cost
    labelled = dict((r["row_id"], r["cluster"]) for r in model.transform(rows).collect())
    assert [labelled[i] for i in range(len(vectors))] == labels


def test_empty_cluster_is_reseeded(spark):
    rows = frame(spark, WORDS, False)
    wv = km.weighted_vectors(rows)
    stats = km.kmodes_round(wv, {0: [list("aax"), list("qqq")]}, None, "string")[0]
    assert set(stats.sizes) == {0}
    picks = _reseed(wv, 0, [list("aax"), list("qqq")], [list("aax"), None], 0, 1, "string", 7)
    assert picks and picks[0] != list("aax") and list("".join(picks[0])) in [list(w) for w in WORDS]
    model = KModes(k=2, init=[list("aax"), list("qqq")]).fit(rows)
    assert len(model.centroids) == 2 and model.cost <= 8


def test_predict_guards(spark):
    rows = frame(spark, WORDS, False)
    with pytest.raises(ValueError):
        KModesModel(None).transform(rows)
    model = KModesModel([list("aax"), list("bbz")])
    wide = frame(spark, ["aaxx"], False)
    with pytest.raises(Exception):
        model.transform(wide).collect()
    with pytest.raises(ValueError):
        KModes(k=9, init="cao").fit(rows)


def test_seedings_give_distinct_real_vectors(spark):
    rows = frame(spark, WORDS, False)
    wv = km.weighted_vectors(rows)
    real = [list(w) for w in WORDS]
    for seeds in (random_seeds(wv, 3, 5)[0], huang_seeds(wv, 3, "string", 5)[0]):
        assert len(seeds) == 3 and all(s in real for s in seeds)
        assert len({tuple(s) for s in seeds}) == 3


def test_shards_are_stable_and_balanced(spark):
    rows = spark.range(20000).select(F.col("id").alias("row_id"), F.array(F.lit("x")).alias("features"))
    a = dict((r["row_id"], r["shard"]) for r in shard_rows(rows, 32).collect())
    b = dict((r["row_id"], r["shard"]) for r in shard_rows(rows.repartition(7), 32).collect())
    assert a == b
    sizes = [list(a.values()).count(s) for s in range(32)]
    assert min(sizes) >= 0.8 * 20000 / 32 and max(sizes) <= 1.2 * 20000 / 32


@pytest.fixture(scope="module")
def category(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [list(r["features"]) for r in spark.read.parquet(f"{data_dir}/category_rows.parquet").collect()]
    return data_dir, rows


def test_cao_seeds_and_fit_match_plain_python(spark, category):
    data_dir, rows = category
    got = [list(r["centroid"]) for r in kmodes_jobs.cao_seeds_job(spark, data_dir).orderBy("cluster").collect()]
    assert got == ref.cao(rows, 3)
    fit = kmodes_jobs.kmodes_fit(spark, data_dir).orderBy("cluster").collect()
    cents, cost, n_iter = ref.fit(rows, ref.cao(rows, 8), 100)
    assert [list(r["centroid"]) for r in fit] == cents
    assert fit[0]["cost"] == cost and fit[0]["n_iter"] == n_iter


def test_explicit_sets_and_single_pass_match_plain_python(spark, category):
    data_dir, rows = category
    sets = kmodes_jobs.load_mode_sets(spark, data_dir)
    fits = kmodes_jobs.explicit_seed_fit(spark, data_dir).collect()
    passes = kmodes_jobs.kmodes_single_pass(spark, data_dir).collect()
    for m, init in sets.items():
        cents, cost, n_iter = ref.fit(rows, init, 100)
        mine = sorted((r for r in fits if r["mode_set"] == m), key=lambda r: r["cluster"])
        assert [list(r["centroid"]) for r in mine] == cents and mine[0]["cost"] == cost
        assert mine[0]["n_iter"] == n_iter
        lab0 = [ref.nearest(v, init)[1] for v in rows]
        new = ref.modes(rows, lab0, len(init), len(rows[0]))
        c1 = [new.get(c, init[c]) for c in range(len(init))]
        lab1 = [ref.nearest(v, c1)[1] for v in rows]
        one = sorted((r for r in passes if r["mode_set"] == m), key=lambda r: r["cluster"])
        assert [list(r["centroid"]) for r in one] == c1
        assert one[0]["moves"] == sum(1 for a, b in zip(lab0, lab1) if a != b)


def test_labels_are_the_nearest_centroids_of_the_fit(spark, category):
    data_dir, _ = category
    fit = kmodes_jobs.kmodes_fit(spark, data_dir).orderBy("cluster").collect()
    cents = [list(r["centroid"]) for r in fit]
    labels = {r["row_id"]: r["cluster"] for r in kmodes_jobs.kmodes_fit_labels(spark, data_dir).collect()}
    near = {r["row_id"]: ref.nearest(r["features"], cents) for r in kmodes_jobs.load_rows(spark, data_dir).collect()}
    assert labels == {k: c for k, (_, c) in near.items()} and fit[0]["cost"] == sum(d for d, _ in near.values())


def test_only_clusters_without_rows_are_seeded_again(spark, tmp_path):
    # Made-up vectors: nothing is nearest to the second seed of set 1.
    spark.createDataFrame([(i, list(v)) for i, v in enumerate(["aa", "aa", "ab", "cc"])], "row_id long, features array<string>").write.parquet(f"{tmp_path}/category_rows.parquet")
    seeds = [(1, 0, "aa"), (1, 1, "xy"), (1, 2, "cc"), (2, 0, "ab"), (2, 1, "cc")]
    spark.createDataFrame([(m, c, list(v)) for m, c, v in seeds], "mode_set long, cluster int, centroid array<string>").write.parquet(f"{tmp_path}/start_modes.parquet")
    got = {(r["mode_set"], r["cluster"]): ("".join(r["centroid"]), r["reseeded"]) for r in kmodes_jobs.empty_cluster_repair(spark, str(tmp_path)).collect()}
    assert got.pop((1, 1)) in {("aa", True), ("ab", True)}
    assert got == {(m, c): (v, False) for m, c, v in seeds if (m, c) != (1, 1)}


def test_shard_modes_and_their_merge(spark, category):
    data_dir, _ = category
    modes = kmodes_jobs.shard_kmodes(spark, data_dir).collect()
    assert sorted((r["shard"], r["cluster"]) for r in modes) == [(s, c) for s in range(32) for c in range(3)]
    merged = kmodes_jobs.shard_mode_merge(spark, data_dir).orderBy("cluster").collect()
    cents = [list(r["centroid"]) for r in merged]
    cost = sum(ref.nearest(r["centroid"], cents)[0] for r in modes)
    assert {(r["merge_cost"], r["avg_cost"]) for r in merged} == {(cost, cost / 96)}


def test_restarts_and_ensemble_are_near_the_deterministic_fit(spark, category):
    data_dir, rows = category
    _, cost3, _ = ref.fit(rows, ref.cao(rows, 3), 100)
    rs = kmodes_jobs.kmodes_restarts(spark, data_dir).orderBy("cluster").collect()
    cents = [list(r["centroid"]) for r in rs]
    assert rs[0]["cost"] == sum(ref.nearest(v, cents)[0] for v in rows) <= 1.05 * cost3
    en = kmodes_jobs.ensemble_kmodes(spark, data_dir)
    assert en.count() == len(rows)
    mean = en.agg(F.avg("cost")).collect()[0][0]
    assert mean <= 1.10 * cost3 / len(rows)
    model = EnsembleKModes(k=3, max_iter=10, n_shards=32, seed=42).fit(kmodes_jobs.load_rows(spark, data_dir))
    assert abs(model.mean_cost - mean) < 1e-9
    import tempfile
    path = tempfile.mkdtemp(prefix="model-") + "/model"
    model.save(spark, path)
    again = EnsembleKModesModel.load(spark, path)
    assert vars(again) == vars(model)
    kept = tempfile.mkdtemp(prefix="model-") + "/model"
    labels = kmodes_jobs.ensemble_kmodes(spark, data_dir, kept).collect()
    model = EnsembleKModesModel.load(spark, kept)
    assert sorted(labels) == sorted(model.transform(kmodes_jobs.load_rows(spark, data_dir)).select("row_id", "cluster", "cost").collect())
    one = EnsembleKModes(k=3, n_shards=1, seed=1).fit(kmodes_jobs.load_rows(spark, data_dir))
    assert len(one.centroids) == 3 and one.merge_cost == 0


def test_separate_models_in_one_pass(spark):
    rows = frame(spark, WORDS, False)
    wv = km.models_for_all(km.weighted_vectors(rows), [1, 2])
    res = fit_models(wv, {1: [list("abx"), list("bcz")], 2: [list("aax"), list("bbz")]}, "string", 100)
    assert res[1].centroids == [list("aax"), list("bbz")] and res[1].cost == 5
    assert res[2].cost == 5
