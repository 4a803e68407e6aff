"""k-modes jobs over ``category_rows`` (and ``start_modes`` for explicit seeds),
and the POI-flag clustering of cards over the swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtrail.functions.matching import centroids_literal, json_literal, matching_distance, nearest_centroid
from cardtrail.operators import kmodes as km
from cardtrail.plans.ensemble import EnsembleKModes, EnsembleKModesModel, shard_rows
from cardtrail.plans.kmodes import KModes, KModesModel, cao_seeds, fit_models, huang_seeds, random_seeds
from cardtrail.session import reliable_checkpoint, scratch_path
from cardtrail.sources.tables import read_table

# Parameters of the standard fits on the categorical rows.
SEED = 42
N_SHARDS = 32
PREDICT_MODE_SET = 3


def load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_rows").select("row_id", "features")


def load_mode_sets(spark: SparkSession, data_dir: str) -> dict:
    """``{mode_set: [centroid per cluster]}`` from ``start_modes`` (copies collapse)."""
    rows = (read_table(spark, data_dir, "start_modes").select("mode_set", "cluster", "centroid")
            .dropDuplicates(["mode_set", "cluster"]).collect())  # starting modes do not grow with the rows
    sets: dict = {}
    for r in rows:
        sets.setdefault(int(r["mode_set"]), {})[int(r["cluster"])] = list(r["centroid"])
    return {m: [c[i] for i in sorted(c)] for m, c in sets.items()}


def _centroid_rows(spark, centroids, etype="string", **extra) -> DataFrame:
    fields = [T.StructField("cluster", T.IntegerType()),
              T.StructField("centroid", T.ArrayType(T.StringType() if etype == "string" else T.IntegerType()))]
    rows = [(i, list(c)) for i, c in enumerate(centroids)]
    df = spark.createDataFrame(rows, T.StructType(fields))
    for name, value in extra.items():
        df = df.withColumn(name, F.lit(value))
    return df


def _sets_literal(sets: dict) -> F.Column:
    items = [{"mode_set": int(m), "cents": [list(v) for v in c]} for m, c in sorted(sets.items())]
    return json_literal(items, "array<struct<mode_set:bigint,cents:array<array<string>>>>")


# ---- frequencies and seeding ------------------------------------------------

def attribute_value_counts(spark, data_dir):
    return (km.attribute_frequencies(load_rows(spark, data_dir))
            .select(F.col("attr").cast("int"), F.col("value"), F.col("n").cast("long")))


def cao_densities(spark, data_dir):
    rows = load_rows(spark, data_dir)
    freqs = reliable_checkpoint(km.attribute_frequencies(rows), "frequencies")
    n_rows, width = rows.agg(F.count(F.lit(1)), F.max(F.size("features"))).collect()[0]
    dens = km.density_numerators(rows, freqs, ["row_id"])
    return dens.select("row_id", (F.col("dens") / F.lit(float(width * n_rows))).alias("density"))


def _wv(spark, data_dir):
    return reliable_checkpoint(km.weighted_vectors(load_rows(spark, data_dir)), "vectors", spread=True)


def cao_seeds_job(spark, data_dir, k: int = 3):
    return _centroid_rows(spark, cao_seeds(_wv(spark, data_dir), k, "string"))


def huang_seeds_job(spark, data_dir, k: int = 3):
    return _centroid_rows(spark, huang_seeds(_wv(spark, data_dir), k, "string", SEED)[0])


def random_seeds_job(spark, data_dir, k: int = 3):
    return _centroid_rows(spark, random_seeds(_wv(spark, data_dir), k, SEED)[0])


# ---- explicit seed sets -----------------------------------------------------

def matching_distances(spark, data_dir):
    sets = load_mode_sets(spark, data_dir)
    modes = json_literal([{"mode_set": int(m), "cluster": c, "centroid": list(v)}
                          for m, cs in sorted(sets.items()) for c, v in enumerate(cs)],
                         "array<struct<mode_set:bigint,cluster:int,centroid:array<string>>>")
    return (load_rows(spark, data_dir).select("row_id", "features", F.explode(modes).alias("m"))
            .select(F.col("m.mode_set").alias("mode_set"), "row_id", F.col("m.cluster").alias("cluster"),
                    matching_distance(F.col("features"), F.col("m.centroid")).cast("int").alias("distance")))


def _assign_all_sets(spark, data_dir):
    sets = load_mode_sets(spark, data_dir)
    per_set = load_rows(spark, data_dir).select("row_id", "features", F.explode(_sets_literal(sets)).alias("s"))
    near = per_set.withColumn("near", nearest_centroid(F.col("features"), F.col("s.cents")))
    return near.select(F.col("s.mode_set").alias("mode_set"), "row_id", "features",
                       F.col("near.c").cast("int").alias("cluster"), F.col("near.d").cast("int").alias("cost"))


def nearest_mode_assignment(spark, data_dir):
    return _assign_all_sets(spark, data_dir).select("mode_set", "row_id", "cluster", "cost")


def cluster_value_counts(spark, data_dir):
    a = _assign_all_sets(spark, data_dir)
    return (a.select("mode_set", "cluster", F.posexplode("features").alias("attr", "value"))
            .groupBy("mode_set", "cluster", "attr", "value").agg(F.count(F.lit(1)).alias("n"))
            .select("mode_set", "cluster", F.col("attr").cast("int"), "value", "n"))


def cluster_modes(spark, data_dir):
    counts = cluster_value_counts(spark, data_dir)
    best = (counts.groupBy("mode_set", "cluster", "attr")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("b")))
    return (best.groupBy("mode_set", "cluster")
            .agg(F.array_sort(F.collect_list(F.struct("attr", F.col("b.v").alias("v")))).alias("l"))
            .select("mode_set", "cluster", F.col("l.v").alias("centroid")))


def clustering_cost(spark, data_dir):
    a = _assign_all_sets(spark, data_dir)
    return (a.groupBy("mode_set").agg(F.sum("cost").cast("long").alias("total_cost"),
                                      F.count(F.lit(1)).alias("n"))
            .select("mode_set", "total_cost", (F.col("total_cost") / F.col("n")).alias("mean_cost")))


def _shared_wv(spark, data_dir, sets):
    """One stored copy of the weighted vectors, attached to every seed set when read."""
    return km.models_for_all(_wv(spark, data_dir), sorted(sets))


def kmodes_single_pass(spark, data_dir):
    """One batch pass from each seed set: the updated modes and the rows that change cluster."""
    sets = load_mode_sets(spark, data_dir)
    wv = _shared_wv(spark, data_dir, sets)
    first = km.kmodes_round(wv, sets, None, "string")
    updated = {m: [first[m].modes.get(c, seeds[c]) for c in range(len(seeds))] for m, seeds in sets.items()}
    second = km.kmodes_round(wv, updated, sets, "string")
    rows = [(m, c, list(v), second[m].moves) for m, cs in sorted(updated.items()) for c, v in enumerate(cs)]
    return spark.createDataFrame(rows, "mode_set long, cluster int, centroid array<string>, moves long")


def empty_cluster_repair(spark, data_dir):
    """Seed clusters that get no rows again with a member of the largest cluster."""
    from cardtrail.plans.kmodes import _reseed
    sets = load_mode_sets(spark, data_dir)
    wv = _shared_wv(spark, data_dir, sets)
    stats = km.kmodes_round(wv, sets, None, "string")
    out = []
    for m, seeds in sorted(sets.items()):
        st = stats[m]
        empty = [c for c in range(len(seeds)) if c not in st.sizes]
        picks = []
        if empty and st.sizes:
            largest = min(st.sizes, key=lambda c: (-st.sizes[c], c))
            picks = _reseed(wv, m, seeds, list(seeds), largest, len(empty), "string", SEED)
        fill = dict(zip(empty, picks))
        for c, v in enumerate(seeds):
            out.append((m, c, list(fill.get(c, v)), c in fill))
    return spark.createDataFrame(out, "mode_set long, cluster int, centroid array<string>, reseeded boolean")


def explicit_seed_fit(spark, data_dir, max_iter: int = 100):
    sets = load_mode_sets(spark, data_dir)
    rows = load_rows(spark, data_dir)
    lo, hi = rows.agg(F.min(F.size("features")), F.max(F.size("features"))).collect()[0]
    for m, cs in sets.items():
        if any(len(c) != lo or len(c) != hi for c in cs):
            raise ValueError(f"mode set {m} has centroids whose width differs from the rows'")
    wv = _shared_wv(spark, data_dir, sets)
    results = fit_models(wv, sets, "string", max_iter, SEED)
    out = [(m, c, list(v), int(res.cost), int(res.n_iter))
           for m, res in sorted(results.items()) for c, v in enumerate(res.centroids)]
    return spark.createDataFrame(out, "mode_set long, cluster int, centroid array<string>, cost long, n_iter int")


# ---- fits ------------------------------------------------------------------------

def fit_category_rows(spark, data_dir, k: int = 8, max_iter: int = 100) -> KModesModel:
    return KModes(k=k, init="cao", max_iter=max_iter, seed=SEED).fit(load_rows(spark, data_dir))


def kmodes_fit(spark, data_dir):
    model = fit_category_rows(spark, data_dir)
    return _centroid_rows(spark, model.centroids).select(
        "cluster", "centroid", F.lit(model.cost).cast("long").alias("cost"),
        F.lit(model.n_iter).cast("int").alias("n_iter"))


def kmodes_fit_labels(spark, data_dir):
    model = fit_category_rows(spark, data_dir)
    return model.transform(load_rows(spark, data_dir)).select("row_id", "cluster")


def kmodes_restarts(spark, data_dir):
    model = KModes(k=3, init="huang", n_init=10, max_iter=100, seed=SEED).fit(load_rows(spark, data_dir))
    return _centroid_rows(spark, model.centroids).select(
        "cluster", "centroid", F.lit(model.cost).cast("long").alias("cost"),
        F.lit(model.fit_result.run).cast("int").alias("run"))


def kmodes_predict(spark, data_dir):
    model = KModesModel(load_mode_sets(spark, data_dir)[PREDICT_MODE_SET], "string")
    return model.predict(load_rows(spark, data_dir)).select("row_id", "cluster")


# ---- ensemble -------------------------------------------------------------------

def row_shards(spark, data_dir):
    return shard_rows(load_rows(spark, data_dir), N_SHARDS).select("row_id", "shard", "features")


def _ensemble(k=3):
    return EnsembleKModes(k=k, max_iter=10, n_shards=N_SHARDS, seed=SEED)


def shard_kmodes(spark, data_dir):
    modes, _ = _ensemble().fit_shards(load_rows(spark, data_dir))
    return spark.createDataFrame(modes, "shard int, cluster int, centroid array<string>")


def shard_mode_merge(spark, data_dir):
    model = _ensemble().fit(load_rows(spark, data_dir))
    return _centroid_rows(spark, model.centroids).select(
        "cluster", "centroid", F.lit(model.merge_cost).cast("long").alias("merge_cost"),
        F.lit(float(model.avg_cost)).alias("avg_cost"))


def ensemble_kmodes(spark, data_dir, model_path: str | None = None):
    """Fit both levels, keep the model at ``model_path`` (or a new scratch path), and label every row with the kept model."""
    rows = load_rows(spark, data_dir)
    path = model_path or scratch_path(spark, "ensemble-model")
    _ensemble().fit(rows).save(spark, path)
    model = EnsembleKModesModel.load(spark, path)
    return model.transform(rows).select("row_id", "cluster", "cost")


def profile_completion(spark, data_dir, model_path: str | None = None):
    """Fill unanswered questions with the answers of the nearest of three typical profiles.

    The ensemble is fitted on complete profiles, kept at ``model_path`` (or a new
    scratch path) and read back. An unanswered question differs from every answer.
    """
    rows = load_rows(spark, data_dir)
    is_open = F.exists("features", lambda x: x.isNull())
    path = model_path or scratch_path(spark, "profile-model")
    _ensemble().fit(rows.where(~is_open)).save(spark, path)
    model = EnsembleKModesModel.load(spark, path)
    mode = F.get(centroids_literal(model.centroids, model.element_type), F.col("cluster"))
    return model.transform(rows.where(is_open)).select(
        "row_id", F.col("cluster").cast("int").alias("cluster"), F.col("cost").cast("int").alias("cost"), mode.alias("mode"),
        F.zip_with("features", mode, lambda given, typical: F.coalesce(given, typical)).alias("completed"))
