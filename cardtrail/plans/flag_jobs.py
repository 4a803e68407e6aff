"""Which sets of POIs are visited together: k-modes over per-card visit flags."""

from __future__ import annotations

from cardtrail.operators import flags
from cardtrail.operators.kmodes import assign_rows
from cardtrail.plans.kmodes import KModes
from cardtrail.plans.swipe_jobs import load_clean
from cardtrail.session import reliable_checkpoint, scratch_path

# Parameters of the POI clustering: three sets, at most ten rounds.
K = 3
MAX_ITER = 10
SEED = 42


def _flags(spark, data_dir):
    """Clean swipes, the sorted vocabulary and the flags, from one pass over the swipes:
    the visited sets are written once and both the vocabulary and the flags read them."""
    clean = load_clean(spark, data_dir)
    sets = reliable_checkpoint(flags.visited_sets(clean), "visited")
    vocab = flags.vocabulary_of(sets)
    return clean, vocab, flags.flags_from_sets(sets, vocab)


def card_poi_flags(spark, data_dir):
    return _flags(spark, data_dir)[2]


def fit_flag_clusters(spark, data_dir):
    """Deterministic fit: Cao seeds, batch updates, ``K`` clusters, ``MAX_ITER`` rounds."""
    clean, vocab, fl = _flags(spark, data_dir)
    model = KModes(k=K, init="cao", max_iter=MAX_ITER, seed=SEED).fit(fl)
    return clean, vocab, fl, model


def card_flag_clusters(spark, data_dir):
    _, vocab, _, model = fit_flag_clusters(spark, data_dir)
    return flags.cluster_subsets(spark, model.centroids, vocab)


def card_flag_cluster_labels(spark, data_dir):
    _, _, fl, model = fit_flag_clusters(spark, data_dir)
    return assign_rows(fl, model.centroids, "int").select("card_id", "cluster", "cost")


def clusters_separated(spark, data_dir):
    return flags.clusters_separated(card_flag_clusters(spark, data_dir))


def clusters_complete(spark, data_dir):
    clean, vocab, _, model = fit_flag_clusters(spark, data_dir)
    subsets = flags.cluster_subsets(spark, model.centroids, vocab)
    return flags.clusters_complete(subsets, clean.select("poi").distinct())


def poi_cluster_report(spark, data_dir, checks_path: str | None = None):
    """The sets of POIs visited together, with separation and completeness checked.

    Whether no POI is in two sets and every POI is in one is written as a table
    of one row, ``separated, complete``, to ``checks_path`` (a new scratch
    folder when not given).
    """
    _, vocab, _, model = fit_flag_clusters(spark, data_dir)
    per_poi = [sum(flags_of_poi) for flags_of_poi in zip(*model.centroids)]
    (spark.createDataFrame([(all(n <= 1 for n in per_poi), all(n >= 1 for n in per_poi))], "separated boolean, complete boolean")
     .write.parquet(checks_path or scratch_path(spark, "cluster-checks")))
    return flags.cluster_subsets(spark, model.centroids, vocab)
