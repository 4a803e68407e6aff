"""Two-level (ensemble) k-modes for data too large for one fit's working set.

Rows get a stable shard from a hash of their id.  Level one fits an
independent, randomly seeded k-modes inside every shard; all shards advance
together, one Spark job per round, with ``shard`` as the model key.  Level
two clusters the shard modes (one vote each, whatever the shard's size) into
the final k modes.  Every row is then labelled and costed against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.operators import kmodes as km
from cardtrail.plans.kmodes import KModes, KModesModel, fit_models, random_seeds
from cardtrail.session import reliable_checkpoint


def shard_rows(rows: DataFrame, n_shards: int, id_col: str = "row_id") -> DataFrame:
    """Adds ``shard`` in ``0..n_shards-1``, a function of the row id only."""
    return rows.withColumn("shard", F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_shards)).cast("int"))


class EnsembleKModesModel(KModesModel):
    """The final modes, the shard modes ``(shard, cluster, mode)`` they were merged from, and the costs of both levels."""

    STORED = ("centroids", "element_type", "shard_modes", "merge_cost", "avg_cost", "mean_cost")

    def __init__(self, centroids, element_type, shard_modes, merge_cost, avg_cost, mean_cost=None):
        super().__init__(centroids, element_type, merge_cost)
        self.shard_modes = [(s, c, list(mode)) for s, c, mode in shard_modes]
        self.merge_cost = merge_cost
        self.avg_cost = avg_cost
        self.mean_cost = mean_cost


class EnsembleKModes:
    """Distributed two-level k-modes: local fits per shard, then a merge of their modes."""

    def __init__(self, k: int, max_iter: int = 10, n_shards: int = 32, seed: int = 0,
                 merge_init: str = "cao", id_col: str = "row_id"):
        self.k, self.max_iter, self.n_shards, self.seed = k, max_iter, n_shards, seed
        self.merge_init, self.id_col = merge_init, id_col

    def fit_shards(self, rows: DataFrame):
        modes, etype, _ = self._fit_shards(rows)
        return modes, etype

    def _fit_shards(self, rows: DataFrame):
        etype = km.element_type_of(rows)
        sharded = shard_rows(rows, self.n_shards, self.id_col)
        wv = reliable_checkpoint(km.weighted_vectors(sharded, "shard"), "shard-vectors", spread=True)
        seeds = random_seeds(wv, self.k, self.seed)
        results = fit_models(wv, seeds, etype, self.max_iter, self.seed)
        modes = [(int(s), c, list(v)) for s, res in sorted(results.items())
                 for c, v in enumerate(res.centroids)]
        return modes, etype, wv

    def merge(self, spark, modes, etype):
        """Cluster the shard modes; returns (centroids, merge_cost, avg_cost)."""
        if self.n_shards == 1:
            return [v for _, _, v in modes], 0, 0.0
        vt = "array<string>" if etype == "string" else f"array<{etype}>"
        votes = spark.createDataFrame([(s * 1000 + c, v) for s, c, v in modes], f"row_id long, features {vt}")
        distinct = votes.select("features").distinct().count()
        k = min(self.k, distinct)
        fitted = KModes(k=k, init=self.merge_init, max_iter=self.max_iter, seed=self.seed,
                        cut_lineage=False).fit(votes)
        cost = int(fitted.cost)
        return fitted.centroids, cost, cost / max(len(modes), 1)

    def fit(self, rows: DataFrame) -> EnsembleKModesModel:
        """Fit both levels; the model keeps its final modes and the mean cost over all rows."""
        modes, etype, wv = self._fit_shards(rows)
        centroids, merge_cost, avg_cost = self.merge(rows.sparkSession, modes, etype)
        scored = km.assign_rows(wv, centroids, etype)
        total, n = scored.agg(F.sum(F.col("cost") * F.col("w")), F.sum("w")).collect()[0]
        mean_cost = float(total) / n if n else None
        return EnsembleKModesModel(centroids, etype, modes, merge_cost, avg_cost, mean_cost)
