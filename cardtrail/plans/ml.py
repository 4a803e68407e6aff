"""``pyspark.ml`` wrappers, so k-modes fits into ML pipelines.

``KModesEstimator`` and ``EnsembleKModesEstimator`` fit on a DataFrame with a
``features`` array column and return a ``KModesTransformer`` that adds
``cluster`` and ``cost``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from cardtrail.plans.ensemble import EnsembleKModes
from cardtrail.plans.kmodes import KModes, KModesModel


class KModesTransformer(Model):
    def __init__(self, model: KModesModel):
        super().__init__()
        self.model = model

    @property
    def centroids(self):
        return self.model.centroids

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset)


class KModesEstimator(Estimator):
    def __init__(self, k: int = 8, init="cao", n_init: int = 1, max_iter: int = 100, seed: int = 0):
        super().__init__()
        self.kmodes = KModes(k=k, init=init, n_init=n_init, max_iter=max_iter, seed=seed)

    def _fit(self, dataset: DataFrame) -> KModesTransformer:
        return KModesTransformer(self.kmodes.fit(dataset))


class EnsembleKModesEstimator(Estimator):
    def __init__(self, k: int, max_iter: int = 10, n_shards: int = 32, seed: int = 0, id_col: str = "row_id"):
        super().__init__()
        self.ensemble = EnsembleKModes(k=k, max_iter=max_iter, n_shards=n_shards, seed=seed, id_col=id_col)

    def _fit(self, dataset: DataFrame) -> KModesTransformer:
        return KModesTransformer(self.ensemble.fit(dataset))
