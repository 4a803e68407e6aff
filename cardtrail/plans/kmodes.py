"""k-modes fitting: seeding, the batch loop, restarts, the two-level ensemble.

The loop runs on the driver, but each round is one Spark job over the
checkpointed weighted vectors (see ``cardtrail.operators.kmodes``); lineage
stays flat because centroids re-enter every round as literals.  Modes are
updated once per pass (batch k-modes), so results do not depend on row order.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtrail.functions.matching import centroids_literal, nearest_centroid
from cardtrail.operators import kmodes as km
from cardtrail.session import reliable_checkpoint


@dataclass
class FitResult:
    centroids: list          # the chosen round's centroids, index = cluster
    cost: int                # that round's summed distance
    n_iter: int              # rounds run
    history: list = field(default_factory=list)   # (cost, moves) per round


def _check_distinct(wv: DataFrame, model, k: int):
    n = wv.where(F.col("model") == model).limit(k).count()
    if n < k:
        raise ValueError(f"fewer than k={k} distinct vectors")


def _reseed(wv: DataFrame, model, used: list, next_modes: list, largest: int, n_needed: int,
            etype: str, seed: int) -> list:
    """Members of the largest cluster (under the round's centroids ``used``), chosen by seed."""
    members = (wv.where(F.col("model") == model)
               .withColumn("_near", nearest_centroid(F.col("features"), centroids_literal(used, etype)))
               .where(F.col("_near.c") == largest))
    taken = [m for m in next_modes if m is not None]
    order = [F.xxhash64(F.col("features"), F.lit(seed)), F.col("features")]
    fresh = members
    if taken:
        fresh = members.where(~F.array_contains(centroids_literal(taken, etype), F.col("features")))
    picked = [r["features"] for r in fresh.orderBy(*order).limit(n_needed).collect()]
    if len(picked) < n_needed:
        picked += [r["features"] for r in members.orderBy(*order).limit(n_needed - len(picked)).collect()]
    return picked


def fit_models(wv: DataFrame, init: dict, etype: str, max_iter: int = 100, seed: int = 0) -> dict:
    """Batch k-modes for every model in ``init`` (``{model: [k vectors]}``).

    Round r labels every vector with its nearest mode of C_r (lowest index on
    ties) and costs it.  A model stops after round r when r is the last
    allowed round, or (r > 0) when nothing moved or the cost did not fall.
    Otherwise C_(r+1) holds the modes of round r's clusters; an empty cluster
    is reseeded with a member of the largest one.  The round with the lowest
    cost (earliest on ties) is returned.
    """
    current = {m: [list(v) for v in c] for m, c in init.items()}
    previous = None
    history: dict = {m: [] for m in init}
    results: dict = {}
    r = 0
    while current:
        stats = km.kmodes_round(wv, current, previous, etype)
        nxt, prev_next = {}, {}
        for model, cents in current.items():
            st = stats[model]
            history[model].append((cents, st.cost, st.moves))
            h = history[model]
            stop = (r == max_iter - 1 or
                    (r > 0 and (st.moves == 0 or st.cost >= h[-2][1])))
            if stop:
                best = min(range(len(h)), key=lambda i: (h[i][1], i))
                results[model] = FitResult(h[best][0], h[best][1], r + 1,
                                           [(c, mv) for _, c, mv in h])
                continue
            k = len(cents)
            new = [st.modes.get(c) for c in range(k)]
            empty = [c for c in range(k) if new[c] is None]
            if empty:
                largest = min(st.sizes, key=lambda c: (-st.sizes[c], c))
                picks = _reseed(wv, model, cents, new, largest, len(empty), etype, seed + r)
                for c, p in zip(empty, picks):
                    new[c] = list(p)
                for c in empty:
                    if new[c] is None:
                        new[c] = cents[c]
            nxt[model] = new
            prev_next[model] = cents
        current, previous = nxt, prev_next
        r += 1
    return results


# ---- seeding ----------------------------------------------------------------

def cao_seeds(wv: DataFrame, k: int, etype: str, model=0, cut_lineage: bool = True) -> list:
    """Cao et al. seeding on one model's weighted vectors.

    The first seed is the densest vector; each next one maximises density ×
    distance to the nearest chosen seed.  Scores use the integer density
    numerator, so ties are exact; they go to the smallest vector.
    """
    vec = wv.where(F.col("model") == model).select("features", "w")
    freqs = km.attribute_frequencies(vec, F.col("w"))
    if cut_lineage:
        freqs = reliable_checkpoint(freqs, "frequencies")
    dens = km.density_numerators(vec, freqs, ["features"])
    if cut_lineage:
        dens = reliable_checkpoint(dens, "densities", spread=True)
    if dens.limit(k).count() < k:
        raise ValueError(f"fewer than k={k} distinct vectors")
    seeds = [dens.orderBy(F.desc("dens"), F.asc("features")).limit(1).collect()[0]["features"]]
    while len(seeds) < k:
        score = F.col("dens") * km.distance_to_nearest(F.col("features"), seeds, etype)
        row = dens.select("features", score.alias("s")).orderBy(F.desc("s"), F.asc("features")) \
            .limit(1).collect()[0]
        seeds.append(row["features"])
    return [list(s) for s in seeds]


def random_seeds(wv: DataFrame, k: int, seed: int, model_keys=None) -> dict:
    """k distinct vectors per model, ordered by a seeded hash (fewer if a model has fewer)."""
    h = F.xxhash64(F.col("features"), F.col("model"), F.lit(seed))
    ranked = wv.select("model", "features", F.row_number().over(
        Window.partitionBy("model").orderBy(h, F.col("features"))).alias("rn"))
    out: dict = {}
    for r in ranked.where(F.col("rn") <= k).orderBy("model", "rn").collect():
        out.setdefault(r["model"], []).append(list(r["features"]))
    return out


def huang_seeds(wv: DataFrame, k: int, etype: str, seed: int, runs: int = 1, model=0) -> dict:
    """Huang seeding: draw each attribute in proportion to its frequency, then
    snap each draft to the nearest real vector not already chosen.

    Returns ``{run: [k vectors]}``.  Draws are made against cumulative
    frequency intervals computed on Spark; every draft's k nearest candidates
    come from one ranked pass (a window limited to k rows per draft).
    """
    vec = wv.where(F.col("model") == model).select("features", "w")
    freqs = km.attribute_frequencies(vec, F.col("w"))
    by_attr = Window.partitionBy("attr").orderBy(F.col("value").asc_nulls_first())
    spans = freqs.select("attr", "value", "n",
                         (F.sum("n").over(by_attr) - F.col("n")).alias("lo"),
                         F.sum("n").over(by_attr).alias("hi"))
    total = vec.agg(F.sum("w")).collect()[0][0] or 0
    width = len(vec.select("features").first()["features"])
    rng = random.Random(seed)
    draws = [(run, i, j, rng.random() * total) for run in range(runs) for i in range(k) for j in range(width)]
    spark = wv.sparkSession
    dr = spark.createDataFrame(draws, "run int, draft int, attr int, u double")
    picked = (dr.join(spans, "attr")
              .where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
              .select("run", "draft", "attr", "value").collect())
    drafts: dict = {}
    for r in picked:
        drafts.setdefault((r["run"], r["draft"]), [None] * width)[r["attr"]] = r["value"]
    keys = sorted(drafts)
    lit_drafts = centroids_literal([drafts[key] for key in keys], etype)
    dist = vec.select("features", F.posexplode(F.transform(
        lit_drafts, lambda d: km.matching_distance(F.col("features"), d))).alias("slot", "dist"))
    rank = Window.partitionBy("slot").orderBy("dist", "features")
    cands = (dist.select("slot", "features", "dist", F.row_number().over(rank).alias("rn"))
             .where(F.col("rn") <= k).orderBy("slot", "rn").collect())
    per_slot: dict = {}
    for r in cands:
        per_slot.setdefault(r["slot"], []).append(list(r["features"]))
    out: dict = {}
    for slot, key in enumerate(keys):
        run = key[0]
        chosen = out.setdefault(run, [])
        for cand in per_slot.get(slot, []):
            if cand not in chosen:
                chosen.append(cand)
                break
    return out


# ---- estimator and model ------------------------------------------------------

class KModesModel:
    """Fitted k-modes centroids; labels rows by nearest mode (matching distance)."""

    def __init__(self, centroids: list | None = None, element_type: str = "string",
                 cost: int | None = None, n_iter: int | None = None):
        self.centroids = [list(c) for c in centroids] if centroids is not None else None
        self.element_type = element_type
        self.cost = cost
        self.n_iter = n_iter

    @property
    def width(self) -> int:
        return len(self.centroids[0])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``cluster`` and ``cost``; rejects an unfitted model and rows of another width."""
        if not self.centroids:
            raise ValueError("model is not fitted")
        checked = rows.withColumn("features", F.when(
            F.size("features") == self.width, F.col("features")).otherwise(
            F.raise_error(F.lit(f"feature width differs from the model's ({self.width})"))))
        return km.assign_rows(checked, self.centroids, self.element_type)

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.transform(rows)

    STORED = ("centroids", "element_type", "cost", "n_iter")  # what the constructor takes

    def save(self, spark, path: str) -> None:
        """Write the model as one JSON line (fails if ``path`` exists)."""
        import json
        doc = {name: getattr(self, name) for name in self.STORED}
        spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark, path: str) -> "KModesModel":
        import json
        doc = json.loads(spark.read.text(path).collect()[0]["value"])
        return cls(*(doc[name] for name in cls.STORED))


class KModes:
    """Batch k-modes with Cao, Huang, random or explicit seeding."""

    def __init__(self, k: int = 8, init: str | list = "cao", n_init: int = 1, max_iter: int = 100,
                 seed: int = 0, cut_lineage: bool = True):
        """``cut_lineage=False`` skips writing intermediate tables; meant for small
        inputs built on the driver (such as a set of shard modes)."""
        self.k, self.init, self.n_init, self.max_iter, self.seed = k, init, n_init, max_iter, seed
        self.cut_lineage = cut_lineage

    def fit(self, rows: DataFrame) -> KModesModel:
        etype = km.element_type_of(rows)
        wv = km.weighted_vectors(rows)
        wv = reliable_checkpoint(wv, "vectors", spread=True) if self.cut_lineage else wv
        if isinstance(self.init, (list, tuple)):
            init = {0: [list(v) for v in self.init]}
            widths = {len(v) for v in init[0]}
            row_widths = rows.agg(F.min(F.size("features")), F.max(F.size("features"))).collect()[0]
            if len(widths) != 1 or set(row_widths) != widths:
                raise ValueError("seed vectors and rows must have the same width")
            results = fit_models(wv, init, etype, self.max_iter, self.seed)
            best = results[0]
        elif self.init == "cao":
            seeds = cao_seeds(wv, self.k, etype, cut_lineage=self.cut_lineage)
            best = fit_models(wv, {0: seeds}, etype, self.max_iter, self.seed)[0]
        else:
            _check_distinct(wv, 0, self.k)
            if self.init == "huang":
                seeds = huang_seeds(wv, self.k, etype, self.seed, runs=self.n_init)
            else:
                seeds = {run: random_seeds(wv, self.k, self.seed + run)[0] for run in range(self.n_init)}
            results = fit_models(km.models_for_all(wv, sorted(seeds)), seeds, etype, self.max_iter, self.seed)
            run = min(results, key=lambda m: (results[m].cost, m))
            best = results[run]
            best.run = run
        model = KModesModel(best.centroids, etype, best.cost, best.n_iter)
        model.fit_result = best
        return model

    def fit_predict(self, rows: DataFrame) -> DataFrame:
        """Fit, then label the training rows (adds ``cluster`` and ``cost``)."""
        return self.fit(rows).transform(rows)
