"""Hard negatives: for an anchor and a similar row, rows of other labels that are nearly as similar.

Anchors are clustered by direction. For each cluster all rows are sorted once by
an upper bound on their inner product with any member: a row's angle to a member
is at least its angle to the centre less the widest member's. Every member walks
down that one list and stops where the bound shows that no later row can be
among its best. Results are therefore exact; clusters only decide how soon a
walk ends.

Two such walks are made: over rows of the anchor's own label for its positives,
then over the others for the negatives of each. The positives' scores tell which
rows can't matter to any member of a cluster; those are not sent to it.

Lists are dealt into parts and large clusters into groups, so that a task holds
at most about ``LIST`` rows and ``GROUP`` anchors. The table of cells (a cluster's
group each) grows by one row for ``GROUP`` anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardtrail.llm.shared import saved
from cardtrail.session import ship_package

SAMPLE = 4096  # anchors to which the cluster centres are fitted
CLUSTERS = 16  # at most; one for each 256 sampled anchors
GROUP = 4096
LIST = 65_536
BLOCK = 1024  # rows of a list that are scored at once
SLACK = 1e-9  # of cosines, for rounding


def unpacked(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors stored as bytes, as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, size)


def fit_centres(vectors: np.ndarray) -> np.ndarray:
    """Unit directions, one for each 256 vectors, by k-means on the sphere."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    centres = unit[:: max(256, -(-len(unit) // CLUSTERS))]
    for _ in range(10):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.stack([unit[nearest == k].sum(axis=0) for k in range(len(centres))])
        norm = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-300), centres)
    return centres


def angles(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of vectors, and their angles to each centre."""
    norm = np.linalg.norm(vectors, axis=1)
    return norm, np.arccos(np.clip(vectors @ centres.T / np.maximum(norm, 1e-300)[:, None], -1, 1))


def walk(want: pa.Table, rows: pa.Table, size: int, k: int, own_label: bool) -> pa.Table:
    """The ``k`` best rows of a list for each row of ``want``, of its own label or of others.

    Scores lie between the ``low`` and ``high`` wanted; among equal ones the smaller vec_id comes first.
    """
    bound, ids, labels = (rows[c].to_numpy() for c in ("bound", "vec_id", "label"))
    order = np.argsort(-bound, kind="stable")
    bound, ids, labels, vectors = bound[order], ids[order], labels[order], unpacked(rows["vector"], size)[order]
    anchors, own, norm, low, high = (want[c].to_numpy() for c in ("anchor_id", "label", "norm", "low", "high"))
    members = unpacked(want["vector"], size)
    least = low.copy()  # a score below this is of no use any more
    who, score, row = np.empty(0, dtype=np.int64), np.empty(0), np.empty(0, dtype=np.int64)
    for start in range(0, len(ids), BLOCK):
        going = np.flatnonzero(norm * bound[start] >= least)
        if not len(going):
            break
        part = slice(start, start + BLOCK)
        scores = members[going] @ vectors[part].T
        fits = (scores >= least[going, None]) & (scores <= high[going, None]) & ((own[going, None] == labels[part]) == own_label) & (anchors[going, None] != ids[part])
        m, r = np.nonzero(fits)
        if not len(m):
            continue
        who, score, row = np.append(who, going[m]), np.append(score, scores[m, r]), np.append(row, ids[part][r])
        best = np.lexsort((row, -score, who))
        who, score, row = who[best], score[best], row[best]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        least[who[place == k - 1]] = score[place == k - 1]
        who, score, row = who[place < k], score[place < k], row[place < k]
    return pa.table({"anchor_id": anchors[who], "positive_id": want["positive_id"].take(pa.array(who)), "vec_id": row, "score": score})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows of ``vec_id, label, embedding``.

    Scores are inner products in double precision; higher ones come first, equal
    ones by the smaller vec_id. The positives of an anchor are the first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows
    of other labels whose score lies from ``low`` to ``high`` percent of the
    positive's are returned, with their rank from 1.

    Rows with a null in vec_id or label, a null vector, a null or non-finite component or
    another length than most take no part. Of rows with the same vec_id the greatest counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("anchor"))
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    usual = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None or not usual["n"]:
        return spark.createDataFrame([], result)
    size = usual["n"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [x.values.to_numpy(zero_copy_only=False).tobytes() for x in batch["embedding"]]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(packed, pa.binary()), batch["anchor"]], names=["vec_id", "label", "vector", "anchor"])

    single = valid.filter(F.size("embedding") == size).groupBy("vec_id").agg(F.max(F.struct("label", "embedding", "anchor")).alias("r")).select("vec_id", "r.*")
    rows = saved(single.mapInArrow(pack, "vec_id long, label long, vector binary, anchor boolean"), "vectors")
    sample = rows.filter("anchor").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], result)
    centres = fit_centres(unpacked(sample["vector"], size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norm, angle = angles(unpacked(batch["vector"], size), centres)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], pa.array(norm), pa.array(angle.argmin(axis=1).astype(np.int32)),
                 pa.array(np.where(norm > 0, angle.min(axis=1), 0))], names=["anchor_id", "label", "vector", "norm", "cluster", "angle"])

    anchors = saved(rows.filter("anchor").mapInArrow(place, "anchor_id long, label long, vector binary, norm double, cluster int, angle double"), "anchors")
    clusters = {r["cluster"]: r for r in anchors.groupBy("cluster").agg(F.count("*").alias("n"), F.max("angle").alias("widest")).collect()}  # at most CLUSTERS rows
    groups = F.element_at(F.create_map(*[F.lit(x) for c, r in clusters.items() for x in (c, 1 + r["n"] // GROUP)]), F.col("cluster"))
    anchors = anchors.withColumn("member_group", F.pmod(F.xxhash64("anchor_id"), groups).cast("int"))
    parts = 1 + rows.count() // LIST

    def best(want: DataFrame, k: int, own_label: bool) -> DataFrame:
        """The first ``k`` rows for each of ``want``, over the lists of all clusters."""
        need = F.when(F.col("norm") > 0, F.col("low") / F.col("norm")).otherwise(float("-inf"))
        cells = [tuple(r) for r in want.groupBy("cluster", "member_group").agg(F.min(need)).collect()]

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each row once for every cell in which it can matter."""
            for batch in batches:
                norm, angle = angles(unpacked(batch["vector"], size), centres)
                for cluster, member_group, needed in cells:
                    bound = norm * (np.cos(np.clip(angle[:, cluster] - clusters[cluster]["widest"] - 1e-6, 0, None)) + SLACK)
                    may = pa.array(np.flatnonzero(bound >= needed))
                    n = len(may)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, cluster, dtype=np.int32)), pa.array(np.full(n, member_group, dtype=np.int32)),
                         *(batch[c].take(may) for c in ("vec_id", "label", "vector")), pa.array(bound).take(may)],
                        names=["cluster", "member_group", "vec_id", "label", "vector", "bound"])

        cell = ["cluster", "member_group", "part"]
        lists = rows.select("vec_id", "label", "vector").mapInArrow(send, "cluster int, member_group int, vec_id long, label long, vector binary, bound double").withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        everywhere = want.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        found = everywhere.groupBy(*cell).cogroup(lists.groupBy(*cell)).applyInArrow(
            lambda a, b: walk(a, b, size, k, own_label), "anchor_id long, positive_id long, vec_id long, score double")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # A positive with a negative score has no negatives.
    first = anchors.withColumns({"positive_id": F.lit(None).cast("long"), "low": F.lit(0.0), "high": F.lit(float("inf"))})
    near = saved(best(first, positives, True).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bands = anchors.join(near, "anchor_id").withColumns({"low": F.col("positive_score") * low / 100, "high": F.col("positive_score") * high / 100})
    return best(bands, negatives, False).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
