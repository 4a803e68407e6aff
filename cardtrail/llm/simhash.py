"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints within ``d`` bits of each other agree fully in at least two of
``d + 2`` equal segments. The bits of two segments are the top nodes of an
index: only fingerprints that share such a masked pattern meet in a group.
Inside a group they are sorted by Gray rank, so that neighbours differ little,
and runs of sixteen are factored into nodes that hold the bits all of them
share, up to a handful of nodes. Two nodes whose shared bits already differ in
more than ``d`` places are dropped with everything below them.

A group with very many fingerprints is dealt again by two segments of the bits
that are still free. After three rounds eight bits are free, so no group can
hold more than 256 different fingerprints, whatever the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.components import connected, labels
from cardtrail.llm.shared import saved
from cardtrail.session import ship_package
from cardtrail.sources.tables import read_table

GROUP_CODES = 4096  # larger groups are dealt again by further bits
RUN = 16  # nodes under one upper node


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; A-Z count as a-z, and a text without words has 0."""
    import xxhash
    w = (text or "").encode().lower().split()  # bytes: exactly the six ASCII white-space characters separate words
    if not w:
        return 0
    grams = map(b" ".join, zip(*[w[k:] for k in range(shingle)])) if len(w) > shingle else [b" ".join(w)]
    h = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(h), 65536):
        ones += np.unpackbits(h[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(h)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, code`` for every row, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = np.array([text_fingerprint(t.as_py(), shingle) for t in b["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(codes.view(np.int64))], names=["doc_id", "code"])
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for k in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(k)
    return rank


def near_pairs(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of different ``codes`` (in Gray order) that differ in at most ``bits`` bits."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > RUN:
        value, shared = levels[-1]
        starts = np.arange(0, len(value), RUN)
        first = np.repeat(value[starts], RUN)[:len(value)]
        shared = ~np.bitwise_or.reduceat((value ^ first) | ~shared, starts)
        levels.append((value[starts], shared))
    a, b = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        value, shared = levels[depth]
        near = np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b]) <= bits
        a, b = a[near], b[near]
        if depth:
            below, step = len(levels[depth - 1][0]), np.arange(RUN)
            a, b = (x.ravel() for x in np.broadcast_arrays(a[:, None, None] * RUN + step[:, None], b[:, None, None] * RUN + step))
            real = (a <= b) & (a < below) & (b < below)
            a, b = a[real], b[real]
    return a[a < b], b[a < b]


def _link_groups(bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = [np.empty((0, 2), dtype=np.int64)]
            cuts = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
            for group in np.split(rows[:, 2], cuts):
                codes = group.view(np.uint64)
                codes = codes[np.argsort(gray_rank(codes))]
                a, b = near_pairs(codes, bits)
                if len(a):
                    root = labels(len(codes), a, b)
                    moved = np.flatnonzero(root != np.arange(len(codes)))
                    found.append(np.stack([codes[moved], codes[root[moved]]], axis=1).view(np.int64))
            pairs = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([*held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            last = np.flatnonzero(np.any(rows[:, :2] != rows[-1:, :2], axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = [rows[cut:]]
            if cut:
                yield links(rows[:cut])
        if held and len(held[0]):
            yield links(held[0])
    return link


def near_codes(codes: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join all different ``code`` values within ``bits`` bits into the same components."""
    def masks(free: list[int], kept: int) -> list[tuple[int, list[int]]]:
        """Every way to fix two of the ``bits + 2`` segments of the free bits: mask, bits still free."""
        parts = [list(map(int, p)) for p in np.array_split(free, bits + 2)]
        out = []
        for pair in combinations(range(bits + 2), 2):
            fixed = {x for k in pair for x in parts[k]}
            out.append((kept | sum(1 << x for x in fixed), [x for x in free if x not in fixed]))
        return out

    signed = lambda m: m - (1 << 64) if m >> 63 else m
    level = masks(list(range(64)), 0)
    rows = codes.select("code", F.explode(F.array(*[F.lit(signed(m)) for m, _ in level])).alias("mask"))
    links = None
    while True:
        rows = rows.withColumn("key", F.col("code").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
        rows = saved(rows.join(sizes, ["mask", "key"]), "groups")
        small = rows.filter(F.col("n") <= GROUP_CODES).select("mask", "key", "code")
        found = (small.repartition("mask", "key").sortWithinPartitions("mask", "key")
                 .mapInArrow(_link_groups(bits), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        rows = rows.filter(F.col("n") > GROUP_CODES).select("code", "mask")
        if rows.isEmpty():
            return links
        finer = {signed(m): masks(free, m) for m, free in level}
        level = [x for more in finer.values() for x in more]
        table = F.create_map(*[x for m, more in finer.items() for x in (F.lit(m), F.array(*[F.lit(signed(k)) for k, _ in more]))])
        rows = rows.select("code", F.explode(table[F.col("mask")]).alias("mask")).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id, code, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``bits`` bits. Rows without a doc_id link nothing and have
    no component; rows that repeat a doc_id each count.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    firsts = saved(prints.filter("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("first")), "codes")
    joined = firsts.join(connected(near_codes(firsts.select("code"), bits)).withColumnRenamed("node", "code"), "code", "left")
    joined = joined.withColumn("component", F.coalesce("component", "code"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(lowest, "component").select("code", "component_id")
    return prints.join(groups, "code", "left").select(
        "doc_id", "code", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id. Rows without a doc_id stay."""
    copies = simhash_groups(docs, shingle, bits).filter("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document: ``doc_id, fingerprint, component_id``."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
