"""Mixing sources to target weights.

A mix repeats or leaves out whole documents so that every source contributes a
wanted share of all words. A source's target, divided by its size, is the
number of copies each of its documents should have on average, rarely a whole
number. Pivotal dependent rounding makes the copies whole while the words taken
stay at the target: two documents of a source trade words at random until one
of them has a whole number of copies, and the other goes on to the next. Each
group of documents leaves at most one open document; those meet in groups of
their own, level by level, until a source has none left.

Results depend only on the rows and the seed, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardtrail.llm.shared import saved, word_count
from cardtrail.sources.tables import read_table

GROUP_ROWS = 2_000  # documents that one task rounds together


def source_targets(units: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``source, n_units, source_size, target`` for rows of ``source, size``.

    Sources in code point order (null last) have the given weights, repeating,
    and share the sum of all sizes by weight. No target passes ``max_repeats``
    times its source's size; what is cut off is shared among the others by
    weight, until no target is above. Only sums over sources reach the driver.
    """
    sizes = units.groupBy("source").agg(F.count("*").alias("n_units"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = saved(sizes.withColumn("weight", pick).withColumn("most", F.col("source_size") * float(max_repeats)), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full_before = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        n_full, fixed, open_weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n_full == full_before or not open_weight:
            break
        level, full_before = (total - fixed) / open_weight, n_full
    return sources.select("source", "n_units", "source_size",
                          F.least("most", F.col("weight") * level).alias("target"))


def settle(sizes: np.ndarray, copies: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Whole copies for all but at most one document, in the order given; with ``last`` for all.

    Each trade keeps the sum of ``sizes * copies`` and, on average, every
    document's copies. ``sizes`` should fall, so that what stays open is small.
    """
    whole, part = np.floor(copies + 1e-9), copies - np.floor(copies + 1e-9)
    part[part < 1e-9] = 0.0
    draws, held = rng.random(len(copies) + 1), -1
    for k in np.flatnonzero(part):
        if held < 0:
            held = k
            continue
        a, b, x, y = sizes[held], sizes[k], part[held], part[k]
        up, down = min((1 - x) * a, y * b), min(x * a, (1 - y) * b)
        moved = up if draws[k] * (up + down) < down else -down
        x, y = x + moved / a, y - moved / b
        part[held], part[k] = x, y
        if 1e-9 < x < 1 - 1e-9:
            part[k] = round(y)
        else:
            part[held] = round(x)
            held = k if 1e-9 < y < 1 - 1e-9 else -1
            part[k] = y if held == k else round(y)
    if not last or held < 0:
        return whole + part
    part[held] = float(draws[-1] < part[held])
    # The words that rounding the last document adds or removes are made up for by smaller ones.
    out = whole + part
    gap = float(np.dot(sizes, copies - out))
    for k in np.flatnonzero(copies > whole + 1e-9):
        step = 1.0 if gap > 0 else -1.0
        if abs(gap) > sizes[k] / 2 and whole[k] <= out[k] + step <= whole[k] + 1:
            out[k] += step
            gap -= step * sizes[k]
    return out


def _settle_groups(last_level: bool, seed: int, level: int):
    def settle_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
        rng = np.random.default_rng([seed, level, int(rows["order"].iloc[0]) & 0xFFFFFFFF, len(rows)])
        sizes = np.maximum(rows["size"].to_numpy(dtype=float), 1.0)
        return rows.assign(copies=settle(sizes, rows["copies"].to_numpy(dtype=float), rng, last_level))
    return settle_group


def mix_copies(units: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """Copies of each document in the mix, for rows of ``doc_id, source, size``.

    Returns ``source, doc_id, copies, source_size, target``, one row for each
    pair of source and doc_id (nulls included); repeated pairs are taken
    together, their sizes added. A document has at most ``max_repeats`` copies.
    Empty documents count as one word while rounding.
    """
    targets = source_targets(units, weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    # Groups are cut by a hash of the id, as many as the source's number of documents asks for.
    rows = (units.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
            .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("copies", F.least(ratio, F.lit(float(max_repeats))))
            .withColumn("bucket", F.pmod("order", F.ceil(F.col("n_units") / GROUP_ROWS)))
            .drop("n_units"))
    most = targets.agg(F.coalesce(F.max("n_units"), F.lit(1))).first()[0]
    groups, level, done = -(-most // GROUP_ROWS), 0, None
    schema = rows.schema
    while True:
        last = groups <= 1
        rows = saved(rows.groupBy("source", "bucket").applyInPandas(_settle_groups(last, seed, level), schema), "mix")
        is_open = F.abs(F.col("copies") - F.round("copies")) > 1e-9
        settled = rows.filter(~is_open)
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done.select("source", "doc_id", F.round("copies").cast("long").alias("copies"), "source_size", "target")
        groups, level = -(-groups // GROUP_ROWS), level + 1
        rows = rows.filter(is_open).withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))


def with_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``copies``, joined on source and doc_id, nulls included."""
    c = copies.select(F.struct("source", "doc_id").alias("_key"), *[x for x in copies.columns if x not in ("source", "doc_id")])
    return docs.join(c, F.struct(docs["source"], docs["doc_id"]).eqNullSafe(c["_key"])).drop("_key")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    units = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    copies = mix_copies(units, weights, max_repeats, seed).filter("copies > 0").select(
        "source", "doc_id", F.col("copies").alias("_copies"))
    return (with_copies(docs, copies).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document a mix with source weights 1, 2, 3, repeating, takes.

    Returns ``doc_id, size, source_size, target, taken, source``.
    """
    docs = read_table(spark, data_dir, "documents")
    units = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return with_copies(units, mix_copies(units)).select(
        "doc_id", "size", "source_size", F.col("target").cast("double"), (F.col("copies") * F.col("size")).alias("taken"), "source")
