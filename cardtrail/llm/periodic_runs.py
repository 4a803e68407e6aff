"""Runs: stretches of a text in which the same words come round again and again.

A run has a smallest period of q words, is at least three periods and 24 words
long, and no neighbouring word extends it. Runs are found by internal pattern
matching, for many documents at once:

1. A suffix array orders all suffixes. It is made by prefix doubling, which also
   tells for every power of two which blocks of that many words are equal.
2. For each aligned block of 2^k words, a wavelet tree over the suffix array
   names the block's occurrences in the window from 2^k to 2^(k+1) words on. A
   run whose period lies in that range holds such a block and the next one.
   Periods under eight are seen as the next occurrence of a block of eight.
3. Occurrences in so short a window form a progression. Its ends are candidate
   periods; three or more occurrences mean that the block has a short period
   itself, and then the ends of the two stretches with that period lie one
   candidate apart.
4. Each candidate is lengthened as far as words a period apart are equal.

A document is handled in one task; it takes about 100 bytes of memory for each
word. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardtrail.llm.byte_tokens import Numbers
from cardtrail.session import ship_package

SHORTEST = 24  # words of a run; blocks of eight words suffice for short periods because of it
TIMES = 3  # periods in a run
BATCH = 400_000  # words handled at once; a longer document has a batch of its own
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_order(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each k the place there of the first suffix that starts with the same 2^k symbols.

    ``ends`` says where the document of each symbol ends; its blocks end there
    too. The last of the lists tells all suffixes apart. Each has one more entry
    than there are symbols, which is like no other.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    place, at, key, levels, step = np.arange(n), order, symbols[order], [np.full(n + 1, -1, dtype=np.int32)], 1
    while len(at):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank = levels[-1].copy()
        rank[at] = place[np.flatnonzero(new)[np.cumsum(new) - 1]]
        levels.append(rank)
        several = ~(new & np.append(new[1:], True))  # only these have to be told apart further
        place, at = place[several], at[several]
        follows = np.where(at + step < ends[at], rank[np.minimum(at + step, n)], -1)
        key = rank[at] * np.int64(n + 1) + follows + 1
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[place] = at
        step *= 2
    return order, levels[1:]


class WaveletTree:
    """Order statistics of any range of an array of numbers up to ``most``, for many ranges at once."""

    def __init__(self, values: np.ndarray, most: int):
        self.zeros = []  # for each bit, highest first: how many of the first i numbers lack it
        for bit in reversed(range(int(most).bit_length())):
            has = (values >> bit & 1).astype(bool)
            self.zeros.append((bit, np.concatenate([[0], np.cumsum(~has)])))
            values = np.concatenate([values[~has], values[has]])

    def below(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers in each range ``first:last`` are smaller than its bound."""
        count = np.zeros(len(first), dtype=np.int64)
        for bit, zeros in self.zeros:
            a, b, one = zeros[first], zeros[last], (bound >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return count

    def smallest(self, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of the given rank, from 0, in each range ``first:last``."""
        value = np.zeros(len(first), dtype=np.int64)
        for bit, zeros in self.zeros:
            a, b = zeros[first], zeros[last]
            one = rank >= b - a
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            first, last = np.where(one, zeros[-1] + first - a, a), np.where(one, zeros[-1] + last - b, b)
        return value


def stretch(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretches around ``at`` and ``at + period`` in which symbols a period apart are equal."""
    end, start = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        rank = levels[k]
        end += np.where(rank[end] == rank[np.minimum(end + period, len(rank) - 1)], 1 << k, 0)
        before = np.maximum(start - (1 << k), 0)
        start = np.where((start >= 1 << k) & (rank[before] == rank[before + period]), before, start)
    return start, end + period


def find_runs(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` by start, then period, for symbols that no two documents share."""
    order, levels = suffix_order(symbols, ends)
    n, found = len(symbols), []
    if len(levels) <= 3:  # no block of eight comes twice
        return np.empty((0, 3), dtype=np.int64)
    # Only suffixes whose first eight words come again can be occurrences.
    size = np.bincount(levels[3][:n], minlength=n)
    again = size[levels[3][order]] > 1
    tree, shift = WaveletTree(order[again], n), np.concatenate([[0], np.cumsum(again)])
    for k in range(3, len(levels)):
        blocks = np.arange(0, n, 1 << k)
        first = levels[k][blocks]
        last = first + np.bincount(levels[k][:n], minlength=n)[first]
        blocks, first, last = (x[last - first > 1] for x in (blocks, shift[first], shift[last]))
        for near, far in [(1, 8), (8, 16)] if k == 3 else [(1 << k, 2 << k)]:
            before = tree.below(first, last, np.minimum(blocks + near, n))
            times = tree.below(first, last, np.minimum(blocks + far, n)) - before
            hit = times > 0
            at, times, a, b, before = blocks[hit], times[hit], first[hit], last[hit], before[hit]
            one = tree.smallest(a, b, before)
            found.append((at, one - at))
            if near == 1:
                continue  # the block is longer than the period: the next occurrence is one period on
            more = times > 1
            at, one, two = at[more], one[more], tree.smallest(a[more], b[more], (before + times - 1)[more])
            found.append((at, two - at))
            inner = (two - one) // (times[more] - 1)
            here, there = stretch(levels, at, inner), stretch(levels, one, inner)
            for x, y in zip(here, there):
                found.append((at[y > x], (y - x)[y > x]))
    at, period = (np.concatenate(x) for x in zip(*found))
    inside = at + period < ends[at]
    at, period = at[inside], period[inside]
    start, end = stretch(levels, at, period)
    long = end - start >= np.maximum(SHORTEST, TIMES * period)
    runs = np.stack([start, end - start, period], axis=1)[long]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # A stretch also repeats after multiples of its period: the smallest counts.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]
    return runs[np.lexsort(runs.T[[2, 0]])]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists start (a word number from 0), length and period, by start,
    then period. ``collapsed`` is the text with the first period of each run
    only, its words joined by one blank. A word that several runs hold stays
    only if it lies in the first period of each. A null text has no words;
    repeated rows and rows without an id count alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handled() -> pa.RecordBatch:
            lengths = np.array([len(w) for w in texts])
            ends = np.cumsum(lengths)
            numbers, doc = Numbers(), np.repeat(np.arange(len(texts)), lengths)
            symbols = np.fromiter((numbers[w] for words in texts for w in words), dtype=np.int64, count=int(ends[-1]))
            runs = find_runs(symbols + doc * len(numbers), np.repeat(ends, lengths))
            # Each dropped stretch starts one period after its run.
            edges = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            dropped = np.cumsum(edges) > 0
            owner = doc[runs[:, 0]]
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            left = []
            for k, words in enumerate(texts):
                if cuts[k] < cuts[k + 1]:
                    first = ends[k] - lengths[k]
                    words = [words[i] for i in np.flatnonzero(~dropped[first:ends[k]])]
                left.append(b" ".join(words))
            runs[:, 0] -= (ends - lengths)[owner]
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], names=["start", "length", "period"])
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), fields),
                                               pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())  # of bytes: at ASCII white space only
                size += len(texts[-1])
                if size >= BATCH:
                    yield handled()
                    ids, texts, size = [], [], 0
        if ids:
            yield handled()

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: how many runs it has, the one with most periods, and digests of all runs and the collapsed text.

    Columns: ``doc_id, n_runs, start, length, period, exponent_milli``
    (thousandths of length / period), ``runs_sha256, collapsed_sha256``. Of runs
    with equally many periods the first counts, then the one with the smallest
    period; a text without runs has nulls there.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
