"""A quality classifier by language-model perplexity.

An interpolated Kneser-Ney model with three discounts learns from trusted texts
which character follows which two. Documents that it finds far more surprising
than trusted texts of their language are rejected.

Counts are tables keyed by n-gram, sharded by Spark. Every distinct n-gram of
the whole corpus is joined to them once; the resulting surprise is joined to
per-document n-gram frequencies and summed (see :mod:`postings`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardtrail.llm.postings import added_up, by_document, chunk_name, head
from cardtrail.llm.shared import saved
from cardtrail.sources.tables import read_table

ORDER = 3  # characters in an n-gram
QUANTILE = 0.995  # of trusted texts' surprise, by language
MARGIN = 0.05  # nats a character above that quantile that are still fine
PRIOR = 200  # characters of average text that stand beside every text, so that short ones aren't judged by chance
SLICE = 2_500_000  # characters handled at once


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Distinct pairs of n-gram and text number, how often each occurs, and the n-grams by number."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = np.array([len(t) for t in texts])
    used = np.flatnonzero(np.bincount(codes, minlength=1))
    number = np.zeros(int(used[-1]) + 1 if len(used) else 1, dtype=np.uint64)
    number[used] = np.arange(len(used), dtype=np.uint64)
    c, v = number[codes], np.uint64(max(len(used), 1))
    n = max(0, len(c) - ORDER + 1)
    gram = np.zeros(n, dtype=np.uint64)
    for k in range(ORDER):
        gram = gram * v + c[k:k + n]
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    inside = text[:n] == text[ORDER - 1:ORDER - 1 + n]
    key = np.sort(gram[inside] << np.uint64(16) | text[:n][inside])
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    times = np.diff(np.concatenate([new, [len(key)]]))
    gram, text = key[new] >> np.uint64(16), (key[new] & np.uint64(0xFFFF)).astype(np.uint16)
    first = np.concatenate([[True], gram[1:] != gram[:-1]])[:len(gram)]
    letters = [chr(x) for x in used]
    names = []
    for g in gram[first].tolist():
        name = ""
        for _ in range(ORDER):
            g, k = divmod(g, int(v))
            name = letters[k] + name
        names.append(name)
    return np.cumsum(first) - 1, text, times, names


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``SLICE`` characters, or one text."""
    first, size = 0, 0
    for k, t in enumerate(batch["text"]):
        n = len(t.as_buffer()) if t.is_valid else 0
        if k > first and (size + n > SLICE or k - first >= 60_000):
            yield batch.slice(first, k - first)
            first, size = k, 0
        size += n
    if batch.num_rows:
        yield batch.slice(first)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            gram, _, times, names = _grams([t or "" for t in part["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(np.bincount(gram, times, len(names)).astype(np.int64))], names=["gram", "c"])


def _gram_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``chunk, term, docs`` as :mod:`postings` wants them, with ``times``: one byte for each position. Languages are labels."""
    number = 0
    for batch in batches:
        for part in _slices(batch):
            texts = [t or "" for t in part["text"].to_pylist()]
            gram, text, times, names = _grams(texts)
            chunk = chunk_name(number)
            number += 1
            n = np.maximum(0, np.array([len(t) for t in texts]) - ORDER + 1)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([None], pa.string()), pa.array([head(part["doc_id"], n, np.zeros(len(n)))], pa.binary()),
                                              pa.array([None], pa.binary()), pa.array([part["lang"].to_pylist()], pa.list_(pa.string()))],
                                             names=["chunk", "term", "docs", "times", "labels"])
            # Over 255 occurrences take several entries.
            entries = -(-times // 255)
            gram, text, left = np.repeat(gram, entries), np.repeat(text, entries), np.repeat(times, entries)
            place = np.arange(len(left)) - np.repeat(np.cumsum(entries) - entries, entries)
            ends = np.concatenate([[0], np.cumsum(np.bincount(gram, minlength=len(names)))]).astype(np.int32)
            lists = [pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
                     for x in (text.astype("<u2"), np.minimum(255, left - 255 * place).astype(np.uint8))]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), chunk)), pa.array(names, pa.string()), *lists, pa.nulls(len(names), pa.list_(pa.string()))],
                                             names=["chunk", "term", "docs", "times", "labels"])


def surprise(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram, surprise`` (negative log probability of the last character) for every row of ``grams``.

    ``counts`` has ``gram, c`` of the trusted texts. Lower orders count how many
    different characters an n-gram follows. An n-gram never seen falls back to
    the shorter ones, in the end to one of 1,114,112 characters.
    """
    tables = [counts]
    for _ in range(ORDER - 1):
        tables.insert(0, tables[0].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("c")))
    out = grams.withColumn("p", F.lit(1 / 1_114_112))
    for size, table in enumerate(tables, 1):
        seen = table.agg(*[F.count_if(F.col("c") == k) for k in (1, 2, 3, 4)]).first()
        n1, n2, n3, n4 = (max(x, 1) for x in seen)
        y = n1 / (n1 + 2 * n2)
        cuts = [min(max(d, 0.1), k) for k, d in ((0.9, 1 - 2 * y * n2 / n1), (1.9, 2 - 3 * y * n3 / n2), (2.9, 3 - 4 * y * n4 / n3))]
        off = F.when(F.col("c") == 1, cuts[0]).when(F.col("c") == 2, cuts[1]).otherwise(cuts[2])
        before = table.groupBy(F.substring("gram", 1, size - 1).alias("_before")).agg(F.sum("c").alias("_total"), F.sum(off).alias("_spare"))
        end = table.select(F.col("gram").alias("_end"), (F.col("c") - off).alias("_c"))
        out = (out.withColumn("_end", F.expr(f"substring(gram, {ORDER - size + 1}, {size})")).join(end, "_end", "left")
               .withColumn("_before", F.substring("_end", 1, size - 1)).join(before, "_before", "left")
               .withColumn("p", F.when(F.col("_total").isNull(), F.col("p")).otherwise(
                   (F.coalesce("_c", F.lit(0.0)) + F.col("_spare") * F.col("p")) / F.col("_total")))
               .select("gram", "p"))
    return out.select("gram", (-F.log("p")).alias("surprise"))


def classify(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, n, perplexity, score, most, kept`` for every row of ``docs`` (``doc_id, text, lang``), one for one.

    ``trusted`` has the ``doc_id`` of documents to learn from. ``n`` counts the
    characters that were judged; a text with fewer than three has perplexity
    null and is kept. A language without trusted texts, null included, is held
    to the highest bound of the others. Without any trusted text all are kept.
    """
    ids = saved(trusted.select(F.col("doc_id").cast("long")).distinct(), "trusted")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    counts = saved(docs.join(ids, "doc_id", "left_semi").select("text").mapInArrow(_gram_counts, "gram string, c long")
                   .groupBy("gram").agg(F.sum("c").alias("c")), "counts")
    rows = saved(docs.select("doc_id", "text", "lang").mapInArrow(_gram_postings, "chunk long, term string, docs binary, times binary, labels array<string>"), "grams")
    terms = rows.filter("term is not null")
    known = saved(surprise(terms.select(F.col("term").alias("gram")).distinct(), counts), "surprise").withColumnRenamed("gram", "term")

    def weigh():
        return lambda b: b["surprise"].to_numpy()

    scored = by_document(added_up(terms.join(known, "term").select("chunk", "docs", "times", "surprise"), weigh), rows.filter("term is null"))
    scored = saved(scored.select("doc_id", "n", "total", F.col("label").alias("lang")), "scores")
    mean = scored.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    scored = scored.withColumn("score", (F.col("total") + PRIOR * mean) / (F.col("n") + PRIOR))
    bounds = (scored.join(ids, "doc_id", "left_semi").groupBy("lang")
              .agg((F.percentile_approx("score", QUANTILE, 10_000) + MARGIN).alias("most")))
    bounds = saved(bounds.withColumnRenamed("lang", "_lang"), "bounds")
    highest = bounds.agg(F.max("most")).first()[0]
    judged = scored.join(bounds, F.col("lang") == F.col("_lang"), "left")
    judged = judged.withColumn("most", F.coalesce("most", F.lit(highest).cast("double")))
    return judged.select("doc_id", "n", F.when(F.col("n") > 0, F.exp(F.col("total") / F.col("n"))).alias("perplexity"), "score", "most",
                         F.coalesce((F.col("n") == 0) | (F.col("score") <= F.col("most")), F.lit(True)).alias("kept"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def without_poor_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    poor = classify(docs, trusted).filter("not kept").select(F.col("doc_id").alias("_poor")).distinct()
    return docs.join(poor, F.col("doc_id") == F.col("_poor"), "left_anti")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every stored document: ``doc_id, n, perplexity, score, most, kept``."""
    return classify(read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))
