"""Quality rules as a short-circuit cascade.

Every rule is a cheap test of one text that names a way in which a text can be
bad. A document is rejected by the first rule that fires, so the order of the
rules decides how much work is done, never what is kept. The order comes from a
sample: each rule is timed on it and its share of rejected documents counted,
and the rules run by rejections per second, best first.

Everything runs as built-in column expressions inside the JVM.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardtrail.llm.shared import spaced
from cardtrail.sources.tables import read_table

WINDOW = 5  # words in a window that counts as repeated
SAMPLE_ROWS = 2_000  # documents or so on which rules are timed; changes speed only

# A text is rejected where an expression over its text or counts is true.
RULES: dict[str, str] = {
    "symbols for words": "n_symbols > 0.1 * n_words",
    "words too short or too long": "word_chars < 2.5 * n_words or word_chars > 15 * n_words",
    "repeated lines": "n_dup_lines > 2 and n_dup_lines > 0.3 * (1 + length(text) - length(replace(text, '\\n', '')))",
    "mostly capitals": r"regexp_count(text, '\\p{Lu}{2}') > 0.4 * n_words",
    "exclamation marks": "length(text) - length(replace(text, '!', '')) > 0.1 * n_words",
    "few letters": r"length(regexp_replace(text, '\\p{L}+', '')) > 0.5 * word_chars + 1.2 * n_words",
    "words said twice": r"regexp_count(text, '(?<!\\S)(\\S+)\\s+\\1(?!\\S)') > 0.2 * n_words",
    "unfinished lines": "length(text) - length(replace(text, '...\\n', '')) > 1.2 * (1 + length(text) - length(replace(text, '\\n', '')))",
}


def _repeated_words(w: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur twice or more in ``_words``."""
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    w = w.withColumn("_windows", F.when(F.col("n_words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window)))
    # Most texts repeat no window and stop here; the others sort theirs to find the repeated ones.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    w = w.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"])
    w = w.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"])))
    steps = F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW))))
    count = F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)
    return w.withColumn("n_repeat_words", F.coalesce(count, F.lit(0).cast("long"))).drop("_windows", "_sorted", "_starts")


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read; a null text counts as empty.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words inside five-word windows that occur twice or
    more, compared by a 64-bit hash; ``base_failed``: fewer than ten words, or
    over a fifth of them in such windows. The text itself is never null after.
    """
    text = F.coalesce("text", F.lit(""))
    w = docs.withColumn("text", text).withColumn("_spaced", spaced(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    w = (w.withColumn("_words", F.array_remove(F.split("_spaced", " "), ""))
         .withColumn("n_words", F.size("_words").cast("long"))
         .withColumn("word_chars", F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long"))
         .withColumn("n_symbols", (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long"))
         .withColumn("_lines", lines)
         .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    return (_repeated_words(w).drop("_words", "_lines", "_spaced")
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


def order_rules(docs: DataFrame, rules: dict[str, str] | None = None) -> list[str]:
    """Rule names by rejected documents per second on a sample of ``docs``, best first.

    Only the order, and so the speed, depends on the sample and the clock.
    """
    rules = RULES if rules is None else rules
    sample = text_counts(docs.sample(min(1.0, SAMPLE_ROWS / max(1, docs.count())), seed=1)).cache()

    def timed(rule: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.agg(F.count_if(rule)).first()[0], time.perf_counter() - began

    timed(F.lit(True))  # fills the cache
    idle = timed(F.lit(True))[1]
    gain = {}
    for name, rule in rules.items():
        rejected, took = timed(F.expr(rule))
        gain[name] = (rejected + 1) / max(took - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def quality_cascade(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with the counts of :func:`text_counts` and ``kept``.

    ``kept`` is false where the base test fails or any rule fires. A later rule
    is computed only for documents that all earlier ones let pass.
    """
    rules = RULES if rules is None else rules
    counted = text_counts(docs)
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for name in order_rules(docs, rules):
        verdict = verdict.when(F.expr(rules[name]), F.lit(False))
    return counted.withColumn("kept", verdict.otherwise(F.lit(True)))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_cascade(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept")
