"""What visitors have in common: shared visit sequences and POIs visited together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANY_LENGTH = 2**31 - 1


def _support(n: int, percent: int) -> float:
    """A share that the miners round up to exactly ``ceil(n * percent / 100)`` cards."""
    return (-(-n * percent // 100) - 0.5) / n


def frequent_sequences(paths: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """``pois, cards, share`` for every sequence of two or more POIs that enough cards follow.

    ``paths`` has ``card_id, pois``, one row per card. A card follows a sequence
    if its path holds those POIs in that order, with any other stops between.
    At least ``min_share_pct`` percent of all cards must; no length is too long.
    """
    n = paths.count()
    if not n:
        return paths.sparkSession.createDataFrame([], "pois array<string>, cards long, share double")
    stops = paths.select(F.transform("pois", lambda p: F.array(p)).alias("sequence"))
    found = PrefixSpan(minSupport=_support(n, min_share_pct), maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(stops)
    return (found.where(F.size("sequence") > 1)
            .select(F.flatten("sequence").alias("pois"), F.col("freq").alias("cards"), (F.col("freq") / F.lit(n)).alias("share")))


def association_rules(sets: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """``antecedent, consequent, cards, confidence, lift``: who visits a set of POIs also visits another one.

    ``sets`` has ``card_id, seen``, the distinct POIs of each card. A rule is
    listed if at least ``min_share_pct`` percent of all cards visited all its POIs.
    """
    n = sets.count()
    if not n:
        return sets.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, cards long, confidence double, lift double")
    model = FPGrowth(itemsCol="seen", minSupport=_support(n, min_share_pct), minConfidence=0.0).fit(sets.select("seen"))
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("cards"), "confidence", "lift")
