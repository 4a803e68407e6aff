"""A few itineraries that sum up all visitors' paths.

Paths are compared by edit distance: stops inserted, deleted or replaced. Each POI
becomes one character, so that Spark's own string distance applies.

The choice is made on candidates: the most common paths, and others drawn in
proportion to how many cards walked them and how far they lie from the common
ones for their length. A service card's path of very many stops resembles no
visitor's, however far it lies from all. Every path then counts for its nearest candidate, and single candidates are
exchanged as long as the cards' total distance falls. With up to ``COMMON + DRAWN``
different paths, all of them are candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtrail.functions.matching import json_literal
from cardtrail.session import reliable_checkpoint

COMMON, DRAWN = 300, 200


def _letter(k: int) -> str:
    """A character for each POI, from the letters after Latin-1 on; the surrogates are left out."""
    code = 0x100 + k
    return chr(code if code < 0xD800 else code + 0x800)


def _distances(path: Column | str, others: list[str]) -> Column:
    return F.transform(json_literal(others, "array<string>"), lambda o: F.levenshtein(path, o))


def _nearest(path: str, others: list[str]) -> Column:
    """Struct ``(d, i)``: distance to, and index of, the nearest of ``others``; the first on ties.

    Each of them is compared only as far as it can still be nearer than those before
    it. So a path is not held stop by stop against one of a very different length.
    """
    items = json_literal([{"o": o, "i": i} for i, o in enumerate(others)], "array<struct<o:string,i:int>>")
    longest = F.greatest(F.length(path), F.lit(max(map(len, others)))) + 1  # more than any distance

    def nearer(best: Column, item: Column) -> Column:
        d = F.call_function("levenshtein", F.col(path), item["o"], best["d"] - 1)  # -1 if it is farther than that
        return F.when((best["d"] > 0) & (d >= 0), F.struct(d.alias("d"), item["i"].alias("i"))).otherwise(best)

    return F.aggregate(items, F.struct(longest.alias("d"), F.lit(-1).alias("i")), nearer)


def exchanged(distance: np.ndarray, weight: np.ndarray, count: int) -> list[int]:
    """``count`` medoids: from the first ones on, the best exchange of one for another is made while it helps."""
    chosen = list(range(min(count, len(weight))))
    best = weight @ distance[:, chosen].min(axis=1)
    while len(chosen) < len(weight):
        trials = []
        for slot in range(len(chosen)):
            rest = chosen[:slot] + chosen[slot + 1:]
            held = distance[:, rest].min(axis=1) if rest else np.full(len(weight), np.iinfo(np.int64).max // (int(weight.sum()) + 1))
            total = weight @ np.minimum(held[:, None], distance)
            trials.append((int(total.min()), slot, int(total.argmin())))
        total, slot, new = min(trials)
        if total >= best:
            break
        best, chosen[slot] = total, new
    return chosen


def itinerary_archetypes(paths: DataFrame, count: int = 10) -> DataFrame:
    """``card_id, itinerary, distance``: the nearest of ``count`` typical paths for every row of ``card_id, pois``.

    Each typical itinerary is the whole path of at least one card. ``paths`` is
    read several times. Only the names of the POIs and the candidates reach the driver.
    """
    spark = paths.sparkSession
    names = sorted(r["poi"] for r in paths.select(F.explode("pois").alias("poi")).distinct().collect())
    if not names:
        return paths.select("card_id", F.col("pois").alias("itinerary"), F.lit(0).alias("distance"))
    letter = json_literal({p: _letter(k) for k, p in enumerate(names)}, "map<string,string>")
    coded = paths.withColumn("path", F.array_join(F.transform("pois", lambda p: letter[p]), ""))
    walked = reliable_checkpoint(coded.groupBy("path").agg(F.count(F.lit(1)).alias("cards")), "walked", spread=True)

    candidates = [r["path"] for r in walked.orderBy(F.desc("cards"), "path").limit(COMMON).collect()]
    chance = (F.pmod(F.xxhash64("path"), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    far = walked.select("path", "cards", _nearest("path", candidates)["d"].alias("d")).where("d > 0")
    candidates += [r["path"] for r in far.orderBy(-F.log(chance) / (F.col("cards") * F.col("d") / F.greatest(F.length("path"), F.lit(1))), "path").limit(DRAWN).collect()]

    weight = np.zeros(len(candidates), dtype=np.int64)
    for r in walked.groupBy(_nearest("path", candidates)["i"].alias("i")).agg(F.sum("cards").alias("cards")).collect():
        weight[r["i"]] = r["cards"]
    between = spark.createDataFrame(list(enumerate(candidates)), "i int, path string").select("i", _distances("path", candidates).alias("d"))
    distance = np.array([r["d"] for r in sorted(between.collect())], dtype=np.int64)
    chosen = [candidates[i] for i in exchanged(distance, weight, count)]

    name_of = {_letter(k): p for k, p in enumerate(names)}
    itineraries = json_literal([[name_of[c] for c in path] for path in chosen], "array<array<string>>")
    return (coded.select("card_id", _nearest("path", chosen).alias("near"))
            .select("card_id", F.get(itineraries, F.col("near.i")).alias("itinerary"), F.col("near.d").cast("int").alias("distance")))
