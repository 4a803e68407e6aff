"""The greedy most-popular route.

Start at the POI that begins the most itineraries, then repeatedly move to
the unvisited POI reached most often from the current one.  All work that
grows with the data (first stops, transition counts and the ranking of each
POI's exits) runs on Spark. The walk itself is sequential and only reads the
ranked exits: one list for each of the P POIs, at most P² entries together, so
the number of Spark jobs does not depend on P.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtrail.operators.paths import dense_matrix
from cardtrail.session import reliable_checkpoint

ROUTE_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType(), False),
    T.StructField("poi", T.StringType(), False),
    T.StructField("score", T.LongType(), True),
])


def ranked_exits(edges: DataFrame) -> DataFrame:
    """``src, exits``: the observed transitions from each POI to others as ``(cnt, dst)``, busiest first, then by name."""
    exits = F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("cnt"), "dst")))
    return (edges.where(F.col("src") != F.col("dst")).groupBy("src").agg(exits.alias("exits"))
            .select("src", F.transform("exits", lambda x: F.struct((-x["cnt"]).alias("cnt"), x["dst"].alias("dst"))).alias("exits")))


def _walk(start: str, exits: dict[str, list], pois: list[str], observed_only: bool) -> list[tuple]:
    """From ``start``, always to the first exit that is not visited yet, or else to the first POI in the order of ``pois``."""
    route, visited = [(0, start, None)], {start}
    left = iter(pois)
    while len(visited) < len(pois):
        cnt, to = next(((cnt, dst) for cnt, dst in exits.get(route[-1][1], []) if dst not in visited), (0, None))
        if to is None:
            if observed_only:
                break
            to = next(poi for poi in left if poi not in visited)
        route.append((len(route), to, cnt))
        visited.add(to)
    return route


def route_inputs(seq: DataFrame) -> DataFrame:
    """Everything the walk needs, from one pass over the sequenced swipes.

    Each swipe contributes up to three items: ``f`` (it is a card's first
    stop), ``e`` (the edge to the card's next stop) and ``v`` (its POI, for the
    vocabulary).  One hash aggregation with map-side combine counts them, so
    at most P² + 2P rows leave the executors.
    """
    item = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))
    none = F.lit(None).cast("string")
    items = F.array(F.when(F.col("pos") == 0, item("f", F.col("poi"), none)),
                    F.when(F.col("next_poi").isNotNull(), item("e", F.col("poi"), F.col("next_poi"))),
                    item("v", F.col("poi"), none))
    return (seq.select(F.explode(items).alias("it")).where(F.col("it").isNotNull())
            .groupBy(F.col("it.kind").alias("kind"), F.col("it.a").alias("a"), F.col("it.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n")))


def require_full_matrix(edges: DataFrame, vocab: DataFrame) -> None:
    """Refuse transition counts whose dense matrix does not hold exactly P² pairs."""
    n_pairs, n_pois = dense_matrix(edges, vocab).count(), vocab.count()
    if n_pairs != n_pois ** 2:
        raise RuntimeError(f"transition matrix has {n_pairs} rows for {n_pois} POIs")


def greedy_route(clean: DataFrame, seq: DataFrame, observed_only: bool = False, check_matrix: bool = False) -> list[tuple]:
    """The route as a list of ``(step, poi, score)``; empty when there are no swipes.

    With ``check_matrix`` the dense transition matrix must hold exactly P² pairs,
    or the walk is refused.
    """
    counted = reliable_checkpoint(route_inputs(seq), "route-inputs")
    edges = counted.where("kind = 'e'").select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("n").alias("cnt"))
    vocab = counted.where("kind = 'v'").select(F.col("a").alias("poi"))
    if check_matrix:
        require_full_matrix(edges, vocab)
    start = counted.where("kind = 'f'").orderBy(F.desc("n"), "a").first()
    if not start:
        return []
    exits = {r["src"]: r["exits"] for r in ranked_exits(edges).collect()}
    return _walk(start["a"], exits, [r["poi"] for r in vocab.orderBy("poi").collect()], observed_only)


def route_frame(spark: SparkSession, route: list[tuple]) -> DataFrame:
    """The route list as a DataFrame ``(step, poi, score)``."""
    return spark.createDataFrame(route, ROUTE_SCHEMA)


def route_pois(route: list[tuple]) -> list[str]:
    return [poi for _, poi, _ in sorted(route)]
