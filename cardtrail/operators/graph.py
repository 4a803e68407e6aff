"""Tables behind a route graph view: nodes, route edges, neighbourhoods, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def graph_nodes(first_counts: DataFrame, route: list[str]) -> DataFrame:
    """``(node_id, poi, size)``: starting POIs by count (size log2 n), then the rest of the route.

    Starting POIs are ordered by count descending, ties by name; route POIs
    that never start a card follow in route order with size 1.0.  The numbering
    window runs over at most P rows (one per POI).
    """
    spark = first_counts.sparkSession
    steps = spark.createDataFrame([(i, p) for i, p in enumerate(route)],
                                  "route_step int, poi string")
    starts = first_counts.select(F.col("first_poi").alias("poi"), "n")
    nodes = starts.join(steps, "poi", "full")
    is_start = F.col("n").isNotNull()
    order = Window.orderBy(F.when(is_start, 0).otherwise(1), F.desc_nulls_last("n"),
                           F.when(is_start, F.col("poi")), F.col("route_step"))
    return nodes.select((F.row_number().over(order) - 1).cast("int").alias("node_id"), "poi",
                        F.when(is_start, F.log2("n")).otherwise(F.lit(1.0)).cast("double").alias("size"))


def route_pairs(routes: DataFrame) -> DataFrame:
    """``(route_id, src, dst)``: stops at consecutive present steps, distinct.

    ``routes`` holds ``route_id, step, poi``; repeated rows collapse first.
    """
    by_route = Window.partitionBy("route_id").orderBy("step")
    stops = routes.select("route_id", "step", "poi").distinct()
    return (stops.select("route_id", F.col("poi").alias("src"), F.lead("poi").over(by_route).alias("dst"))
            .where(F.col("dst").isNotNull()).distinct())


def route_list_pairs(route: list[str]) -> list[tuple[str, str]]:
    return sorted({(a, b) for a, b in zip(route, route[1:])})


def flag_route_edges(edges: DataFrame, route: list[str]) -> DataFrame:
    """Every edge with ``on_route``: true when it joins two consecutive route stops.

    The route pairs are a table of at most P rows.
    """
    spark = edges.sparkSession
    schema = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])
    pairs = spark.createDataFrame(route_list_pairs(route), schema).withColumn("on_route", F.lit(True))
    return (edges.join(pairs, ["src", "dst"], "left")
            .select("src", "dst", "cnt", F.coalesce("on_route", F.lit(False)).alias("on_route")))


def heavy_edges(edges: DataFrame, threshold: int = 1000) -> DataFrame:
    """Edges used strictly more often than ``threshold``."""
    return edges.where(F.col("cnt") > F.lit(threshold))


def neighbourhood(edges: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(center, poi, hops)``: each POI with its first- and second-degree neighbours.

    Direction is ignored and self-loops add nothing; the nearest degree wins.
    Two POIs are two hops apart when their sets of neighbours overlap, so no row
    is made for each way between them. The sets together are as long as the list
    of observed transitions.
    """
    link = lambda a, b: F.struct(F.col(a).alias("poi"), F.col(b).alias("next"))
    both = F.inline(F.array(link("src", "dst"), link("dst", "src")))
    near = edges.where(F.col("src") != F.col("dst")).select(both).groupBy("poi").agg(F.collect_set("next").alias("near"))
    sets = vocab.join(near, "poi", "left").select("poi", F.coalesce("near", F.array().cast("array<string>")).alias("near"))
    hops = lambda x: (F.when(x["poi"] == F.col("center"), 0).when(F.array_contains("near", x["poi"]), 1)
                      .when(F.arrays_overlap("near", x["near"]), 2))
    every = sets.agg(F.collect_list(F.struct("poi", "near")).alias("every"))
    return (sets.withColumnRenamed("poi", "center").join(every)
            .select("center", F.inline(F.transform("every", lambda x: F.struct(x["poi"].alias("poi"), hops(x).alias("hops")))))
            .where(F.col("hops").isNotNull()))


def filter_nodes(nodes: DataFrame, prop: str, values: list[str]) -> DataFrame:
    """Rows whose ``prop``, read as text, is in ``values``; only null never matches."""
    return nodes.where(F.col(prop).cast("string").isin(list(values)))


def edge_endpoints(edges: DataFrame, prop: str, values: list[str]) -> DataFrame:
    """Distinct POIs at either end of the edges whose ``prop`` (as text) is in ``values``."""
    picked = edges.where(F.lower(F.col(prop).cast("string")).isin(list(values)))
    return picked.select(F.explode(F.array("src", "dst")).alias("poi")).distinct()
