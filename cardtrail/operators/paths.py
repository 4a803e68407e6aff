"""Itineraries, first stops and the transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.operators.usage import distinct_pois


def card_timed_paths(clean: DataFrame) -> DataFrame:
    """``(card_id, path)``: every stop as ``(datetime, poi)``, in time order.

    The output row is the whole itinerary, so one card's path is gathered in
    one place by definition; the sort is per card, never global.
    """
    return (clean.groupBy("card_id")
            .agg(F.array_sort(F.collect_list(F.struct("datetime", "poi"))).alias("path")))


def card_paths(clean: DataFrame) -> DataFrame:
    """``(card_id, pois)``: the card's POIs in time order, repeats kept."""
    return card_timed_paths(clean).select("card_id", F.col("path.poi").alias("pois"))


def first_poi(seq: DataFrame) -> DataFrame:
    """First stop of every card, from sequenced swipes."""
    return seq.where(F.col("pos") == 0).select("card_id", F.col("poi").alias("first_poi"))


def first_poi_counts(seq: DataFrame, ordered: bool = True) -> DataFrame:
    """Cards starting at each POI, most common first, ties by name."""
    out = first_poi(seq).groupBy("first_poi").agg(F.count(F.lit(1)).alias("n"))
    return out.orderBy(F.desc("n"), F.asc("first_poi")) if ordered else out


def best_first_poi(seq: DataFrame) -> DataFrame:
    """The most common start, ties to the smallest name; a top-1 report."""
    return first_poi_counts(seq, ordered=False).orderBy(F.desc("n"), F.asc("first_poi")).limit(1)


def path_edges(seq: DataFrame) -> DataFrame:
    """Consecutive stop pairs ``(card_id, step, src, dst)``; a one-stop path gives none."""
    return (seq.where(F.col("next_poi").isNotNull())
            .select("card_id", F.col("pos").alias("step"), F.col("poi").alias("src"),
                    F.col("next_poi").alias("dst")))


def edge_counts(seq: DataFrame) -> DataFrame:
    """Traversals of every observed edge (not distinct cards)."""
    return (path_edges(seq).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("cnt")))


def complete_graph(vocab: DataFrame) -> DataFrame:
    """Every ordered POI pair, diagonal included, with count 0.

    The pairs are generated from the vocabulary gathered into one array: the
    output itself has P² rows, and P is the number of distinct POIs. The first
    POIs of the pairs are dealt out to tasks before the second ones are added.
    """
    pois = vocab.agg(F.array_sort(F.collect_set("poi")).alias("v"))
    return (pois.select(F.explode("v").alias("src"), F.col("v")).repartition("src")
            .select("src", F.explode("v").alias("dst"))
            .select("src", "dst", F.lit(0).cast("long").alias("cnt")))


def transition_matrix(seq: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dense matrix: every ordered pair with its traversal count, 0 where unseen."""
    return dense_matrix(edge_counts(seq), vocab)


def dense_matrix(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every ordered vocabulary pair with its count from ``counts`` (0 where absent)."""
    return (complete_graph(vocab).drop("cnt")
            .join(counts, ["src", "dst"], "left")
            .select("src", "dst", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")))


def matrix_check(matrix: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(n_edges, n_pois, ok)``: the matrix holds exactly P² rows."""
    n_edges = matrix.agg(F.count(F.lit(1)).alias("n_edges"))
    n_pois = vocab.agg(F.count(F.lit(1)).alias("n_pois"))
    return (n_edges.join(n_pois, how="inner")
            .select("n_edges", "n_pois",
                    (F.col("n_edges") == F.col("n_pois") * F.col("n_pois")).alias("ok")))


def drop_inbound_edges(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Edges whose destination is not among the visited POIs (column ``poi``)."""
    return edges.join(visited.select(F.col("poi").alias("dst")).distinct(), "dst", "left_anti") \
        .select("src", "dst", "cnt")


def outgoing_edges(edges: DataFrame, poi) -> DataFrame:
    """Edges leaving one POI (a string, or a one-row DataFrame with column ``poi``)."""
    if isinstance(poi, DataFrame):
        return edges.join(poi.select(F.col("poi").alias("src")).distinct(), "src", "left_semi")
    return edges.where(F.col("src") == F.lit(poi))


def best_exit(edges: DataFrame, poi: str | None = None, visited: DataFrame | None = None) -> DataFrame:
    """For every source (or only ``poi``), the heaviest edge to another POI; ties to the smallest name.

    Self-loops are never chosen; with ``visited`` (a DataFrame with column
    ``poi``) edges into those POIs are excluded first.  The arg-max is a
    partial aggregation, so a source with many edges does not need one task
    to hold them all.
    """
    if visited is not None:
        edges = drop_inbound_edges(edges, visited)
    if poi is not None:
        edges = outgoing_edges(edges, poi)
    best = (edges.where(F.col("src") != F.col("dst"))
            .groupBy("src")
            .agg(F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("dst").alias("d"))).alias("b")))
    return best.select("src", F.col("b.d").alias("dst"), (-F.col("b.neg")).alias("cnt"))


def vocabulary(clean: DataFrame) -> DataFrame:
    return distinct_pois(clean)


def _moves(seq: DataFrame) -> DataFrame:
    """Every traversal as ``src, dst, s``, with its seconds."""
    secs = (F.unix_seconds(F.col("next_time").cast("timestamp"))
            - F.unix_seconds(F.col("datetime").cast("timestamp")))
    return (seq.where(F.col("next_poi").isNotNull())
            .select(F.col("poi").alias("src"), F.col("next_poi").alias("dst"), secs.alias("s")))


def travel_times(seq: DataFrame) -> DataFrame:
    """Per observed transition: traversals and the mean and longest time between the two swipes.

    Seconds are summed as integers and divided once, so the mean is exact up
    to that one division; pairs across midnight count like any other.
    """
    return (_moves(seq).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum("s").alias("total_s"), F.max("s").alias("max_s"))
            .select("src", "dst", "cnt", (F.col("total_s") / F.col("cnt") / 60.0).alias("avg_minutes"),
                    (F.col("max_s") / 60.0).alias("max_minutes")))


def travel_time_quantiles(seq: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per observed transition: traversals, and the median and 90th percentile of their minutes.

    Quantiles come from mergeable sketches, so no transition's times are
    gathered; their rank is off by at most one in ``accuracy`` traversals.
    """
    return (_moves(seq).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("traversals"), F.percentile_approx("s", [0.5, 0.9], accuracy).alias("q"))
            .select("src", "dst", "traversals", (F.col("q")[0] / 60.0).alias("p50_minutes"), (F.col("q")[1] / 60.0).alias("p90_minutes")))
