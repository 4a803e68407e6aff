"""Swipe analyses as jobs of ``(spark, data_dir)``.

Each job reads the tables it needs from ``data_dir`` (parquet, one file or
folder per table), cleans the swipes with the store's key semantics and
returns a DataFrame.  Jobs that depend on the best route compute it first:
its inputs (first stops and transition counts) run on Spark and only the
route itself, at most one row per POI, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail.operators import crowd as crowd_ops
from cardtrail.operators import deviations as dev
from cardtrail.operators import graph as graph_ops
from cardtrail.operators import paths as path_ops
from cardtrail.operators import usage as usage_ops
from cardtrail.operators.sequence import day_stops, sequence_from_swipes
from cardtrail.plans.best_route import greedy_route, route_frame, route_inputs, route_pois
from cardtrail.session import reliable_checkpoint, scratch_path
from cardtrail.sources.swipes import clean_keys, clean_swipes
from cardtrail.sources.tables import read_table

# Published itineraries used by the single-route jobs: the visited set of the
# edge filter and the fixed itinerary of the streaming substitution counts.
VISITED_ROUTE_ID = 102
START_ROUTE_ID = 101


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_swipes(read_table(spark, data_dir, "swipes"))


def _seq(spark, data_dir):
    """Clean swipes and their sequence; the sequence cleans the loaded rows itself."""
    swipes = read_table(spark, data_dir, "swipes")
    return clean_swipes(swipes), sequence_from_swipes(swipes)


def best_route(spark: SparkSession, data_dir: str) -> list[str]:
    clean, seq = _seq(spark, data_dir)
    return route_pois(greedy_route(clean, seq))


# ---- usage -----------------------------------------------------------------

def swipe_total(spark, data_dir):
    return usage_ops.swipe_count(clean_keys(read_table(spark, data_dir, "swipes")))


def swipes_per_poi(spark, data_dir):
    return usage_ops.swipes_per_poi(load_clean(spark, data_dir))


def swipes_per_card(spark, data_dir):
    return usage_ops.swipes_per_card(clean_keys(read_table(spark, data_dir, "swipes")))


def poi_vocabulary(spark, data_dir):
    return usage_ops.distinct_pois(load_clean(spark, data_dir))


def poi_vocabulary_size(spark, data_dir):
    return usage_ops.poi_count(load_clean(spark, data_dir))


def daily_card_visits(spark, data_dir):
    return usage_ops.daily_visits(clean_keys(read_table(spark, data_dir, "swipes")))


def poi_hour_of_day_profile(spark, data_dir):
    """When each POI is busy: swipes per hour of the day, over the days it was visited then."""
    return usage_ops.hour_of_day_profile(load_clean(spark, data_dir))


def card_usage_report(spark, data_dir):
    """Histogram of card-days by number of swipes, built on the per-day counts."""
    return usage_ops.usage_histogram(clean_keys(read_table(spark, data_dir, "swipes")))


# ---- paths and transitions --------------------------------------------------

def card_paths(spark, data_dir):
    return path_ops.card_paths(load_clean(spark, data_dir))


def card_timed_paths(spark, data_dir):
    return path_ops.card_timed_paths(load_clean(spark, data_dir))


def card_first_poi(spark, data_dir):
    return path_ops.first_poi(_seq(spark, data_dir)[1])


def first_poi_counts(spark, data_dir):
    return path_ops.first_poi_counts(_seq(spark, data_dir)[1])


def top_first_poi(spark, data_dir):
    return path_ops.best_first_poi(_seq(spark, data_dir)[1])


def path_edges(spark, data_dir):
    return path_ops.path_edges(_seq(spark, data_dir)[1])


def complete_poi_pairs(spark, data_dir):
    return path_ops.complete_graph(usage_ops.distinct_pois(load_clean(spark, data_dir)))


def _graph_counts(spark, data_dir):
    """Observed edges and the vocabulary, cut from one aggregate of the sequence.

    Both come from the same aggregation, so Spark computes the sequence once
    and reuses its exchange for the two parts.
    """
    counts = route_inputs(_seq(spark, data_dir)[1])
    edges = counts.where(F.col("kind") == "e").select(F.col("a").alias("src"), F.col("b").alias("dst"),
                                                       F.col("n").alias("cnt"))
    vocab = counts.where(F.col("kind") == "v").select(F.col("a").alias("poi"))
    return edges, vocab


def transition_matrix(spark, data_dir):
    edges, vocab = _graph_counts(spark, data_dir)
    return path_ops.dense_matrix(edges, vocab)


def transition_matrix_check(spark, data_dir):
    edges, vocab = _graph_counts(spark, data_dir)
    return path_ops.matrix_check(path_ops.dense_matrix(edges, vocab), vocab)


def _route_stops(spark, data_dir, route_id: int) -> DataFrame:
    return read_table(spark, data_dir, "tour_routes").where(F.col("route_id") == route_id)


def edges_avoiding_pois(spark, data_dir):
    """Matrix rows not leading into the stops of published itinerary 102."""
    return path_ops.drop_inbound_edges(transition_matrix(spark, data_dir),
                                       _route_stops(spark, data_dir, VISITED_ROUTE_ID))


def outgoing_edges(spark, data_dir):
    """Matrix rows leaving the first stop of published itinerary 101."""
    start = _route_stops(spark, data_dir, START_ROUTE_ID).where(F.col("step") == 0)
    return path_ops.outgoing_edges(transition_matrix(spark, data_dir), start)


def best_exits(spark, data_dir):
    return path_ops.best_exit(transition_matrix(spark, data_dir))


def best_route_report(spark, data_dir):
    """The greedy route through every POI, after checking the matrix has P² pairs."""
    clean, seq = _seq(spark, data_dir)
    return route_frame(spark, greedy_route(clean, seq, check_matrix=True))


def best_route_observed(spark, data_dir):
    clean, seq = _seq(spark, data_dir)
    return route_frame(spark, greedy_route(clean, seq, observed_only=True))


def transition_travel_times(spark, data_dir):
    """How long moves between POIs take: mean and longest minutes per observed transition."""
    return path_ops.travel_times(_seq(spark, data_dir)[1])


def transition_count_export(spark, data_dir, output_dir: str | None = None):
    """Observed transition counts, also written as headerless result files.

    ``output_dir/edges`` gets the edges and ``output_dir/first_stops`` the
    first-stop counts, most common first; a new scratch folder is used when no
    folder is given, and an existing output path makes the write fail.
    """
    from cardtrail.sources.results import result_csv_sink
    seq = reliable_checkpoint(_seq(spark, data_dir)[1], "sequence")
    edges = path_ops.edge_counts(seq)
    out = output_dir or scratch_path(spark, "transition-export")
    result_csv_sink(edges, f"{out}/edges")
    result_csv_sink(path_ops.first_poi_counts(seq).coalesce(1), f"{out}/first_stops")
    return edges


# ---- deviations -------------------------------------------------------------

def _route_and_seq(spark, data_dir):
    """Clean swipes, their sequence and the best route.

    The sequence feeds both the route and the analysis that follows, so it is
    written once to the shared checkpoint folder and read twice, instead of
    cleaning and ordering the swipes twice.
    """
    seq = reliable_checkpoint(sequence_from_swipes(read_table(spark, data_dir, "swipes"))
                              .select("card_id", "datetime", "poi", "pos", "prev_poi", "next_poi"), "sequence")
    clean = seq.select("card_id", "datetime", "poi")
    return clean, seq, route_pois(greedy_route(clean, seq))


def route_deviation_index(spark, data_dir):
    _, seq, route = _route_and_seq(spark, data_dir)
    return dev.deviation_index(seq, route)


def deviating_cards(spark, data_dir):
    _, seq, route = _route_and_seq(spark, data_dir)
    return dev.deviating_cards(seq, route)


def card_deviations(spark, data_dir):
    _, seq, route = _route_and_seq(spark, data_dir)
    return dev.card_deviations(seq, route)


def deviation_counts(spark, data_dir):
    _, seq, route = _route_and_seq(spark, data_dir)
    return dev.deviation_counts(dev.card_deviations(seq, route))


def hourly_poi_occupancy(spark, data_dir):
    return dev.hourly_occupancy(load_clean(spark, data_dir))


def route_deviation_report(spark, data_dir):
    clean, seq, route = _route_and_seq(spark, data_dir)
    counts = dev.deviation_counts(dev.card_deviations(seq, route))
    return dev.deviation_delta(counts, dev.hourly_occupancy(clean))


def deviation_totals(spark, data_dir):
    return dev.deviation_totals(route_deviation_report(spark, data_dir))


def deviation_hour_labels(spark, data_dir):
    return dev.timeslot_label(route_deviation_report(spark, data_dir))


def conforming_cards(spark, data_dir):
    clean, seq, route = _route_and_seq(spark, data_dir)
    return dev.conforming_cards(seq, route)


def deviation_steps(spark, data_dir):
    _, seq, route = _route_and_seq(spark, data_dir)
    return dev.deviation_steps(seq, route)


def first_arrivals(spark, data_dir):
    return dev.first_arrival(load_clean(spark, data_dir))


def crowd_in_window(spark, data_dir):
    probes = read_table(spark, data_dir, "crowd_probes")
    return crowd_ops.crowd_in_window(probes, load_clean(spark, data_dir))


def crowd_difference_report(spark, data_dir, output_path: str | None = None):
    """Per deviating card, crowd at the skipped POI minus crowd where it went."""
    from cardtrail.sources.results import result_csv_sink
    clean, seq, route = _route_and_seq(spark, data_dir)
    early = dev.up_to_leaving(seq, route)  # these stops tell where a card leaves the route and when it first came there
    out = reliable_checkpoint(
        crowd_ops.crowd_difference(dev.deviation_steps(early, route), dev.first_arrival(early), clean),
        "crowd-difference")
    result_csv_sink(out.select("from_poi", "dest", "time", "difference"),
                    output_path or scratch_path(spark, "crowd-difference-csv"))
    return out


# ---- published itineraries --------------------------------------------------

def tour_deviation_index(spark, data_dir):
    from cardtrail.operators.tours import tour_deviation_index as op
    clean, seq = _seq(spark, data_dir)
    return op(seq, read_table(spark, data_dir, "tour_routes"))


def tour_conformance_summary(spark, data_dir):
    from cardtrail.operators.tours import conformance_summary
    return conformance_summary(tour_deviation_index(spark, data_dir))


def tour_deviation_deltas(spark, data_dir):
    from cardtrail.operators.tours import tour_deviation_records
    days = day_stops(read_table(spark, data_dir, "swipes"))  # one shuffle of the rows serves both sides
    records = tour_deviation_records(days, read_table(spark, data_dir, "tour_routes"))
    counts = dev.deviation_counts(records, ["route_id"] + dev.DEVIATION_KEYS)
    return dev.deviation_delta(counts, dev.hourly_occupancy(days.select(F.inline("stops"))))


# ---- graph view -------------------------------------------------------------

def graph_view_tables(spark, data_dir, results_dir: str | None = None):
    """Edges of the graph view, flagged when they lie on the best route.

    The edges are read back from the saved transition-count result files,
    every part file of the folder (written first when no folder is given).
    """
    from cardtrail.sources.results import EDGE_SCHEMA, result_csv_scan, result_csv_sink
    clean, seq, route = _route_and_seq(spark, data_dir)
    if results_dir is None:
        results_dir = scratch_path(spark, "graph-results")
        result_csv_sink(path_ops.edge_counts(seq), f"{results_dir}/edges")
    edges = result_csv_scan(spark, f"{results_dir}/edges", EDGE_SCHEMA)
    return graph_ops.flag_route_edges(edges, route)


def graph_nodes(spark, data_dir):
    clean, seq, route = _route_and_seq(spark, data_dir)
    return graph_ops.graph_nodes(path_ops.first_poi_counts(seq, ordered=False), route)


def route_edge_pairs(spark, data_dir):
    return graph_ops.route_pairs(read_table(spark, data_dir, "tour_routes"))


def heavy_edges(spark, data_dir):
    return graph_ops.heavy_edges(path_ops.edge_counts(_seq(spark, data_dir)[1]), 1000)


def poi_neighbourhood(spark, data_dir):
    edges, vocab = _graph_counts(spark, data_dir)
    return graph_ops.neighbourhood(edges, vocab)


def node_property_filter(spark, data_dir):
    return graph_ops.filter_nodes(graph_nodes(spark, data_dir), "size", ["0.0", "1.0"])


def edge_endpoint_filter(spark, data_dir):
    return graph_ops.edge_endpoints(graph_view_tables(spark, data_dir), "on_route", ["true"])
