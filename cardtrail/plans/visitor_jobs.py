"""Jobs about visitors: what they share, how they differ, and how many will come."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardtrail.functions.matching import json_literal
from cardtrail.operators import deviations as dev
from cardtrail.operators import archetypes, crowd, flags, forecast, patterns, prediction
from cardtrail.operators import paths as path_ops
from cardtrail.operators import usage as usage_ops
from cardtrail.operators.passes import uncovered_swipes
from cardtrail.operators.sequence import sequence_from_swipes
from cardtrail.plans.best_route import greedy_route, route_pois
from cardtrail.plans.kmodes import KModes, KModesModel
from cardtrail.session import reliable_checkpoint, scratch_path
from cardtrail.sources.swipes import clean_keys, clean_swipes
from cardtrail.sources.tables import read_table

# The season that is forecast, and the first day of the history before it.
HISTORY_START, SEASON_START, SEASON_END = "2016-01-01", "2022-01-01", "2022-12-31"
K, MAX_ITER = 3, 10  # POI clusters, fitting rounds


def pass_duration_usage(spark, data_dir):
    """Histogram of card-days by number of swipes, for each validity of the card's pass."""
    passes = read_table(spark, data_dir, "passes").groupBy("card_id").agg(F.max("duration").alias("duration"))
    daily = usage_ops.daily_visits(clean_keys(read_table(spark, data_dir, "swipes")), ordered=False)
    return (daily.join(passes, "card_id", "left")
            .groupBy(F.coalesce("duration", F.lit("unknown")).alias("duration"), "visited_pois_count")
            .agg(F.count(F.lit(1)).alias("cards_count")))


def route_adherence_by_day(spark, data_dir):
    """Share of each day's cards whose whole path follows the best route."""
    seq = reliable_checkpoint(sequence_from_swipes(read_table(spark, data_dir, "swipes")), "sequence")
    route = route_pois(greedy_route(seq.select("card_id", "datetime", "poi"), seq))
    follows = dev.deviation_index(seq, route).select("card_id", (F.col("deviation_index") == -1).cast("long").alias("follows"))
    return (seq.select("card_id", F.col("day").alias("date")).distinct().join(follows, "card_id")
            .groupBy("date").agg(F.count(F.lit(1)).alias("cards"), F.sum("follows").alias("following_cards"))
            .withColumn("share", F.col("following_cards") / F.col("cards")))


def transition_time_quantiles(spark, data_dir):
    """Median and 90th percentile of the minutes between consecutive stops, per observed POI pair."""
    return path_ops.travel_time_quantiles(sequence_from_swipes(read_table(spark, data_dir, "swipes")))


def frequent_visit_sequences(spark, data_dir):
    """POI sequences that at least one card in a hundred follows."""
    clean = clean_swipes(read_table(spark, data_dir, "swipes"))
    return patterns.frequent_sequences(reliable_checkpoint(path_ops.card_paths(clean), "paths"))


def poi_association_rules(spark, data_dir):
    """Which POI the visitors of some POIs also visit, and how much more often than others do."""
    clean = clean_swipes(read_table(spark, data_dir, "swipes"))
    return patterns.association_rules(reliable_checkpoint(flags.visited_sets(clean), "visited"))


def poi_demand_forecast(spark, data_dir):
    """Expected and actual swipes of every POI on every day of the season after the history."""
    clean = clean_swipes(read_table(spark, data_dir, "swipes"))
    return forecast.daily_forecast(clean, HISTORY_START, SEASON_START, SEASON_END)


def pass_validity_audit(spark, data_dir):
    """Swipes that no valid pass covers, with the reason."""
    return uncovered_swipes(clean_swipes(read_table(spark, data_dir, "swipes")), read_table(spark, data_dir, "passes"))


def crowd_effect_on_deviation(spark, data_dir):
    """How often visitors leave the best route, by how many people are at the POI it calls for."""
    seq = reliable_checkpoint(sequence_from_swipes(read_table(spark, data_dir, "swipes")), "sequence")
    clean = seq.select("card_id", "datetime", "poi")
    return crowd.crowd_effect(seq, clean, route_pois(greedy_route(clean, seq)))


def next_poi_prediction(spark, data_dir):
    """Where each visitor of the season should go next, learnt from the years before it, and where they went."""
    return prediction.next_poi(reliable_checkpoint(sequence_from_swipes(read_table(spark, data_dir, "swipes")), "sequence"), SEASON_START)


def itinerary_archetypes(spark, data_dir):
    """Ten typical itineraries, and for each card the one its path resembles most."""
    clean = clean_swipes(read_table(spark, data_dir, "swipes"))
    return archetypes.itinerary_archetypes(reliable_checkpoint(path_ops.card_paths(clean), "paths"))


def new_card_cluster_labels(spark, data_dir, model_path: str | None = None):
    """Label new visitors' cards with POI clusters fitted on, and saved from, earlier visitors.

    Cards first seen before ``SEASON_START`` are earlier ones. The model is
    written to ``model_path`` (a new scratch folder when not given) and read
    back before it labels anything.
    """
    clean = clean_swipes(read_table(spark, data_dir, "swipes"))
    cards = reliable_checkpoint(clean.groupBy("card_id").agg(
        F.collect_set("poi").alias("seen"), F.min("datetime").alias("first_seen")), "visited")
    is_earlier = F.col("first_seen") < F.lit(SEASON_START).cast("timestamp_ntz")
    earlier, new = cards.where(is_earlier), cards.where(~is_earlier)
    vocab = flags.vocabulary_of(earlier)
    path = model_path or scratch_path(spark, "poi-clusters")
    KModes(k=K, init="cao", max_iter=MAX_ITER).fit(flags.flags_from_sets(earlier, vocab)).save(spark, path)

    model = KModesModel.load(spark, path)
    sets = json_literal([[p for p, flag in zip(vocab, c) if flag == 1] for c in model.centroids], "array<array<string>>")
    return (model.transform(flags.flags_from_sets(new, vocab))
            .select("card_id", F.col("cluster").cast("int").alias("cluster"), F.col("cost").cast("int").alias("cost"),
                    F.get(sets, F.col("cluster")).alias("mode_pois")))
