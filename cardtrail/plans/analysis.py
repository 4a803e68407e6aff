"""One session, one scan: usage, clustering, best route and deviations together.

The swipe table is read and cleaned once; the clean swipes and their path
order are written to the shared checkpoint folder, so every analysis reads
that table instead of rescanning the store, and a lost executor costs a
re-read rather than a recomputation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cardtrail.operators import deviations as dev
from cardtrail.operators import flags
from cardtrail.operators import usage
from cardtrail.operators.sequence import sequence_from_swipes
from cardtrail.plans.best_route import greedy_route, route_frame, route_pois
from cardtrail.plans.kmodes import KModes
from cardtrail.session import reliable_checkpoint, scratch_path
from cardtrail.sources.tables import read_table


def run_all(spark, swipes, k: int = 3, max_iter: int = 10) -> dict:
    """All four analyses over one swipe DataFrame; returns their result DataFrames."""
    seq = reliable_checkpoint(sequence_from_swipes(swipes)
                              .select("card_id", "datetime", "poi", "pos", "prev_poi", "next_poi"), "sequence")
    clean = seq.select("card_id", "datetime", "poi")
    results = {"usage_histogram": usage.usage_histogram(clean)}
    vocab = [r["poi"] for r in clean.select("poi").distinct().orderBy("poi").collect()]
    model = KModes(k=k, init="cao", max_iter=max_iter).fit(flags.card_poi_flags(clean, vocab))
    results["poi_clusters"] = flags.cluster_subsets(spark, model.centroids, vocab)
    route = greedy_route(clean, seq)
    results["best_route"] = route_frame(spark, route)
    counts = dev.deviation_counts(dev.card_deviations(seq, route_pois(route)))
    deltas = dev.deviation_delta(counts, dev.hourly_occupancy(clean))
    results["route_deviations"] = deltas
    results["deviation_totals"] = dev.deviation_totals(deltas)
    return results


def delivered(spark, data_dir, output_dir: str | None = None) -> dict:
    """The results of ``run_all`` as tables of their own, ``output_dir/<name>``, read back."""
    out = output_dir or scratch_path(spark, "analyses")
    results = run_all(spark, read_table(spark, data_dir, "swipes"))
    for name, df in results.items():
        df.write.parquet(f"{out}/{name}")
    return {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in results.items()}


def full_analysis_run(spark, data_dir, output_dir: str | None = None):
    """Runs every analysis, stores each result and reports how many rows it has."""
    rows = [(name, df.count()) for name, df in delivered(spark, data_dir, output_dir).items()]
    return spark.createDataFrame(rows, "analysis string, result_rows long")


def combined_run_results(spark, data_dir, output_dir: str | None = None):
    """Usage, POI clusters, best route and route deviations of one run, in one table.

    ``analysis`` says which result a row belongs to; columns it does not use are
    null. Each result is stored as a table of its own as well.
    """
    results = delivered(spark, data_dir, output_dir)
    columns = {"slot": "timestamp_ntz", "poi": "string", "other_poi": "string", "number": "long", "value": "long"}

    def rows(analysis: str, table: str, **source: str):
        return results[table].select(F.lit(analysis).alias("analysis"), *[
            (F.col(source[c]) if c in source else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])

    return (rows("usage", "usage_histogram", number="visited_pois_count", value="cards_count")
            .unionByName(rows("clusters", "poi_clusters", number="cluster", poi="poi"))
            .unionByName(rows("route", "best_route", number="step", poi="poi", value="score"))
            .unionByName(rows("deviations", "route_deviations", slot="deviation_timeslot", poi="deviation_original",
                              other_poi="deviation_poi", number="deviation_count", value="delta")))
