"""Ingest jobs: cleaning raw exports, quarantining bad lines, loading the store,
and the round trip of result files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardtrail import session
from cardtrail.operators.paths import edge_counts
from cardtrail.operators.sequence import sequence_swipes
from cardtrail.session import reliable_checkpoint, scratch_path
from cardtrail.sources import exports
from cardtrail.sources.results import EDGE_SCHEMA, result_csv_scan, result_csv_sink
from cardtrail.sources.store import SwipeStore
from cardtrail.sources.swipes import clean_swipes, swipe_versions
from cardtrail.sources.tables import read_table


def export_cleaning(spark, data_dir, output_dir: str | None = None, strict: bool = False):
    """Processed records of every non-processed export line, also written as
    one processed CSV per source file under ``output_dir`` (a new scratch
    folder when not given)."""
    lines = read_table(spark, data_dir, "swipe_exports")
    records = reliable_checkpoint(exports.clean_exports(lines, strict=strict), "processed-records")
    exports.processed_csv_sink(records, output_dir or scratch_path(spark, "processed"))
    return records


def export_validation(spark, data_dir, output_dir: str | None = None):
    """Failing lines with their reason; failures go to a quarantine table and
    passing lines to processed files under ``output_dir``."""
    lines = read_table(spark, data_dir, "swipe_exports")
    out = output_dir or scratch_path(spark, "validation")
    checked = reliable_checkpoint(exports.checked_lines(lines), "checked-lines")
    failures = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    exports.quarantine_sink(failures, f"{out}/quarantine")
    exports.processed_csv_sink(checked.where(F.col("reason").isNull())
                               .select("file_name", "line_no", "card_id", "datetime", "poi"), f"{out}/processed")
    return spark.read.parquet(f"{out}/quarantine")


def export_to_store(spark, data_dir, output_dir: str | None = None):
    """From raw export lines to the keyed swipe store in one job.

    Lines that cannot become a swipe go to ``output_dir/quarantine`` with their
    reason; every file's other lines are one batch of ``output_dir/store``.
    Files count as loaded in the order of their names, so a later file replaces
    an earlier one. Files that are in the store already are left out.
    """
    out = output_dir or scratch_path(spark, "export-store")
    checked = reliable_checkpoint(exports.checked_lines(read_table(spark, data_dir, "swipe_exports")), "checked-lines", file_rows=session.LOADED_ROWS)
    (checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    place = F.row_number().over(Window.orderBy("file_name"))  # one row for each file
    files = checked.select("file_name").distinct().select(
        "file_name", (F.lit(datetime.now()).cast("timestamp_ntz") + F.make_dt_interval(secs=place / 1_000_000)).alias("loaded_at"))
    store = SwipeStore(spark, f"{out}/store")
    store.load(checked.where(F.col("reason").isNull()).join(files, "file_name")
               .select("card_id", "datetime", "poi", "loaded_at", F.col("file_name").alias("source_file")))
    return store.table()


def swipe_table_load(spark, data_dir, store_path: str | None = None):
    """Load every swipe batch into a keyed store and read the stored table back."""
    store = SwipeStore(spark, store_path or scratch_path(spark, "store"))
    store.load(read_table(spark, data_dir, "swipes"))
    return store.table()


def swipe_store_history(spark, data_dir):
    """Every version of each stored swipe, with the loads between which it was valid."""
    return swipe_versions(read_table(spark, data_dir, "swipes"))


def poi_name_repair(spark, data_dir):
    """The right name for every spelling of a POI in the raw exports."""
    return exports.right_names(read_table(spark, data_dir, "swipe_exports"))


def result_files_readback(spark, data_dir, output_dir: str | None = None):
    """Write transition counts as headerless CSV, then read the whole folder back."""
    clean = clean_swipes(read_table(spark, data_dir, "swipes"))
    path = output_dir or scratch_path(spark, "edges")
    result_csv_sink(edge_counts(sequence_swipes(clean)), path)
    return result_csv_scan(spark, path, EDGE_SCHEMA)
