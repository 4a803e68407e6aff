"""The keyed swipe store: batch loads with a manifest, resolved on read.

A batch is one processed source file with its load time.  Its rows are
written to their own partition of the store (exact copies collapsed); a
manifest records every batch whose rows are complete.  Reading resolves each
``(card_id, datetime)`` to the row of the latest load, ties to the greatest
POI, over manifest batches only.

Loading is idempotent and resumable: a batch already in the manifest is
skipped; a batch whose write was interrupted before its manifest entry is
written again and replaces its own partition, so nothing is lost or doubled.

Compaction keeps reads from growing with the number of loads: the resolved
table (with each row's load time) is written as one new batch, and a single
manifest append marks every earlier batch as superseded by it.  If the run
stops before that append, the earlier batches simply stay in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtrail import session
from cardtrail.sources.swipes import clean_swipes



class SwipeStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.manifest_path = f"{self.path}/manifest"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def _manifest(self) -> DataFrame:
        if not self._exists(self.manifest_path):
            return self.spark.createDataFrame([], "batch string, superseded_by string")
        return self.spark.read.schema("batch string, superseded_by string").parquet(self.manifest_path)

    def loaded_batches(self) -> DataFrame:
        """Every batch ever loaded (compacted ones included)."""
        return self._manifest().select("batch").distinct()

    def active_batches(self) -> DataFrame:
        """Batches whose rows are read: loaded and not superseded by a compaction."""
        m = self._manifest()
        gone = m.where(F.col("superseded_by").isNotNull()).select("batch")
        return m.select("batch").distinct().join(gone, "batch", "left_anti")

    def _write(self, rows: DataFrame, names: list[str]) -> None:
        rows = (rows.where(F.col("card_id").isNotNull() & F.col("datetime").isNotNull()
                           & F.col("poi").isNotNull())
                .select("card_id", "datetime", "poi", "loaded_at", "batch").distinct())
        # Rebalancing by batch gives each batch few files, while adaptive
        # execution splits a batch too large for one task.
        (rows.hint("rebalance", "batch").write.mode("overwrite").option("maxRecordsPerFile", session.LOADED_ROWS)
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.data_path))
        (self.spark.createDataFrame([(n, None) for n in names], "batch string, superseded_by string")
         .write.mode("append").parquet(self.manifest_path))

    def load(self, swipes: DataFrame) -> list:
        """Load every batch (processed source file) of ``swipes`` not yet in the manifest."""
        batches = swipes.select(F.col("source_file").alias("batch")).distinct()
        new = [r["batch"] for r in batches.join(self.loaded_batches(), "batch", "left_anti").collect()]
        if new:
            self._write(swipes.where(F.col("source_file").isin(new))
                        .withColumn("batch", F.col("source_file")), new)
        return new

    def load_batch(self, rows: DataFrame, name: str) -> None:
        """Load ``rows`` as one named batch, replacing any earlier attempt of it."""
        self._write(rows.withColumn("batch", F.lit(name)), [name])

    def _active_rows(self) -> DataFrame:
        rows = self.spark.read.parquet(self.data_path)
        return rows.join(self.active_batches(), "batch", "left_semi")

    def table(self) -> DataFrame:
        """The stored swipes: one row per ``(card_id, datetime)``."""
        if not self._exists(self.data_path):
            return self.spark.createDataFrame([], "card_id string, datetime timestamp_ntz, poi string")
        return clean_swipes(self._active_rows())

    def compact(self) -> str | None:
        """Rewrite the active batches as one resolved batch; returns its name."""
        import uuid
        if not self._exists(self.data_path):
            return None
        active = [r["batch"] for r in self.active_batches().collect()]
        if len(active) <= 1:
            return None
        rows = self._active_rows()
        resolved = (rows.groupBy("card_id", "datetime")
                    .agg(F.max(F.struct("loaded_at", "poi")).alias("w"))
                    .select("card_id", "datetime", F.col("w.poi").alias("poi"), F.col("w.loaded_at").alias("loaded_at")))
        name = f"compact-{uuid.uuid4().hex}"
        (resolved.withColumn("batch", F.lit(name)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.data_path))
        entries = [(name, None)] + [(b, name) for b in active]
        (self.spark.createDataFrame(entries, "batch string, superseded_by string")
         .write.mode("append").parquet(self.manifest_path))
        return name
