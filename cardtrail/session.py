"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job in this package is written for: adaptive execution for
# runtime re-planning and skew splitting, a UTC session zone so that zoned
# helpers never shift wall-clock times, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_made: ContextVar[list[str] | None] = ContextVar("intermediate_tables", default=None)

FILE_ROWS = 10_000  # of tables that are computed on many times, so that few rows still spread over tasks
LOADED_ROWS = 50_000  # in a file of loaded swipes: they compress so well that a task could otherwise read millions at once


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cardtrail", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the package's jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment: every executor has to be
    able to read what another one wrote.  Only a local session gets a private
    temporary folder when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        # The setting is fixed once a context runs; the context itself remembers the folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardtrail-ckpt-"))
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cardtrail-{name}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession, name: str) -> str:
    """A scratch path for a table that is of no use once the job's result is written."""
    path = scratch_path(spark, name)
    if _made.get() is not None:
        _made.get().append(path)
    return path


@contextmanager
def intermediate_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the intermediate tables that jobs wrote in it.

    Results are computed lazily from these tables, so write or show them inside the
    block. Models, stores and result files stay, also those in scratch folders, as
    do tables written by other threads, such as those of streams.
    """
    token = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def reliable_checkpoint(df, name: str = "checkpoint", spread: bool = False, file_rows: int = 0):
    """Cut lineage by writing ``df`` as a parquet table in the shared checkpoint folder.

    The data survives the loss of the executor that computed it, so iterative
    jobs resume from the table instead of recomputing the input; the read-back
    plan is a plain scan with column pruning and filter pushdown.  With
    ``spread`` no file has more than ``FILE_ROWS`` rows. Every later pass over the
    table (an iterative fit reads it once per round) deals the files out to the
    task slots there are at that time. ``file_rows`` sets another limit (0: none).
    """
    spark = df.sparkSession
    path = intermediate_path(spark, name)
    df.write.option("maxRecordsPerFile", FILE_ROWS if spread else file_rows).parquet(path)
    return spark.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Needed by the pandas-based stateful functions; harmless where the package
    is installed on every executor.  Done once per Spark context.  The archive
    is built on the driver and handed to ``addPyFile``, which serves it to the
    executors itself; no executor reads the driver's folder.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_cardtrail_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="cardtrail-pkg-")
    archive = os.path.join(out_dir, "cardtrail.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._cardtrail_shipped = True
