"""Reading the stored tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def swipes_scan(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan the stored swipe table through any Spark connector (parquet by default)."""
    return spark.read.format(fmt).options(**options).load(path)
