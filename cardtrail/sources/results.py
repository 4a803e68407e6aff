"""Result files: headerless CSV written per job and read back from whole folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardtrail.sources.exports import EXACT_CSV

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
FIRST_STOP_SCHEMA = T.StructType([
    T.StructField("first_poi", T.StringType()),
    T.StructField("count", T.LongType()),
])

RESULT_CSV = {**EXACT_CSV, "header": False, "encoding": "UTF-8", "nullValue": "\\N"}


def result_csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV; fails if ``path`` already exists.

    ``result_csv_scan`` returns all values unchanged: outer blanks, quotes,
    backslashes, line breaks, empty text and null, which is written as ``\\N``.
    """
    df.write.mode("errorifexists").options(**RESULT_CSV).csv(path)


def result_csv_scan(spark: SparkSession, path: str, schema: T.StructType = EDGE_SCHEMA) -> DataFrame:
    """Read every part file of a result folder with a declared schema."""
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST", **RESULT_CSV).csv(path)
