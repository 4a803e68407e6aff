"""Small helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardtrail.session import intermediate_path, ship_package

# Words are maximal runs of characters other than the six ASCII white-space characters.
OTHER_BREAKS = "\t\n\x0b\x0c\r"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Everything that follows reads one fixed version of the rows, whichever
    executors are lost meanwhile.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = intermediate_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def spaced(text: Column) -> Column:
    """A text with every white-space character as a blank; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    for c in OTHER_BREAKS:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words, as a long; a null text has none."""
    return F.size(words(text)).cast("long")


def ranked(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the order of ``order``.

    Rows are dealt into sorted key ranges, numbered inside their range, and
    shifted by the sizes of the ranges before it; only one count for each range
    reaches the driver. ``order`` should tell rows apart: then no range can be
    much larger than the others.
    """
    in_range = (1 << 33) - 1  # monotonically_increasing_id: partition above, row number in the lower 33 bits
    cut = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_range", F.shiftright("_id", 33).cast("int"))
                .withColumn("_row", F.col("_id").bitwiseAND(F.lit(in_range))).drop("_id"), "ranges")
    before, starts = 0, []
    for r in sorted(cut.groupBy("_range").count().collect()):
        starts.append((r["_range"], before))
        before += r["count"]
    offsets = df.sparkSession.createDataFrame(starts, "_range int, _before long")
    return (cut.join(F.broadcast(offsets), "_range")  # one row for each range
            .withColumn(name, F.col("_row") + F.col("_before")).drop("_range", "_row", "_before"))
