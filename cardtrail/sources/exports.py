"""Raw swipe exports: scanning, timestamp normalisation, validation, processed files.

A raw export is a headerless CSV of nine fields: ``date, time, poi, u1,
card_id, activation, u2, u3, duration``.  Everything is read as strings so
that card ids keep their leading zeros.  Dates are day-month-year with one- or
two-digit day and month and a two-digit year (00-68 → 2000-2068, 69-99 →
1969-1999); times are ``H:MM:SS`` or ``HH:MM:SS``.  Parsing and checking use
only built-in expressions, zone-free, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_FIELDS = ["date", "time", "poi", "u1", "card_id", "activation", "u2", "u3", "duration"]
RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])
PROCESSED_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("poi", T.StringType()),
])
PROCESSED_PREFIX = "processed"
# Spark trims values when it writes CSV unless told otherwise.
EXACT_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A dollar sign would also match before a line feed at the end.
DATE_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{2})\z"
TIME_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})\z"
# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
YEAR_PIVOT = 69


def raw_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """One headerless export (or a glob of them) as nine string columns plus ``file_name``."""
    return (spark.read.schema(RAW_SCHEMA).option("header", False).csv(path)
            .withColumn("file_name", F.col("_metadata.file_name")))


def raw_dir_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line of a folder with ``file_name`` and 1-based ``line_no``.

    Files whose name starts with ``processed`` are skipped before reading.
    The read is splittable, so a large file spreads over many tasks.  Line
    numbers are exact: within a split, rows keep file order, so a line's index
    in its split plus the number of lines in the file's earlier splits gives
    its number.  Only one row per split travels through the per-file window.
    """
    lines = (spark.read.text(folder)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("rid"), F.col("value").alias("line"))
             .where(~F.col("file_name").startswith(PROCESSED_PREFIX)))
    lines = lines.withColumn("i", F.col("rid") - F.min("rid").over(Window.partitionBy("file_name", "block")))
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    by_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", F.coalesce(F.sum("n").over(by_file), F.lit(0)).alias("offset"))
    numbered = lines.join(offsets, ["file_name", "block"]).where(F.length("line") > 0)
    parsed = F.from_csv(F.col("line"), RAW_SCHEMA.simpleString())
    return numbered.select("file_name", (F.col("offset") + F.col("i") + 1).cast("long").alias("line_no"),
                           *[parsed[f].alias(f) for f in RAW_FIELDS])


def skip_processed(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("file_name").startswith(PROCESSED_PREFIX))


def _date_parts(date: Column):
    d = F.regexp_extract(date, DATE_PATTERN, 1)
    m = F.regexp_extract(date, DATE_PATTERN, 2)
    y = F.regexp_extract(date, DATE_PATTERN, 3)
    ok = date.isNotNull() & date.rlike(DATE_PATTERN)
    day, month, yy = d.try_cast("int"), m.try_cast("int"), y.try_cast("int")
    year = F.when(yy < YEAR_PIVOT, yy + 2000).otherwise(yy + 1900)
    safe_month = F.greatest(F.least(month, F.lit(12)), F.lit(1))
    month_len = F.dayofmonth(F.last_day(F.make_date(year, safe_month, F.lit(1))))
    valid = ok & month.between(1, 12) & (day >= 1) & (day <= month_len)
    return valid, year, month, day


def _time_parts(time: Column):
    ok = time.isNotNull() & time.rlike(TIME_PATTERN)
    h = F.regexp_extract(time, TIME_PATTERN, 1).try_cast("int")
    mi = F.regexp_extract(time, TIME_PATTERN, 2).try_cast("int")
    s = F.regexp_extract(time, TIME_PATTERN, 3).try_cast("int")
    valid = ok & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return valid, h, mi, s


def valid_date(date: Column) -> Column:
    return F.coalesce(_date_parts(date)[0], F.lit(False))


def valid_time(time: Column) -> Column:
    return F.coalesce(_time_parts(time)[0], F.lit(False))


def parse_datetime(date: Column, time: Column, strict: bool = False) -> Column:
    """The wall-clock timestamp of a date and a time; null (or an error if strict) when invalid."""
    dok, year, month, day = _date_parts(date)
    tok, h, mi, s = _time_parts(time)
    ok = F.coalesce(dok & tok, F.lit(False))
    ts = F.make_timestamp_ntz(year, month, day, h, mi, s)
    if strict:
        bad = F.raise_error(F.concat(F.lit("bad date or time: "), F.coalesce(date, F.lit("null")),
                                     F.lit(" "), F.coalesce(time, F.lit("null"))))
        return F.when(ok, ts).otherwise(bad.cast("timestamp_ntz"))
    return F.when(ok, ts)


def normalize_datetime(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``datetime`` from ``date`` and ``time``."""
    return raw.withColumn("datetime", parse_datetime(F.col("date"), F.col("time"), strict))


def clean_exports(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Processed swipe records of the non-processed lines; every line is kept."""
    return (normalize_datetime(skip_processed(lines), strict)
            .select("file_name", "line_no", "card_id", "datetime", "poi"))


def blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def _reason() -> Column:
    return (F.when(blank(F.col("card_id")), "missing_card")
            .when(blank(F.col("poi")), "missing_poi")
            .when(~valid_date(F.col("date")), "bad_date")
            .when(~valid_time(F.col("time")), "bad_time"))


def validation_reasons(lines: DataFrame) -> DataFrame:
    """Every failing line with the first failing check, in order:
    ``missing_card``, ``missing_poi``, ``bad_date``, ``bad_time``."""
    return (skip_processed(lines).select("file_name", "line_no", _reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every non-processed line as a processed record plus ``reason`` (null when it passes)."""
    return (normalize_datetime(skip_processed(lines))
            .select("file_name", "line_no", "card_id", "datetime", "poi", _reason().alias("reason")))


def processed_csv_sink(records: DataFrame, path: str, lines_per_part: int = 1_000_000) -> None:
    """One processed output per source file (header ``card_id,datetime,poi``).

    Each source file gets its own folder, ``processed_file=processed_<name>``,
    holding its lines in order as part files of at most ``lines_per_part``
    lines, so a very large source is written by many tasks, not one.
    """
    out = (records.withColumn("processed_file", F.concat(F.lit(PROCESSED_PREFIX + "_"), F.col("file_name")))
           .withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(lines_per_part))))
    (out.repartition("processed_file", "chunk").sortWithinPartitions("processed_file", "line_no")
     .select("processed_file", "card_id",
             F.date_format("datetime", "yyyy-MM-dd HH:mm:ss").alias("datetime"), "poi")
     .write.mode("errorifexists").partitionBy("processed_file").options(header=True, **EXACT_CSV).csv(path))


def quarantine_sink(failures: DataFrame, path: str) -> None:
    failures.write.mode("errorifexists").parquet(path)


def right_names(lines: DataFrame) -> DataFrame:
    """``poi, name, lines``: the right name for every spelling of a POI in raw export lines.

    Spellings that differ only in case and in white space at their ends name the same
    POI. Its right name is the one that most of its lines have, without that white
    space; the smallest on ties. Lines of processed files and lines without a POI
    are left out. Lines are counted by spelling before anything else.
    """
    bare = F.regexp_replace("poi", r"(?U)^\s+|\s+\z", "")
    spelt = (lines.where(~F.col("file_name").startswith("processed") & (bare != "")).groupBy("poi").agg(F.count(F.lit(1)).alias("lines"))
             .withColumn("bare", bare).withColumn("same", F.lower("bare")))
    names = (spelt.groupBy("same", "bare").agg(F.sum("lines").alias("n"))
             .groupBy("same").agg(F.min(F.struct(-F.col("n"), "bare"))["bare"].alias("name")))
    return spelt.join(names, "same").select("poi", "name", "lines")
