"""Zone-free time expressions for wall-clock (``timestamp_ntz``) columns.

``date_trunc`` returns a zoned timestamp, so floors are rebuilt from their
fields with ``make_timestamp_ntz``.  None of these depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_floor(col) -> Column:
    """The timestamp floored to its clock hour, date kept."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def clock_label(col) -> Column:
    """Time of day as ``HH:mm:ss`` (24-hour clock, zero padded)."""
    return F.date_format(_c(col), "HH:mm:ss")


def plus_minutes(col, minutes) -> Column:
    """Wall-clock timestamp shifted by a whole number of minutes (column or int)."""
    m = _c(minutes) if not isinstance(minutes, int) else F.lit(minutes)
    return _c(col) + F.expr("INTERVAL '1' MINUTE") * m.cast("int")
