"""Which swipes the card's pass covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days after the day of activation on which a pass is over for certain: it may have been activated at that day's last moment.
OVER_AFTER = {"24h": 2, "48h": 3, "72h": 4}


def uncovered_swipes(clean: DataFrame, passes: DataFrame) -> DataFrame:
    """``card_id, datetime, poi, reason`` for clean swipes that no valid pass covers.

    ``reason`` is ``no_pass``, ``not_active`` (before the day of activation) or
    ``expired``. Without an activation date or a known duration a pass is given the
    benefit of the doubt. ``passes`` has one row per card.
    """
    start = F.col("activation").cast("timestamp_ntz")
    days = F.create_map(*[F.lit(x) for item in OVER_AFTER.items() for x in item])[F.col("duration")]
    reason = (F.when(F.col("registered").isNull(), "no_pass")
              .when(F.col("datetime") < start, "not_active")
              .when(F.col("datetime") >= F.date_add("activation", days).cast("timestamp_ntz"), "expired"))
    known = passes.select("card_id", "activation", "duration", F.lit(True).alias("registered"))
    return (clean.join(known, "card_id", "left").select("card_id", "datetime", "poi", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
