"""Places that come free again: a "yes" taken back soon after it was given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.state import ARRIVAL

HOUR_US = 3_600_000_000


def quick_withdrawals(flat: DataFrame, max_gap_us: int = HOUR_US) -> DataFrame:
    """Messages that say "no" directly after a "yes" of the same RSVP that came at most ``max_gap_us`` earlier.

    Messages are compared within periods as long as the gap. Each one also stands in the next
    period, where it can be the one before. So no task sorts more than two periods of one RSVP.
    """
    period = F.floor(F.unix_micros("bus_time") / max_gap_us)
    rows = flat.select(*ARRIVAL, "id", "event_id", "response", "guests", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift"))
    rows = rows.withColumn("period", period + F.col("shift"))
    in_order = Window.partitionBy("id", "period").orderBy(*ARRIVAL)
    rows = rows.withColumn("before", F.lag(F.struct("bus_time", "response", "guests", "event_id")).over(in_order))
    gap = F.unix_micros("bus_time") - F.unix_micros("before.bus_time")
    found = rows.where((F.col("shift") == 0) & (F.col("response") == "no") & (F.col("before.response") == "yes") & (gap <= max_gap_us))
    return found.select(
        "bus_partition", "bus_offset", "id", "before.event_id", F.col("before.bus_time").alias("yes_time"),
        F.col("bus_time").alias("no_time"), (F.col("before.guests").cast("bigint") + 1).alias("places"),
    )
