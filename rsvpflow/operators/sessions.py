"""Activity sessions of members: runs of messages without a long silence.

A new session starts at a message that arrives more than ``gap`` after the
member's previous one. The plan never sorts a member's messages:

1. Messages are cut into epoch-aligned chunks of length ``gap``. Two
   messages in one chunk are less than ``gap`` apart, so a chunk always lies
   within one session; each (member, chunk) is reduced by a plain
   aggregation to its first and last time and its count, combined on the
   map side.
2. Only these chunk summaries (at most one per ``gap`` of a member's active
   time, however many messages it holds) are ordered per member and chained
   into sessions.
3. Distinct RSVP ids are counted per (member, chunk, id) first and then
   mapped to their session by the chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def member_rsvp_sessions(flat: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per member session: start, end, messages and distinct RSVPs."""
    gap_us = gap_minutes * 60 * 1_000_000
    rows = (
        flat.filter(F.col("mem_id").isNotNull() & (F.col("mem_id") != ""))
        .select("mem_id", "id", "bus_time")
        .withColumn("chunk", F.floor(F.unix_micros("bus_time") / F.lit(gap_us)))
    )
    chunks = rows.groupBy("mem_id", "chunk").agg(
        F.min("bus_time").alias("first"), F.max("bus_time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("mem_id").orderBy("chunk")
    gap_before = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    chunks = chunks.withColumn("new", F.coalesce((gap_before > gap_us).cast("int"), F.lit(1)))
    chunks = chunks.withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = chunks.groupBy("mem_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").cast("bigint").alias("messages"),
    )
    ids = rows.select("mem_id", "chunk", "id").distinct()
    ids = ids.join(chunks.select("mem_id", "chunk", "session"), ["mem_id", "chunk"])
    rsvps = ids.groupBy("mem_id", "session").agg(F.countDistinct("id").alias("rsvps"))
    return sessions.join(rsvps, ["mem_id", "session"]).select(
        "mem_id", "session_start", "session_end", "messages", "rsvps"
    )
