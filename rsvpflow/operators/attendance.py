"""Attendance from the current RSVP state, and answer histories.

Headcounts read the latest state (one row per RSVP id), so an id counts once
with its last answer however many messages it had. Text comparisons are
exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.state import ARRIVAL


def _present(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def event_headcount(latest: DataFrame) -> DataFrame:
    """Per event: yes, no and other answers, guests of the yeses and headcount."""
    yes = F.col("response") == "yes"
    no = F.col("response") == "no"
    counts = latest.filter(_present("event_id")).groupBy("event_id").agg(
        F.count_if(yes).alias("yes_rsvps"),
        F.count_if(no).alias("no_rsvps"),
        F.count_if(~(yes | no)).alias("other_rsvps"),
        F.coalesce(F.sum(F.when(yes, F.col("guests"))), F.lit(0)).cast("bigint").alias("yes_guests"),
    )
    return counts.withColumn("headcount", F.col("yes_rsvps") + F.col("yes_guests"))


def top_events_by_headcount(headcount: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` events with the largest headcount, ranked 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of
    at most k rows per task, so no task ever sees all events.
    """
    top = headcount.orderBy(F.col("headcount").desc(), F.col("event_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("headcount").desc(), F.col("event_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "event_id", "headcount", "yes_rsvps")


def city_attendance(latest: DataFrame) -> DataFrame:
    """RSVPs, yeses and guests of the yeses per group (country, state, city)."""
    yes = F.col("response") == "yes"
    return latest.groupBy("group_country", "group_state", "group_city").agg(
        F.count(F.lit(1)).alias("rsvps"),
        F.count_if(yes).alias("yes_rsvps"),
        F.coalesce(F.sum(F.when(yes, F.col("guests"))), F.lit(0)).cast("bigint").alias("yes_guests"),
    )


def member_rsvp_counts(latest: DataFrame) -> DataFrame:
    """Per member: RSVPs, yes answers and distinct events."""
    return (
        latest.filter(_present("mem_id"))
        .groupBy("mem_id")
        .agg(
            F.count(F.lit(1)).alias("rsvps"),
            F.count_if(F.col("response") == "yes").alias("yes_rsvps"),
            F.countDistinct(F.when(F.col("event_id") != "", F.col("event_id"))).alias("events"),
        )
    )


def response_changes(flat: DataFrame, chunk_minutes: int = 60) -> DataFrame:
    """Per id with two or more messages: changes of answer, first and last answer.

    Rows of an id are ordered by arrival. They are cut into arrival-time
    chunks first, and answers are compared within each chunk; the chunks of
    an id are then chained in order, counting a change where a chunk's last
    answer differs from the next chunk's first. No sort ever holds more than
    one chunk of one id, however many messages the id has.
    """
    chunk_us = chunk_minutes * 60 * 1_000_000
    rows = flat.select("id", "response", *ARRIVAL).withColumn(
        "chunk", F.floor(F.unix_micros("bus_time") / F.lit(chunk_us))
    )
    order = Window.partitionBy("id", "chunk").orderBy(*ARRIVAL)
    rows = rows.withColumn(
        "changed", F.coalesce((F.lag("response").over(order) != F.col("response")).cast("int"), F.lit(0))
    )
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    chunks = rows.groupBy("id", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("changed").alias("inner"),
        F.min_by("response", arrival).alias("first_response"),
        F.max_by("response", arrival).alias("last_response"),
    )
    by_chunk = Window.partitionBy("id").orderBy("chunk")
    chunks = chunks.withColumn(
        "edge",
        F.coalesce((F.lag("last_response").over(by_chunk) != F.col("first_response")).cast("int"), F.lit(0)),
    )
    return (
        chunks.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("messages"),
            (F.sum("inner") + F.sum("edge")).cast("bigint").alias("changes"),
            F.min_by("first_response", "chunk").alias("first_response"),
            F.max_by("last_response", "chunk").alias("last_response"),
        )
        .filter(F.col("messages") >= 2)
    )


def group_activity(flat: DataFrame) -> DataFrame:
    """Per group: messages, distinct RSVPs, members and events on the bus."""
    return (
        flat.filter(_present("group_id"))
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("id").alias("rsvps"),
            F.countDistinct(F.when(F.col("mem_id") != "", F.col("mem_id"))).alias("members"),
            F.countDistinct(F.when(F.col("event_id") != "", F.col("event_id"))).alias("events"),
        )
    )
