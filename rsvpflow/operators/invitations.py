"""Upcoming events of a member's groups that the member hasn't answered yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.attendance import event_headcount


def _pairs(latest: DataFrame, a: str, b: str) -> DataFrame:
    """The distinct pairs of two ids that are both there."""
    return latest.select(a, b).where(f"{a} != '' AND {b} != ''").distinct()


def event_invitations(latest: DataFrame, now_us: int | Column, n: int = 5) -> DataFrame:
    """The ``n`` best-attended candidates of every member, ranked from 1; ties by event id.

    ``latest`` is the current RSVP state; events that start after ``now_us`` (epoch microseconds) are upcoming.
    A member who has answered ``k`` events of a group finds all they can be invited to among its first ``n + k``, so
    members only meet that many events of each group.
    """
    starts = latest.where("event_id != ''").groupBy("event_id").agg(F.max(F.col("event_time").try_cast("timestamp")).alias("starts_at"))
    upcoming = starts.where(F.unix_micros("starts_at") > now_us)
    upcoming = upcoming.join(event_headcount(latest).select("event_id", "headcount"), "event_id")
    best_first = [F.desc("headcount"), F.asc("event_id")]
    place = F.row_number().over(Window.partitionBy("group_id").orderBy(*best_first))
    of_group = _pairs(latest, "group_id", "event_id").join(upcoming, "event_id").withColumn("place", place)

    answered = _pairs(latest, "mem_id", "event_id")
    groups = _pairs(latest, "mem_id", "group_id")
    known = answered.join(of_group.select("event_id", "group_id"), "event_id").groupBy("mem_id", "group_id").agg(F.count(F.lit(1)).alias("known"))
    wanted = F.explode(F.sequence(F.lit(1), F.lit(n) + F.coalesce(F.col("known"), F.lit(0)).cast("int")))
    seen = groups.join(known, ["mem_id", "group_id"], "left").select("mem_id", "group_id", wanted.alias("place"))
    candidates = seen.join(of_group, ["group_id", "place"]).select("mem_id", "event_id", "starts_at", "headcount").distinct()
    candidates = candidates.join(answered, ["mem_id", "event_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("mem_id").orderBy(*best_first))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= n).select("mem_id", "rank", "event_id", "starts_at", "headcount")
