"""How an event's headcount grew day by day until it started.

An answer counts from the first full day before the start at which it was there until
the RSVP's next answer does. So each answer is a step up or down on one day, and sums of
the steps give every day's headcount without comparing answers with days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _days_before_start(time: str):
    """Whole periods of 24 hours from ``time`` to the start; below 0 after it."""
    return F.floor((F.unix_micros("starts_at") - F.unix_micros(time)) / _DAY_US).cast("int")


def headcount_curves(events: DataFrame, answers: DataFrame) -> DataFrame:
    """Per event and whole day before its start, down to its announcement: ``yes_rsvps`` and ``headcount``.

    ``events`` has a row per event with ``announced_at`` and ``starts_at``; ``answers`` every answer, of which an
    RSVP's latest counts. Answers after the start never count, nor do those to other events.
    """
    events = events.select("event_id", "starts_at", _days_before_start("announced_at").alias("days")).where("days >= 0")
    rows = answers.join(events, "event_id").withColumn("day", F.least(_days_before_start("answered_at"), "days"))
    # Only the last answer of a day can be seen.
    seen = rows.where("day >= 0").groupBy("event_id", "rsvp_id", "day").agg(
        F.max(F.struct("answered_at", "answer_id", "response", "guests")).alias("last")
    )
    yes = F.coalesce((F.col("last.response") == "yes").cast("bigint"), F.lit(0))
    seen = seen.withColumn("yes", yes).withColumn("places", F.col("yes") * (1 + F.coalesce("last.guests", F.lit(0))))
    before = Window.partitionBy("event_id", "rsvp_id").orderBy(F.desc("day"))
    step = lambda c: (F.col(c) - F.lag(c, 1, 0).over(before)).alias(c)
    steps = seen.select("event_id", "day", step("yes"), step("places")).groupBy("event_id", "day")
    steps = steps.agg(F.sum("yes").alias("yes"), F.sum("places").alias("places"))

    days = events.select("event_id", "starts_at", F.explode(F.sequence(F.lit(0), "days")).alias("day"))
    so_far = Window.partitionBy("event_id").orderBy(F.desc("day"))
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint")
    return days.join(steps, ["event_id", "day"], "left").select(
        "event_id",
        F.col("day").alias("days_before"),
        F.timestamp_micros(F.unix_micros("starts_at") - F.col("day") * F.lit(_DAY_US)).alias("as_of"),
        total("yes").alias("yes_rsvps"),
        total("places").alias("headcount"),
    )
