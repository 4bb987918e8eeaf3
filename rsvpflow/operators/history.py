"""Answer histories: what every RSVP said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.state import ARRIVAL


def answer_history(flat: DataFrame) -> DataFrame:
    """One row per RSVP id and unbroken run of messages with the same answer.

    The answer is the response, the guests and the last event named so far. A run is valid
    from its first arrival until the next run's; the last one has no end. An answer that
    comes back later starts a new version. All steps share one shuffle, by id.
    """
    arrivals = Window.partitionBy("id").orderBy(*ARRIVAL)
    rows = flat.select("id", *ARRIVAL, "response", "guests", F.last("event_id", True).over(arrivals).alias("event_id"))
    answer = F.struct("event_id", "response", "guests")
    rows = rows.withColumn("starts", ~answer.eqNullSafe(F.lag(answer).over(arrivals)))
    rows = rows.withColumn("version", F.count_if("starts").over(arrivals).cast("int"))
    runs = rows.groupBy("id", "version", "event_id", "response", "guests").agg(
        F.min("bus_time").alias("valid_from"), F.count(F.lit(1)).alias("messages")
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return runs.select(
        "id", "version", "event_id", "response", "guests", "valid_from", following.alias("valid_to"), "messages"
    )
