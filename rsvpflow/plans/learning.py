"""Model jobs over a table folder: answer prediction, topic clusters, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import learning, state, topic_sets
from rsvpflow.plans.batch import bus_flat, bus_latest, keyed_state_after_bus
from rsvpflow.sources.bus import read_bus
from rsvpflow.sources.tables import read_table

# Flat fields behind the features of the answer model.
ANSWER_FIELDS = ["response", "guests", "mtime", "event_time", "visibility", "venue_id", "event_id", "group_country"]


def response_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of ``yes`` for every answered RSVP in the current state."""
    return learning.response_prediction(bus_latest(spark, folder, ANSWER_FIELDS))


def group_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups clustered by their topic keywords."""
    return learning.group_topic_clusters(bus_flat(spark, folder, ["group_id", "group_topics"]))


def group_topic_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Topics that groups often have together, to offer new groups fitting ones."""
    return topic_sets.group_topic_sets(bus_flat(spark, folder, ["group_id", "group_topics"]))


def attendance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast headcount of the events still ahead at the end of the bus log.

    The current state is the stored keyed state with the bus upserted; "now"
    is the last arrival on the bus. Growth is learnt from the answers to past events.
    """
    rows = state.cells_to_flat(keyed_state_after_bus(spark, folder))
    as_of = read_bus(spark, folder).select(F.unix_millis(F.max("bus_time"))).scalar()
    past = learning.past_headcounts(read_table(spark, folder, "event_calendar"), read_table(spark, folder, "rsvp_answers"))
    return learning.attendance_forecast(rows, as_of, learning.headcount_growth(past))
