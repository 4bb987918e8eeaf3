"""Topic keywords: counts per day, the daily hot topic, rankings and trends.

Counting is by message: every row counts once and a keyword repeated in one
topic list counts each time. Rows are first counted per distinct topic list
(and grouping key), and only those distinct lists are split into keywords.
Topic lists repeat heavily (a group keeps its list), so this pre-aggregation
shrinks the tokenising work and the shuffled data by orders of magnitude
while giving the same weighted counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.text import DEFAULT_STOPWORDS, event_date, topic_keywords


def with_event_date(rows: DataFrame) -> DataFrame:
    """Add ``event_date``, the first 10 characters of ``event_time``."""
    return rows.withColumn("event_date", event_date("event_time"))


def topic_set_counts(rows: DataFrame) -> DataFrame:
    """Rows per exact event time and topic list, reporting the event day.

    Several result rows can share ``(event_date, group_topics)`` because the
    grouping uses the full time.
    """
    return (
        rows.groupBy("event_time", "group_topics")
        .agg(F.count(F.lit(1)).alias("num_of_events"))
        .select(event_date("event_time").alias("event_date"), "group_topics", "num_of_events")
    )


def keyword_counts(
    rows: DataFrame,
    keys: Sequence[str],
    keep_empty: bool = False,
    stopwords: tuple[str, ...] = DEFAULT_STOPWORDS,
) -> DataFrame:
    """Keyword occurrences per ``keys`` as ``(*keys, keyword, occ_num)``.

    With ``keep_empty`` a key whose rows have no keyword at all still gets a
    row ``keyword=''``, ``occ_num=0``; it never outranks a real keyword.
    """
    keys = list(keys)
    per_list = rows.groupBy(*keys, "group_topics").agg(F.count(F.lit(1)).alias("n"))
    explode = F.explode_outer if keep_empty else F.explode
    words = per_list.select(*keys, "n", explode(topic_keywords("group_topics", stopwords)).alias("keyword"))
    if keep_empty:
        words = words.select(
            *keys,
            F.coalesce("keyword", F.lit("")).alias("keyword"),
            F.when(F.col("keyword").isNull(), F.lit(0)).otherwise(F.col("n")).alias("n"),
        )
    return words.groupBy(*keys, "keyword").agg(F.sum("n").cast("bigint").alias("occ_num"))


def _ranked(counts: DataFrame, keys: Sequence[str]) -> Column:
    order = Window.partitionBy(*keys).orderBy(F.col("occ_num").desc(), F.col("keyword").asc())
    return F.row_number().over(order)


def top_keywords(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent keywords per key, ranked 1..k.

    Ties go to the smaller keyword by code point. Spark computes a partial
    top-k per key before the shuffle, so each key ships at most k rows per
    task.
    """
    return (
        counts.withColumn("rank", _ranked(counts, keys))
        .filter(F.col("rank") <= k)
        .select(*keys, F.col("rank").cast("int").alias("rank"), "keyword", "occ_num")
    )


def hot_topics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most frequent keyword per key as ``(*keys, hot_topic, occ_num)``.

    A key whose rows carry no keyword gets ``('', 0)``. NULL and ``''`` keys
    are groups of their own.
    """
    counts = keyword_counts(rows, keys, keep_empty=True)
    return top_keywords(counts, keys, 1).select(*keys, F.col("keyword").alias("hot_topic"), "occ_num")


def daily_hot_topic(rows: DataFrame) -> DataFrame:
    """Each event day's most frequent topic keyword."""
    return hot_topics(with_event_date(rows), ["event_date"])


def hot_topic_by_country(rows: DataFrame) -> DataFrame:
    """Each group country's most frequent keyword per event day."""
    return hot_topics(with_event_date(rows), ["group_country", "event_date"])


def daily_keyword_counts(rows: DataFrame) -> DataFrame:
    """Occurrences of each keyword per event day; days without keywords give no row."""
    return keyword_counts(with_event_date(rows), ["event_date"])


def daily_top_keywords(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords of each event day, ranked."""
    return top_keywords(daily_keyword_counts(rows), ["event_date"], k)


def message_keywords(rows: DataFrame) -> DataFrame:
    """One row per keyword occurrence of each message, numbered from 1 in order."""
    return rows.select(
        "bus_partition",
        "bus_offset",
        F.posexplode(topic_keywords("group_topics")).alias("pos", "keyword"),
        event_date("event_time").alias("event_date"),
    ).select(
        "bus_partition",
        "bus_offset",
        (F.col("pos") + 1).cast("int").alias("position"),
        "keyword",
        "event_date",
    )


def trending_keywords_sliding(
    rows: DataFrame, k: int = 5, window_minutes: int = 60, slide_minutes: int = 10
) -> DataFrame:
    """Top ``k`` keywords in arrival-time windows sliding every ``slide_minutes``.

    Rows are counted per slide-long slot first; each slot's keyword counts are
    then added to the windows that contain the slot, so the fan-out to
    overlapping windows happens on aggregated data, not on messages.
    """
    if window_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    slide_us = slide_minutes * 60 * 1_000_000
    per_window = window_minutes // slide_minutes
    slotted = rows.withColumn("slot", F.floor(F.unix_micros("bus_time") / F.lit(slide_us)).cast("bigint"))
    per_slot = keyword_counts(slotted, ["slot"])
    windows = per_slot.select(
        F.explode(F.sequence(F.col("slot") - (per_window - 1), F.col("slot"))).alias("start_slot"),
        "keyword",
        "occ_num",
    )
    counts = windows.groupBy("start_slot", "keyword").agg(F.sum("occ_num").cast("bigint").alias("occ_num"))
    counts = counts.withColumn("window_start", F.timestamp_micros(F.col("start_slot") * F.lit(slide_us)))
    return top_keywords(counts, ["window_start"], k)
