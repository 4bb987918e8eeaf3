"""Data-quality reports over the bus and the archive.

Finding repeated texts is done in two passes. The first groups only a
fixed-size fingerprint of each text (two independent hashes and the length),
so the shuffle carries a few bytes per row instead of the whole message. The
second pass takes just the rows whose fingerprint repeats (a small share of
the log) and groups them by their exact text, so a hash collision can never
merge two different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_US_PER_DAY = 86_400 * 1_000_000
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, in any session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_US_PER_DAY)).cast("int"))


def _fingerprint(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"), F.length(text).alias("n"))


def repeated_rows(rows: DataFrame, text_col: str) -> DataFrame:
    """The rows whose ``text_col`` occurs more than once, exactly."""
    fp = rows.withColumn("_fp", _fingerprint(F.col(text_col)))
    repeated_fp = fp.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_fp")
    candidates = fp.join(repeated_fp, "_fp", "left_semi").drop("_fp")
    return candidates


def resend_duplicates(bus: DataFrame) -> DataFrame:
    """Message texts carried more than once, with their copies and first and last arrival."""
    rows = repeated_rows(bus.select("value", "bus_time"), "value")
    return (
        rows.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("bus_time").alias("first_bus_time"),
            F.max("bus_time").alias("last_bus_time"),
        )
        .filter(F.col("copies") > 1)
    )


def archive_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Archive lines stored more than once, with their copies and folders."""
    rows = repeated_rows(lines.select("line", "batch_dir"), "line")
    return (
        rows.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("batch_dir").alias("folders"))
        .filter(F.col("copies") > 1)
    )


def late_arrivals(flat: DataFrame, max_delay_ms: int = 3_600_000) -> DataFrame:
    """Valid messages that reached the bus more than ``max_delay_ms`` after their mtime."""
    rows = flat.filter(F.col("mtime_ms").isNotNull()).withColumn(
        "lateness_ms", F.unix_millis("bus_time") - F.col("mtime_ms")
    )
    return rows.filter(F.col("lateness_ms") > max_delay_ms).select(
        "bus_partition",
        "bus_offset",
        "id",
        F.timestamp_millis("mtime_ms").alias("mtime_ts"),
        "bus_time",
        "lateness_ms",
    )


def reject_reason_daily(validated: DataFrame) -> DataFrame:
    """Rejected records per UTC arrival day and reason."""
    return (
        validated.filter(F.col("reason").isNotNull())
        .groupBy(utc_date("bus_time").alias("bus_date"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def ascii_lower(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.translate(x, _ASCII_UPPER, _ASCII_LOWER)


def country_variants(flat: DataFrame) -> DataFrame:
    """Country spellings that differ only by ASCII case or surrounding spaces."""
    per_spelling = (
        flat.filter(F.col("group_country").isNotNull())
        .groupBy("group_country")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("normalized", ascii_lower(F.trim(F.col("group_country"))))
    )
    shared = (
        per_spelling.groupBy("normalized").agg(F.count(F.lit(1)).alias("spellings")).filter(F.col("spellings") > 1)
    )
    return per_spelling.join(shared, "normalized", "left_semi").select("group_country", "normalized", "messages")


def daily_ingest_summary(validated: DataFrame, flat: DataFrame) -> DataFrame:
    """Per UTC arrival day: records, valid, rejected, distinct ids and re-sent copies.

    A re-sent copy is a record whose text equals that of an earlier-arriving
    record anywhere in the log. Only texts that repeat are looked at: their
    rows count per day, minus the first arrival of each text.
    """
    base = validated.groupBy(utc_date("bus_time").alias("bus_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    ids = flat.groupBy(utc_date("bus_time").alias("bus_date")).agg(F.countDistinct("id").alias("distinct_ids"))
    repeated = repeated_rows(validated.select("value", "bus_time", "bus_partition", "bus_offset"), "value")
    repeated_per_day = repeated.groupBy(utc_date("bus_time").alias("bus_date")).agg(F.count(F.lit(1)).alias("rep"))
    firsts = (
        repeated.groupBy("value")
        .agg(F.min(F.struct("bus_time", "bus_partition", "bus_offset")).alias("first"))
        .groupBy(utc_date(F.col("first.bus_time")).alias("bus_date"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    resent = repeated_per_day.join(firsts, "bus_date", "left").select(
        "bus_date", (F.col("rep") - F.coalesce("firsts", F.lit(0))).alias("resent")
    )
    return (
        base.join(ids, "bus_date", "left")
        .join(resent, "bus_date", "left")
        .select(
            "bus_date",
            "records",
            "valid",
            "rejected",
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
            F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
        )
    )
