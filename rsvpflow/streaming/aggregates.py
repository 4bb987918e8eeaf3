"""Running aggregates kept current while the bus is consumed.

Counts, and the latest answer of an RSVP, can be merged from those of the single
micro-batches. So each batch writes only its own aggregate, to a
:class:`~rsvpflow.streaming.epochs.BatchLog`, and no state store has to hold every key. Only
the event-time windows use Spark's state, which their watermark bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.functions.text import event_date, topic_keywords
from rsvpflow.operators import venues
from rsvpflow.operators.attendance import event_headcount
from rsvpflow.operators.flatten import batch_id, flatten_valid
from rsvpflow.operators.validation import validate_messages
from rsvpflow.streaming.epochs import BatchLog


def start_stream(stream_writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger or "10 seconds")
    return w.start()


def _run_log(messages: DataFrame, aggregate, log: BatchLog, root: str, trigger: str | None, available_now: bool):
    """Write ``aggregate`` of every micro-batch to ``log``."""
    writer = messages.writeStream.foreachBatch(lambda batch, epoch: log.write(aggregate(batch), epoch))
    return start_stream(writer, f"{root}/checkpoint", trigger, available_now)


def _sum_log(root: str, keys: list[str], count: str) -> BatchLog:
    """A log of counts per ``keys``."""
    return BatchLog(f"{root}/counts", lambda parts: parts.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count)))


# Keyword counts and the daily hot topic


def _keyword_rows(messages: DataFrame, keep_empty: bool) -> DataFrame:
    fields = ["event_time", "group_topics"]
    flat = flatten_valid(validate_messages(messages, fields), fields)
    explode = F.explode_outer if keep_empty else F.explode
    words = flat.select(event_date("event_time").alias("event_date"), explode(topic_keywords("group_topics")).alias("kw"))
    if keep_empty:
        return words.select(
            "event_date",
            F.coalesce("kw", F.lit("")).alias("keyword"),
            F.when(F.col("kw").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("w"),
        )
    return words.select("event_date", F.col("kw").alias("keyword"), F.lit(1).alias("w"))


def _keyword_log(root: str) -> BatchLog:
    return _sum_log(root, ["event_date", "keyword"], "occ_num")


def _keyword_counts(messages: DataFrame, keep_empty: bool) -> DataFrame:
    rows = _keyword_rows(messages, keep_empty)
    return rows.groupBy("event_date", "keyword").agg(F.sum("w").cast("bigint").alias("occ_num"))


def run_keyword_counts(
    messages: DataFrame, root: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Keep keyword counts per event day."""
    return _run_log(messages, lambda b: _keyword_counts(b, False), _keyword_log(root), root, trigger, available_now)


def read_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = _keyword_log(root).read(spark)
    return spark.createDataFrame([], "event_date string, keyword string, occ_num bigint") if counts is None else counts


def run_daily_hot_topic(
    messages: DataFrame, root: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Keep the keyword counts behind each event day's hot topic, days without keywords included."""
    return _run_log(messages, lambda b: _keyword_counts(b, True), _keyword_log(root), root, trigger, available_now)


def read_daily_hot_topic(spark: SparkSession, root: str) -> DataFrame:
    """Each event day's most frequent keyword so far, the smallest on ties."""
    rows = read_keyword_counts(spark, root).withColumnRenamed("keyword", "hot_topic")
    order = Window.partitionBy("event_date").orderBy(F.col("occ_num").desc(), F.col("hot_topic").asc())
    best = rows.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1)
    return best.select("event_date", "hot_topic", "occ_num")


# Rejected messages


def _reject_log(root: str) -> BatchLog:
    return _sum_log(root, ["batch_id", "reason"], "rejected")


def _reject_counts(messages: DataFrame) -> DataFrame:
    rejected = validate_messages(messages, []).filter(F.col("reason").isNotNull())
    return rejected.groupBy(batch_id().alias("batch_id"), "reason").agg(F.count(F.lit(1)).alias("rejected"))


def run_reject_counts(
    messages: DataFrame, root: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Keep rejected-message counts per 10-second arrival batch and reason."""
    return _run_log(messages, _reject_counts, _reject_log(root), root, trigger, available_now)


def read_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = _reject_log(root).read(spark)
    return spark.createDataFrame([], "batch_id bigint, reason string, rejected bigint") if counts is None else counts


# Venue counts in event-time windows


def run_event_time_venue_windows(
    messages: DataFrame,
    root: str,
    window: str = "10 minutes",
    watermark: str = "1 hour",
    country: str = venues.US,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Count US venue messages in tumbling windows of their own modification time.

    The event time is the modification time, or the arrival if that is earlier: a
    message dated in the future would otherwise close all windows before it.
    The watermark is the latest event time seen minus ``watermark``. A message
    older than the watermark that was in force when its batch started is
    dropped (Spark judges late rows against the previous batch's watermark);
    a window's count is written once, when the watermark passes its end.
    """
    fields = ["group_country", "venue_id", "venue_lon", "venue_lat", "mtime"]
    flat = venues.us_venue_rsvps(flatten_valid(validate_messages(messages, fields), fields), country)
    rows = flat.filter(F.col("mtime_ms").isNotNull()).withColumn(
        "mtime_ts", F.least(F.timestamp_millis("mtime_ms"), F.col("bus_time"))
    )
    counts = (
        rows.withWatermark("mtime_ts", watermark)
        .groupBy(
            F.window("mtime_ts", window).alias("w"),
            venues.normalized_double("venue_lon").alias("event_lon"),
            venues.normalized_double("venue_lat").alias("event_lat"),
        )
        .agg(F.count(F.lit(1)).alias("events_num"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_lon", "event_lat", "events_num")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{root}/windows")
    return start_stream(writer, f"{root}/checkpoint", trigger, available_now)


def read_event_time_venue_windows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/windows")


# Expected attendance per event


def _stamp(*cols):
    return F.struct(F.col("at"), F.col("bus_partition"), F.col("bus_offset"), *[F.col(c) for c in cols])


def _latest_answers(messages: DataFrame) -> DataFrame:
    """Per RSVP id its last answer and guests and its last event that is not NULL, stamped with their arrival."""
    fields = ["id", "event_id", "response", "guests"]
    flat = flatten_valid(validate_messages(messages, fields), fields).withColumn("at", F.unix_micros("bus_time"))
    return flat.groupBy("id").agg(
        F.max(_stamp("response", "guests")).alias("answer"),
        F.max(F.when(F.col("event_id").isNotNull(), _stamp("event_id"))).alias("event"),
    )


def _answer_log(root: str) -> BatchLog:
    return BatchLog(
        f"{root}/answers", lambda parts: parts.groupBy("id").agg(F.max("answer").alias("answer"), F.max("event").alias("event"))
    )


def run_event_headcount(
    messages: DataFrame, root: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Keep each RSVP's latest event, answer and guests.

    The arrival stamps decide which is the latest, so a message that comes in a later
    micro-batch but earlier on the bus cannot override a later one.
    """
    return _run_log(messages, _latest_answers, _answer_log(root), root, trigger, available_now)


def read_event_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Headcount per event from the latest answer of every RSVP id."""
    latest = _answer_log(root).read(spark)
    if latest is None:
        rows = spark.createDataFrame([], "id string, event_id string, response string, guests int")
    else:
        rows = latest.select("id", "event.event_id", "answer.response", "answer.guests")
    return event_headcount(rows)
