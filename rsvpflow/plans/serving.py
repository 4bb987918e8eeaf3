"""Publishing results: snapshots and the SQL views over them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_snapshot(spark: SparkSession, result: DataFrame, root: str, view: str) -> DataFrame:
    """Write ``result`` as a new snapshot under ``root``, then point ``view`` at it.

    A snapshot replaces the previous one once its write has succeeded, so readers, in
    this session or another (:func:`read_published`), see either the previous
    result or the new one, never a partial one.
    """
    now = spark.range(1).select(F.unix_millis(F.current_timestamp())).first()[0]
    path = f"{root.rstrip('/')}/snapshot-{now:015d}-{uuid.uuid4().hex[:8]}"
    result.write.mode("errorifexists").parquet(path)
    return register_view(spark.read.schema(result.schema).parquet(path), view)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot under ``root``."""
    path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path_type(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    for path in sorted(found, key=lambda p: p.getName(), reverse=True):
        if path.getName().startswith("snapshot-") and fs.exists(path_type(path, "_SUCCESS")):
            return spark.read.parquet(path.toString())
    raise FileNotFoundError(f"nothing has been published under {root}")


def register_view(df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and return it."""
    df.createOrReplaceTempView(view)
    return df


def _text_or_null(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def count_log_view(counts: DataFrame, view: str = "events_spreading_rsvps") -> DataFrame:
    """Serve a venue-count log ``(batch_id, event_lon, event_lat, events_num)`` as the map view.

    ``rowkey`` is ``<batch_id>:<lon>,<lat>``, unique per row, so rows are never
    lost to equal keys; counts are served as int.
    """
    rowkey = F.concat(
        _text_or_null(F.col("batch_id")), F.lit(":"), _text_or_null(F.col("event_lon")), F.lit(","),
        _text_or_null(F.col("event_lat")),
    )
    served = counts.select(
        rowkey.alias("rowkey"), "event_lon", "event_lat", F.col("events_num").cast("int").alias("events_num")
    )
    return register_view(served, view)


def hot_topic_view(hot: DataFrame, view: str = "daily_hot_topic_keyword") -> DataFrame:
    """Serve a daily hot-topic result ``(event_date, hot_topic, occ_num)`` with the serving names.

    ``rowkey`` is the event date (``null`` for the NULL date), one row per day.
    """
    served = hot.select(
        _text_or_null(F.col("event_date")).alias("rowkey"),
        "event_date",
        F.col("hot_topic").alias("hot_topic_keyword"),
        F.col("occ_num").cast("int").alias("occurance"),
    )
    return register_view(served, view)
