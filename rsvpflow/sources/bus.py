"""The RSVP message bus, as a table or as a stream.

A bus record carries its ``bus_partition``, ``bus_offset``, ``bus_time`` and
the message text ``value``. Arrival order is ``(bus_time, bus_partition,
bus_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.sources.tables import read_table, table_path

BUS_COLUMNS = ["bus_partition", "bus_offset", "bus_time", "value"]
# The bus columns the jobs read, declared rather than inferred.
BUS_SCHEMA = "bus_partition INT, bus_offset BIGINT, bus_time TIMESTAMP, value STRING"


def read_bus(spark: SparkSession, folder: str) -> DataFrame:
    """The exported bus log of a table folder, with the columns the jobs use."""
    return read_table(spark, folder, "rsvp_log").select(*BUS_COLUMNS)


def bus_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The exported bus log read as a stream, earliest file first.

    The file source gives the same columns as :func:`kafka_stream`, so every
    streaming job can be tested and replayed from files. A micro-batch takes all
    new files unless ``max_files_per_trigger`` bounds it.
    """
    path = table_path(folder, "rsvp_log")
    # A glob path lets the stream read the table whether it is one file or a
    # folder of part files.
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(BUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern).select(*BUS_COLUMNS)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "rsvps",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the bus topic from the earliest offset.

    Needs the Spark Kafka connector on the classpath. The record value is kept
    as text; the Kafka partition, offset and timestamp become the bus columns.
    ``min_partitions`` splits large topic partitions over more tasks per
    micro-batch, so parsing is not limited by the topic's partition count.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(
        F.col("partition").alias("bus_partition"),
        F.col("offset").alias("bus_offset"),
        F.col("timestamp").alias("bus_time"),
        F.col("value").cast("string").alias("value"),
    )
