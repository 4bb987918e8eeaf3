"""Access to the workload's Parquet tables inside one folder.

A folder holds one ``<name>.parquet`` per table: ``rsvp_log`` (the bus
records), ``archive_lines`` (the text archive), ``rsvp_cells`` (the keyed
state), ``spreading_cells`` and ``hot_topic_cells`` (stored results).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
