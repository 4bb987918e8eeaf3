"""Erase members from stored data, without losing their RSVPs' answers, topics and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.archive import field_count
from rsvpflow.schema import FLAT_COLUMNS

MEMBER_FIELDS = ["mem_id", "mem_name"]


def _listed(members: DataFrame) -> DataFrame:
    return members.select(F.col("mem_id").alias("_erased")).where("_erased IS NOT NULL").distinct()


def erase_from_archive(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Archive lines (``batch_dir``, ``line``) without the members listed in ``members.mem_id``.

    Their id and name become ``null``; all other fields stay byte for byte. Lines that haven't
    exactly 23 fields are left out, because nobody can tell whose they are. Repeated lines stay repeated.
    """
    whole = lines.select("batch_dir", "line").where(field_count("line") == len(FLAT_COLUMNS))
    parts = F.split("line", "\t", -1)
    whole = whole.withColumn("mem_id", F.get(parts, F.lit(FLAT_COLUMNS.index("mem_id"))))
    found = whole.join(_listed(members), F.col("mem_id") == F.col("_erased"), "left")
    kept = [F.lit("null") if name in MEMBER_FIELDS else F.get(parts, F.lit(i)) for i, name in enumerate(FLAT_COLUMNS)]
    line = F.when(F.col("_erased").isNull(), F.col("line")).otherwise(F.concat_ws("\t", *kept))
    return found.select("batch_dir", line.alias("line"))


def erase_from_state(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Keyed-state rows with a NULL ``member`` where it is listed in ``members.mem_id``; all other cells stay."""
    found = cells.join(_listed(members), F.col("member.id") == F.col("_erased"), "left")
    return found.withColumn("member", F.when(F.col("_erased").isNull(), F.col("member"))).select(*cells.columns)
