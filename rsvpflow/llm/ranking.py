"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.plans.storage import run_folder


def running_totals(df: DataFrame, order: list[str], measure: str, into: str, group: str | None = None) -> DataFrame:
    """Add ``into``: the sum of ``measure`` over the rows before this one in ``order``.

    With ``group`` the sum starts anew for each of its values. Rows are range
    partitioned by group and order, so a group of any size spreads over many
    tasks; each part sums its own rows and starts from the totals of the parts
    before it. ``order`` must tell all rows apart. The sorted rows are written
    to the shared folder first: both passes then see the same parts.
    """
    spark = df.sparkSession
    keys = ([group] if group else []) + order
    folder = run_folder(spark, "running-totals")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.schema(df.withColumn("_part", F.lit(0)).schema).parquet(folder)

    groups = [group] if group else []
    totals = rows.groupBy("_part", *groups).agg(F.sum(measure).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        F.col("_part").alias("_base_part"),
        *[F.col(g).alias("_base_group") for g in groups],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"),
    )
    same = F.col("_part") == F.col("_base_part")
    if group:
        same = same & F.col(group).eqNullSafe(F.col("_base_group"))
    inside = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_inside", F.coalesce(F.sum(measure).over(inside), F.lit(0)))
    joined = local.join(bases, same, "left")
    return joined.select(*df.columns, (F.col("_inside") + F.col("_base")).cast("long").alias(into))
