"""Days on which a keyword takes off.

A keyword's daily counts are split at the day that best explains them as two steady rates.
Quiet days count as days without an occurrence but need no rows: sums over the days that have
one, and the lengths of the two periods, are all that the comparison takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_RISE = 2.0
LEAST_STRENGTH = 12.0


def _fit(n: Column, days: Column) -> Column:
    """Log-likelihood of ``n`` occurrences in ``days`` at their own rate, without the parts that no split changes."""
    return F.when(n > 0, n * F.log(n / days)).otherwise(0.0)


def keyword_takeoffs(counts: DataFrame, least_rise: float = LEAST_RISE, least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """Keywords whose daily rate rose for good: ``keyword``, ``takeoff_date``, the rates before and from then on, and ``strength``.

    ``counts`` has ``event_date`` (``yyyy-MM-dd``), ``keyword`` and ``occ_num``; rows without a date are left out, and rows
    of one day are added. ``strength`` is the likelihood ratio of a change against none. It is divided by how
    much more the counts vary from day to day than independent occurrences would, so that a keyword with a
    few large events doesn't pass for a rising one. The series of all keywords cover the days from the first to the last in ``counts``.
    """
    daily = counts.select(F.col("event_date").try_cast("date").alias("day"), "keyword", "occ_num").dropna()
    daily = daily.groupBy("keyword", "day").agg(F.sum("occ_num").cast("double").alias("n"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first = last = "1970-01-01"
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    whole = Window.partitionBy("keyword")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    square = F.col("n") * F.col("n")
    rows = daily.select(
        "keyword", "day", F.datediff("day", first).alias("d1"), (F.datediff(last, "day") + 1).alias("d2"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0.0)).alias("n1"), F.sum("n").over(whole).alias("all"), F.sum(square).over(whole).alias("squares"),
    )
    rows = rows.where("d1 > 0").withColumn("n2", F.col("all") - F.col("n1"))
    n1, n2, d1, d2 = (F.col(c) for c in ("n1", "n2", "d1", "d2"))
    ratio = _fit(n1, d1) + _fit(n2, d2) - _fit(F.col("all"), d1 + d2)
    # The variance that the two rates leave, against that of independent occurrences at the mean rate.
    left = F.col("squares") - n1 * n1 / d1 - n2 * n2 / d2
    spread = F.greatest(F.lit(1.0), left / F.greatest(F.lit(1), d1 + d2 - 2) / (F.col("all") / (d1 + d2)))
    rows = rows.select("keyword", "day", (n1 / d1).alias("rate_before"), (n2 / d2).alias("rate_after"), (ratio / spread).alias("strength"))
    best = rows.where(F.col("rate_after") >= least_rise * F.col("rate_before")).groupBy("keyword").agg(
        F.max(F.struct("strength", (-F.unix_date("day")).alias("earliest"), "day", "rate_before", "rate_after")).alias("best")
    )
    return best.where(F.col("best.strength") >= least_strength).select(
        "keyword", F.col("best.day").alias("takeoff_date"), "best.rate_before", "best.rate_after", "best.strength"
    )
