"""Connected components of a large sparse graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.plans.storage import run_folder

EDGES = "a BIGINT, b BIGINT"


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by edges from each node to its smallest connected node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    stars = [(x, root(x)) for x in parent]
    stars = [(x, r) for x, r in stars if x != r]
    if stars:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*stars)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) of every node with an edge.

    ``edges`` has columns ``a`` and ``b``. Union-find first shrinks each partition to
    stars. Rounds of two joins then hang every node on smaller and smaller
    neighbours until only stars are left: first its larger neighbours, then its smaller
    ones. Their number grows with the logarithm of the longest path. Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(EDGES).parquet(f"{folder}/{name}")

    def only_stars(df: DataFrame) -> bool:
        """Whether every node hangs on one node at most, and on none if others hang on it."""
        ends = df.select(F.inline(F.array(*(F.struct(F.col(c).alias("node"), F.lit(c == "a").alias("hangs")) for c in "ab"))))
        nodes = ends.groupBy("node").agg(F.count_if("hangs").alias("up"), F.count_if(~F.col("hangs")).alias("down"))
        return nodes.where("up > 1 OR (up > 0 AND down > 0)").count() == 0

    current = stored(edges.where("a != b").select("a", "b").mapInArrow(_union_find, EDGES).distinct(), "start")
    step = 0
    while not only_stars(current):
        step += 1
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), f"larger-{step}")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), f"smaller-{step}")
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
