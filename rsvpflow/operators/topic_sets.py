"""Topics that groups often choose together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.plans.storage import materialize


def group_topic_sets(flat: DataFrame, least_groups: int = 5, least_percent: int = 2) -> DataFrame:
    """Sets of two or more topics that many groups have together, by FP-growth.

    A group has every topic of any of its messages. ``groups`` have the whole set: at least ``least_groups`` and
    ``least_percent`` of all groups with a topic. ``lift`` compares their share with that of
    topics chosen independently. Topics are exact texts.
    """
    lists = flat.where("group_id != '' AND group_topics != ''").select("group_id", "group_topics").distinct()
    topics = lists.select("group_id", F.explode(F.split("group_topics", ",")).alias("topic")).where("topic != ''")
    baskets = materialize(topics.groupBy("group_id").agg(F.collect_set("topic").alias("items")))
    total = baskets.count()
    least = max(least_groups, -(-total * least_percent // 100))
    # Half a group less, so that rounding can't raise the bound.
    support = min(1.0, (least - 0.5) / total) if total else 1.0
    sets = materialize(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets)
    single = sets.where("size(items) = 1").select(F.get("items", 0).alias("topic"), (F.col("freq") / total).alias("share"))
    several = sets.where("size(items) > 1").select(F.array_sort("items").alias("items"), "freq")
    expected = several.select("items", "freq", F.explode("items").alias("topic")).join(single, "topic")
    expected = expected.groupBy("items", "freq").agg(F.product("share").alias("expected"))
    return expected.select(
        F.array_join("items", ",").alias("topics"), F.col("freq").alias("groups"), (F.col("freq") / total / F.col("expected")).alias("lift")
    )
