"""Interleaving document sources so that every stretch of the corpus keeps target weights.

The documents of each source, in a fixed random order, are cut into blocks of equal
text size. Blocks are then scheduled like tasks on one processor (proportionate
fairness): block ``i`` of a source with weight ``w`` may not start before slot
``floor(i / w)`` and must be placed before slot ``ceil((i + 1) / w)``. Earliest deadline
first meets all of these windows, so at every point the blocks placed for a source
differ from its exact share by less than one.

Weights are rounded to a number of slots in a frame. Windows start anew with each
frame, so one frame is scheduled and all blocks find their slot in it by arithmetic,
however large the corpus is. Every document is placed once: when a source runs out, its
slots stay empty and the others keep their proportions.

A null source counts as the source ``''``; null texts have no size; documents without
an id are placed like the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.ranking import running_totals

FRAME_SLOTS = 1000
BLOCK_BYTES = 64 << 10


def frame_shares(weights: Mapping[str, float], slots: int = FRAME_SLOTS) -> dict[str, int]:
    """Slots per frame for each source: its weight rounded, at least one, ``slots`` in all or more."""
    slots = max(slots, 4 * len(weights))
    total = sum(weights.values())
    shares = {s: max(1, int(w * slots / total)) for s, w in weights.items()}
    lost = sorted(weights, key=lambda s: (shares[s] - weights[s] * slots / total, s))
    for s in lost[: max(0, slots - sum(shares.values()))]:
        shares[s] += 1
    return shares


def schedule(shares: Mapping[str, int]) -> list[str]:
    """The source of each slot of one frame, by earliest deadline first."""
    frame = sum(shares.values())
    waiting = [(0, s, 0) for s in shares]  # release, source, block
    ready: list[tuple[int, str, int]] = []
    heapq.heapify(waiting)
    slots = []
    for now in range(frame):
        while waiting and waiting[0][0] <= now:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * frame // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        slots.append(source)
        if block + 1 < shares[source]:
            heapq.heappush(waiting, ((block + 1) * frame // shares[source], source, block + 1))
    return slots


def source_weights(docs: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Weights that grow with a power of each source's size, which lifts small sources."""
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.octet_length("text")).alias("bytes"))
    return {r.source: max(1, r.bytes or 0) ** power for r in sizes.collect()}  # one row per source


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The place of every document in the mixed corpus.

    Returns ``doc_id``, ``source``, ``block`` (number within its source), ``slot`` (the block's
    place in the schedule) and ``position`` (the document's place, from 0 without gaps).
    Sources missing in ``weights`` get the smallest weight given.
    """
    spark = docs.sparkSession
    found = source_weights(docs)
    if weights is not None:
        found = {s: weights.get(s, min(weights.values())) for s in found}
    shares = frame_shares(found)
    slots = schedule(shares) if shares else []
    turns: dict[str, int] = dict.fromkeys(shares, 0)
    table = []
    for slot, source in enumerate(slots):
        table.append((source, turns[source], slot, shares[source]))
        turns[source] += 1
    frame = spark.createDataFrame(table, "source STRING, turn BIGINT, in_frame BIGINT, share BIGINT")

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64("doc_id").alias("shuffled"),
    )
    placed = running_totals(rows, ["shuffled", "doc_id"], "bytes", "before", group="source")
    placed = placed.withColumn("block", F.floor(F.col("before") / block_bytes))
    shares_table = frame.select("source", "share").distinct()  # bounded by the frame, like the frame itself
    placed = placed.join(F.broadcast(shares_table), "source").withColumn("turn", F.col("block") % F.col("share"))
    placed = placed.join(F.broadcast(frame.drop("share")), ["source", "turn"])
    slot = F.floor(F.col("block") / F.col("share")) * len(slots) + F.col("in_frame")
    placed = placed.select("doc_id", "source", "block", slot.alias("slot"), "before", "shuffled", F.lit(1).alias("one"))
    ordered = running_totals(placed, ["slot", "before", "shuffled", "doc_id"], "one", "position")
    return ordered.select("doc_id", "source", "block", "slot", "position")
