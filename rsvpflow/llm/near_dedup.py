"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct five-word shingles (its whole word sequence if
it has fewer words; words lie between ASCII white space, A-Z lower-cased). Two
documents are linked when their sets overlap by 75 % or more (Jaccard), and a
group holds all documents connected by links.

1. *Signatures.* SuperMinHash gives every element one rank in each of the
   signature's slots, drawn without replacement: level ``j`` of an element falls into a
   slot that its levels before did not take. This lowers the variance below that
   of independent hashes, and a document is done at the first level at which all its
   slots are filled, which is the very first for long documents.
2. *Classes.* Documents with equal sets form a class; only its smallest document goes
   on, so thousands of copies cost as much as one.
3. *Banding.* 32 bands of 4 slots; two documents at the threshold share no band with
   a probability of 5 in a million. Within each bucket every document is paired with the
   bucket's smallest one only.
4. *Verification.* Pairs whose signatures are far below the threshold are dropped, the
   others are confirmed on their full sets.
5. *Grouping.* Union-find over the confirmed links. Documents that shared a bucket with
   the same smallest document but ended in different groups may still be linked to each
   other. A link needs 75 % of a document's shingles in another group, so documents
   with fewer that occur in any other group are done; texts that merely share a template
   cost one pass over their shingles. The full sets of the others are compared in
   blocks of bounded size, from which only links come out.

Documents without words (null, empty, only white space) are linked with nothing. Rows that
share a ``doc_id`` are one node of the graph. Rows without a ``doc_id`` stay by themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.graph import components
from rsvpflow.llm.words import bounded_slices, hash_strings, mix, small_batches, split_words
from rsvpflow.plans.storage import run_folder

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
# Signatures estimate the overlap with a standard deviation of at most 0.045; a pair at the
# threshold falls below this bound about once in a million.
ESTIMATE_PERCENT = 54
BLOCK_DOCUMENTS = 512

SKETCH = "doc_id BIGINT, n_shingles BIGINT, set_digest BINARY, signature ARRAY<TINYINT>, buckets ARRAY<BIGINT>"
SETS = "doc_id BIGINT, shingles ARRAY<BIGINT>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and their offsets."""
    distinct, index, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    words = hash_strings(distinct)[index]
    weights = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    grams = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        grams += words[k : k + len(grams)] * weights[k]
    grams = mix(grams)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(grams[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            n = int(end - start)
            sets.append(mix(np.array([np.sum(words[start:end] * weights[:n]) + np.uint64(n)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else grams[:0]), np.concatenate([[0], np.cumsum(sizes)])


def superminhash(elements: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One signature row per set; a slot holds its smallest rank, with the level in the high bits.

    Empty sets have all slots at the largest value. ``ranks`` keeps the slot choices of the
    elements still in play; following them back gives each level's slot as a
    Fisher-Yates shuffle would, without storing permutations.
    """
    sets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    signature = np.full((len(offsets) - 1) * slots, np.iinfo(np.uint32).max, np.uint32)
    ranks: list[np.ndarray] = []
    for level in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64(int(_STEP) * (level + 1) % 2**64))
        slot = level + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - level)) >> np.uint64(32)).astype(np.int64)
        ranks.append(slot)
        slot = slot.copy()
        for earlier in range(level - 1, -1, -1):
            slot[ranks[earlier] == slot] = earlier
        value = (np.uint32(level) << np.uint32(24)) | (draw >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(signature, sets * slots + slot, value)
        filled = (signature.reshape(-1, slots) != np.iinfo(np.uint32).max).all(axis=1)
        open_ = ~filled[sets]
        elements, sets, ranks = elements[open_], sets[open_], [r[open_] for r in ranks]
    return signature.reshape(-1, slots)


def _bucket_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per row and band; equal only where all slots of the band are."""
    bands = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) + _STEP, bands.shape[:2])
    for k in range(ROWS):
        out = mix(out * _STEP + bands[:, :, k])
    return out.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch, "text"):
            elements, offsets = shingle_sets(rows.column("text"))
            signature = superminhash(elements, offsets)
            digests = [
                hashlib.blake2b(elements[a:b].tobytes(), digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:])
            ]
            small = signature.astype(np.uint8).view(np.int8)
            ends = np.arange(rows.num_rows + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends * SLOTS), pa.array(small.ravel())),
                    pa.ListArray.from_arrays(pa.array(ends * BANDS), pa.array(_bucket_hashes(signature).ravel())),
                ],
                ["doc_id", "n_shingles", "set_digest", "signature", "buckets"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch, "text"):
            elements, offsets = shingle_sets(rows.column("text"))
            shingles = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(elements.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), shingles], ["doc_id", "shingles"])


def _alike(n_a: Column, n_b: Column, common: Column) -> Column:
    return 100 * common >= THRESHOLD_PERCENT * (n_a + n_b - common)


def _could_link(a: str, b: str) -> Column:
    """Whether set sizes and signatures leave room for a link between columns ``a`` and ``b``."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    same = F.zip_with(f"{a}.signature", f"{b}.signature", lambda x, y: (x == y).cast("int"))
    matches = F.aggregate(same, F.lit(0), lambda total, x: total + x)
    sizes = _alike(n_a, n_b, F.least(n_a, n_b))
    return sizes & F.when(sizes, 100 * matches >= ESTIMATE_PERCENT * SLOTS)


def _links_in_block(table: pa.Table) -> pa.Table:
    """Links (``a``, ``b``) between documents of different components among the rows of one block.

    Counts the common shingles of all documents of the block at once, as products of
    0/1 matrices over the shingles that at least two of them have.
    """
    ids = table.column("doc_id").to_numpy()
    component = table.column("component").to_numpy()
    lists = table.column("shingles").combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    _, column, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)[uses[column] > 1]
    column = (np.cumsum(uses > 1) - 1)[column[uses[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    width = max(1, 4_000_000 // len(ids))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + width if len(column) else 1, width))
    for step, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        has = np.zeros((len(ids), width), np.float32)
        has[row[start:end], column[start:end] - step * width] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= THRESHOLD_PERCENT * union) & (component[:, None] < component[None, :])
    x, y = np.nonzero(linked)
    # One link joins two components.
    _, one = np.unique(np.stack([component[x], component[y]], axis=1), axis=0, return_index=True)
    return pa.table({"a": pa.array(ids[x[one]], pa.int64()), "b": pa.array(ids[y[one]], pa.int64())})


def _mixed_hubs(met: DataFrame, least: int = 2) -> DataFrame:
    """Hubs of ``least`` documents or more in different components, with the number of blocks to compare them in."""
    hubs = met.groupBy("hub").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    return hubs.where((F.col("n") >= least) & (F.col("x") != F.col("y"))).select("hub", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))


def _shared_with_others(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """The documents of ``sets`` that could be linked to another component than their own in ``placed``.

    A link covers at least ``THRESHOLD_PERCENT`` of either document's shingles, so that many must
    occur in another component.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle")).join(placed, "doc_id")
    uses = each.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    shared = each.select("doc_id", "shingle").join(uses.where("x != y").select("shingle"), "shingle", "left_semi")
    found = shared.groupBy("doc_id").agg(F.count("*").alias("n"))
    sizes = sets.select("doc_id", F.size("shingles").alias("size"))
    return found.join(sizes, "doc_id").where(100 * F.col("n") >= THRESHOLD_PERCENT * F.col("size")).select("doc_id").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest document of its group) and ``kept``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(_sketch, SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("set_digest").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = usable.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    placed = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last")
    members = stored(placed.join(shared.select("bucket", "hub"), "bucket"), "members")

    def sets_of(ids: DataFrame, name: str) -> DataFrame:
        return stored(texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets, SETS), name)

    pairs = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    brief = firsts.select("doc_id", F.struct("n_shingles", "signature").alias("s"))
    near = pairs.join(brief.select(F.col("doc_id").alias("a"), F.col("s").alias("s_a")), "a")
    near = near.join(brief.select(F.col("doc_id").alias("b"), F.col("s").alias("s_b")), "b")
    near = stored(near.where(_could_link("s_a", "s_b")).select("a", "b"), "near")
    sets = sets_of(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-sets")
    full = near.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    full = full.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = stored(full.where(_alike(F.size("of_a"), F.size("of_b"), common)).select("a", "b"), "links")
    groups = stored(components(links), "groups")

    # Documents that met the same hub but are in different groups may be linked to each other.
    met = members.select("hub", "doc_id").distinct().join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    met = stored(met.select("hub", "doc_id", F.coalesce("component", "doc_id").alias("component")), "met")
    # A hub and a single other document have been compared already.
    met = stored(met.join(_mixed_hubs(met, least=3).select("hub"), "hub"), "met-mixed")
    rest_sets = sets_of(met.select("doc_id").distinct(), "rest-sets")
    open_ = stored(_shared_with_others(rest_sets, met.select("doc_id", "component").distinct()), "open")
    met = stored(met.join(open_, "doc_id", "left_semi"), "met-open")
    rest = stored(met.join(_mixed_hubs(met), "hub"), "rest")
    block, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rest = rest.select("hub", "doc_id", "component", block.alias("i"), other.alias("j"))
    rest = rest.select("hub", "doc_id", "component", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    rest = rest.join(rest_sets, "doc_id")
    more = stored(rest.groupBy("hub", "i", "j").applyInArrow(_links_in_block, "a BIGINT, b BIGINT"), "rest-links")

    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = components(known.union(more)).withColumnRenamed("node", "first_id")
    named = classes.join(groups, "first_id", "left").select("set_digest", F.coalesce("component", "first_id").alias("component"))
    named = stored(named, "named")
    result = sketches.select("doc_id", "n_shingles", "set_digest").join(named, "set_digest", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
