"""Spelling variants of words, grouped under the form that most texts use.

Two words are near if one inserted, deleted or replaced character makes one the other.
A word's usual form is its most frequent near word, if that occurs ``RATIO`` times as often.

1. *Blocks.* Of two near words, either the first halves agree or the rest does. So each word
   joins a block for either half, together with the words of its length and of one more
   character. Very large blocks are split, and every two parts of them meet.
2. *Gram matrices.* A word is a vector of its letter counts. A product of such vectors, many words at
   a time, gives all their squared distances. Only pairs with at most 2 can be near.
3. *Edits.* The remaining pairs are compared from both ends: near words agree in all
   characters but one.

Words are compared as they are. They may hold characters up to U+00FF; a null isn't a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.plans.storage import run_folder

LEAST_LENGTH, LEAST_COUNT, RATIO = 7, 2, 10
RUN = r"[A-Za-zÀ-ÿ]+"
TILE_WORDS = 512
BLOCK_WORDS = 8192
NEAR = "word STRING, n_near BIGINT, near STRING, near_n BIGINT"
# Each step leads to a word at least RATIO times as frequent, so 2^5 steps reach the end of any chain.
DOUBLINGS = 5


def letter_runs(text: Column, least_length: int = 1) -> Column:
    """The maximal runs of letters in ``text`` that are long enough."""
    return F.regexp_extract_all(text, F.lit(RUN[:-1] + f"{{{least_length},}}"), F.lit(0))


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words that are long and frequent enough."""
    long = words.select("word").where(F.char_length("word") >= LEAST_LENGTH)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def blocks(counts: DataFrame) -> DataFrame:
    """Each word once per block: ``block``, ``side`` (0: first halves agree, 1: the rest), ``length`` of the block's shorter words."""
    size = F.char_length("word")
    lengths = F.explode(F.array_compact(F.array(size, F.when(size > LEAST_LENGTH, size - 1))))
    rows = counts.select("word", "n", lengths.alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    rows = rows.select("word", "n", "length", half.alias("half"), F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    rest = F.substring("word", size - F.col("length") + F.col("half") + 1, F.col("length") - F.col("half"))
    shared = F.when(F.col("side") == 0, F.substring("word", F.lit(1), F.col("half"))).otherwise(rest)
    return rows.select("word", "n", "length", "side", F.xxhash64("length", "side", shared).alias("block"))


def split_large(placed: DataFrame, most: int = BLOCK_WORDS) -> DataFrame:
    """Split blocks of more than ``most`` words into parts, so that each two parts meet in a block of their own.

    ``i`` and ``j`` are the two parts of the block, ``own`` the part of the word.
    """
    large = placed.groupBy("block").count().where(F.col("count") > most)
    large = large.select("block", F.ceil(F.col("count") / most).alias("parts"))
    rows = placed.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "parts")


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of the words, and their characters in rows filled up with 0: from the left, and from the right."""
    flat, size = np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.array([len(w) for w in words])
    row, at = np.repeat(np.arange(len(words)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    left, right = (np.zeros((len(words), size.max()), np.uint8) for _ in range(2))
    left[row, at] = flat
    right[row, np.repeat(size, size) - 1 - at] = flat
    return size, left, right


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters each row of ``a`` and ``b`` has in common before the first difference."""
    return (a != b).argmax(axis=1)


def near_pairs(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of near words that share a block among ``rows``, each from both sides."""
    size, left, right = _letters(rows["word"].tolist())
    used, codes = np.unique(left, return_inverse=True)
    counts = np.zeros((len(size), len(used)), np.float32)
    np.add.at(counts, (np.arange(len(size))[:, None], codes.reshape(left.shape)), 1)
    counts = counts[:, 1:] if used[0] == 0 else counts
    square = (counts * counts).sum(axis=1)
    shorter = np.flatnonzero(size == rows["length"])
    found = []
    for start in range(0, len(shorter), TILE_WORDS):
        tile = shorter[start : start + TILE_WORDS]
        for first in range(0, len(size), TILE_WORDS):
            others = slice(first, first + TILE_WORDS)
            distance = square[tile, None] + square[None, others] - 2 * (counts[tile] @ counts[others].T)
            a, b = np.nonzero((distance <= 2) & (rows["group"][tile, None] == rows["group"][None, others]))
            a, b = tile[a], b + first
            # Two words of one length meet twice, and two words of one part meet in each block of that part.
            a, b = (x[(size[b] > size[a]) | (a < b)] for x in (a, b))
            met = (rows["own"][a] != rows["own"][b]) | (rows["i"][a] == rows["j"][a])
            a, b = a[met], b[met]
            ahead, behind = _agreeing(left[a], left[b]), _agreeing(right[a], right[b])
            near = ahead + behind >= size[b] - 1
            # An inserted character can leave both halves as they were; such pairs count on the first side.
            near &= (rows["side"][a] == 0) | (ahead < size[a] // 2)
            found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _summed(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Per word of ``rows`` its number of near words and the most frequent of them."""
    word, near = near_pairs(rows)
    alphabetic = pc.rank(pa.array(rows["word"], pa.string()), tiebreaker="dense").to_numpy()
    order = np.lexsort((alphabetic[near], -rows["n"][near], word))
    word, near = word[order], near[order]
    own, first, n_near = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    columns = [rows["word"][own], n_near, rows["word"][best], rows["n"][best]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2)], ["word", "n_near", "near", "near_n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each block; blocks come one after the other, and small ones are taken together."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        held = new if held is None else {name: np.concatenate([held[name], new[name]]) for name in new}
        starts = np.flatnonzero(np.diff(held["group"])) + 1
        done = 0
        while len(starts) and starts[-1] > done:
            # Whole blocks of up to a tile in all, or one larger block.
            fitting = starts[(starts > done) & (starts <= done + TILE_WORDS)]
            end = fitting[-1] if len(fitting) else starts[starts > done][0]
            yield _summed({name: values[done:end] for name, values in held.items()})
            done = end
        held = {name: values[done:] for name, values in held.items()}
    if held is not None and len(held["word"]):
        yield _summed(held)


def near_words(counts: DataFrame, most: int = BLOCK_WORDS) -> DataFrame:
    """Per word with near words: their number ``n_near``, and the most frequent as ``near`` with ``near_n`` (ties: the smallest)."""
    rows = split_large(blocks(counts), most).withColumn("group", F.xxhash64("block", "i", "j"))
    rows = rows.select("group", "word", "n", "length", "side", "own", "i", "j")
    found = rows.repartition("group").sortWithinPartitions("group").mapInArrow(_near_words, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group the column ``word`` of ``words``, which has a row per occurrence.

    Per word: its usual ``form`` (null if it is one itself) with its count ``form_n``, the
    ``root`` that following these forms leads to, its own count ``n`` and its number of near words ``n_near``.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    counts = stored(count_words(words), "counts")
    rows = counts.join(near_words(counts), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    rows = stored(
        rows.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    leads = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for step in range(DOUBLINGS):
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads = leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        leads = stored(leads, f"roots-{step}")
    return rows.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
