"""Finding benchmark passages in training documents.

A benchmark item is cut into windows of ten consecutive words (an item of fewer
words is one window). A document is contaminated by every place where such a
window occurs. Words are runs of letters, digits and non-ASCII characters, with
A-Z lower-cased.

Scanning all windows of a large corpus is avoided with shorter n-grams, the
*anchors*: an occurrence of an ``n``-word window always holds exactly one whole
``k``-word n-gram that starts at a multiple of ``n - k + 1``. So a document is
looked up only at those places, in a broadcast hash set of all ``k``-grams of the
benchmark's windows. Each place carries the few words around it, on which the windows that
hold it are then confirmed. Texts are read once and never shuffled.

Documents and items without words (null, empty or only punctuation) match nothing.
Rows that share a ``doc_id`` count as one document with the matches of all of them and
the largest word count. Rows without a ``doc_id`` are never reported as contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import ascii_lower, once
from rsvpflow.plans.storage import run_folder

WINDOW_WORDS = 10
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A benchmark with more distinct anchors than this (about 100 MB) is joined by a shuffle of the places.
BROADCAST_ROWS = 4_000_000


def words(text: Column) -> Column:
    """The array of words of ``text``; empty for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def anchor_words(window: int) -> int:
    return (window + 1) // 2


def _grams(words: Column, n: int, step: int = 1) -> Column:
    """Hashes of the ``n``-word n-grams that start at multiples of ``step``."""
    starts = F.sequence(F.lit(0), F.size(words) - n, F.lit(step))
    hashed = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, n)))
    return F.when(F.size(words) >= n, hashed).otherwise(F.array().cast("array<bigint>"))


def _probes(words: Column, n: int) -> Column:
    """The places at which windows of ``n`` words are looked up, each with the words of all windows that hold it."""
    k = anchor_words(n)
    start = lambda i: F.greatest(F.lit(0), i * (n - k + 1) - (n - k))
    around = lambda i: F.slice(words, start(i) + 1, i * (n - k + 1) + n - start(i))
    return F.transform(
        _grams(words, k, n - k + 1),
        lambda anchor, i: F.struct(anchor.alias("anchor"), F.lit(n).alias("n"), start(i).alias("start"), around(i).alias("around")),
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``gram`` (its words), ``n`` of them, ``hash`` and the ``items`` that hold it."""
    items = benchmark.select("item_id", once(words(F.col("text"))).alias("words")).where(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(window))
    starts = items.select("item_id", "words", n.alias("n"), F.explode(F.sequence(F.lit(1), F.size("words") - n + 1)).alias("at"))
    grams = starts.select("item_id", "n", F.slice("words", F.col("at"), F.col("n")).alias("gram"))
    return grams.groupBy("gram", "n").agg(F.collect_set("item_id").alias("items")).withColumn("hash", F.xxhash64("gram"))


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Word counts of all documents, and every benchmark window found in them.

    The first table has ``doc_id`` and ``n_words``; the second ``doc_id``, ``at`` (the
    first word of the match, from 1), ``n`` and ``items``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontaminate")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    windows = stored(benchmark_windows(benchmark, window), "windows")
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most `window` rows
    own = [F.when(F.col("n") == n, _grams(F.col("gram"), anchor_words(n))) for n in lengths]
    own = F.coalesce(*own, F.array().cast("array<bigint>"))
    anchors = stored(windows.select(F.explode(own).alias("anchor")).distinct(), "anchors")
    small = anchors.count() <= broadcast_rows

    texts = docs.select("doc_id", once(words(F.col("text"))).alias("words"))
    # The first row of a document is there for its word count and matches nothing.
    nothing = "array(struct(CAST(NULL AS BIGINT) AS anchor, 0 AS n, 0 AS start, CAST(NULL AS ARRAY<STRING>) AS around))"
    probes = F.concat(F.expr(nothing), *(_probes(F.col("words"), n) for n in lengths))
    probed = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.inline(probes))
    known = anchors.withColumn("known", F.lit(True))
    places = probed.join(F.broadcast(known) if small else known, "anchor", "left").where("known OR n = 0")
    places = stored(places.select("doc_id", "n_words", "n", "start", "around"), "places")
    counts = places.where("n = 0").groupBy("doc_id").agg(F.max("n_words").alias("n_words"))

    starts = F.explode(F.sequence(F.lit(0), F.size("around") - F.col("n")))
    found = places.where("n > 0 AND size(around) >= n").select("doc_id", "n", "start", "around", starts.alias("i"))
    found = found.select("doc_id", "n", (F.col("start") + F.col("i") + 1).alias("at"), F.slice("around", F.col("i") + 1, F.col("n")).alias("gram"))
    found = found.withColumn("hash", F.xxhash64("gram"))
    hits = found.join(windows, ["hash", "gram", "n"]).select("doc_id", "at", "n", "items")
    return counts, stored(hits, "hits")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a match) and ``items`` found, sorted as text."""
    counts, hits = find_benchmark(docs, benchmark, window)
    covered = hits.select("doc_id", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("word"))
    covered = covered.groupBy("doc_id").agg(F.countDistinct("word").alias("n_hit"))
    items = hits.select("doc_id", F.explode(F.col("items").cast("array<string>")).alias("item"))
    items = items.groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = covered.join(items, "doc_id", "left")
    return counts.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    _, hits = find_benchmark(docs, benchmark, window)
    found = hits.select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")
