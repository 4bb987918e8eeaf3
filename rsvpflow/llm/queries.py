"""The operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm import (
    chat, decontaminate, exact_dedup, infill, language, line_dedup, mixing, near_dedup, secrets, tokens, toxicity,
)
from rsvpflow.plans.storage import run_folder
from rsvpflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END = 2
# On held-out documents this bound finds more toxic ones than 0.5 and still no clean one.
TOXIC_FROM = 0.3


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned_languages(docs: DataFrame) -> language.LanguageModel:
    return language.train(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, learned_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written as token ids and read back: its place, length and checksum."""
    docs = read_table(spark, folder, "documents")
    written = tokens.write_tokens(docs, run_folder(spark, "tokens"), tokenizer_path(), end_id=DOCUMENT_END)
    return tokens.read_tokens(spark, written)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, from a new digest index."""
    path = run_folder(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, "digest_index_" + path.rsplit("/", 1)[-1], path)
    found = index.add(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of how many items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a corpus that interleaves its sources."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and sum up each conversation."""
    windows, folder = chat.format_conversations(turns), run_folder(turns.sparkSession, "chat")
    windows.write.parquet(folder)
    windows = turns.sparkSession.read.schema(windows.schema).parquet(folder)
    size = windows.groupBy("conv_id").agg(F.sum(F.char_length("text")).cast("long").alias("formatted_chars"))
    said = chat.read_turns(windows).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "n", "role", "text"))).alias("turns")
    )
    learned = chat.read_loss(windows).groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("window", "start", "text")))["text"], "").alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned_text = F.coalesce("learned", F.lit(""))
    return size.join(said, "conv_id", "left").join(learned, "conv_id", "left").select(
        "conv_id", "n_turns", F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learned_text).cast("long").alias("loss_chars"), F.sha2(learned_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document for low quality and toxicity, and whether it counts as toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    rated = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = toxicity.classify(docs, toxicity.train(docs, rated, ["low_quality", "toxic"]))
    return scored.withColumn("toxic", F.col("toxic_score") >= TOXIC_FROM)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the known formats, and the places of all."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != secrets.NOVEL)
    return found.select(
        "doc_id", *map(count, secrets.FORMATS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is changed for learning to fill gaps, with digests of the result and of the text restored from it."""
    return infill.infill_digests(infill.output_pieces(read_table(spark, folder, "documents")))
