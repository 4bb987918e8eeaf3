"""A corpus for training a language model, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the ``docs`` of the next stage. The first four return the columns
of ``documents``; mixing adds ``position``, the order in which the last stage writes tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm import decontaminate, language, mixing, near_dedup, queries, tokens
from rsvpflow.plans.storage import run_folder
from rsvpflow.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``doc_id`` is in ``rejected``."""
    rejected = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without a letter. All stay if no document names its language."""
    model = queries.learned_languages(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model)
    return without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without(docs, near_dedup.near_duplicates(docs).where(~F.col("kept")))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its ``position`` in a mix of the sources.

    Rows that share a ``doc_id`` share a position; rows without one have none and come first.
    """
    places = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_placed")).agg(F.min("position").alias("position"))
    docs = docs.drop("position")
    return docs.join(places, docs["doc_id"] == places["_placed"], "left").drop("_placed")


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token ids in their mixed order; return each one's place in the files."""
    folder = run_folder(spark, "corpus-tokens")
    tokens.write_tokens(docs, folder, queries.tokenizer_path(), end_id=queries.DOCUMENT_END, order="position")
    return tokens.read_tokens(spark, folder)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark", no_benchmark_text),
    ("mixing", mixed),
    ("tokens", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
