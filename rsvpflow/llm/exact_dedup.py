"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by digest. A new batch of documents is reduced to one row per digest, an
anti-join against the index finds the texts not seen before, and only these are
appended. The index side of that join needs no shuffle.

Texts are equal when they agree after each run of ASCII white space is replaced
by one space; a null text counts as empty. Of equal texts in one batch the
smallest ``doc_id`` stays; a text of an earlier batch keeps the document chosen
then. A document without an id stays only if no copy of it has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.plans.storage import run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with its white space normalised, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """Distinct texts seen so far, in the bucketed table ``name`` stored at ``path``.

    A later session opens the same index by giving the same arguments.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new texts of ``docs`` and say for each document whether it stays.

        Returns one row per document: ``doc_id``, ``digest``, ``keep_id`` (the
        document that stays for this text), ``group_size`` (documents of this batch
        with this text) and ``kept``. Adding a batch again changes nothing.
        """
        folder = run_folder(self.spark, "exact-dedup")
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")).write.parquet(
            f"{folder}/digests"
        )
        digests = self.spark.read.schema("doc_id BIGINT, digest BINARY").parquet(f"{folder}/digests")
        groups = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

        unseen = groups.select("digest", "keep_id").join(self.spark.table(self.name), "digest", "left_anti")
        unseen.repartition(self.buckets, "digest").write.insertInto(self.name)

        answers = groups.drop("keep_id").join(self.spark.table(self.name), "digest")
        answers.write.parquet(f"{folder}/answers")
        # Read back as a plain table: both sides of this join are then shuffled as
        # they come, and adaptive execution can split a digest with very many copies.
        answers = self.spark.read.schema("digest BINARY, group_size BIGINT, keep_id BIGINT").parquet(f"{folder}/answers")
        return digests.join(answers, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        )
