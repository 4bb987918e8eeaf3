"""Removing runs of lines that an earlier place already has.

A run of whole lines with 50 words or more that occurs again later is found wherever it
stands. Lines are compared without outer spaces, blank lines are
skipped, and words are counted by the spaces between them.

1. *Winnowing.* Every line starts and ends a window: as few lines as have 50 words. The smallest line
   hash of each window is its mark. Equal windows have equal marks, and neighbouring windows mostly share one,
   so marks are few.
2. *Joined positions.* Marks with the same hash at two places or more are kept. Windows with any other
   mark can't be repeated, and most text is done with here.
3. *Extension both ways.* The windows around a kept mark reach ahead and back from each of its lines. Each is hashed as a
   whole and joined to the first place of its hash in the corpus (smallest document, then line), so a passage with ``n``
   copies makes ``n`` rows per line and no pairs. Together, the windows inside a longer repeated run cover all of its lines.
4. The lines of every window that has an earlier place are deleted. In one document, that
   place must end before the window starts.

The first place of a passage always stays, and so does every line outside a repeated run. Null
and empty texts stay as they are. Rows that share a ``doc_id`` are taken for one document; rows
without one are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rsvpflow.llm.words import once
from rsvpflow.plans.storage import run_folder

RUN_WORDS = 50


def _shortest_runs(docs: DataFrame) -> DataFrame:
    """Every shortest run: ``hash``, ``words``, ``doc_id``, ``start`` (words before it), ``first`` and ``last`` line, and ``mark`` (hash and line)."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line != ''")
    spaces = F.char_length("line") - F.char_length(F.replace("line", F.lit(" "), F.lit("")))
    lines = lines.select("doc_id", "at", F.xxhash64("line").alias("h"), (spaces + 1).cast("long").alias("own"))
    in_order = Window.partitionBy("doc_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("end", F.sum("own").over(in_order)).withColumn("start", F.col("end") - F.col("own"))

    def run(over: WindowSpec):
        smallest = F.min(F.struct("h", "at"))
        return [c.over(over) for c in (F.collect_list("h"), F.sum("own"), F.min("at"), F.max("at"), smallest)]

    ahead = Window.partitionBy("doc_id").orderBy("start").rangeBetween(0, RUN_WORDS - 1)
    back = Window.partitionBy("doc_id").orderBy("end").rangeBetween(1 - RUN_WORDS, 0)
    names = ["hashes", "words", "first", "last", "mark"]
    lines = lines.select("*", *[c.alias(f"ahead_{n}") for c, n in zip(run(ahead), names)])
    lines = lines.select("*", *[c.alias(f"back_{n}") for c, n in zip(run(back), names)])
    starting = F.struct("start", *[F.col(f"ahead_{n}").alias(n) for n in names])
    ending = F.struct((F.col("end") - F.col("back_words")).alias("start"), *[F.col(f"back_{n}").alias(n) for n in names])
    # A run that is too short without its last line is also the one that its first line starts.
    both = F.array(
        F.when(F.col("ahead_words") >= RUN_WORDS, starting), F.when(F.col("back_words") - F.col("own") >= RUN_WORDS, ending)
    )
    runs = lines.select("doc_id", F.explode(both).alias("run")).where("run IS NOT NULL")
    return runs.select(F.xxhash64("run.hashes").alias("hash"), "run.words", "doc_id", "run.start", "run.first", "run.last", "run.mark")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers (from 0) of its lines in runs that repeat earlier text, blank ones included."""
    spark = docs.sparkSession
    folder = run_folder(spark, "line-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    runs = stored(_shortest_runs(docs), "runs").withColumn("mark_hash", F.col("mark.h"))
    at = F.struct("doc_id", "mark.at")
    marks = runs.groupBy("mark_hash").agg(F.min(at).alias("one"), F.max(at).alias("two")).where("one != two")
    runs = runs.join(stored(marks.select("mark_hash"), "marks"), "mark_hash", "left_semi")
    place = F.min(F.struct("doc_id", "start")).alias("place")
    earliest = runs.groupBy("hash", "words").agg(place, F.count("*").alias("n")).where("n > 1").drop("n")
    again = (F.col("doc_id") != F.col("place.doc_id")) | (F.col("place.start") + F.col("words") <= F.col("start"))
    found = runs.join(earliest, ["hash", "words"]).where(again)
    lines = F.flatten(F.collect_list(F.sequence("first", "last")))
    return found.groupBy("doc_id").agg(F.array_distinct(lines).alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with its remaining text: ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``."""
    found = repeated_lines(docs)
    rows = docs.select("doc_id", "text").join(found, "doc_id", "left")
    rows = rows.select("doc_id", "text", "lines", once(F.split("text", "\n")).alias("all"))
    rows = rows.withColumn("lines", F.filter("lines", lambda i: F.trim(F.get("all", i)) != ""))  # blank lines stay
    kept = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "lines")
    rest = F.array_join(F.transform(kept, lambda i: F.get("all", i)), "\n")
    return rows.select(
        "doc_id",
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.greatest(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"),
    )
