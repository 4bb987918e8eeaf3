"""Results of a stream, kept as logs of parts that can be merged.

:class:`CommitLog` names the batches that are complete in all outputs of a job, so that its readers
see a batch everywhere or nowhere.

:class:`BatchLog` holds aggregates. Every micro-batch writes one part. ``fanout`` parts are merged into one of the next level,
``fanout`` of these into one of the level above, and so on. A row is rewritten once
per level, and the whole result is a few parts of each level, however long the stream runs.
Which parts these are follows from the number of the newest batch, so no history is listed.

:class:`BucketedLog` holds a large table of rows by key. A batch only adds its changes; they are
merged into the table outside the batches, one bucket of keys at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 50
FOLDER_SIZES = (1_000_000, 1_000, 1)  # batches under a folder of each depth


def batch_folder(root: str, epoch: int) -> str:
    """The folder of a batch under ``root``, in a tree that keeps every folder short."""
    return "/".join([root.rstrip("/"), *(str(epoch // size) for size in FOLDER_SIZES)])


def hadoop_files(spark: SparkSession, path: str):
    """The file system of ``path``, and the class of its paths."""
    path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_type(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_type


def _newest_below(fs, path_type, folder, depth: int = 0) -> int | None:
    """The newest finished batch under ``folder``, looking into the newest folder of each depth first."""
    for number in sorted((int(s.getPath().getName()) for s in fs.listStatus(folder)), reverse=True):
        child = path_type(folder, str(number))
        if depth == len(FOLDER_SIZES) - 1:
            found = number if fs.exists(path_type(child, "_SUCCESS")) else None
        else:
            found = _newest_below(fs, path_type, child, depth + 1)
        if found is not None:
            return found
    return None


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """The last batch under ``root`` whose folder is complete."""
    fs, path_type = hadoop_files(spark, root)
    folder = path_type(root)
    return _newest_below(fs, path_type, folder) if fs.exists(folder) else None


@dataclass(frozen=True)
class CommitLog:
    """The batches that a job has written to all of its outputs, recorded under ``root``."""

    root: str

    def record(self, spark: SparkSession, epoch: int) -> None:
        """Record a batch once everything it writes is complete."""
        fs, path_type = hadoop_files(spark, self.root)
        fs.create(path_type(batch_folder(self.root, epoch), "_SUCCESS"), True).close()

    def newest(self, spark: SparkSession) -> int | None:
        return newest_batch(spark, self.root)


@dataclass(frozen=True)
class BatchLog:
    """The parts under ``root``; ``merge`` turns the rows of several parts into those of one.

    Merging must give the same whatever way the parts are grouped, like sums and maxima do.
    """

    root: str
    merge: Callable[[DataFrame], DataFrame]
    fanout: int = FANOUT

    def path(self, level: int, epoch: int) -> str:
        """The part of ``level`` whose last batch is ``epoch``."""
        return batch_folder(f"{self.root.rstrip('/')}/level-{level}", epoch)

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write a batch's part and merge the levels it completes. Writing a batch again replaces its part."""
        rows.write.mode("overwrite").parquet(self.path(0, epoch))
        level, size = 1, self.fanout
        while (epoch + 1) % size == 0:
            step = size // self.fanout
            parts = [self.path(level - 1, last) for last in range(epoch - size + step, epoch + 1, step)]
            merged = self.merge(rows.sparkSession.read.schema(rows.schema).parquet(*parts))
            merged.write.mode("overwrite").parquet(self.path(level, epoch))
            level, size = level + 1, size * self.fanout

    def newest(self, spark: SparkSession) -> int | None:
        """The last batch whose part is complete."""
        return newest_batch(spark, f"{self.root.rstrip('/')}/level-0")

    def parts(self, newest: int) -> list[str]:
        """The parts that together hold the batches up to ``newest``.

        The newest batch is read from its own part, because its levels may still be merging.
        """
        level = 0
        while self.fanout ** (level + 1) <= newest:
            level += 1
        paths, covered = [], 0
        while covered < newest:
            if covered + self.fanout**level <= newest:
                covered += self.fanout**level
                paths.append(self.path(level, covered - 1))
            else:
                level -= 1
        return [*paths, self.path(0, newest)]

    def read(self, spark: SparkSession, newest: int | None = None) -> DataFrame | None:
        """The merged rows of all batches, or of those up to ``newest``; None before the first."""
        newest = self.newest(spark) if newest is None else newest
        return None if newest is None else self.merge(spark.read.parquet(*self.parts(newest)))


@dataclass(frozen=True)
class BucketedLog:
    """A table of rows by ``key`` under ``root``, kept as merged buckets and the changes since.

    ``merge`` turns several rows of a key into one, whatever way they are grouped. Keys are dealt to
    ``buckets`` by hash. Merge number ``e`` brings bucket ``e % buckets`` up to batch ``e``, so merging as
    often as batches come keeps every bucket at most ``buckets`` batches behind. Merges may run late, beside the
    stream: reading gives the same at any time, but opens a folder for every batch since the last merges.
    """

    root: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = FANOUT

    def _changes(self, epoch: int) -> str:
        return batch_folder(f"{self.root.rstrip('/')}/changes", epoch)

    def _merged(self, epoch: int) -> str:
        return batch_folder(f"{self.root.rstrip('/')}/merged", epoch)

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write the changes of a batch. Writing a batch again replaces them."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        rows = rows.select("*", bucket, F.lit(epoch).cast("bigint").alias("epoch"))
        # Rows of a bucket lie together, so that merging one skips most of the others.
        rows.sortWithinPartitions("bucket").write.mode("overwrite").parquet(self._changes(epoch))

    def _rows(self, spark: SparkSession, merged: list[int], changes: range) -> DataFrame:
        return spark.read.parquet(*map(self._merged, merged), *map(self._changes, changes))

    def merge_buckets(self, spark: SparkSession, newest: int, most: int | None = None) -> int:
        """Run the merges due up to batch ``newest``, ``most`` at a time; return how many there were.

        Each rewrites one bucket. Only one process may merge at a time. An interrupted merge is run again.
        """
        last = newest_batch(spark, f"{self.root.rstrip('/')}/merged")
        first = 0 if last is None else last + 1
        due = range(first, newest + 1)[:most]
        for epoch in due:
            before = epoch - self.buckets
            rows = self._rows(spark, [before] if before >= 0 else [], range(max(0, before + 1), epoch + 1))
            rows = self.merge(rows.where(F.col("bucket") == epoch % self.buckets).drop("bucket", "epoch"))
            rows = rows.select("*", F.lit(epoch % self.buckets).alias("bucket"), F.lit(epoch).cast("bigint").alias("epoch"))
            rows.write.mode("overwrite").parquet(self._merged(epoch))
        return len(due)

    def read(self, spark: SparkSession, newest: int | None) -> DataFrame | None:
        """The merged rows of all batches up to ``newest``; None before the first."""
        if newest is None:
            return None
        last = newest_batch(spark, f"{self.root.rstrip('/')}/merged")
        last = -1 if last is None else min(last, newest)
        merged = range(max(0, last - self.buckets + 1), last + 1)
        # Up to which batch a bucket is merged; below 0 if it never was.
        covered = last - F.pmod(last - F.col("bucket"), F.lit(self.buckets))
        # A merged bucket carries the number of its merge.
        changes = self._rows(spark, [], range(max(0, last - self.buckets + 1), newest + 1)).where(F.col("epoch") > covered)
        if merged:
            changes = changes.unionByName(self._rows(spark, list(merged), range(0)))
        return self.merge(changes.drop("bucket", "epoch"))
