"""Where jobs keep their outputs, checkpoints and snapshots.

Everything a job writes lives under the shared folder named by the session
setting ``spark.checkpoint.dir`` (or a root given explicitly), in a fresh
sub-folder per run, so that any executor can read it back and a lost executor
loses nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def materialize(df):
    """Checkpoint ``df`` to the shared folder, computing it only once.

    The rows are cached while the checkpoint is written, so the checkpoint
    does not recompute them; the returned frame reads the checkpoint and has
    no lineage before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new folder for one run of ``job``."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/rsvpflow/{job}/{uuid.uuid4().hex}"
