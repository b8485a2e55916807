"""Session-level settings the library relies on.

The library never creates or stops a session: the caller owns it. Intermediate tables and
job outputs that need a shared, durable location go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach and which survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if the cluster names none."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` where none is set (local runs)."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        spark.conf.set(CHECKPOINT_DIR_KEY, default)
        spark.sparkContext.setCheckpointDir(default)
        value = default
    return checkpoint_dir(spark)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint folder for one run of ``purpose``."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the checkpoint folder in which ``job`` keeps its output for ``source``.

    It is the same on every run, so that a rerun replaces what an earlier run has written.
    """
    return f"{checkpoint_dir(spark)}/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}"
