"""Session settings the engine relies on, and where it may write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall-clock semantics for timestamps,
# adaptive execution so shuffles are re-planned from runtime sizes, and writers without a sort.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tasks that write a few folders keep them open instead of sorting their rows by folder.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "revspine") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path). Only a
    local-mode session without the setting gets a fresh folder of its own,
    which is then registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _register_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return os.path.dirname(registered)
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running revspine jobs on a cluster")
    fresh = tempfile.mkdtemp(prefix="revspine-")
    _register_checkpoint_dir(spark, fresh)
    return fresh


def _register_checkpoint_dir(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
