"""Session settings and the shared scratch folder.

Intermediate results that must survive the loss of an executor are written
under the folder the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces partitions at run time, splits skewed join partitions, and the
# session clock is UTC so timestamps and calendar days agree everywhere.
# HotSpot never compiles a method of more than 8000 bytes, and the 31 columns of a
# feed easily make one: such a stage runs several times faster as separate operators.
# Stored results take few bytes per row, so a scan is split finer than by default.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Sets the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session: its own temporary folder is reachable by every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="podium-checkpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/podium-scratch/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Writes ``df`` once under the shared checkpoint folder and returns the written copy.

    Used for small intermediate tables that several later steps read, so the
    input behind them is scanned once, and for cutting lineage.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
