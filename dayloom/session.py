"""Session settings every job relies on."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Instants are stored in UTC; all local-time logic converts explicitly with
# zone columns, so the session zone must be UTC for the conversions to hold.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows that were brought together by user are joined by user and run without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Adaptive plans can give the sides of a join different numbers of partitions if one is a union that keeps its own.
    "spark.sql.unionOutputPartitioning": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the plans assume; harmless to call repeatedly."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set, a local session takes a new temporary folder; on a cluster
    that folder would differ between machines, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share (master {master})")

        root = tempfile.mkdtemp(prefix="dayloom-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Used for intermediates that many later steps share (the runs, per-run
    events, dimensions, rendered sections).  The written table cuts the
    lineage, so a lost executor never forces the upstream plan to rerun, and
    every later plan starts from a small scan instead of re-deriving and
    re-analysing the whole sub-plan.  Reading Parquet back keeps column
    pruning and filter pushdown for the consumers.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
