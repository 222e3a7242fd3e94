"""Session construction and stage materialisation.

Library functions never create a session; they take the caller's. The helpers
here build one for command-line use and tests, and cut lineage between heavy
stages so that a lost executor recomputes from a stored stage, not from the
raw feed.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "ledgerwatch",
) -> SparkSession:
    """Build a session with adaptive execution and skew-join handling enabled.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    active = SparkSession.getActiveSession()
    if checkpoint_dir and not (active and active.conf.get(CHECKPOINT_CONF, None)):
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    The folder that the settings name is the same for every session. A session
    without the setting can still have a checkpoint folder of its own, which
    Spark names anew for each application.
    """
    named = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return named.rstrip("/") if named else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored state; an error when the cluster names none.

    Streams, incremental state and exports must outlive any one machine, so
    they never fall back to a local temporary folder.
    """
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return root


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder for one stage's files, below the shared checkpoint folder."""
    return f"{shared_root(spark)}/ledgerwatch-stages/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store a stage once and cut its lineage.

    The stage is written as a Parquet table under the cluster's checkpoint
    folder and read back, so it is computed exactly once, survives executor
    loss, and later scans get column pruning and filter pushdown. Without a
    checkpoint folder the stage is persisted to memory and disk instead.
    """
    if not checkpoint_root(df.sparkSession):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = stage_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
