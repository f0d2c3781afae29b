"""Session helpers shared by the jobs: checkpoint folder, bounded broadcasts."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names reliable shared storage and must be set;
    only local runs without it get a folder under /tmp.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join("/tmp", f"termflow-ckpt-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for tables a job writes itself."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job got from ``scratch_path`` and no longer reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of these tables' times, and of their files' number and total size at any depth.

    The file system sums up each table in one call, so jobs can ask for the version
    often, however many partitions there are.
    """
    seen = []
    for path in paths:
        p = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        total = fs.getContentSummary(p)
        seen.append((path, fs.getFileStatus(p).getModificationTime(), total.getLength(), total.getFileCount(), total.getDirectoryCount()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    Otherwise the frame is returned as is and the planner (with AQE's runtime
    statistics) chooses a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# File-level tables (one row per upload) are broadcast up to this many rows.
MAX_FILE_ROWS_BROADCAST = 1_000_000


def file_level(df: DataFrame) -> DataFrame:
    """Broadcast a per-file table when its row count is within the bound.

    Checkpointed tables carry no size statistics, so the planner cannot
    judge them itself; beyond the bound a shuffle join (with AQE skew
    handling) is left to the planner.
    """
    return bounded_broadcast(df, MAX_FILE_ROWS_BROADCAST)


def get_or_create(app: str = "termflow", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect (AQE on, UTC, UI off)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return b.getOrCreate()


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition a frame that has fewer partitions than cores.

    A table stored as one large row group is read by a single task; large
    inputs already have many splits, so nothing changes (and no shuffle is
    added) for them.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
