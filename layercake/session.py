"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that persist tables (meta tables, quarantine, resumable stacks, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name shared storage; it is read from the session.
Only a local-mode session with the setting unset gets a fresh scratch folder,
which is what tests and one-machine runs need.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(app: str = "layercake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session configured for small tables."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for persisted intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh scratch folder
    is created and registered as the checkpoint folder.  On a cluster an unset
    folder is an error, because a machine-local path would not survive the
    loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that persist tables")
    scratch = tempfile.mkdtemp(prefix="layercake-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's persisted tables below :func:`work_dir`."""
    return "/".join([work_dir(spark), "layercake", *parts])


def ensure_parent(path: str) -> None:
    """Create a local parent folder when ``path`` is on the local file system."""
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
