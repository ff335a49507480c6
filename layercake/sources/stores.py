"""Persisted tables: fresh run folders, versioned exports, and a keyed upsert store.

Nothing here deletes data.  A job run writes into a new folder; an export
that must *replace* earlier output writes a new version folder and then
points ``_CURRENT`` at it, so readers switch atomically and an interrupted
export leaves the previous version in place.  All paths go through the
Hadoop file system of the session, so they work on shared storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.session import job_dir

CURRENT_MARKER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of every file below ``path``."""
    p, fs = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().getName(), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting only that file)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")).strip()
    finally:
        stream.close()


def run_stamp() -> str:
    """A folder name unique to this run, ordered by time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder below the work folder for one run of a job."""
    return job_dir(spark, *parts, run_stamp())


def saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back: computed once, and kept if an executor is lost."""
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_version(spark: SparkSession, root: str, write) -> str:
    """Write a new version below ``root`` with ``write(path)``, then make it current."""
    version = run_stamp()
    path = f"{root.rstrip('/')}/{version}"
    write(path)
    write_text_file(spark, f"{root.rstrip('/')}/{CURRENT_MARKER}", version)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the current version below ``root``, or None before the first publish."""
    version = read_text_file(spark, f"{root.rstrip('/')}/{CURRENT_MARKER}")
    return f"{root.rstrip('/')}/{version}" if version else None


def upsert_latest(
    spark: SparkSession, root: str, updates: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Merge ``updates`` into the keyed store at ``root``; the row with the greatest ``order_col`` wins.

    The merged table is written as a new version and made current, so a
    re-run with the same input yields the same rows, and readers never see a
    half-written merge.
    """
    previous = current_version(spark, root)
    combined = updates
    if previous is not None:
        combined = spark.read.parquet(previous).select(*updates.columns).unionByName(updates)
    others = [c for c in combined.columns if c != key]
    merged = combined.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row")).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in others]
    )
    path = publish_version(spark, root, lambda p: merged.write.parquet(p))
    return spark.read.parquet(path)


def completed_children(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of ``parent`` whose Spark write finished (they hold ``_SUCCESS``), oldest name first."""
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, parent)
    if not fs.exists(p):
        return []
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(parent.rstrip("/") + "/*/_SUCCESS")) or []
    return sorted(str(s.getPath().getParent().toString()) for s in found)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created for intermediate data (never call it on a path from a caller)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
