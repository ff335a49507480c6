"""Per-batch tables for ``foreachBatch`` sinks that must be idempotent and restartable.

A micro-batch may run more than once (a restart replays the last batch that
was planned but not committed).  Every batch therefore writes into
``<root>/batch_id=<n>/attempt=<stamp>``; a folder counts once its write has
committed (``_SUCCESS``), and readers take exactly one committed attempt per
batch id.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.sources import stores


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """batch id -> path of its first committed attempt (only ids below ``before`` when given)."""
    jvm = spark.sparkContext._jvm
    p, fs = stores._fs(spark, root)
    if not fs.exists(p):
        return {}
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/batch_id=*/attempt=*/_SUCCESS")) or []
    chosen: dict[int, str] = {}
    for status in sorted(found, key=lambda s: str(s.getPath().toString())):
        attempt = status.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        if (before is None or batch < before) and batch not in chosen:
            chosen[batch] = str(attempt.toString())
    return chosen


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}/attempt={stores.run_stamp()}")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """One scan over the committed attempts (one per batch id), with a ``batch_id`` column."""
    chosen = committed_batches(spark, root, before)
    if not chosen:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    frame = spark.read.option("basePath", root.rstrip("/")).parquet(*[chosen[b] for b in sorted(chosen)])
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return frame.select(*names, F.col("batch_id").cast("bigint").alias("batch_id"))
