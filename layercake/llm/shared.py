"""Cutting lineage in the shared folder, so that lost executors cost no wrong or repeated work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layercake.session import work_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and go on from that copy.

    Rows, their order and their partitions are fixed from then on, whatever is recomputed later.
    Spark removes the copy when nothing refers to it any more, if the session asks for that.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
