"""Loading the landed Parquet tables.

A *root* is a folder that holds one Parquet dataset per table, named
``<table>.parquet``.  Every job takes its root as an argument; nothing here
names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the stacking domain.
TABLES = (
    "datasets",
    "learner_specs",
    "models",
    "model_weights",
    "tree_nodes",
    "points",
    "point_lines",
    "libsvm_lines",
    "predictions",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).points`` reads ``points.parquet`` of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
