"""Row-order operators: positions, blocks, ordered unions, first rows, and positional attach.

Positions come from ``with_dense_ordinal``, so no operator here needs a
single-partition window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.operators.ordinal import with_dense_ordinal


def rank_within_group(df: DataFrame, group: str, order_cols: list[str], name: str = "rank") -> DataFrame:
    """1-based gapless rank of each row within ``group`` by ``order_cols``."""
    ranked = with_dense_ordinal(df, [group], order_cols, name="_ord")
    return ranked.withColumn(name, F.col("_ord") + 1).drop("_ord")


def reshape_blocks(rows: DataFrame, order_cols: list[str], value: str, block_size: int) -> DataFrame:
    """Numbered blocks of ``block_size`` values in row order; the last block may be short.

    A block holds at most ``block_size`` values, so grouping by block number
    never gathers more than one block into a task.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    ordered = with_dense_ordinal(rows, [], order_cols, name="ordinal")
    blocks = ordered.groupBy((F.col("ordinal") / F.lit(block_size)).cast("bigint").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("ordinal"), F.col(value).alias("v")))).alias("_vals")
    )
    return blocks.select("block", F.transform("_vals", lambda s: s["v"]).alias("values"))


def union_sources(first: DataFrame, second: DataFrame, order_cols: list[str]) -> DataFrame:
    """Concatenate two inputs keeping duplicates; rows carry their source number (1 or 2) and are sorted."""
    tagged = first.withColumn("source", F.lit(1)).unionByName(second.withColumn("source", F.lit(2)))
    return tagged.orderBy("source", *order_cols)


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a top-k: each task keeps only its own first n)."""
    return df.orderBy(order_col).limit(n)


def attach_run_predictions(run_rows: DataFrame, points: DataFrame) -> DataFrame:
    """Attach one run's predictions to the points it scored, one row per row_id.

    The job fails (``raise_error`` inside a filter, so it cannot be pruned
    away) when a row_id has more than one prediction or no point.
    """
    per_row = run_rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("prediction", ignorenulls=False).alias("prediction")
    )
    joined = per_row.join(points.select("row_id", "split", "label", F.lit(True).alias("_hit")), "row_id", "left")
    check = (
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("repeated prediction for row_id "), F.col("row_id").cast("string"))))
        .when(F.col("_hit").isNull(), F.raise_error(F.concat(F.lit("no point for row_id "), F.col("row_id").cast("string"))))
        .otherwise(F.lit(True))
    )
    return joined.filter(check).select("row_id", "split", "label", "prediction")
