"""Gapless positions within groups, without gathering a group into one task.

``row_number()`` over a window partitioned only by the group would put a whole
group -- possibly a third of the table -- into one task.  Instead the order
key is cut into buckets at approximate quantiles (computed once; only the
boundaries reach the Spark driver), rows are ranked inside each (group, bucket),
and each bucket is shifted by the number of rows of its group in earlier
buckets.  The bucket of a row is a pure function of its key, so recomputed
tasks agree with the first attempt.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_splits(df: DataFrame, key: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return [float("-inf"), float("inf")]
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(key).cast("double").alias(key)).approxQuantile(key, probs, 0.001)
    inner = sorted(set(c for c in cuts if c is not None and math.isfinite(c)))
    return [float("-inf"), *inner, float("inf")]


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` with its rows' bucket of the order key in ``_bucket``; a single one where there is nothing to cut."""
    splits = _bucket_splits(df, key, buckets)
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0))
    keyed = df.withColumn("_okey", F.col(key).cast("double"))
    cut = Bucketizer(splits=splits, inputCol="_okey", outputCol="_bucket", handleInvalid="keep").transform(keyed)
    return cut.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_okey")


def with_dense_ordinal(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str = "ordinal",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: 0-based position of each row within its group by ``order_cols``.

    ``order_cols`` must identify a row within its group; the first one must be
    numeric, it decides the buckets.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    key = order_cols[0]
    bucketed = _bucketed(df, key, buckets)

    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    earlier = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    ranked = bucketed.withColumn("_local", F.row_number().over(within) - 1)
    joined = ranked.join(offsets, [*group_cols, "_bucket"], "inner") if group_cols else ranked.join(offsets, ["_bucket"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_offset", "_local"
    )


def with_max_before(
    df: DataFrame, order_col: str, value_col: str, name: str, initial=None, buckets: int | None = None
) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` over rows whose (integer) ``order_col`` is strictly smaller.

    ``initial`` (a number or None) also counts as an earlier value.  Rows are
    cut into buckets of the order key; each row combines the maximum of all
    earlier buckets (a small table) with a running maximum inside its own
    bucket, so no task ever holds more than one bucket.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    bucketed = _bucketed(df, order_col, buckets)
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_prev"))
    inside = Window.partitionBy("_bucket").orderBy(F.col(order_col).cast("bigint")).rangeBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_inside", F.max(value_col).over(inside)).join(prefix, "_bucket", "left")
    start = F.lit(initial) if initial is not None else F.lit(None)
    return ranked.withColumn(
        name, F.greatest(start.cast(df.schema[value_col].dataType), F.col("_prev"), F.col("_inside"))
    ).drop("_bucket", "_prev", "_inside")


def with_sums_before(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Add ``<value>_before`` for each of ``value_cols``: its sum over the group's rows with a smaller order key.

    The order key is numeric and occurs once in a group.  ``df`` is read three times, so pass a written table.
    """
    bucketed = _bucketed(df, order_col, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    per_bucket = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(v) for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group_cols, "_bucket", *[F.sum(v).over(earlier).alias(f"_{v}") for v in value_cols])
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    summed = bucketed.select("*", *[F.sum(v).over(inside).alias(f"{v}_before") for v in value_cols])
    whole = {
        f"{v}_before": F.coalesce(F.col(f"_{v}"), F.lit(0)) + F.coalesce(F.col(f"{v}_before"), F.lit(0)) for v in value_cols
    }
    joined = summed.join(offsets, [*group_cols, "_bucket"], "inner").withColumns(whole)
    return joined.select(*df.columns, *whole)
