"""Current rows of the prediction log.

The log is append-only: a prediction can be delivered twice (identical rows)
or corrected later (same ``prediction_id``, later ``arrived_at``).  The
*current* row of an id is its latest-arrived delivery.  Both reductions below
are hash aggregations with a map-side partial step, so redeliveries collapse
before the shuffle and no key holds more than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buffer types a hash aggregation can update in place.
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType)


def _latest(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Per key, every other column taken from the row with the greatest ``order``.

    With fixed-width columns this is one ``max_by`` per column: a hash
    aggregation with a map-side partial step, and Catalyst drops the columns
    a caller does not use from the scan.  Rows that tie on ``order`` must be
    identical copies.  Other column types fall back to one ``max_by`` of a
    struct.
    """
    others = [c for c in df.columns if c not in keys]
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in others):
        return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One row per ``prediction_id``: the delivery with the greatest ``arrived_at``.

    Rows that tie on (prediction_id, arrived_at) are identical copies, so any
    of them is the answer.
    """
    return _latest(predictions, ["prediction_id"], F.col("arrived_at")).select(*predictions.columns)


def chosen_predictions(current: DataFrame) -> DataFrame:
    """One row per (model_id, row_id) of the current predictions.

    When a point was scored several times by one model, the row with the
    latest ``scored_at`` wins, then the latest ``arrived_at``.  Both times
    (microseconds since 1970, below 10^16 until the year 2286) are packed
    into one decimal ordering key.
    """
    micros = lambda c: F.unix_micros(c).cast("decimal(38,0)")
    order = micros("scored_at") * F.lit(10**16).cast("decimal(38,0)") + micros("arrived_at")
    return _latest(current, ["model_id", "row_id"], order).select(*current.columns)


def binary_models(models: DataFrame) -> DataFrame:
    return models.filter(F.col("num_classes") == 2).select("model_id")
