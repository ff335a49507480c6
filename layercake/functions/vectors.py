"""Column expressions over ``array<double>`` feature vectors.

All of these are built-in Spark SQL expressions (higher-order functions on
arrays), so they run inside the JVM with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(features, weights) -> Column:
    """sum_j features[j] * weights[j], summed left to right; null if either side is null."""
    return F.aggregate(
        F.zip_with(_col(features), _col(weights), lambda x, w: x * w),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def has_nan(features) -> Column:
    return F.exists(_col(features), lambda x: F.isnan(x))


def has_negative(features) -> Column:
    return F.exists(_col(features), lambda x: x < 0)


def usable_features(features, width) -> Column:
    """Features a learner or scorer accepts: non-null, exactly ``width`` values, no NaN."""
    f = _col(features)
    w = width if isinstance(width, Column) else (F.col(width) if isinstance(width, str) else F.lit(width))
    return f.isNotNull() & (F.size(f) == w) & ~has_nan(f)


def finite_features(features, width) -> Column:
    """True for exactly ``width`` values that are all finite numbers; otherwise false or null."""
    return (F.size(_col(features)) == _col(width)) & F.forall(_col(features), lambda x: F.abs(x) < F.lit(float("inf")))


def stable_sigmoid(margin) -> Column:
    """1 / (1 + exp(-m)) without overflow: large margins give exactly 0 or 1, never null."""
    m = _col(margin)
    return F.when(m.isNull(), F.lit(None).cast("double")).when(
        m >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    ).otherwise(F.exp(m) / (F.lit(1.0) + F.exp(m)))


def sign_class(margin) -> Column:
    """Binary class of a margin: 1.0 when strictly positive, else 0.0 (null stays null)."""
    m = _col(margin)
    return F.when(m.isNull(), F.lit(None).cast("double")).when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def argmax_label(scores, labels) -> Column:
    """Label whose score is largest; ties go to the smallest label.

    ``scores`` and ``labels`` are parallel arrays.  The maximum of the struct
    (score, -label) picks the best score and, among equal scores, the smallest
    label.
    """
    pairs = F.arrays_zip(_col(scores).alias("s"), _col(labels).alias("l"))
    best = F.array_max(F.transform(pairs, lambda p: F.struct(p["s"].alias("s"), (-p["l"]).alias("nl"))))
    return -best["nl"]


def one_hot(value, size) -> Column:
    """Array of ``size`` doubles with 1.0 at position ``value`` (0-based) and 0.0 elsewhere."""
    v = _col(value)
    k = size if isinstance(size, Column) else (F.col(size) if isinstance(size, str) else F.lit(size))
    return F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.when(v.isNotNull() & (v == i.cast("double")), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
