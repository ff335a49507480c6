"""Binary outcome cells and safe ratios.

Positive is label 1; negative is 0 or -1.  Anything else (an invalid label
such as 2, or a null prediction) falls in no cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE_LABELS = (0.0, -1.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(c) -> Column:
    return _col(c) == F.lit(1.0)


def is_negative(c) -> Column:
    return _col(c).isin(*NEGATIVE_LABELS)


def binary_outcome(label="label", prediction="prediction") -> Column:
    """'TP', 'FN', 'FP', 'TN' or null."""
    lab, pred = _col(label), _col(prediction)
    return (
        F.when(is_positive(lab) & is_positive(pred), F.lit("TP"))
        .when(is_positive(lab) & is_negative(pred), F.lit("FN"))
        .when(is_negative(lab) & is_positive(pred), F.lit("FP"))
        .when(is_negative(lab) & is_negative(pred), F.lit("TN"))
    )


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def confusion_aggs(label="label", prediction="prediction") -> list[Column]:
    """The four confusion counts as aggregate expressions (bigint, 0 when empty)."""
    cell = binary_outcome(label, prediction)
    return [
        F.count_if(cell == "TP").alias("tp"),
        F.count_if(cell == "FP").alias("fp"),
        F.count_if(cell == "TN").alias("tn"),
        F.count_if(cell == "FN").alias("fn"),
    ]


def binary_ratios(tp="tp", fp="fp", tn="tn", fn="fn") -> list[Column]:
    """Precision, recall, F1 and confusion error from the four counts."""
    tp, fp, tn, fn = _col(tp), _col(fp), _col(tn), _col(fn)
    return [
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio(fp + fn, tp + fp + tn + fn).alias("confusion_error"),
    ]
