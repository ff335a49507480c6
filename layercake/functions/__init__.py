"""Column expressions shared by the operators."""
from layercake.functions.outcomes import binary_outcome, binary_ratios, confusion_aggs, ratio
from layercake.functions.vectors import (
    argmax_label,
    dot,
    has_nan,
    has_negative,
    one_hot,
    sign_class,
    stable_sigmoid,
    usable_features,
)

__all__ = [
    "argmax_label",
    "binary_outcome",
    "binary_ratios",
    "confusion_aggs",
    "dot",
    "has_nan",
    "has_negative",
    "one_hot",
    "ratio",
    "sign_class",
    "stable_sigmoid",
    "usable_features",
]
