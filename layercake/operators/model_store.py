"""Scoring points with stored models: coefficients of linear, multinomial and Bayes models.

Stored models are registry-sized tables (models x classes x width). They are
reshaped once into one row per model, then joined to the points of the
model's data set; Spark broadcasts that side only when its measured size is
under the broadcast threshold, and otherwise shuffles both sides on
dataset_id. The per-row work is a built-in array expression, a dot product
or an arg-max, so the scan stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.vectors import argmax_label, dot, has_negative, usable_features

LINEAR_FAMILIES = ("logistic", "svm")


def linear_models(models: DataFrame, model_weights: DataFrame, families=LINEAR_FAMILIES) -> DataFrame:
    """One row per stored logistic or SVM model: model_id, dataset_id, family, weights, intercept."""
    picked = models.filter(F.col("family").isin(*families)).select("model_id", "dataset_id", "family")
    coef = model_weights.groupBy("model_id").agg(
        F.first("weights").alias("weights"), F.first("intercept").alias("intercept")
    )
    return picked.join(coef, "model_id", "inner")


def linear_margins(points: DataFrame, linear: DataFrame) -> DataFrame:
    """Every point of each model's data set with its margin (null for unusable features)."""
    joined = points.select("row_id", "dataset_id", "features").join(linear, "dataset_id", "inner")
    ok = usable_features("features", F.size("weights"))
    return joined.withColumn(
        "margin", F.when(ok, dot("features", "weights") + F.col("intercept"))
    )


def class_models(models: DataFrame, model_weights: DataFrame, family: str) -> DataFrame:
    """One row per stored multi-row model: its classes sorted by label, each with weights and intercept."""
    picked = models.filter(F.col("family") == family).select("model_id", "dataset_id")
    rows = model_weights.dropDuplicates(["model_id", "class_label"])
    classes = rows.groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("class_label", "weights", "intercept"))).alias("classes")
    )
    return picked.join(classes, "model_id", "inner")


def class_scores(points: DataFrame, classes: DataFrame, nonnegative: bool = False) -> DataFrame:
    """Arg-max class per point over intercept + weights . features; ties go to the smallest label."""
    joined = points.select("row_id", "dataset_id", "features").join(classes, "dataset_id", "inner")
    width = F.size(F.col("classes")[0]["weights"])
    ok = usable_features("features", width)
    if nonnegative:
        ok = ok & ~has_negative("features")
    scores = F.transform("classes", lambda c: dot(F.col("features"), c["weights"]) + c["intercept"])
    labels = F.transform("classes", lambda c: c["class_label"])
    return joined.withColumn("prediction", F.when(ok, argmax_label(scores, labels)))
