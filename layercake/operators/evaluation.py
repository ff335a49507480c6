"""Metrics over scored rows: errors, confusion counts, per-class ratios, rankings.

Every operator takes *current* prediction rows (see ``operators.current``) and
is one aggregation with a map-side partial step, so a model that owns a large
share of the log is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.outcomes import binary_outcome, binary_ratios, confusion_aggs, ratio
from layercake.operators.current import binary_models


def _wrong():
    return F.col("prediction") != F.col("label")


def _right():
    return F.col("prediction") == F.col("label")


def misclassified(current: DataFrame) -> DataFrame:
    """Rows whose non-null prediction differs from the label (label -1 with prediction 0 included)."""
    return current.filter(F.col("prediction").isNotNull() & _wrong()).select(
        "prediction_id", "model_id", "row_id", "label", "prediction"
    )


def correctly_classified(current: DataFrame) -> DataFrame:
    """Rows whose prediction equals the label."""
    return current.filter(F.col("prediction").isNotNull() & _right()).select(
        "prediction_id", "model_id", "row_id", "label"
    )


def binary_outcomes(current: DataFrame, models: DataFrame) -> DataFrame:
    """TP / FP / TN / FN (or null) for each current prediction of a binary model."""
    return current.join(binary_models(models), "model_id", "left_semi").select(
        "prediction_id", "model_id", binary_outcome("label", "prediction").alias("outcome")
    )


def confusion_counts(current: DataFrame, models: DataFrame) -> DataFrame:
    """Per binary model: tp, fp, tn, fn over its current predictions."""
    return current.join(binary_models(models), "model_id", "left_semi").groupBy("model_id").agg(*confusion_aggs())


def binary_report(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and confusion error from confusion counts."""
    return counts.select("model_id", *binary_ratios())


def error_counts(current: DataFrame, points: DataFrame) -> DataFrame:
    """Per (model, split): rows and wrong rows; split comes from the point (unmatched rows dropped)."""
    scored = current.filter(F.col("prediction").isNotNull()).join(
        points.select("row_id", "split"), "row_id", "inner"
    )
    return scored.groupBy("model_id", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_wrong()).alias("wrong")
    )


def error_rates(counts: DataFrame) -> DataFrame:
    return counts.select("model_id", "split", ratio("wrong", "rows").alias("error"))


def accuracy(current: DataFrame) -> DataFrame:
    """Per model: share of current non-null predictions equal to the label."""
    return (
        current.filter(F.col("prediction").isNotNull())
        .groupBy("model_id")
        .agg(F.avg(_right().cast("double")).alias("accuracy"))
    )


def confusion_matrix(current: DataFrame) -> DataFrame:
    """Counts per (model, true label, predicted class) that occur."""
    return (
        current.filter(F.col("prediction").isNotNull())
        .groupBy("model_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def per_class_report(current: DataFrame, models: DataFrame) -> DataFrame:
    """One-versus-rest tp, fp, fn, precision, recall and F1 for classes 0..K-1 of every model.

    The log is first reduced to its confusion matrix, which is small (models x
    labels x classes); the per-class sums then run over that matrix only.
    """
    matrix = confusion_matrix(current)
    classes = models.select(
        "model_id", F.explode(F.sequence(F.lit(0), F.col("num_classes") - 1)).alias("c")
    ).withColumn("class_label", F.col("c").cast("double"))
    joined = classes.join(matrix, "model_id", "left")
    counts = joined.groupBy("model_id", "class_label").agg(
        F.sum(F.when((F.col("label") == F.col("class_label")) & (F.col("prediction") == F.col("class_label")), F.col("rows")).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("label") != F.col("class_label")) & (F.col("prediction") == F.col("class_label")), F.col("rows")).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("label") == F.col("class_label")) & (F.col("prediction") != F.col("class_label")), F.col("rows")).otherwise(0)).alias("fn"),
    )
    tp, fp, fn = (F.col(c).cast("bigint") for c in ("tp", "fp", "fn"))
    return counts.select(
        "model_id",
        "class_label",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def leaderboard(current: DataFrame, points: DataFrame, models: DataFrame) -> DataFrame:
    """Test error per model, ranked within its data set (ties share a rank)."""
    test_rows = points.filter(F.col("split") == "test").select("row_id")
    per_model = (
        current.filter(F.col("prediction").isNotNull())
        .join(test_rows, "row_id", "inner")
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(_wrong()).alias("wrong"))
        .withColumn("error", ratio("wrong", "test_rows"))
    )
    ranked = per_model.join(models.select("model_id", "dataset_id", "family"), "model_id", "inner")
    by_error = Window.partitionBy("dataset_id").orderBy("error")
    return ranked.select(
        "dataset_id", "model_id", "family", "test_rows", "wrong", "error",
        F.rank().over(by_error).cast("int").alias("rank"),
    )


def align_with_points(current: DataFrame, points: DataFrame) -> DataFrame:
    """Each current prediction next to its point's true label, with agreement flags."""
    truth = points.select("row_id", F.col("label").alias("true_label"), F.lit(True).alias("_hit"))
    joined = current.join(truth, "row_id", "left")
    matched = F.col("_hit").isNotNull()
    return joined.select(
        "prediction_id",
        "model_id",
        "row_id",
        F.col("label").alias("logged_label"),
        "true_label",
        matched.alias("matched"),
        F.when(matched, F.col("label") == F.col("true_label")).alias("label_agrees"),
        F.when(matched & F.col("prediction").isNotNull(), F.col("prediction") == F.col("true_label")).alias("correct"),
    )


def constant_models(current: DataFrame) -> DataFrame:
    """Models whose current non-null predictions are all one class: meta columns with no information."""
    stats = current.filter(F.col("prediction").isNotNull()).groupBy("model_id").agg(
        F.min("prediction").alias("value"), F.max("prediction").alias("_hi"), F.count(F.lit(1)).alias("rows")
    )
    return stats.filter(F.col("value") == F.col("_hi")).drop("_hi")
