"""Metric arithmetic against three logged confusion results, expanded into scored rows."""

import pytest
from pyspark.sql import functions as F

from layercake.operators import evaluation as ev

# (tp, fp, tn, fn) -> (error, precision, recall, f1) as logged by earlier runs of the stacking recipe.
GOLDEN = [
    ((4915, 286, 4630, 169), (0.0455, 0.945, 0.967, 0.956)),
    ((4873, 811, 4105, 211), (0.1022, 0.857, 0.958, 0.905)),
    ((4801, 238, 4678, 283), (0.0521, 0.953, 0.944, 0.949)),
]


@pytest.mark.parametrize("counts,expected", GOLDEN)
def test_golden_counts(spark, counts, expected):
    tp, fp, tn, fn = counts
    cells = [(1.0, 1.0, tp), (0.0, 1.0, fp), (0.0, 0.0, tn), (1.0, 0.0, fn)]
    rows = spark.createDataFrame(cells, "label double, prediction double, n int").select(
        F.lit(7).cast("bigint").alias("model_id"), "label", "prediction", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k")
    ).withColumn("prediction_id", F.monotonically_increasing_id())
    models = spark.createDataFrame([(7, 2)], "model_id bigint, num_classes int")
    got_counts = ev.confusion_counts(rows, models).first()
    assert (got_counts.tp, got_counts.fp, got_counts.tn, got_counts.fn) == counts
    report = ev.binary_report(ev.confusion_counts(rows, models)).first()
    error, precision, recall, f1 = expected
    assert round(report.precision, 3) == precision
    assert round(report.recall, 3) == recall
    assert round(report.f1, 3) == f1
    assert round(report.confusion_error, 4) == error


def test_no_positive_rows_gives_null_recall(spark):
    rows = spark.createDataFrame([(1, 7, 0.0, 0.0), (2, 7, 0.0, 1.0)], "prediction_id bigint, model_id bigint, label double, prediction double")
    models = spark.createDataFrame([(7, 2)], "model_id bigint, num_classes int")
    report = ev.binary_report(ev.confusion_counts(rows, models)).first()
    assert report.recall is None and report.precision == 0.0


def test_invalid_labels_fall_in_no_cell_but_count_as_wrong(spark):
    rows = spark.createDataFrame(
        [(1, 7, 10, -1.0, 0.0), (2, 7, 11, 2.0, 1.0), (3, 7, 12, 1.0, None)],
        "prediction_id bigint, model_id bigint, row_id bigint, label double, prediction double",
    )
    models = spark.createDataFrame([(7, 2)], "model_id bigint, num_classes int")
    c = ev.confusion_counts(rows, models).first()
    assert (c.tp, c.fp, c.tn, c.fn) == (0, 0, 1, 0)
    wrong = ev.misclassified(rows).collect()
    assert sorted(r.prediction_id for r in wrong) == [1, 2]
