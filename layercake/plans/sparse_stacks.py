"""A linear stack straight from sparse text lines, for data sets of any width."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.hashing import md5_u32
from layercake.functions.outcomes import ratio
from layercake.operators.sparse_gd import fit_sparse, greatest_values, predict_sparse
from layercake.plans import linear_models as lm
from layercake.plans.stacking import second_level_weights, test_report
from layercake.sources import stores
from layercake.sources import text_points as tp
from layercake.sources.tables import Tables


def stack_sparse_lines(
    spark: SparkSession, lines: DataFrame, datasets: DataFrame, settings: list, seed: int = 42, train_percent: int = 60
) -> DataFrame:
    """Linear base models on sparse lines of binary data sets, under a linear SVM: test error per data set.

    Lines are divided into training and test points by a hash of their id.  Rejected lines are written to a
    quarantine table, and the meta table by split, both to a new folder.  Features are divided by their greatest
    absolute value in training.  A data set without training points gets zero weights, which predict class 0.
    """
    folder = stores.fresh_dir(spark, "sparse_stack")
    binary = datasets.where("num_classes = 2")
    parsed = stores.saved(spark, tp.parse_sparse_pairs(lines.join(binary.select("dataset_id"), "dataset_id", "left_semi"), binary), "parsed_lines")
    parsed.where("reason is not null").select("line_id", "dataset_id", "file_path", "line_no", "reason", "line").write.parquet(f"{folder}/quarantine")
    part = F.pmod(md5_u32(F.lit(str(seed)), F.col("line_id")), F.lit(100))
    points = parsed.where("reason is null").withColumn("split", F.when(part >= train_percent, "test").otherwise("train"))
    widths = {int(r[0]): int(r[1]) for r in binary.select("dataset_id", "num_features").collect()}

    train = points.where((F.col("split") == "train") & F.col("label").isin(0.0, 1.0))
    scales = greatest_values(train, widths)
    groups = sorted(widths)
    fits = fit_sparse(train, [(g, s) for g in groups for s in settings], scales)
    fitted = {g: np.stack([r.weights for r in fits if r.group == g]) for g in groups}
    meta = predict_sparse(points.select("line_id", "split", "label", "dataset_id", "indices", "values"), fitted, scales,
                          "line_id bigint, split string, label double")
    meta.write.partitionBy("split").parquet(f"{folder}/meta")
    meta = spark.read.schema("line_id bigint, label double, dataset_id bigint, meta array<double>, split string").parquet(f"{folder}/meta")
    report = test_report(meta, second_level_weights(spark, meta, len(settings)))
    counts = points.groupBy("dataset_id", "num_features").agg(
        F.count_if((F.col("split") == "train") & F.col("label").isin(0.0, 1.0)).alias("train_rows")
    )
    return report.join(counts, "dataset_id").select(
        "dataset_id", "num_features", "train_rows", "test_rows", "wrong", ratio("wrong", "test_rows").alias("error")
    )


def stack_sparse_points(spark: SparkSession, root: str, preset: str = "binary_compact") -> DataFrame:
    """The linear settings of a preset, stacked on the landed sparse lines of every binary data set."""
    t = Tables(spark, root)
    settings = [setting for _, _, setting in lm.linear_specs(t.learner_specs.fillna(0.01, ["reg_param"]), preset)]
    return stack_sparse_lines(spark, t.libsvm_lines, t.datasets, settings)
