"""Naive Bayes jobs: fit per nonnegative data set, held-out accuracy, and the sparse-text split run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.hashing import md5_u32
from layercake.functions.outcomes import ratio
from layercake.functions.vectors import has_negative, usable_features
from layercake.operators.bayes import fit_naive_bayes, predict_naive_bayes
from layercake.sources import text_points as tp
from layercake.sources.tables import Tables


def nonnegative_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Points of nonnegative data sets that Bayes accepts: usable features with no negative value."""
    sets = datasets.filter(F.col("feature_kind") == "nonnegative").select("dataset_id", "num_features")
    joined = points.join(sets, "dataset_id", "inner")
    return joined.filter(usable_features("features", F.col("num_features")) & ~has_negative("features"))


def naive_bayes_fit(spark: SparkSession, root: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1 by default) on each nonnegative data set's training rows."""
    t = Tables(spark, root)
    train = nonnegative_points(t.points, t.datasets).filter(F.col("split") == "train")
    return fit_naive_bayes(train, "dataset_id", smoothing)


NAIVE_BAYES_FIT_SQL = """
WITH u AS (SELECT p.* FROM points p JOIN datasets d USING (dataset_id)
           WHERE d.feature_kind = 'nonnegative' AND p.split = 'train' AND p.features IS NOT NULL
             AND len(p.features) = d.num_features AND len(list_filter(p.features, lambda v: isnan(v) OR v < 0)) = 0),
e AS (SELECT dataset_id, label, generate_subscripts(features, 1) AS j, unnest(features) AS v FROM u),
sums AS (SELECT dataset_id, label, j, sum(v) AS s FROM e GROUP BY ALL),
vec AS (SELECT dataset_id, label, list(s ORDER BY j) AS S FROM sums GROUP BY ALL),
cnt AS (SELECT dataset_id, label, count(*) AS n_c FROM u GROUP BY ALL),
c AS (SELECT cnt.*, vec.S, sum(n_c) OVER (PARTITION BY dataset_id) AS n, count(*) OVER (PARTITION BY dataset_id) AS k
      FROM cnt JOIN vec USING (dataset_id, label))
SELECT dataset_id, label AS class_label, ln((n_c + 1) / (n + k)) AS log_prior,
       list_transform(S, lambda x: ln((x + 1) / (list_sum(S) + len(S)))) AS log_weights
FROM c
"""


def evaluate_naive_bayes_points(spark: SparkSession, root: str, smoothing: float = 1.0) -> DataFrame:
    """Bayes fitted on each nonnegative data set's training points, accuracy on its test points."""
    t = Tables(spark, root)
    usable = nonnegative_points(t.points, t.datasets)
    model = fit_naive_bayes(usable.filter(F.col("split") == "train"), "dataset_id", smoothing)
    scored = predict_naive_bayes(usable.filter(F.col("split") == "test"), model)
    return accuracy_report(scored)


def accuracy_report(scored: DataFrame) -> DataFrame:
    return scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", ratio("correct", "test_rows"))


def naive_bayes_split_accuracy(spark: SparkSession, root: str, seed: int = 42, train_percent: int = 60) -> DataFrame:
    """Parse sparse lines, split them by a seeded hash, fit Bayes on one part and score the other."""
    t = Tables(spark, root)
    parsed = tp.parse_sparse(t.libsvm_lines, t.datasets).filter(F.col("reason").isNull())
    sets = t.datasets.filter(F.col("feature_kind") == "nonnegative").select("dataset_id")
    rows = parsed.join(sets, "dataset_id", "left_semi").filter(~has_negative("features"))
    part = F.pmod(md5_u32(F.lit(str(seed)), F.col("line_id")), F.lit(100))
    rows = rows.withColumn("_test", part >= F.lit(train_percent))
    model = fit_naive_bayes(rows.filter(~F.col("_test")), "dataset_id", 1.0)
    scored = predict_naive_bayes(rows.filter(F.col("_test")), model)
    return accuracy_report(scored)
