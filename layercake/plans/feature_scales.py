"""Features on a common scale, cross-validation on them, and features whose test values differ from training."""

from __future__ import annotations

import hashlib

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.outcomes import ratio
from layercake.functions.vectors import dot, finite_features, sign_class
from layercake.operators.linear_gd import fit_descent
from layercake.operators.ordinal import with_sums_before
from layercake.plans import linear_models as lm
from layercake.plans.ensembles import GROUP_STRIDE, other_folds
from layercake.session import job_dir
from layercake.sources import stores
from layercake.sources.tables import Tables


def finite_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Points with the declared number of features, all of them finite."""
    sets = datasets.select("dataset_id", "num_features")
    return points.join(sets, "dataset_id", "inner").where(finite_features("features", "num_features"))


def fit_scales(train: DataFrame) -> DataFrame:
    """Per data set the mean and deviation of each feature; the deviation of a constant feature is 0."""
    stats = Summarizer.metrics("mean", "std", "min", "max").summary(array_to_vector("features"))
    found = train.groupBy("dataset_id").agg(stats.alias("s")).select(
        "dataset_id", *[vector_to_array(f"s.{name}").alias(name) for name in ("mean", "std", "min", "max")]
    )
    varies = F.zip_with("min", "max", lambda low, high: low < high)
    deviations = F.zip_with("std", varies, lambda d, more: F.when(more, d).otherwise(0.0))
    return found.select("dataset_id", F.col("mean").alias("means"), deviations.alias("deviations"))


def scale_points(points: DataFrame, scales: DataFrame) -> DataFrame:
    """Add ``scaled``: (feature - mean) / deviation, and 0 where the deviation is 0 or the data set has no scales."""

    def scaled(value, at):
        deviation = F.get("deviations", at)
        return F.when(deviation > 0, (value - F.get("means", at)) / deviation).otherwise(0.0)

    return points.join(scales, "dataset_id", "left").withColumn("scaled", F.transform("features", scaled))


def standardize_points(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every usable point with features scaled by mean and deviation over its data set's training points.

    The scales are saved as the current version below ``out_root`` (by default a folder of the work folder that
    belongs to ``root``), for ``scale_points`` to scale later points alike.
    """
    t = Tables(spark, root)
    usable = finite_points(t.points, t.datasets)
    out = out_root or job_dir(spark, "feature_scales", hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12])
    path = stores.publish_version(spark, out, fit_scales(usable.where(F.col("split") == "train")).write.parquet)
    return scale_points(usable, spark.read.parquet(path)).select("row_id", "dataset_id", "split", "label", "scaled")


FINITE_SQL = """
usable AS (SELECT p.* FROM points p JOIN datasets d USING (dataset_id)
           WHERE len(p.features) = d.num_features AND len(list_filter(p.features, lambda v: isfinite(v))) = d.num_features),
flat AS (SELECT row_id, dataset_id, split, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM usable)
"""

STANDARDIZE_POINTS_SQL = "WITH " + FINITE_SQL + """,
scales AS (SELECT dataset_id, j, avg(x) AS m, stddev_samp(x) AS d, min(x) < max(x) AS varies
           FROM flat WHERE split = 'train' GROUP BY dataset_id, j)
SELECT row_id, any_value(dataset_id) AS dataset_id, any_value(split) AS split, any_value(label) AS label,
       list(CASE WHEN varies THEN (x - m) / d ELSE 0.0 END ORDER BY j) AS scaled
FROM flat LEFT JOIN scales USING (dataset_id, j) GROUP BY row_id
"""


def cross_validate_settings(spark: SparkSession, root: str, preset: str = "binary_compact", folds: int = 5) -> DataFrame:
    """Cross-validated error of each logistic and SVM setting of a preset, ranked within each binary data set.

    A row's fold is its row_id modulo ``folds``.  All folds of all data sets are fitted in shared passes over
    training rows that are stored once.
    """
    t = Tables(spark, root)
    widths = lm.binary_widths(t.datasets)
    specs = lm.linear_specs(t.learner_specs, preset)
    scaled = standardize_points(spark, root).where(F.col("dataset_id").isin(list(widths)))
    rows = lm.training_rows(scaled).select(
        (F.col("dataset_id") * GROUP_STRIDE + F.pmod("row_id", F.lit(folds))).alias("part"), "dataset_id", "label", "scaled"
    )
    learns_from = {g: parts for g, parts in other_folds(widths, folds).items() if g % GROUP_STRIDE < folds}
    fits = fit_descent(
        rows, [(g, setting) for g in sorted(learns_from) for _, _, setting in specs],
        {g: widths[g // GROUP_STRIDE] for g in learns_from},
        group_col="part", features_col="scaled", keep_empty=True, learns_from=learns_from,
    )
    weights: dict[int, list] = {}
    for fit in fits:  # in the order of the settings
        weights.setdefault(fit.group, []).append(fit.weights.tolist())
    models = spark.createDataFrame(list(weights.items()), "part bigint, weight_sets array<array<double>>")
    missed = [sign_class(dot("scaled", F.col("weight_sets")[i])) != F.col("label") for i in range(len(specs))]
    counts = rows.join(models, "part", "inner").groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(m) for m in missed]).alias("missed")
    )
    registry = spark.createDataFrame(
        [(g, spec[0], i) for g in widths for i, spec in enumerate(specs)], "dataset_id bigint, spec_id bigint, at int"
    )
    report = registry.join(counts, "dataset_id", "left").select(
        "dataset_id", "spec_id", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce(F.get("missed", "at"), F.lit(0)).alias("wrong")
    )
    rank = F.rank().over(Window.partitionBy("dataset_id").orderBy("wrong"))
    return report.select("*", ratio("wrong", "rows").alias("error"), rank.cast("int").alias("rank"))


def split_shift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feature the greatest gap between the distributions of its training and test values (Kolmogorov-Smirnov).

    Equal values are counted inside each task before the shuffle, and running counts go over buckets of values.
    """
    t = Tables(spark, root)
    usable = finite_points(t.points, t.datasets).where(F.col("split").isin("train", "test"))
    is_train = F.count_if(F.col("split") == "train")
    sizes = usable.groupBy("dataset_id").agg(is_train.alias("train_rows"), (F.count(F.lit(1)) - is_train).alias("test_rows"))
    flat = usable.select("dataset_id", "split", F.posexplode("features").alias("position", "value"))
    counts = flat.groupBy("dataset_id", "position", "value").agg(
        is_train.alias("train"), (F.count(F.lit(1)) - is_train).alias("test")
    )
    running = with_sums_before(
        stores.saved(spark, counts, "feature_value_counts"), ["dataset_id", "position"], "value", ["train", "test"]
    ).join(sizes.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0)), "dataset_id", "inner")
    below = [(F.col(f"{s}_before") + F.col(s)) / F.col(f"{s}_rows") for s in ("train", "test")]
    return running.groupBy("dataset_id", "position", "train_rows", "test_rows").agg(F.max(F.abs(below[0] - below[1])).alias("distance"))


SPLIT_SHIFT_REPORT_SQL = "WITH " + FINITE_SQL + """,
counted AS (SELECT dataset_id, j, x + 0.0 AS x, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
       FROM flat GROUP BY ALL),
run AS (SELECT dataset_id, j, sum(a) OVER up AS a, sum(b) OVER up AS b, sum(a) OVER w AS all_a, sum(b) OVER w AS all_b
        FROM counted WINDOW w AS (PARTITION BY dataset_id, j), up AS (PARTITION BY dataset_id, j ORDER BY x))
SELECT dataset_id, (j - 1)::INTEGER AS position, any_value(all_a)::BIGINT AS train_rows, any_value(all_b)::BIGINT AS test_rows,
       max(abs(a / all_a - b / all_b)) AS distance
FROM run WHERE all_a > 0 AND all_b > 0 GROUP BY dataset_id, j
"""
