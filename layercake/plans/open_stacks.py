"""Stacks on stored predictions and stacks of any classifiers.

``backfill_predictions`` fills the gaps of the prediction log from the stored models. The meta tables completed
that way serve any number of second levels, without fitting a base model again.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.outcomes import ratio
from layercake.functions.vectors import dot, sign_class
from layercake.operators import ml_fits
from layercake.operators.current import chosen_predictions, current_predictions
from layercake.operators.learners import Learner, fit_all, learner, predict_all
from layercake.operators.linear_gd import DescentSetting, fit_descent
from layercake.plans import model_scoring as scoring
from layercake.plans.feature_scales import finite_points
from layercake.session import job_dir
from layercake.sources import stores
from layercake.sources.tables import Tables, table_path

STORED_MODEL_TABLES = ("points", "datasets", "models", "model_weights", "tree_nodes")


def stored_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The class that each stored model gives every point of its data set; null where it gives none."""
    t = Tables(spark, root)
    jobs = (scoring.score_linear, scoring.score_multinomial, scoring.score_naive_bayes, scoring.score_tree_ensemble, scoring.score_boosted_trees)
    scored = reduce(DataFrame.unionByName, [job(spark, root).select("model_id", "row_id", "prediction") for job in jobs])
    by_tree = F.col("family").isin("random_forest", "decision_tree", "boosted_trees")
    by_weights = F.col("family").isin("logistic", "svm", "multinomial", "naive_bayes")
    lost = t.models.where(~by_tree & ~by_weights).unionByName(t.models.where(by_weights).join(t.model_weights, "model_id", "left_anti"))
    unscored = t.points.join(lost.select("model_id", "dataset_id"), "dataset_id", "inner")
    return scored.unionByName(unscored.select("model_id", "row_id", F.lit(None).cast("double").alias("prediction")))


def logged_classes(predictions: DataFrame) -> DataFrame:
    """The chosen prediction of each model and point, where it is not null."""
    narrow = predictions.select("prediction_id", "model_id", "row_id", "prediction", "scored_at", "arrived_at")
    chosen = chosen_predictions(current_predictions(narrow)).select("model_id", "row_id", "prediction")
    return chosen.where(F.col("prediction").isNotNull())


def backfill_predictions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Predictions for every point and stored model of its data set that the log has none for.

    They are appended to ``store``, by default a folder of the work folder that belongs to this state of the
    points and models. A later run appends only what the store lacks, and leaves out what was logged since.
    """
    if store is None:
        files = [stores.file_states(spark, table_path(root, name)) for name in STORED_MODEL_TABLES]
        store = job_dir(spark, "backfilled_predictions", hashlib.sha1(f"{root.rstrip('/')}|{files}".encode()).hexdigest()[:12])
    pair = ["model_id", "row_id"]
    logged = stores.saved(spark, logged_classes(Tables(spark, root).predictions), "logged_classes")
    missing = stored_model_predictions(spark, root).join(logged, pair, "left_anti")
    batches = stores.completed_children(spark, store)
    if batches:
        missing = missing.join(spark.read.parquet(*batches), pair, "left_anti")
    missing.write.parquet(f"{store}/{stores.run_stamp()}")
    return spark.read.parquet(*stores.completed_children(spark, store)).join(logged, pair, "left_anti").select(*pair, "prediction")


def completed_meta_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per point of a data set with models; ``meta`` has a class for each model, in model_id order.

    The logged class counts, then the stored model's own, then 0. Saved by data set and split, and read back.
    """
    t = Tables(spark, root)
    logged = logged_classes(t.predictions).withColumnRenamed("prediction", "logged")
    entry = F.struct("model_id", F.coalesce("logged", "prediction", F.lit(0.0)).alias("value"))
    wide = stored_model_predictions(spark, root).join(logged, ["model_id", "row_id"], "left").groupBy("row_id").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["value"]).alias("meta")
    )
    path = stores.fresh_dir(spark, "completed_meta")
    rows = wide.join(t.points.select("row_id", "dataset_id", "split", "label"), "row_id", "inner")
    rows.hint("rebalance", "dataset_id", "split").write.partitionBy("dataset_id", "split").parquet(path)
    return spark.read.parquet(path).withColumn("dataset_id", F.col("dataset_id").cast("bigint"))


def _is_class(classes: int):
    return (F.col("label") == F.floor("label")) & F.col("label").between(0, classes - 1)


def _sizes(meta: DataFrame) -> list:
    """Data sets with training and test rows, and their number of meta features: as many as the registry holds."""
    return meta.groupBy("dataset_id").agg(
        F.max(F.size("meta")).alias("width"), F.count_if(F.col("split") == "test").alias("test_rows")
    ).where(F.col("test_rows") > 0).orderBy("dataset_id").collect()


def second_level_comparison(
    spark: SparkSession, root: str, learners: tuple[str | Estimator | Learner, ...] = ("svm", "multinomial", "random_forest")
) -> DataFrame:
    """Test errors of several second levels per data set, all fitted on the same saved meta tables."""
    wanted = [learner(found) for found in learners]
    classes = {r[0]: r[1] for r in Tables(spark, root).datasets.select("dataset_id", "num_classes").collect()}
    meta = completed_meta_tables(spark, root)

    def compare(size) -> list[tuple]:
        count = classes[size.dataset_id]
        fitting = [found for found in wanted if count == 2 or not found.binary_only]
        own = meta.where(F.col("dataset_id") == size.dataset_id).select("split", "label", array_to_vector("meta").alias("features"))
        train = ml_fits.with_classes(own.where((F.col("split") == "train") & _is_class(count)), count).drop("split")
        rows = train.count()
        if not rows:
            return []
        scored = predict_all(fit_all(fitting, train, size.width, count), own.where(F.col("split") == "test"))
        wrong = scored.agg(*[F.count_if(F.col(f"p{k}") != F.col("label")) for k in range(len(fitting))]).first()
        return [(size.dataset_id, found.name, rows, size.test_rows, missed) for found, missed in zip(fitting, wrong)]

    found = [row for rows in ml_fits.fit_each(_sizes(meta), compare) for row in rows]
    report = spark.createDataFrame(found, "dataset_id bigint, learner string, train_rows bigint, test_rows bigint, wrong bigint")
    return report.withColumn("error", ratio("wrong", "test_rows"))


def stack_ablation_report(spark: SparkSession, root: str) -> DataFrame:
    """Test error of a linear SVM over the stored models of each binary data set, with and without each model."""
    t = Tables(spark, root)
    binary = t.datasets.where(F.col("num_classes") == 2).select("dataset_id")
    meta = completed_meta_tables(spark, root).join(binary, "dataset_id", "left_semi")
    widths = {r.dataset_id: r.width for r in _sizes(meta)}
    train = meta.where((F.col("split") == "train") & F.col("label").isin(0.0, 1.0))
    plan = [(g, DescentSetting("hinge", without=left_out)) for g, width in widths.items() for left_out in (None, *range(width))]
    fits = fit_descent(train, plan, widths, features_col="meta", keep_empty=True)
    whole = {fit.group: fit.weights.tolist() for fit in fits if fit.setting.without is None}
    models: dict[int, list[int]] = {}
    for model_id, dataset_id in t.models.select("model_id", "dataset_id").orderBy("model_id").collect():
        models.setdefault(dataset_id, []).append(model_id)
    parts = spark.createDataFrame(
        [(fit.group, models[fit.group][fit.setting.without], whole[fit.group], fit.weights.tolist())
         for fit in fits if fit.setting.without is not None],
        "dataset_id bigint, model_id bigint, whole array<double>, part array<double>",
    )
    counts = meta.where(F.col("split") == "test").join(parts, "dataset_id", "inner").groupBy("dataset_id", "model_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(sign_class(dot("meta", "whole")) != F.col("label")).alias("wrong_all"),
        F.count_if(sign_class(dot("meta", "part")) != F.col("label")).alias("wrong_without"),
    )
    return counts.withColumn("gain", ratio(F.col("wrong_without") - F.col("wrong_all"), "test_rows"))


def stack_any_learners(
    spark: SparkSession,
    root: str,
    base: tuple[str | Estimator | Learner, ...] = ("decision_tree", "multinomial", "perceptron"),
    second: str | Estimator | Learner = "perceptron",
) -> DataFrame:
    """Any base classifiers stacked under any second level on every data set, with the test error.

    Meta tables are saved by data set and split. A learner for binary sets only can't be used here.
    """
    lower, upper = [learner(found) for found in base], learner(second)
    if narrow := [found.name for found in (*lower, upper) if found.binary_only]:
        raise ValueError(f"these learners can't fit data sets with more than two classes: {narrow}")
    t = Tables(spark, root)
    sets = {r.dataset_id: r for r in t.datasets.select("dataset_id", "num_features", "num_classes").collect()}
    usable = finite_points(t.points, t.datasets).select("dataset_id", "row_id", "split", "label", "features")
    grouped = ml_fits.materialize_by_group(spark, usable, "dataset_id", "any_learners")
    saved = stores.fresh_dir(spark, "any_learners_meta")

    def stack(dataset_id: int) -> list[tuple]:
        width, classes = sets[dataset_id].num_features, sets[dataset_id].num_classes
        own = grouped.reader.where(F.col("dataset_id") == dataset_id).select(
            "row_id", "split", "label", array_to_vector("features").alias("features")
        )

        def training(rows: DataFrame) -> DataFrame:
            return ml_fits.with_classes(rows.where((F.col("split") == "train") & _is_class(classes)), classes)

        rows = own.agg(F.count_if((F.col("split") == "train") & _is_class(classes)), F.count_if(F.col("split") == "test")).first()
        if not rows[0] or not rows[1]:
            return []
        scored = predict_all(fit_all(lower, training(own), width, classes), own)
        meta = F.array(*[f"p{k}" for k in range(len(lower))]).alias("meta")
        path = f"{saved}/dataset_id={dataset_id}"
        scored.select("row_id", "split", "label", meta).write.partitionBy("split").parquet(path)
        level = spark.read.parquet(path).select("split", "label", array_to_vector("meta").alias("features"))
        top = fit_all([upper], training(level), len(lower), classes)
        wrong = predict_all(top, level.where(F.col("split") == "test")).agg(F.count_if(F.col("p0") != F.col("label"))).first()[0]
        return [(dataset_id, len(lower), rows[0], rows[1], wrong)]

    found = [row for rows in ml_fits.fit_each(grouped.groups, stack) for row in rows]
    grouped.drop()
    report = spark.createDataFrame(found, "dataset_id bigint, base_learners int, train_rows bigint, test_rows bigint, wrong bigint")
    return report.withColumn("error", ratio("wrong", "test_rows"))
