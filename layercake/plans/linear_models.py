"""Linear classifier jobs: fits, penalty sweeps, traces, evaluation reports and the linear stack.

All fits use the shared-scan descent of ``operators.linear_gd``: every binary
data set (and every penalty setting) is fitted in the same pass per step.
Scoring applies the fitted weights with a JVM-side dot product; the weights
table is a registry-sized DataFrame (data sets x settings x width) joined on
``dataset_id``, which Spark broadcasts only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.outcomes import binary_outcome, ratio
from layercake.functions.vectors import dot, sign_class, usable_features
from layercake.operators.linear_gd import DescentSetting, fit_descent
from layercake.sources.tables import Tables


def binary_widths(datasets: DataFrame) -> dict[int, int]:
    """Width of every binary data set (a registry-sized lookup held by the Spark driver)."""
    rows = datasets.filter(F.col("num_classes") == 2).select("dataset_id", "num_features").collect()
    return {int(r[0]): int(r[1]) for r in rows}


def usable_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Points whose features a binary learner accepts: non-null, the declared width, no NaN."""
    sets = datasets.filter(F.col("num_classes") == 2).select("dataset_id", "num_features")
    return points.join(sets, "dataset_id", "inner").filter(usable_features("features", F.col("num_features")))


def training_rows(usable: DataFrame) -> DataFrame:
    return usable.filter((F.col("split") == "train") & F.col("label").isin(0.0, 1.0))


def weights_frame(spark: SparkSession, rows: list[tuple], extra: T.StructType | None = None) -> DataFrame:
    """(dataset_id, weights[, extra...]) rows as a DataFrame."""
    fields = [T.StructField("dataset_id", T.LongType()), T.StructField("weights", T.ArrayType(T.DoubleType()))]
    if extra is not None:
        fields += list(extra.fields)
    return spark.createDataFrame(rows, T.StructType(fields))


def score_with(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Add margin and predicted class (1.0 when the margin is positive) from per-data-set weights."""
    return points.join(weights, "dataset_id", "inner").withColumn("margin", dot("features", "weights")).withColumn(
        "prediction", sign_class("margin")
    )


def _single_fit(spark: SparkSession, root: str, setting: DescentSetting, keep_empty: bool = False) -> DataFrame:
    t = Tables(spark, root)
    widths = binary_widths(t.datasets)
    train = training_rows(usable_points(t.points, t.datasets))
    fits = fit_descent(train, [(g, setting) for g in sorted(widths)], widths, keep_empty=keep_empty)
    return weights_frame(
        spark,
        [(r.group, [float(x) for x in r.weights], r.steps) for r in fits],
        T.StructType([T.StructField("steps", T.IntegerType())]),
    )


def logistic_gd_fit(spark: SparkSession, root: str, reg_type: str = "l2", reg_param: float = 0.01) -> DataFrame:
    """Binary logistic regression per binary data set by the fixed descent recurrence."""
    return _single_fit(spark, root, DescentSetting("logistic", reg_type, reg_param))


def svm_gd_fit(spark: SparkSession, root: str, reg_type: str = "l2", reg_param: float = 0.01) -> DataFrame:
    """Binary linear SVM (hinge loss) per binary data set by the fixed descent recurrence."""
    return _single_fit(spark, root, DescentSetting("hinge", reg_type, reg_param))


def linear_specs(learner_specs: DataFrame, preset: str) -> list:
    """The logistic and SVM base settings of a preset, in position order: (spec_id, family, setting)."""
    rows = (
        learner_specs.filter(
            (F.col("preset") == preset) & (F.col("level") == "base") & F.col("family").isin("logistic", "svm")
        )
        .orderBy("position")
        .collect()
    )
    out = []
    for r in rows:
        setting = DescentSetting(
            "logistic" if r["family"] == "logistic" else "hinge",
            r["reg_type"] or "none",
            float(r["reg_param"] or 0.0),
            int(r["iterations"] or 100),
            0.001,
        )
        out.append((int(r["spec_id"]), r["family"], setting))
    return out


def regularization_sweep(spark: SparkSession, root: str, preset: str = "binary_compact") -> DataFrame:
    """All logistic and SVM penalty settings of a preset on every binary data set; every model is kept."""
    t = Tables(spark, root)
    widths = binary_widths(t.datasets)
    specs = linear_specs(t.learner_specs, preset)
    train = training_rows(usable_points(t.points, t.datasets))
    plan = [(g, s) for g in sorted(widths) for (_, _, s) in specs]
    spec_of = [spec for g in sorted(widths) for spec in specs]
    fits = fit_descent(train, plan, widths)
    rows = [
        (
            r.group,
            spec_of[r.setting_index][0],
            spec_of[r.setting_index][1],
            r.setting.reg_type,
            r.setting.reg_param,
            [float(x) for x in r.weights],
            r.steps,
        )
        for r in fits
    ]
    schema = T.StructType(
        [
            T.StructField("dataset_id", T.LongType()),
            T.StructField("spec_id", T.LongType()),
            T.StructField("family", T.StringType()),
            T.StructField("reg_type", T.StringType()),
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("steps", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def gd_convergence_trace(spark: SparkSession, root: str, reg_param: float = 0.01, steps: int = 100) -> DataFrame:
    """Per binary data set and step: training log loss after the step, weight change, and the stop test."""
    t = Tables(spark, root)
    widths = binary_widths(t.datasets)
    train = training_rows(usable_points(t.points, t.datasets))
    setting = DescentSetting("logistic", "l2", reg_param, steps, 0.001)
    fits = fit_descent(train, [(g, setting) for g in sorted(widths)], widths, trace=True)
    rows = [(r.group, s["step"], s.get("loss"), s["change"], s["would_stop"]) for r in fits for s in r.trace]
    schema = T.StructType(
        [
            T.StructField("dataset_id", T.LongType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("change", T.DoubleType()),
            T.StructField("would_stop", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def training_error_logistic(spark: SparkSession, root: str, reg_param: float = 0.01) -> DataFrame:
    """Default logistic fit per binary data set, scored on its own training rows."""
    t = Tables(spark, root)
    weights = _single_fit(spark, root, DescentSetting("logistic", "l2", reg_param)).select("dataset_id", "weights")
    train = training_rows(usable_points(t.points, t.datasets))
    scored = score_with(train, weights)
    return scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") != F.col("label")).alias("wrong")
    ).withColumn("error", ratio("wrong", "n"))


def evaluation_report(scored: DataFrame, group_col: str = "dataset_id") -> DataFrame:
    """Test report per group: n, wrong, error, confusion counts, precision, recall and F1."""
    cell = binary_outcome("label", "prediction")
    counts = scored.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") != F.col("label")).alias("wrong"),
        F.count_if(cell == "TP").alias("tp"),
        F.count_if(cell == "FP").alias("fp"),
        F.count_if(cell == "TN").alias("tn"),
        F.count_if(cell == "FN").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        group_col, "n", "wrong", ratio("wrong", "n").alias("error"), "tp", "fp", "tn", "fn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def evaluate_logistic_report(spark: SparkSession, root: str, reg_param: float = 1.0) -> DataFrame:
    """Logistic fit with an L2 penalty (default 1) per binary data set, reported on its test rows."""
    t = Tables(spark, root)
    weights = _single_fit(spark, root, DescentSetting("logistic", "l2", reg_param), keep_empty=True).select("dataset_id", "weights")
    test = usable_points(t.points, t.datasets).filter(F.col("split") == "test")
    return evaluation_report(score_with(test, weights))


def _predict_all(points: DataFrame, weight_sets: DataFrame) -> DataFrame:
    """Add ``meta``: one predicted class per weight vector of the point's data set, in order."""
    joined = points.join(weight_sets, "dataset_id", "inner")
    return joined.withColumn(
        "meta", F.transform("weight_sets", lambda w: sign_class(dot(F.col("features"), w)))
    )


def linear_stack_holdout(spark: SparkSession, root: str, dataset_id: int = 1003, steps: int = 20) -> DataFrame:
    """Three linear models stacked under a linear SVM on one binary data set: weights and test counts.

    Base models: logistic L2 0.01, logistic L1 0.1 and SVM L2 0.01; second
    level: SVM L2 0.01 on their predicted classes.  Every fit runs ``steps``
    steps with no early stop.
    """
    t = Tables(spark, root)
    widths = {g: w for g, w in binary_widths(t.datasets).items() if g == dataset_id}
    usable = usable_points(t.points.filter(F.col("dataset_id") == F.lit(dataset_id)), t.datasets)
    base = [
        DescentSetting("logistic", "l2", 0.01, steps, None),
        DescentSetting("logistic", "l1", 0.1, steps, None),
        DescentSetting("hinge", "l2", 0.01, steps, None),
    ]
    fits = sorted(fit_descent(training_rows(usable), [(dataset_id, s) for s in base], widths), key=lambda r: r.setting_index)
    weight_sets = spark.createDataFrame(
        [(dataset_id, [[float(x) for x in r.weights] for r in fits])],
        "dataset_id bigint, weight_sets array<array<double>>",
    )
    meta_rows = _predict_all(usable, weight_sets).select("dataset_id", "row_id", "split", "label", "meta").persist()
    try:
        top = fit_descent(
            training_rows(meta_rows),
            [(dataset_id, DescentSetting("hinge", "l2", 0.01, steps, None))],
            {dataset_id: len(base)},
            features_col="meta",
        )
        w2 = [float(x) for x in top[0].weights] if top else [0.0] * len(base)
        scored = meta_rows.filter(F.col("split") == "test").withColumn(
            "prediction", sign_class(dot(F.col("meta"), F.array(*[F.lit(x) for x in w2])))
        )
        counts = scored.agg(
            *[F.count_if(binary_outcome("label", "prediction") == c).alias(c.lower()) for c in ("TP", "FP", "TN", "FN")]
        ).first()
        return spark.createDataFrame(
            [(w2[0], w2[1], w2[2], counts["tp"], counts["fp"], counts["tn"], counts["fn"])],
            "w1 double, w2 double, w3 double, tp bigint, fp bigint, tn bigint, fn bigint",
        )
    finally:
        meta_rows.unpersist()
