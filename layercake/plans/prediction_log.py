"""Jobs over the prediction log: current rows, errors, confusion counts, meta tables.

Each job takes ``(spark, root)`` -- ``root`` is a folder of Parquet tables --
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same answers
in plain SQL over tables registered under their own names; the tests run them
on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.operators import evaluation as ev
from layercake.operators import meta, reshape
from layercake.operators.current import chosen_predictions, current_predictions
from layercake.sources.tables import Tables

# The current row of every prediction_id: its latest-arrived delivery.
CURRENT_SQL = """
cur AS (SELECT * FROM predictions
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY arrived_at DESC) = 1)
"""

# The chosen current row per (model_id, row_id): latest scored_at, then latest arrived_at.
CHOSEN_SQL = CURRENT_SQL + """,
chosen AS (SELECT * FROM cur
           QUALIFY row_number() OVER (PARTITION BY model_id, row_id ORDER BY scored_at DESC, arrived_at DESC) = 1),
long AS (SELECT c.row_id, c.model_id, p.dataset_id, p.split, p.label, c.prediction
         FROM chosen c JOIN points p USING (row_id))
"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_predictions(Tables(spark, root).predictions)


def _default_run(current: DataFrame) -> int:
    """The smallest run_id of the log: the run a report uses when none is named."""
    return current.agg(F.min("run_id")).first()[0]


def misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current predictions whose predicted class differs from the label."""
    return ev.misclassified(_current(spark, root))


MISCLASSIFIED_ROWS_SQL = "WITH " + CURRENT_SQL + """
SELECT prediction_id, model_id, row_id, label, prediction FROM cur
WHERE prediction IS NOT NULL AND prediction <> label
"""


def correctly_classified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current predictions whose predicted class equals the label."""
    return ev.correctly_classified(_current(spark, root))


CORRECTLY_CLASSIFIED_ROWS_SQL = "WITH " + CURRENT_SQL + """
SELECT prediction_id, model_id, row_id, label FROM cur WHERE prediction = label
"""


def binary_outcome(spark: SparkSession, root: str) -> DataFrame:
    """TP / FP / TN / FN cell of each current prediction of a binary model."""
    t = Tables(spark, root)
    return ev.binary_outcomes(current_predictions(t.predictions), t.models)


BINARY_OUTCOME_SQL = "WITH " + CURRENT_SQL + """
SELECT prediction_id, c.model_id,
       CASE WHEN label = 1 AND prediction = 1 THEN 'TP'
            WHEN label = 1 AND prediction IN (0, -1) THEN 'FN'
            WHEN label IN (0, -1) AND prediction = 1 THEN 'FP'
            WHEN label IN (0, -1) AND prediction IN (0, -1) THEN 'TN' END AS outcome
FROM cur c JOIN models m ON m.model_id = c.model_id AND m.num_classes = 2
"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals of true and false positives and negatives per binary model."""
    t = Tables(spark, root)
    return ev.confusion_counts(current_predictions(t.predictions), t.models)


CONFUSION_COUNTS_SQL = "WITH " + CURRENT_SQL + """,
cells AS (
  SELECT c.model_id,
         CASE WHEN label = 1 AND prediction = 1 THEN 'TP'
              WHEN label = 1 AND prediction IN (0, -1) THEN 'FN'
              WHEN label IN (0, -1) AND prediction = 1 THEN 'FP'
              WHEN label IN (0, -1) AND prediction IN (0, -1) THEN 'TN' END AS cell
  FROM cur c JOIN models m ON m.model_id = c.model_id AND m.num_classes = 2)
SELECT model_id,
       count(*) FILTER (WHERE cell = 'TP')::BIGINT AS tp, count(*) FILTER (WHERE cell = 'FP')::BIGINT AS fp,
       count(*) FILTER (WHERE cell = 'TN')::BIGINT AS tn, count(*) FILTER (WHERE cell = 'FN')::BIGINT AS fn
FROM cells GROUP BY model_id
"""


def binary_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and confusion error per binary model."""
    return ev.binary_report(confusion_counts(spark, root))


BINARY_METRICS_REPORT_SQL = "WITH counts AS (" + CONFUSION_COUNTS_SQL + """)
SELECT model_id,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (fp + fn) / (tp + fp + tn + fn) END AS confusion_error
FROM counts
"""


def error_counts(spark: SparkSession, root: str) -> DataFrame:
    """All and wrong current predictions per model and split."""
    t = Tables(spark, root)
    return ev.error_counts(current_predictions(t.predictions), t.points)


ERROR_COUNTS_SQL = "WITH " + CURRENT_SQL + """
SELECT model_id, p.split, count(*)::BIGINT AS rows, count(*) FILTER (WHERE prediction <> c.label)::BIGINT AS wrong
FROM cur c JOIN points p USING (row_id) WHERE prediction IS NOT NULL GROUP BY model_id, p.split
"""


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of wrong predictions per model on test and on training rows."""
    return ev.error_rates(error_counts(spark, root))


ERROR_RATE_SQL = "WITH " + CURRENT_SQL + """
SELECT model_id, p.split, (count(*) FILTER (WHERE prediction <> c.label)) / count(*) AS error
FROM cur c JOIN points p USING (row_id) WHERE prediction IS NOT NULL GROUP BY model_id, p.split
"""


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct current predictions per model."""
    return ev.accuracy(_current(spark, root))


ACCURACY_SQL = "WITH " + CURRENT_SQL + """
SELECT model_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM cur WHERE prediction IS NOT NULL GROUP BY model_id
"""


def multiclass_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts per model, true label and predicted class."""
    return ev.confusion_matrix(_current(spark, root))


MULTICLASS_CONFUSION_MATRIX_SQL = "WITH " + CURRENT_SQL + """
SELECT model_id, label, prediction, count(*)::BIGINT AS rows FROM cur
WHERE prediction IS NOT NULL GROUP BY ALL
"""


def per_class_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """One-versus-rest precision, recall and F1 of every class of every model."""
    t = Tables(spark, root)
    return ev.per_class_report(current_predictions(t.predictions), t.models)


PER_CLASS_PRECISION_RECALL_SQL = "WITH " + CURRENT_SQL + """,
classes AS (SELECT model_id, unnest(range(num_classes))::DOUBLE AS class_label FROM models),
counts AS (
  SELECT k.model_id, k.class_label,
         count(c.prediction_id) FILTER (WHERE c.label = k.class_label AND c.prediction = k.class_label)::BIGINT AS tp,
         count(c.prediction_id) FILTER (WHERE c.label <> k.class_label AND c.prediction = k.class_label)::BIGINT AS fp,
         count(c.prediction_id) FILTER (WHERE c.label = k.class_label AND c.prediction <> k.class_label)::BIGINT AS fn
  FROM classes k LEFT JOIN (SELECT * FROM cur WHERE prediction IS NOT NULL) c ON c.model_id = k.model_id
  GROUP BY k.model_id, k.class_label)
SELECT model_id, class_label, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM counts
"""


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each data set's models ranked by test error of their current predictions."""
    t = Tables(spark, root)
    return ev.leaderboard(current_predictions(t.predictions), t.points, t.models)


MODEL_LEADERBOARD_SQL = "WITH " + CURRENT_SQL + """,
per AS (SELECT model_id, count(*)::BIGINT AS test_rows, count(*) FILTER (WHERE prediction <> c.label)::BIGINT AS wrong
        FROM cur c JOIN points p USING (row_id)
        WHERE prediction IS NOT NULL AND p.split = 'test' GROUP BY model_id)
SELECT m.dataset_id, per.model_id, m.family, test_rows, wrong, wrong / test_rows AS error,
       (rank() OVER (PARTITION BY m.dataset_id ORDER BY wrong / test_rows))::INTEGER AS rank
FROM per JOIN models m USING (model_id)
"""


def align_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current predictions aligned with their points' true labels, flagging disagreements."""
    t = Tables(spark, root)
    return ev.align_with_points(current_predictions(t.predictions), t.points)


ALIGN_LABELS_SQL = "WITH " + CURRENT_SQL + """
SELECT prediction_id, model_id, c.row_id, c.label AS logged_label, p.label AS true_label,
       p.row_id IS NOT NULL AS matched,
       CASE WHEN p.row_id IS NULL THEN NULL ELSE c.label = p.label END AS label_agrees,
       CASE WHEN p.row_id IS NULL OR c.prediction IS NULL THEN NULL ELSE c.prediction = p.label END AS correct
FROM cur c LEFT JOIN points p ON p.row_id = c.row_id
"""


def append_prediction(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's predictions attached to the points it scored; fails on repeated or unmatched row_ids.

    Without ``run_id`` the smallest run of the log is used.
    """
    t = Tables(spark, root)
    cur = current_predictions(t.predictions)
    run = _default_run(cur) if run_id is None else run_id
    return reshape.attach_run_predictions(cur.filter(F.col("run_id") == F.lit(run)), t.points)


APPEND_PREDICTION_SQL = "WITH " + CURRENT_SQL + """
SELECT c.row_id, p.split, p.label, c.prediction
FROM cur c JOIN points p USING (row_id)
WHERE c.run_id = (SELECT min(run_id) FROM predictions)
"""


def merged_current_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every prediction_id, all columns unchanged."""
    return _current(spark, root)


def meta_table_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per (point, model) with the model's chosen current prediction."""
    t = Tables(spark, root)
    return meta.meta_long(chosen_predictions(current_predictions(t.predictions)), t.points)


META_TABLE_LONG_SQL = "WITH " + CHOSEN_SQL + """
SELECT row_id, model_id, dataset_id, split, label, prediction FROM long
"""


def one_hot_meta_features(spark: SparkSession, root: str) -> DataFrame:
    """Each model's predicted class as one-hot meta features."""
    t = Tables(spark, root)
    return meta.one_hot_long(meta_table_long(spark, root), t.models)


ONE_HOT_META_FEATURES_SQL = "WITH " + CHOSEN_SQL + """
SELECT l.row_id, l.model_id,
       list_transform(range(m.num_classes), lambda k: CASE WHEN l.prediction = k THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM long l JOIN models m USING (model_id)
"""


def majority_vote_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """All models of a point combined by hard majority vote over their current predictions."""
    return meta.majority_vote(meta_table_long(spark, root))


MAJORITY_VOTE_ENSEMBLE_SQL = "WITH " + CHOSEN_SQL + """,
votes AS (SELECT row_id, any_value(label) AS label, prediction, count(*) AS n FROM long
          WHERE prediction IS NOT NULL GROUP BY row_id, prediction)
SELECT row_id, any_value(label) AS label, arg_max(prediction, n * 1e6 - prediction) AS vote,
       sum(n)::BIGINT AS voters, max(n)::BIGINT AS agree
FROM votes GROUP BY row_id
"""


def base_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise share of points on which two models of a data set agree."""
    t = Tables(spark, root)
    return meta.pairwise_agreement(meta_table_long(spark, root), t.models)


BASE_MODEL_AGREEMENT_SQL = "WITH " + CHOSEN_SQL + """,
lm AS (SELECT l.row_id, l.model_id, l.prediction, m.dataset_id AS mds FROM long l JOIN models m USING (model_id))
SELECT a.mds AS dataset_id, a.model_id AS model_a, b.model_id AS model_b,
       count(*)::BIGINT AS common, count(*) FILTER (WHERE a.prediction = b.prediction)::BIGINT AS agree,
       (count(*) FILTER (WHERE a.prediction = b.prediction)) / count(*) AS agreement
FROM lm a JOIN lm b ON a.row_id = b.row_id AND a.mds = b.mds AND a.model_id < b.model_id
WHERE a.prediction IS NOT NULL AND b.prediction IS NOT NULL
GROUP BY ALL
"""


def constant_meta_columns(spark: SparkSession, root: str) -> DataFrame:
    """Models whose current predictions are all one class: meta columns that carry no information."""
    return ev.constant_models(current_predictions(Tables(spark, root).predictions))


CONSTANT_META_COLUMNS_SQL = "WITH " + CURRENT_SQL + """
SELECT model_id, min(prediction) AS value, count(*) AS rows FROM cur WHERE prediction IS NOT NULL
GROUP BY model_id HAVING min(prediction) = max(prediction)
"""


def reshape_blocks(spark: SparkSession, root: str, run_id: int | None = None, block_size: int = 47) -> DataFrame:
    """One run's predictions, in (row_id, prediction_id) order, regrouped into blocks of ``block_size``.

    Without ``run_id`` the smallest run of the log is used.
    """
    cur = _current(spark, root)
    run = _default_run(cur) if run_id is None else run_id
    rows = cur.filter(F.col("run_id") == F.lit(run))
    return reshape.reshape_blocks(rows, ["row_id", "prediction_id"], "prediction", block_size)


RESHAPE_BLOCKS_SQL = "WITH " + CURRENT_SQL + """,
ordered AS (SELECT prediction, row_number() OVER (ORDER BY row_id, prediction_id) - 1 AS ordinal
            FROM cur WHERE run_id = (SELECT min(run_id) FROM predictions))
SELECT (ordinal // 47)::BIGINT AS block, list(prediction ORDER BY ordinal) AS "values"
FROM ordered GROUP BY 1
"""


def sort_within_group(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each current prediction within its run by (row_id, prediction_id)."""
    cur = _current(spark, root).select("prediction_id", "run_id", "row_id")
    return reshape.rank_within_group(cur, "run_id", ["row_id", "prediction_id"]).select(
        "prediction_id", "run_id", "row_id", "rank"
    )


SORT_WITHIN_GROUP_SQL = "WITH " + CURRENT_SQL + """
SELECT prediction_id, run_id, row_id,
       row_number() OVER (PARTITION BY run_id ORDER BY row_id, prediction_id)::BIGINT AS rank
FROM cur
"""


def union_predictions(spark: SparkSession, root: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """Two runs' current predictions concatenated with their source number, duplicates kept.

    Without run ids the smallest run is unioned with itself, which shows every row twice.
    """
    cur = _current(spark, root)
    if run_a is None or run_b is None:
        smallest = _default_run(cur)
        run_a = smallest if run_a is None else run_a
        run_b = smallest if run_b is None else run_b
    cols = ["prediction_id", "row_id", "prediction"]
    first = cur.filter(F.col("run_id") == F.lit(run_a)).select(*cols)
    second = cur.filter(F.col("run_id") == F.lit(run_b)).select(*cols)
    return reshape.union_sources(first, second, ["row_id", "prediction_id"]).select("source", *cols)


UNION_PREDICTIONS_SQL = "WITH " + CURRENT_SQL + """,
r AS (SELECT prediction_id, row_id, prediction FROM cur WHERE run_id = (SELECT min(run_id) FROM predictions))
SELECT 1 AS source, * FROM r UNION ALL SELECT 2 AS source, * FROM r
"""


def _store_key(root: str) -> str:
    import hashlib

    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def merge_predictions_current(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the prediction log into a persistent table keyed by prediction_id.

    The latest-arrived delivery of every id wins; identical redeliveries
    collapse, and merging the same input again yields the same table.
    Without ``store`` the table lives below the work folder, one per input.
    """
    from layercake.session import job_dir
    from layercake.sources import stores

    target = store or job_dir(spark, "predictions_current", _store_key(root))
    log = Tables(spark, root).predictions
    return stores.upsert_latest(spark, target, log, "prediction_id", "arrived_at")


MERGE_PREDICTIONS_CURRENT_SQL = "WITH " + CURRENT_SQL + """
SELECT prediction_id, run_id, model_id, row_id, label, prediction, score, scored_at, arrived_at FROM cur
"""


def meta_table_from_predictions(
    spark: SparkSession, root: str, dataset_id: int = 1003, out_dir: str | None = None
) -> DataFrame:
    """Wide meta table of one data set from stored predictions, written by split and read back.

    Columns: row_id, split, label and ``meta`` -- one prediction per model of
    the data set in model_id order (null where a model has none).
    """
    from layercake.sources import stores

    t = Tables(spark, root)
    models = t.models.filter(F.col("dataset_id") == F.lit(dataset_id))
    chosen = chosen_predictions(current_predictions(t.predictions)).join(
        models.select("model_id"), "model_id", "left_semi"
    )
    points = t.points.filter(F.col("dataset_id") == F.lit(dataset_id))
    wide = meta.meta_wide(chosen, points, models)
    out = out_dir or stores.fresh_dir(spark, "meta_table", str(dataset_id))
    wide.write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("row_id", "split", "label", "meta")


META_TABLE_FROM_PREDICTIONS_SQL = "WITH " + CHOSEN_SQL + """,
mm AS (SELECT model_id, row_number() OVER (ORDER BY model_id) AS pos, count(*) OVER () AS width
       FROM models WHERE dataset_id = 1003),
agg AS (SELECT c.row_id, any_value(mm.width) AS width, map_from_entries(list({'k': mm.pos, 'v': c.prediction})) AS m
        FROM chosen c JOIN mm USING (model_id) GROUP BY c.row_id)
SELECT p.row_id, p.split, p.label, list_transform(range(1, width + 1), lambda i: map_extract_value(m, i)) AS meta
FROM agg JOIN points p USING (row_id) WHERE p.dataset_id = 1003
"""


def stack_gain_report(spark: SparkSession, root: str) -> DataFrame:
    """Does combining help?  Per data set: test error of the stored models' majority vote beside the best and worst single model.

    Single-model errors are over each model's current non-null predictions on
    test points; the vote uses every model's chosen prediction per test point
    (ties to the smallest class).  gain = best single error - vote error.
    """
    t = Tables(spark, root)
    board = ev.leaderboard(current_predictions(t.predictions), t.points, t.models)
    singles = board.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("models"), F.min("error").alias("best_error"), F.max("error").alias("worst_error")
    )
    long_rows = meta.meta_long(chosen_predictions(current_predictions(t.predictions)), t.points)
    votes = meta.majority_vote(long_rows.filter(F.col("split") == "test"))
    placed = votes.join(t.points.select("row_id", "dataset_id"), "row_id", "inner")
    vote = placed.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("vote_rows"),
        F.avg((F.col("vote") != F.col("label")).cast("double")).alias("vote_error"),
    )
    return singles.join(vote, "dataset_id", "inner").select(
        "dataset_id", "models", "best_error", "worst_error", "vote_rows", "vote_error",
        (F.col("best_error") - F.col("vote_error")).alias("gain"),
    )


STACK_GAIN_REPORT_SQL = "WITH " + CHOSEN_SQL + """,
per AS (SELECT model_id, (count(*) FILTER (WHERE prediction <> c.label)) / count(*) AS error
        FROM cur c JOIN points p USING (row_id) WHERE prediction IS NOT NULL AND p.split = 'test' GROUP BY model_id),
singles AS (SELECT m.dataset_id, count(*)::BIGINT AS models, min(error) AS best_error, max(error) AS worst_error
            FROM per JOIN models m USING (model_id) GROUP BY m.dataset_id),
votes AS (SELECT row_id, any_value(label) AS label, prediction, count(*) AS n FROM long
          WHERE prediction IS NOT NULL AND split = 'test' GROUP BY row_id, prediction),
best AS (SELECT row_id, any_value(label) AS label, arg_max(prediction, n * 1e6 - prediction) AS vote FROM votes GROUP BY row_id),
vote AS (SELECT p.dataset_id, count(*)::BIGINT AS vote_rows, avg(CASE WHEN vote <> b.label THEN 1.0 ELSE 0.0 END) AS vote_error
         FROM best b JOIN points p USING (row_id) GROUP BY p.dataset_id)
SELECT dataset_id, models, best_error, worst_error, vote_rows, vote_error, best_error - vote_error AS gain
FROM singles JOIN vote USING (dataset_id)
"""


def model_error_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Current-prediction error per model and week of scoring time, with the change from the model's previous week."""
    cur = current_predictions(Tables(spark, root).predictions).filter(F.col("prediction").isNotNull())
    weekly = cur.groupBy("model_id", F.date_trunc("week", "scored_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") != F.col("label")).alias("wrong")
    ).withColumn("error", F.col("wrong") / F.col("rows"))
    previous = F.lag("error").over(Window.partitionBy("model_id").orderBy("week_start"))
    return weekly.withColumn("change", F.col("error") - previous)


MODEL_ERROR_BY_WEEK_SQL = "WITH " + CURRENT_SQL + """,
w AS (SELECT model_id, date_trunc('week', scored_at) AS week_start, count(*)::BIGINT AS rows,
             count(*) FILTER (WHERE prediction <> label)::BIGINT AS wrong
      FROM cur WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT model_id, week_start, rows, wrong, wrong / rows AS error,
       wrong / rows - lag(wrong / rows) OVER (PARTITION BY model_id ORDER BY week_start) AS change
FROM w
"""
