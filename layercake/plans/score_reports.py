"""How good the logged scores are: ranking quality, best threshold and calibration of stored models.

Scores are first counted per model and distinct value, which merges ties and redeliveries inside each task.
Ranks then come from running sums over buckets of the score, so a model that owns a large share of the log is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.outcomes import is_negative, is_positive, ratio
from layercake.operators.current import current_predictions
from layercake.operators.ordinal import with_sums_before
from layercake.plans.prediction_log import CURRENT_SQL
from layercake.sources import stores
from layercake.sources.tables import Tables


def _score_counts(spark: SparkSession, predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Positives and negatives per model and score, with those of the model's smaller scores (``*_before``)."""
    current = current_predictions(predictions.select("prediction_id", "model_id", "label", "score", "arrived_at"))
    judged = current.where(F.col("score").isNotNull() & ~F.isnan("score") & (is_positive("label") | is_negative("label")))
    counts = judged.join(models.select("model_id"), "model_id", "left_semi").groupBy("model_id", "score").agg(
        F.count_if(is_positive("label")).alias("positives"), F.count_if(is_negative("label")).alias("negatives")
    )
    return with_sums_before(stores.saved(spark, counts, "score_counts"), ["model_id"], "score", ["positives", "negatives"])


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("model_id").agg(F.sum("positives").alias("p"), F.sum("negatives").alias("n"))


def best_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Per binary model: area under the ROC curve of its logged scores, and the threshold with the best F1."""
    t = Tables(spark, root)
    counts = _score_counts(spark, t.predictions, t.models.where(F.col("num_classes") == 2))
    tp, fp = F.col("p") - F.col("positives_before"), F.col("n") - F.col("negatives_before")
    f1 = F.when(F.col("p") > 0, ratio(2 * tp, tp + fp + F.col("p")))
    won = F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    best = counts.join(_totals(counts), "model_id", "inner").groupBy("model_id").agg(
        F.first("p").alias("positives"), F.first("n").alias("negatives"), F.sum(won).alias("won"),
        F.max(F.when(f1.isNotNull(), F.struct(f1.alias("f1"), F.col("score").alias("threshold")))).alias("best"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return best.select("model_id", "positives", "negatives", ratio("won", pairs).alias("auc"), "best.threshold", "best.f1")


JUDGED_SQL = "WITH " + CURRENT_SQL + """,
judged AS (SELECT c.model_id, c.score, (c.label = 1)::INTEGER AS pos, m.family, m.num_classes
           FROM cur c JOIN models m USING (model_id)
           WHERE c.score IS NOT NULL AND NOT isnan(c.score) AND c.label IN (1, 0, -1))
"""

BEST_THRESHOLD_REPORT_SQL = JUDGED_SQL + """,
counted AS (SELECT model_id, score, sum(pos) AS p, sum(1 - pos) AS n FROM judged WHERE num_classes = 2 GROUP BY ALL),
run AS (SELECT *, sum(p) OVER up AS tp, sum(n) OVER up AS fp, sum(p) OVER (PARTITION BY model_id) AS all_p
        FROM counted WINDOW up AS (PARTITION BY model_id ORDER BY score DESC))
SELECT model_id, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (tp - p / 2)) / (sum(p) * sum(n)) END AS auc,
       CASE WHEN sum(p) > 0 THEN arg_max(score, {'f1': 2 * tp / (tp + fp + all_p), 'score': score}) END AS threshold,
       CASE WHEN sum(p) > 0 THEN max(2 * tp / (tp + fp + all_p)) END AS f1
FROM run GROUP BY model_id
"""


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Per logistic model and decile of its logged scores: rows, score range and observed share of positives."""
    t = Tables(spark, root)
    counts = _score_counts(spark, t.predictions, t.models.where(F.col("family") == "logistic"))
    placed = counts.join(_totals(counts), "model_id", "inner").withColumn(
        "decile", F.expr("1 + (10 * (positives_before + negatives_before)) div (p + n)").cast("int")
    )
    return placed.groupBy("model_id", "decile").agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("rows"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.sum("positives").alias("positives"),
    ).withColumn("positive_share", ratio("positives", "rows"))


CALIBRATION_REPORT_SQL = JUDGED_SQL + """,
placed AS (SELECT *, (1 + (10 * (rank() OVER (PARTITION BY model_id ORDER BY score) - 1))
                          // count(*) OVER (PARTITION BY model_id))::INTEGER AS decile
           FROM judged WHERE family = 'logistic')
SELECT model_id, decile, count(*) AS rows, min(score) AS min_score, max(score) AS max_score,
       sum(pos)::BIGINT AS positives, sum(pos) / count(*) AS positive_share
FROM placed GROUP BY model_id, decile
"""
