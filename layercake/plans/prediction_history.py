"""What the prediction log says about the past: subtotals, versions, monthly profiles and meta rows without hindsight."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.outcomes import ratio
from layercake.operators.current import chosen_predictions, current_predictions
from layercake.plans.prediction_log import CHOSEN_SQL, CURRENT_SQL
from layercake.sources import stores
from layercake.sources.tables import Tables

HOUR = 3_600_000_000  # microseconds
DISTINCT_BITS = 14  # a distinct count is off by about 0.8 % (one deviation)
QUANTILE_SIZE = 800  # and a quantile by about 0.4 % of the rows


def error_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Error of current predictions by data set, model family and split, with all subtotals and the grand total.

    A column that a row sums over is null. All kinds of rows come from one pass over the log.
    """
    t = Tables(spark, root)
    current = current_predictions(t.predictions.select("prediction_id", "model_id", "row_id", "label", "prediction", "arrived_at"))
    rows = current.where("prediction is not null").select("model_id", "row_id", (F.col("prediction") != F.col("label")).alias("wrong"))
    placed = rows.join(t.models.select("model_id", "dataset_id", "family"), "model_id").join(t.points.select("row_id", "split"), "row_id")
    totals = placed.cube("dataset_id", "family", "split").agg(F.count("*").alias("rows"), F.count_if("wrong").alias("wrong"))
    return totals.withColumn("error", ratio("wrong", "rows"))


ERROR_SUBTOTALS_SQL = "WITH " + CURRENT_SQL + """
SELECT m.dataset_id, m.family, p.split, count(*)::BIGINT AS rows, count(*) FILTER (WHERE c.prediction <> c.label)::BIGINT AS wrong,
       count(*) FILTER (WHERE c.prediction <> c.label) / count(*) AS error
FROM cur c JOIN models m USING (model_id) JOIN points p ON p.row_id = c.row_id
WHERE c.prediction IS NOT NULL GROUP BY CUBE (m.dataset_id, m.family, p.split)
"""


def point_in_time_meta_table(spark: SparkSession, root: str) -> DataFrame:
    """Meta rows of only those predictions that had arrived when a point's label did (its ``ingested_at``).

    ``meta`` has one entry per model of the data set, in model_id order; null where no prediction was known or
    the known one is null. What arrives later never changes a row.
    """
    t = Tables(spark, root)
    owned = t.models.select("model_id", F.col("dataset_id").alias("of_set"))
    points = t.points.select("row_id", "dataset_id", "split", "label", "ingested_at")
    log = t.predictions.select("row_id", "prediction_id", "model_id", "prediction", "scored_at", "arrived_at")
    known = log.join(points.select("row_id", "dataset_id", "ingested_at"), "row_id").where("arrived_at <= ingested_at")
    versions = known.groupBy("row_id", "dataset_id", "prediction_id").agg(
        *[F.max_by(c, "arrived_at").alias(c) for c in ("model_id", "prediction", "scored_at")], F.max("arrived_at").alias("arrived_at")
    )
    own = versions.join(owned, "model_id").where("dataset_id = of_set")
    order = F.struct("scored_at", "arrived_at", "prediction_id")
    chosen = own.groupBy("row_id", "model_id").agg(F.max_by("prediction", order).alias("prediction"))
    found = chosen.groupBy("row_id").agg(F.map_from_entries(F.collect_list(F.struct("model_id", "prediction"))).alias("known"))
    columns = t.models.groupBy("dataset_id").agg(F.sort_array(F.collect_set("model_id")).alias("models"))
    return found.join(points.drop("ingested_at"), "row_id").join(columns, "dataset_id").select(
        "row_id", "dataset_id", "split", "label", F.transform("models", lambda m: F.try_element_at("known", m)).alias("meta")
    )


POINT_IN_TIME_META_TABLE_SQL = """
WITH known AS (SELECT l.*, p.dataset_id FROM predictions l JOIN points p USING (row_id) WHERE l.arrived_at <= p.ingested_at),
versions AS (SELECT DISTINCT ON (row_id, prediction_id) * FROM known ORDER BY row_id, prediction_id, arrived_at DESC),
chosen AS (SELECT DISTINCT ON (v.row_id, v.model_id) v.row_id, v.model_id, v.prediction
           FROM versions v JOIN models m ON m.model_id = v.model_id AND m.dataset_id = v.dataset_id
           ORDER BY v.row_id, v.model_id, v.scored_at DESC, v.arrived_at DESC, v.prediction_id DESC)
SELECT p.row_id, any_value(p.dataset_id) AS dataset_id, any_value(p.split) AS split, any_value(p.label) AS label,
       list(c.prediction ORDER BY m.model_id) AS meta
FROM points p JOIN models m USING (dataset_id) LEFT JOIN chosen c ON c.row_id = p.row_id AND c.model_id = m.model_id
WHERE p.row_id IN (SELECT row_id FROM chosen) GROUP BY p.row_id
"""


def outdated_prediction_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per model and hour, the predictions that stood then but were corrected later, and for how many seconds.

    A delivery stands until the next one of its prediction arrives; it is outdated if it differs from the last.
    """
    log = Tables(spark, root).predictions.select("prediction_id", "model_id", "prediction", "arrived_at")
    versions = log.dropDuplicates(["prediction_id", "arrived_at"]).withColumn("start", F.unix_micros("arrived_at"))
    own = Window.partitionBy("prediction_id").orderBy("arrived_at")
    last = F.last("prediction").over(own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    stood = versions.withColumn("end", F.lead("start").over(own)).withColumn("last", last)
    outdated = stood.where(F.col("end").isNotNull() & ~F.col("prediction").eqNullSafe(F.col("last")))
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    within = F.least(F.col("end"), (F.col("hour") + 1) * HOUR) - F.greatest(F.col("start"), F.col("hour") * HOUR)
    each = outdated.withColumn("hour", F.explode(hours)).groupBy("model_id", "hour", "prediction_id").agg(F.sum(within).alias("micros"))
    return each.groupBy("model_id", "hour").agg(F.count("*").alias("outdated"), (F.sum("micros") / 1e6).alias("seconds")).select(
        "model_id", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "outdated", "seconds"
    )


OUTDATED_PREDICTION_HOURS_SQL = """
WITH versions AS (SELECT DISTINCT ON (prediction_id, arrived_at) * FROM predictions),
stood AS (SELECT *, lead(arrived_at) OVER (PARTITION BY prediction_id ORDER BY arrived_at) AS until,
                 last_value(prediction) OVER (PARTITION BY prediction_id ORDER BY arrived_at
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
          FROM versions),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', arrived_at), until, INTERVAL 1 HOUR)) AS hour
          FROM stood WHERE until IS NOT NULL AND prediction IS DISTINCT FROM final)
SELECT model_id, hour, count(DISTINCT prediction_id)::BIGINT AS outdated,
       sum(epoch_us(least(until, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(arrived_at, hour))) / 1e6 AS seconds
FROM hours WHERE hour < until GROUP BY model_id, hour
"""


def daily_score_profiles(predictions: DataFrame) -> DataFrame:
    """Per model and day, the number of current scores and sketches of their points and values, which can be merged."""
    current = current_predictions(predictions.select("prediction_id", "model_id", "row_id", "score", "scored_at", "arrived_at"))
    scored = current.where(F.col("score").isNotNull() & ~F.isnan("score"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / (24 * HOUR)).cast("int"))
    return scored.groupBy("model_id", day.alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("row_id", DISTINCT_BITS).alias("points"),
        F.kll_sketch_agg_double("score", QUANTILE_SIZE).alias("scores"),
    )


def monthly_profiles(daily: DataFrame) -> DataFrame:
    """Months merged from stored days: rows, distinct points, and the 10 %, 50 % and 90 % quantiles of the scores."""
    months = daily.groupBy("model_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("points")).alias("distinct_points"),
        F.kll_merge_agg_double("scores", QUANTILE_SIZE).alias("scores"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("scores", F.lit(p)).alias(f"q{round(100 * p)}") for p in (0.1, 0.5, 0.9)]
    return months.select("model_id", "month", "rows", "distinct_points", *quantiles)


def monthly_score_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each model's scores per month, from daily profiles that are stored first."""
    return monthly_profiles(stores.saved(spark, daily_score_profiles(Tables(spark, root).predictions), "daily_score_profiles"))


def sign_test(fewer: int, differing: int) -> float:
    """Twice the chance of at most ``fewer`` heads in so many throws of a fair coin; 1 at most, 0 below 1e-12."""
    term = math.exp(math.lgamma(differing + 1) - math.lgamma(fewer + 1) - math.lgamma(differing - fewer + 1) - differing * math.log(2))
    total = 0.0
    for heads in range(fewer, -1, -1):  # terms shrink, faster and faster
        total += term
        if term < 1e-17 * total:
            break
        term *= heads / (differing - heads + 1)
    return 0.0 if 2 * total < 1e-12 else min(1.0, 2 * total)


def shadow_model_review(spark: SparkSession, root: str) -> DataFrame:
    """Each shadow model beside each active model of its data set, on the test points that both have predicted.

    ``p_value`` says how likely a difference like this one is by chance (sign test).
    """
    t = Tables(spark, root)
    log = t.predictions.select("prediction_id", "model_id", "row_id", "prediction", "scored_at", "arrived_at")
    chosen = chosen_predictions(current_predictions(log)).where("prediction is not null")
    models = t.models.where(F.col("status").isin("shadow", "active")).select("model_id", "dataset_id", "status")
    test = t.points.where("split = 'test'").select("row_id", "dataset_id", "label")
    right = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).alias("right")
    scored = chosen.join(models, "model_id").join(test, ["row_id", "dataset_id"]).select("row_id", "dataset_id", "model_id", "status", right)
    # A point has few models, so its predictions meet inside one row.
    each = F.collect_set(F.struct("model_id", "status", "right"))
    points = scored.groupBy("dataset_id", "row_id").agg(each.alias("all"))
    shadows = points.select("dataset_id", "all", F.explode(F.filter("all", lambda m: m["status"] == "shadow")).alias("s"))
    pairs = shadows.select("dataset_id", "s", F.explode(F.filter("all", lambda m: m["status"] == "active")).alias("a"))
    s, a = F.col("s.right"), F.col("a.right")
    counts = pairs.groupBy("dataset_id", F.col("s.model_id").alias("shadow_id"), F.col("a.model_id").alias("active_id")).agg(
        F.count("*").alias("common"), F.count_if(s & a).alias("both_right"), F.count_if(s & ~a).alias("shadow_only"),
        F.count_if(~s & a).alias("active_only"), F.count_if(~s & ~a).alias("both_wrong"),
    )

    def chance(fewer: pa.Array, differing: pa.Array) -> pa.Array:
        return pa.array([sign_test(k, n) for k, n in zip(fewer.to_pylist(), differing.to_pylist())], pa.float64())

    chance.__annotations__ = {"fewer": pa.Array, "differing": pa.Array, "return": pa.Array}
    p_value = F.arrow_udf(chance, "double")(F.least("shadow_only", "active_only"), F.col("shadow_only") + F.col("active_only"))
    return counts.withColumn("p_value", p_value)


SHADOW_MODEL_REVIEW_SQL = "WITH " + CHOSEN_SQL + """,
scored AS (SELECT m.dataset_id, m.model_id, m.status, l.row_id, l.prediction IS NOT DISTINCT FROM p.label AS ok
           FROM long l JOIN models m USING (model_id) JOIN points p ON p.row_id = l.row_id AND p.dataset_id = m.dataset_id
           WHERE p.split = 'test' AND l.prediction IS NOT NULL)
SELECT s.dataset_id, s.model_id AS shadow_id, a.model_id AS active_id, count(*)::BIGINT AS common,
       count(*) FILTER (WHERE s.ok AND a.ok)::BIGINT AS both_right, count(*) FILTER (WHERE s.ok AND NOT a.ok)::BIGINT AS shadow_only,
       count(*) FILTER (WHERE NOT s.ok AND a.ok)::BIGINT AS active_only, count(*) FILTER (WHERE NOT s.ok AND NOT a.ok)::BIGINT AS both_wrong
FROM scored s JOIN scored a ON a.row_id = s.row_id AND a.dataset_id = s.dataset_id
WHERE s.status = 'shadow' AND a.status = 'active' GROUP BY ALL
"""
