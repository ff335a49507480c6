"""Structured Streaming jobs over arriving point lines, points and predictions.

Each job reads a table as a file stream, keeps its progress in a checkpoint
folder and writes to a sink whose output survives restarts:

* ``streaming_score_points``      -- stream-static join with stored linear
  models, append-only Parquet sink.
* ``ingest_point_lines_stream``   -- parse and quarantine each micro-batch,
  add only line_ids not yet stored (idempotent upsert).
* ``streaming_confusion_counts``  -- per-prediction state turns corrections
  into cell moves; changed models' totals are emitted each micro-batch.
* ``streaming_hourly_error``      -- hourly error windows with a six-hour
  watermark on scored_at, applied row by row in arrival order, with the
  window and per-prediction state kept in checkpointed tables.
* ``streaming_label_feedback``    -- stream-stream join of predictions with
  labels that arrive up to a week later, state bounded by watermarks.

The job functions run the stream until everything available is processed
(``availableNow``) and return the sink's table.  Stream and checkpoint
folders are named after the input, so calling a job again resumes where it
stopped instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.outcomes import binary_outcome, ratio
from layercake.functions.vectors import dot, sign_class, usable_features
from layercake.operators import model_store as ms
from layercake.operators.current import current_predictions
from layercake.operators.ordinal import with_max_before
from layercake.plans.ingest import DENSE_COLUMNS
from layercake.session import job_dir
from layercake.sources import text_points as tp
from layercake.sources.tables import read_table, table_path
from layercake.streaming import state_tables as stt

SIX_HOURS_US = 6 * 3600 * 1_000_000
HOUR_US = 3600 * 1_000_000


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``root`` read as a file stream (new files landing there are picked up)."""
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(table_path(root, name) + "*")


def _state_dir(spark: SparkSession, job: str, root: str) -> str:
    return job_dir(spark, "streams", job, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- scoring


def score_points_stream(points: DataFrame, linear_models: DataFrame) -> DataFrame:
    """Margins and classes of arriving points under every stored linear model of their data set."""
    joined = points.select("row_id", "dataset_id", "features").join(linear_models, "dataset_id", "inner")
    ok = usable_features("features", F.size("weights"))
    margin = F.when(ok, dot("features", "weights") + F.col("intercept"))
    return joined.select("model_id", "row_id", margin.alias("margin")).withColumn("prediction", sign_class("margin"))


def streaming_score_points(spark: SparkSession, root: str, state_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Score newly ingested points with every stored linear model as they arrive (append-only sink)."""
    base = state_dir or _state_dir(spark, "score_points", root)
    linear = ms.linear_models(read_table(spark, root, "models"), read_table(spark, root, "model_weights"))
    scored = score_points_stream(stream_table(spark, root, "points", files_per_trigger), linear)
    query = (
        scored.writeStream.format("parquet")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{base}/out").select("model_id", "row_id", "margin", "prediction")


# ---------------------------------------------------------------- ingest

POINT_SCHEMA = "line_id bigint, dataset_id bigint, file_path string, line_no bigint, split string, label double, features array<double>"
QUARANTINE_SCHEMA = "line_id bigint, dataset_id bigint, file_path string, line_no bigint, reason string, line string"


def ingest_batch(spark: SparkSession, datasets: DataFrame, target: str, quarantine: str):
    """The ``foreachBatch`` body: parse, then add only line_ids that no earlier batch stored."""

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = tp.parse_dense(batch, datasets).persist()
        try:
            good = parsed.filter(F.col("reason").isNull()).select(*DENSE_COLUMNS)
            stored = stt.read_batches(spark, target, POINT_SCHEMA, before=batch_id).select("line_id")
            stt.write_batch(good.join(stored, "line_id", "left_anti"), target, batch_id)
            bad = parsed.filter(F.col("reason").isNotNull()).select(
                "line_id", "dataset_id", "file_path", "line_no", "reason", "line"
            )
            seen = stt.read_batches(spark, quarantine, QUARANTINE_SCHEMA, before=batch_id).select("line_id")
            stt.write_batch(bad.join(seen, "line_id", "left_anti"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return run


def start_ingest(spark: SparkSession, lines: DataFrame, datasets: DataFrame, base: str, available_now: bool = True):
    """Start the ingest stream of ``lines`` into ``base``/points with checkpoint ``base``/checkpoint."""
    writer = lines.writeStream.foreachBatch(ingest_batch(spark, datasets, f"{base}/points", f"{base}/quarantine"))
    writer = writer.option("checkpointLocation", f"{base}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_points(spark: SparkSession, base: str) -> DataFrame:
    """The typed points store written by the ingest stream (one row per line_id)."""
    return stt.read_batches(spark, f"{base}/points", POINT_SCHEMA).drop("batch_id")


def ingest_point_lines_stream(spark: SparkSession, root: str, state_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Continuously ingest landed dense lines into the typed points store; restarts lose and repeat nothing."""
    base = state_dir or _state_dir(spark, "ingest_point_lines", root)
    datasets = read_table(spark, root, "datasets")
    _run(start_ingest(spark, stream_table(spark, root, "point_lines", files_per_trigger), datasets, base))
    return stored_points(spark, base)


# ---------------------------------------------------------------- confusion counts

CELLS = ("TP", "FP", "TN", "FN")
CELL_STATE_SCHEMA = "prediction_id bigint, arrived bigint, model_id bigint, cell int"
TOTALS_SCHEMA = "model_id bigint, tp bigint, fp bigint, tn bigint, fn bigint"


def _cell_code() -> "F.Column":
    """The confusion cell as 0..3 (TP, FP, TN, FN) or null, a fixed-width value for hash aggregation."""
    cell = binary_outcome("label", "prediction")
    code = None
    for i, name in enumerate(CELLS):
        code = F.when(cell == name, F.lit(i)) if code is None else code.when(cell == name, F.lit(i))
    return code


def _cell_counts(code: str, sign: int) -> list:
    return [(F.when(F.col(code) == i, F.lit(sign)).otherwise(F.lit(0))).alias(name.lower()) for i, name in enumerate(CELLS)]


def confusion_batch(spark: SparkSession, base: str, binary_models: DataFrame):
    """The ``foreachBatch`` body of the confusion-count stream.

    Per prediction_id the latest-arrived row is kept (state table ``cells``);
    a newer row moves the id from its old cell to its new one, an older or
    identical one changes nothing.  The changed models' new totals are
    written to ``totals`` -- the updates the stream emits.  Everything is a
    hash aggregation or join on the JVM side.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(binary_models, "model_id", "left_semi").select(
            "prediction_id", "model_id", F.unix_micros("arrived_at").alias("arrived"), _cell_code().alias("cell")
        )
        latest = rows.groupBy("prediction_id").agg(
            F.max("arrived").alias("arrived"),
            F.max_by("model_id", "arrived").alias("model_id"),
            F.max_by("cell", "arrived").alias("cell"),
        ).persist()
        try:
            history = stt.read_batches(spark, f"{base}/cells", CELL_STATE_SCHEMA, before=batch_id)
            history = history.join(latest.select("prediction_id"), "prediction_id", "left_semi")
            old = history.groupBy("prediction_id").agg(
                *[F.max_by(c, "batch_id").alias("old_" + c) for c in ("arrived", "model_id", "cell")]
            )
            pairs = latest.join(old, "prediction_id", "left")
            changed = pairs.filter(F.col("old_arrived").isNull() | (F.col("arrived") > F.col("old_arrived"))).persist()
            try:
                plus = changed.select("model_id", *_cell_counts("cell", 1))
                minus = changed.filter(F.col("old_arrived").isNotNull()).select(
                    F.col("old_model_id").alias("model_id"), *_cell_counts("old_cell", -1)
                )
                deltas = plus.unionByName(minus).groupBy("model_id").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")])
                before = latest_counts(spark, f"{base}/totals", before=batch_id)
                totals = deltas.join(before, "model_id", "left").select(
                    "model_id",
                    *[(F.col(c) + F.coalesce(F.col("prev_" + c), F.lit(0))).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
                )
                stt.write_batch(totals, f"{base}/totals", batch_id)
                stt.write_batch(changed.select("prediction_id", "arrived", "model_id", "cell"), f"{base}/cells", batch_id)
            finally:
                changed.unpersist()
        finally:
            latest.unpersist()

    return run


def latest_counts(spark: SparkSession, totals: str, before: int | None = None, prefix: str = "prev_") -> DataFrame:
    """The last written totals of every model (columns prefixed with ``prefix``)."""
    rows = stt.read_batches(spark, totals, TOTALS_SCHEMA, before=before)
    return rows.groupBy("model_id").agg(*[F.max_by(c, "batch_id").alias(prefix + c) for c in ("tp", "fp", "tn", "fn")])


def streaming_confusion_counts(spark: SparkSession, root: str, state_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Confusion counts per binary model maintained over the arriving prediction log."""
    base = state_dir or _state_dir(spark, "confusion_counts", root)
    binary = read_table(spark, root, "models").filter(F.col("num_classes") == 2).select("model_id")
    query = (
        stream_table(spark, root, "predictions", files_per_trigger)
        .writeStream.foreachBatch(confusion_batch(spark, base, binary))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_counts(spark, f"{base}/totals", prefix="")


# ---------------------------------------------------------------- hourly error

CURRENT_SCHEMA = "prediction_id bigint, arrived bigint, model_id bigint, window_start timestamp, counted bigint, wrong bigint"
WINDOW_SCHEMA = "model_id bigint, window_start timestamp, rows bigint, wrong bigint"
FRONTIER_SCHEMA = "max_scored bigint"


def hourly_batch(spark: SparkSession, base: str, delay_us: int = SIX_HOURS_US):
    """The ``foreachBatch`` body of the hourly error stream.

    A row is late when its hour window ended more than ``delay_us`` before
    the greatest scored_at among rows that arrived strictly earlier (earlier
    batches included).  Of the rows kept, the latest-arrived one per
    prediction_id counts; a newer kept row replaces the older one's
    contribution to its window.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        frontier = stt.read_batches(spark, f"{base}/frontier", FRONTIER_SCHEMA, before=batch_id)
        previous_max = frontier.agg(F.max("max_scored")).first()[0]
        rows = batch.select(
            "prediction_id", "model_id", "label", "prediction",
            F.unix_micros("scored_at").alias("scored"),
            F.unix_micros("arrived_at").alias("arrived"),
            F.date_trunc("hour", "scored_at").alias("window_start"),
        ).persist()
        try:
            marked = with_max_before(rows, "arrived", "scored", "_seen", previous_max)
            window_end = F.unix_micros("window_start") + F.lit(HOUR_US)
            kept = marked.filter(F.col("_seen").isNull() | (F.col("_seen") - window_end <= F.lit(delay_us)))
            latest = kept.groupBy("prediction_id").agg(
                F.max_by(F.struct("arrived", "model_id", "window_start", "label", "prediction"), "arrived").alias("r")
            ).select(
                "prediction_id",
                F.col("r.arrived").alias("arrived"),
                F.col("r.model_id").alias("model_id"),
                F.col("r.window_start").alias("window_start"),
                F.col("r.prediction").isNotNull().cast("bigint").alias("counted"),
                (F.col("r.prediction").isNotNull() & (F.col("r.prediction") != F.col("r.label"))).cast("bigint").alias("wrong"),
            )
            history = stt.read_batches(spark, f"{base}/current", CURRENT_SCHEMA, before=batch_id)
            history = history.join(latest.select("prediction_id"), "prediction_id", "left_semi")
            old = history.groupBy("prediction_id").agg(
                F.max_by(F.struct("arrived", "model_id", "window_start", "counted", "wrong"), "batch_id").alias("o")
            ).select("prediction_id", "o.*")
            pairs = latest.join(old.select([F.col(c).alias("old_" + c) if c != "prediction_id" else F.col(c) for c in old.columns]), "prediction_id", "left")
            changed = pairs.filter(F.col("old_arrived").isNull() | (F.col("arrived") > F.col("old_arrived"))).persist()
            try:
                plus = changed.select("model_id", "window_start", F.col("counted").alias("rows"), "wrong")
                minus = changed.filter(F.col("old_arrived").isNotNull()).select(
                    F.col("old_model_id").alias("model_id"), F.col("old_window_start").alias("window_start"),
                    (-F.col("old_counted")).alias("rows"), (-F.col("old_wrong")).alias("wrong"),
                )
                deltas = plus.unionByName(minus).groupBy("model_id", "window_start").agg(
                    F.sum("rows").alias("rows"), F.sum("wrong").alias("wrong")
                )
                stt.write_batch(deltas, f"{base}/windows", batch_id)
                stt.write_batch(changed.select("prediction_id", "arrived", "model_id", "window_start", "counted", "wrong"), f"{base}/current", batch_id)
            finally:
                changed.unpersist()
            top = rows.agg(F.max("scored").alias("max_scored"))
            if previous_max is not None:
                top = top.select(F.greatest(F.col("max_scored"), F.lit(previous_max)).alias("max_scored"))
            stt.write_batch(top, f"{base}/frontier", batch_id)
        finally:
            rows.unpersist()

    return run


def hourly_windows(spark: SparkSession, base: str) -> DataFrame:
    """Error per model and hour of scoring time from the stream's window state."""
    deltas = stt.read_batches(spark, f"{base}/windows", WINDOW_SCHEMA)
    totals = deltas.groupBy("model_id", "window_start").agg(F.sum("rows").alias("rows"), F.sum("wrong").alias("wrong"))
    return totals.filter(F.col("rows") > 0).select(
        "model_id", "window_start", F.col("rows").cast("bigint"), F.col("wrong").cast("bigint"), ratio("wrong", "rows").alias("error")
    )


def streaming_hourly_error(spark: SparkSession, root: str, state_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Error rate per model and hour of scoring time over the prediction stream, six-hour watermark on scored_at."""
    base = state_dir or _state_dir(spark, "hourly_error", root)
    stream = stream_table(spark, root, "predictions", files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(hourly_batch(spark, base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return hourly_windows(spark, base)


# Hourly error with the six-hour lateness rule applied in arrival order.
STREAMING_HOURLY_ERROR_SQL = """
WITH p AS (SELECT *, date_trunc('hour', scored_at) AS ws FROM predictions),
m AS (SELECT *, max(scored_at) OVER (ORDER BY arrived_at
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
      FROM p),
kept AS (SELECT * FROM m WHERE seen IS NULL OR seen - (ws + INTERVAL 1 HOUR) <= INTERVAL 6 HOUR),
cur AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY arrived_at DESC) = 1)
SELECT model_id, ws AS window_start, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE prediction <> label)::BIGINT AS wrong,
       (count(*) FILTER (WHERE prediction <> label)) / count(*) AS error
FROM cur WHERE prediction IS NOT NULL GROUP BY model_id, ws
"""


# ---------------------------------------------------------------- label feedback


def match_labels(predictions: DataFrame, points: DataFrame, wait_hours: int) -> DataFrame:
    """Each delivered prediction with its point's label, if that arrives at the same time or up to ``wait_hours`` later.

    Both inputs are streams in the order of their times. The bound on the time between them tells Spark when a
    row can find no more partners, and its state is released.
    """
    sent = predictions.select("prediction_id", "model_id", F.col("row_id").alias("of_row"), "prediction", "arrived_at")
    known = points.select("row_id", "label", F.col("ingested_at").alias("label_at"))
    in_time = F.expr(f"of_row = row_id AND label_at >= arrived_at AND label_at <= arrived_at + INTERVAL {int(wait_hours)} HOURS")
    joined = sent.withWatermark("arrived_at", "0 seconds").join(known.withWatermark("label_at", "0 seconds"), in_time)
    return joined.select("prediction_id", "model_id", "row_id", "prediction", "arrived_at", "label", "label_at")


def streaming_label_feedback(
    spark: SparkSession, root: str, wait_hours: int = 7 * 24, state_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Predictions matched with the labels that arrive later, one row per prediction: its last delivery before the label.

    Matches are appended to a table as they are found; a restart goes on from the checkpoint.
    """
    base = state_dir or _state_dir(spark, f"label_feedback_{int(wait_hours)}", root)
    predictions, points = (stream_table(spark, root, name, files_per_trigger) for name in ("predictions", "points"))
    writer = match_labels(predictions, points, wait_hours).writeStream.format("parquet").option("path", f"{base}/out")
    _run(writer.option("checkpointLocation", f"{base}/checkpoint").outputMode("append").trigger(availableNow=True).start())
    return current_predictions(spark.read.parquet(f"{base}/out"))


STREAMING_LABEL_FEEDBACK_SQL = """
SELECT l.prediction_id, l.model_id, l.row_id, l.prediction, l.arrived_at, p.label, p.ingested_at AS label_at
FROM predictions l JOIN points p ON p.row_id = l.row_id
 AND p.ingested_at >= l.arrived_at AND p.ingested_at <= l.arrived_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY l.prediction_id ORDER BY l.arrived_at DESC) = 1
"""
