"""Streaming jobs: final sink tables equal the batch answers, also across several batches and a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from layercake.plans import ingest, model_scoring, prediction_log
from layercake.streaming import jobs
from tests.conftest import assert_same_rows


def _land_in_chunks(spark, root, table, order_col, chunks, folder):
    """Write a table into ``folder`` as ``chunks`` files in ``order_col`` order (a landing area for the test)."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for k in range(1, chunks + 1):
        ranked.filter(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_score_stream_equals_batch(spark, small_root, tmp_path):
    got = jobs.streaming_score_points(spark, small_root, state_dir=str(tmp_path / "s"))
    assert_same_rows(got, small_root, model_scoring.SCORE_LINEAR_SQL)


def test_ingest_stream_equals_batch_parse(spark, odd_root, tmp_path):
    got = jobs.ingest_point_lines_stream(spark, odd_root, state_dir=str(tmp_path / "s"))
    assert_same_rows(got, odd_root, ingest.READ_DENSE_POINTS_SQL)


def test_ingest_stream_survives_restart(spark, odd_root, tmp_path):
    landing = str(tmp_path / "landing")
    _land_in_chunks(spark, odd_root, "point_lines", "loaded_at", 4, landing)
    for name in ("datasets",):
        spark.read.parquet(os.path.join(odd_root, f"{name}.parquet")).write.parquet(os.path.join(landing, f"{name}.parquet"))
    base = str(tmp_path / "state")
    datasets = spark.read.parquet(os.path.join(landing, "datasets.parquet"))
    first = jobs.start_ingest(spark, jobs.stream_table(spark, landing, "point_lines", 1), datasets, base, available_now=False)
    first.processAllAvailable()
    first.stop()
    again = jobs.start_ingest(spark, jobs.stream_table(spark, landing, "point_lines", 1), datasets, base)
    again.awaitTermination()
    got = jobs.stored_points(spark, base)
    assert got.count() == got.select("line_id").distinct().count()
    assert_same_rows(got, odd_root, ingest.READ_DENSE_POINTS_SQL)


@pytest.mark.parametrize("chunks", [1, 5])
def test_confusion_stream_equals_batch(spark, odd_root, tmp_path, chunks):
    landing = str(tmp_path / "landing")
    _land_in_chunks(spark, odd_root, "predictions", "arrived_at", chunks, landing)
    spark.read.parquet(os.path.join(odd_root, "models.parquet")).write.parquet(os.path.join(landing, "models.parquet"))
    got = jobs.streaming_confusion_counts(spark, landing, state_dir=str(tmp_path / "s"), files_per_trigger=1)
    assert_same_rows(got, odd_root, prediction_log.CONFUSION_COUNTS_SQL)


@pytest.mark.parametrize("chunks", [1, 4])
def test_hourly_error_stream(spark, odd_root, tmp_path, chunks):
    landing = str(tmp_path / "landing")
    _land_in_chunks(spark, odd_root, "predictions", "arrived_at", chunks, landing)
    got = jobs.streaming_hourly_error(spark, landing, state_dir=str(tmp_path / "s"), files_per_trigger=1)
    assert_same_rows(got, odd_root, jobs.STREAMING_HOURLY_ERROR_SQL)


@pytest.mark.parametrize("chunks", [(1, 1), (4, 2), (2, 5)])
def test_label_feedback_stream(spark, odd_root, tmp_path, chunks):
    landing = str(tmp_path / "landing")
    _land_in_chunks(spark, odd_root, "predictions", "arrived_at", chunks[0], landing)
    _land_in_chunks(spark, odd_root, "points", "ingested_at", chunks[1], landing)
    for _ in range(2):  # a second run finds nothing new
        got = jobs.streaming_label_feedback(spark, landing, state_dir=str(tmp_path / "s"), files_per_trigger=1)
        assert_same_rows(got, odd_root, jobs.STREAMING_LABEL_FEEDBACK_SQL)
