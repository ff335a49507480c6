"""Cases that small or unusual inputs bring up: sets without training rows, no rows, one partition, repeated runs."""

import pytest
from pyspark.sql import functions as F

from layercake.operators.ordinal import with_dense_ordinal
from layercake.plans import ingest, linear_models, prediction_log
from layercake.sources import stores
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def without_training(spark, tmp_path_factory):
    """Two binary sets; the second has test rows only."""
    root = str(tmp_path_factory.mktemp("tables"))
    sets = [(1, 2, 2, "signed"), (2, 2, 2, "signed")]
    spark.createDataFrame(sets, "dataset_id long, num_features int, num_classes int, feature_kind string").write.parquet(f"{root}/datasets.parquet")
    rows = [(k, 1, "train" if k % 4 else "test", float(k % 2), [float(k % 2), 1.0]) for k in range(40)]
    rows += [(100 + k, 2, "test", float(k % 2), [1.0, 2.0]) for k in range(6)]
    points = spark.createDataFrame(rows, "row_id long, dataset_id long, split string, label double, features array<double>")
    points.write.parquet(f"{root}/points.parquet")
    specs = [(1, "binary_compact", 1, "base", "logistic", "l2", 0.01, 20), (2, "binary_compact", 2, "base", "svm", "l2", 0.01, 20)]
    schema = "spec_id long, preset string, position int, level string, family string, reg_type string, reg_param double, iterations int"
    spark.createDataFrame(specs, schema).write.parquet(f"{root}/learner_specs.parquet")
    return root


def test_an_export_replaces_the_one_before(spark, without_training):
    for _ in range(2):
        ingest.write_dense_points(spark, without_training)
    folder = ingest.export_folder(spark, without_training)
    versions = stores.completed_children(spark, folder)
    assert len(versions) == 2 and versions[-1].endswith(stores.current_version(spark, folder))


def test_trace_returns_plain_numbers(spark, without_training):
    rows = linear_models.gd_convergence_trace(spark, without_training).collect()
    assert rows and all(r.loss is None or r.loss >= 0 for r in rows)


def test_ordinals_of_no_rows_and_of_one_bucket(spark):
    rows = spark.range(5).withColumn("g", F.col("id") % 2)
    found = {r.id: r.ordinal for r in with_dense_ordinal(rows, ["g"], ["id"], buckets=1).collect()}
    assert found == {0: 0, 2: 1, 4: 2, 1: 0, 3: 1}
    assert with_dense_ordinal(rows.where("id > 9"), ["g"], ["id"], buckets=4).count() == 0


def test_constant_meta_columns(spark, small_root):
    assert_same_rows(prediction_log.constant_meta_columns(spark, small_root), small_root, prediction_log.CONSTANT_META_COLUMNS_SQL)


def test_a_run_without_rows_has_no_blocks(spark, small_root):
    assert prediction_log.reshape_blocks(spark, small_root, run_id=-1).count() == 0
