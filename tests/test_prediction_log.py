"""Prediction-log jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from layercake.plans import prediction_log as pl
from tests.conftest import assert_same_rows

CASES = [
    ("misclassified_rows", pl.MISCLASSIFIED_ROWS_SQL),
    ("correctly_classified_rows", pl.CORRECTLY_CLASSIFIED_ROWS_SQL),
    ("binary_outcome", pl.BINARY_OUTCOME_SQL),
    ("confusion_counts", pl.CONFUSION_COUNTS_SQL),
    ("binary_metrics_report", pl.BINARY_METRICS_REPORT_SQL),
    ("error_counts", pl.ERROR_COUNTS_SQL),
    ("error_rate", pl.ERROR_RATE_SQL),
    ("accuracy", pl.ACCURACY_SQL),
    ("multiclass_confusion_matrix", pl.MULTICLASS_CONFUSION_MATRIX_SQL),
    ("per_class_precision_recall", pl.PER_CLASS_PRECISION_RECALL_SQL),
    ("model_leaderboard", pl.MODEL_LEADERBOARD_SQL),
    ("align_labels", pl.ALIGN_LABELS_SQL),
    ("append_prediction", pl.APPEND_PREDICTION_SQL),
    ("meta_table_long", pl.META_TABLE_LONG_SQL),
    ("one_hot_meta_features", pl.ONE_HOT_META_FEATURES_SQL),
    ("majority_vote_ensemble", pl.MAJORITY_VOTE_ENSEMBLE_SQL),
    ("base_model_agreement", pl.BASE_MODEL_AGREEMENT_SQL),
    ("reshape_blocks", pl.RESHAPE_BLOCKS_SQL),
    ("sort_within_group", pl.SORT_WITHIN_GROUP_SQL),
    ("union_predictions", pl.UNION_PREDICTIONS_SQL),
    ("stack_gain_report", pl.STACK_GAIN_REPORT_SQL),
    ("model_error_by_week", pl.MODEL_ERROR_BY_WEEK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_root, name, sql):
    assert_same_rows(getattr(pl, name)(spark, small_root), small_root, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_root, name, sql):
    assert_same_rows(getattr(pl, name)(spark, odd_root), odd_root, sql)


def test_merge_is_idempotent_and_matches_sql(spark, odd_root, tmp_path):
    store = str(tmp_path / "store")
    first = pl.merge_predictions_current(spark, odd_root, store=store)
    assert_same_rows(first, odd_root, pl.MERGE_PREDICTIONS_CURRENT_SQL)
    again = pl.merge_predictions_current(spark, odd_root, store=store)
    assert_same_rows(again, odd_root, pl.MERGE_PREDICTIONS_CURRENT_SQL)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_meta_table_written_by_split(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    out = str(tmp_path / "meta")
    got = pl.meta_table_from_predictions(spark, root, out_dir=out)
    assert_same_rows(got, root, pl.META_TABLE_FROM_PREDICTIONS_SQL)
    assert sorted(p for p in __import__("os").listdir(out) if p.startswith("split=")) == ["split=test", "split=train"]
