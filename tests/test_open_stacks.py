"""Backfilled predictions, completed meta tables, and stacks of any classifiers."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from layercake.operators.learners import learner
from layercake.plans import open_stacks
from layercake.plans.prediction_log import CHOSEN_SQL
from tests.conftest import sql_rows
from tests.linear_reference import descent

PAIRS_SQL = "WITH " + CHOSEN_SQL + """
SELECT m.model_id, p.row_id FROM models m JOIN points p USING (dataset_id)
EXCEPT SELECT model_id, row_id FROM chosen WHERE prediction IS NOT NULL
"""


def test_backfill_completes_the_log_once(spark, odd_root, tmp_path):
    store = str(tmp_path / "store")
    first = open_stacks.backfill_predictions(spark, odd_root, store).collect()
    assert sorted((r.model_id, r.row_id) for r in first) == sorted(sql_rows(odd_root, PAIRS_SQL))
    again = open_stacks.backfill_predictions(spark, odd_root, store)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    assert spark.read.option("recursiveFileLookup", True).parquet(store).count() == len(first)


def test_ablation_agrees_with_single_fits(spark, small_root):
    meta = open_stacks.completed_meta_tables(spark, small_root).where(F.col("dataset_id") == 1003).collect()
    train = [r for r in meta if r.split == "train" and r.label in (0, 1)]
    test = [r for r in meta if r.split == "test"]
    X, y = np.array([r.meta for r in train]), np.array([r.label for r in train])
    T, truth = np.array([r.meta for r in test]), np.array([r.label for r in test])

    def wrong(kept):
        w, _ = descent(X[:, kept], y, "hinge", "l2", 0.01)
        return int(((T[:, kept] @ w > 0).astype(float) != truth).sum())

    places = list(range(X.shape[1]))
    found = open_stacks.stack_ablation_report(spark, small_root).where(F.col("dataset_id") == 1003).orderBy("model_id").collect()
    assert [r.wrong_all for r in found] == [wrong(places)] * len(places)
    assert [r.wrong_without for r in found] == [wrong([p for p in places if p != out]) for out in places]
    assert all(r.test_rows == len(test) for r in found)


def test_unknown_learner_is_an_error(spark, small_root):
    with pytest.raises(ValueError, match="unknown learner 'oracle'"):
        open_stacks.stack_any_learners(spark, small_root, base=("oracle",))
    with pytest.raises(ValueError, match="unknown learner 7"):
        open_stacks.second_level_comparison(spark, small_root, (7,))
    assert learner(NaiveBayes(modelType="gaussian")).name == "NaiveBayes"
