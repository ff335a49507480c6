"""Class probabilities from leaf shares equal following every point through every tree."""

import re

import pytest

from layercake.operators.tree_walk import leaf_shares
from layercake.plans.model_scoring import forest_probabilities, score_tree_ensemble, tree_leaf_assignment
from layercake.sources.tables import Tables


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_equals_counting_by_hand(spark, request, root):
    root = request.getfixturevalue(root)
    t = Tables(spark, root)
    models = {m.model_id: m for m in t.models.collect() if m.family in ("random_forest", "decision_tree")}
    labels = {p.row_id: p for p in t.points.select("row_id", "dataset_id", "split", "label").collect()}
    leaves = [r for r in tree_leaf_assignment(spark, root).collect() if r.model_id in models and r.leaf_id is not None]
    counts = {}
    for r in leaves:
        p, k = labels[r.row_id], models[r.model_id].num_classes
        if p.split == "train" and p.label is not None and p.label in range(k):
            counts.setdefault((r.model_id, r.tree_id, r.leaf_id), [0] * k)[int(p.label)] += 1
    found = {}
    for r in leaves:
        k = models[r.model_id].num_classes
        own = counts.get((r.model_id, r.tree_id, r.leaf_id)) or [int(r.leaf_value == c) for c in range(k)]
        if sum(own):
            found.setdefault((r.model_id, r.row_id), []).append([c / sum(own) for c in own])
    rows = forest_probabilities(spark, root).collect()
    assert len(rows) == sum(p.dataset_id == m.dataset_id for p in labels.values() for m in models.values())
    for r in rows:
        trees = found.get((r.model_id, r.row_id))
        if trees is None:
            assert r.probabilities is None and r.prediction is None
            continue
        mean = [sum(c) / len(trees) for c in zip(*trees)]
        assert r.probabilities == pytest.approx(mean)
        assert r.prediction == next(c for c, p in enumerate(mean) if p >= max(mean) - 1e-9)


def test_models_without_nodes_keep_their_points(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    lost = t.models.where("family = 'random_forest'").orderBy("model_id").first()
    for name in ("points", "datasets", "models"):
        getattr(t, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    t.tree_nodes.where(f"model_id <> {lost.model_id}").write.parquet(str(tmp_path / "tree_nodes.parquet"))
    for job in score_tree_ensemble, forest_probabilities:
        rows = job(spark, str(tmp_path)).where(f"model_id = {lost.model_id}").collect()
        assert len(rows) == t.points.where(f"dataset_id = {lost.dataset_id}").count() and all(r.prediction is None for r in rows)


def test_leaf_shares_are_counted_without_joining_points(spark, small_root):
    t = Tables(spark, small_root)
    shares = leaf_shares(t.points, t.tree_nodes, t.models, t.datasets)
    assert not re.search(r"(Join|hashpartitioning)\W*row_id", shares._jdf.queryExecution().executedPlan().toString())
