"""Naive Bayes jobs against SQL and a brute-force numpy fit."""

import hashlib
import math

import numpy as np
import pytest

from layercake.plans import bayes_models as bm
from tests.conftest import assert_same_rows, sql_rows
from tests.test_ingest import _parse_sparse

USABLE = """
SELECT p.dataset_id, p.split, p.label, p.features FROM points p JOIN datasets d USING (dataset_id)
WHERE d.feature_kind = 'nonnegative' AND p.features IS NOT NULL AND len(p.features) = d.num_features
  AND len(list_filter(p.features, lambda v: isnan(v) OR v < 0)) = 0
"""


def nb_fit(rows, s=1.0):
    labels = sorted({lab for lab, _ in rows})
    n, k = len(rows), len(labels)
    model = []
    for c in labels:
        X = np.array([f for lab, f in rows if lab == c])
        S = X.sum(axis=0)
        model.append((c, math.log((len(X) + s) / (n + k * s)), np.log((S + s) / (S.sum() + len(S) * s))))
    return model


def nb_predict(model, f):
    best = None
    for c, prior, w in model:
        score = prior + float(np.dot(f, w))
        if best is None or score > best[0]:
            best = (score, c)
    return best[1]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_fit_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(bm.naive_bayes_fit(spark, root), root, bm.NAIVE_BAYES_FIT_SQL)


def test_evaluate_brute_force(spark, odd_root):
    by_set = {}
    for ds, split, lab, f in sql_rows(odd_root, USABLE):
        by_set.setdefault(ds, {"train": [], "test": []})[split].append((lab, np.array(f)))
    want = {}
    for ds, parts in by_set.items():
        if not parts["test"]:
            continue
        model = nb_fit(parts["train"]) if parts["train"] else None
        correct = sum(1 for lab, f in parts["test"] if model and nb_predict(model, f) == lab)
        want[ds] = (len(parts["test"]), correct)
    got = {r.dataset_id: (r.test_rows, r.correct) for r in bm.evaluate_naive_bayes_points(spark, odd_root).collect()}
    assert got == want


def test_split_accuracy_brute_force(spark, odd_root):
    widths = dict(sql_rows(odd_root, "SELECT dataset_id, num_features FROM datasets WHERE feature_kind = 'nonnegative'"))
    parts = {}
    for line_id, ds, path, line in sql_rows(odd_root, "SELECT DISTINCT ON (line_id) line_id, dataset_id, file_path, line FROM libsvm_lines"):
        if ds not in widths or not (path.endswith(".train") or path.endswith(".test")):
            continue
        parsed = _parse_sparse(line, widths[ds])
        if not parsed or parsed == "blank" or min(parsed[1]) < 0:
            continue
        u = int(hashlib.md5(f"42:{line_id}".encode()).hexdigest()[:8], 16)
        side = "test" if u % 100 >= 60 else "train"
        parts.setdefault(ds, {"train": [], "test": []})[side].append((parsed[0], np.array(parsed[1])))
    want = {}
    for ds, p in parts.items():
        if not p["test"]:
            continue
        model = nb_fit(p["train"]) if p["train"] else None
        want[ds] = (len(p["test"]), sum(1 for lab, f in p["test"] if model and nb_predict(model, f) == lab))
    got = {r.dataset_id: (r.test_rows, r.correct) for r in bm.naive_bayes_split_accuracy(spark, odd_root).collect()}
    assert got == want
