"""Linear descent jobs against a brute-force numpy recurrence.

Over 100 steps on unscaled features the recurrence amplifies rounding: the
two implementations agree to about 1e-13 after 10 steps but only to about
1e-3 relative after 100 (a few percent on single components).  Weights are
therefore compared by the norm of their difference; step counts and short
fits must match closely.
"""

import numpy as np
import pytest

from layercake.operators.linear_gd import DescentSetting, fit_descent
from layercake.plans import linear_models as lm
from layercake.sources.tables import Tables
from tests.linear_reference import descent, train_matrix, usable_by_set


def close(got, want):
    got, want = np.asarray(got), np.asarray(want)
    assert np.linalg.norm(got - want) <= 0.02 * max(np.linalg.norm(want), 1.0)


@pytest.fixture(scope="module")
def sets(small_root):
    return usable_by_set(small_root)


@pytest.mark.parametrize("job,loss", [(lm.logistic_gd_fit, "logistic"), (lm.svm_gd_fit, "hinge")])
def test_single_fit_matches_recurrence(spark, small_root, sets, job, loss):
    got = {r.dataset_id: r for r in job(spark, small_root).collect()}
    expected_sets = [ds for ds, rows in sets.items() if train_matrix(rows)[0] is not None]
    assert sorted(got) == sorted(expected_sets)
    for ds in expected_sets:
        X, y = train_matrix(sets[ds])
        w, steps = descent(X, y, loss, "l2", 0.01)
        assert got[ds].steps == steps, ds
        close(got[ds].weights, w)


def test_l1_and_unpenalised_settings(spark, small_root, sets):
    for reg_type, reg in (("l1", 0.1), ("none", 0.0)):
        got = {r.dataset_id: r for r in lm.logistic_gd_fit(spark, small_root, reg_type, reg).collect()}
        for ds, r in got.items():
            X, y = train_matrix(sets[ds])
            w, steps = descent(X, y, "logistic", reg_type, reg)
            assert r.steps == steps
            close(r.weights, w)


def test_linear_stack_holdout(spark, small_root, sets):
    got = lm.linear_stack_holdout(spark, small_root, dataset_id=1003).first()
    rows = sets[1003]
    X, y = train_matrix(rows)
    base = [descent(X, y, "logistic", "l2", 0.01, 20, None)[0],
            descent(X, y, "logistic", "l1", 0.1, 20, None)[0],
            descent(X, y, "hinge", "l2", 0.01, 20, None)[0]]
    meta = lambda f: np.array([1.0 if f @ w > 0 else 0.0 for w in base])
    tr = [(meta(f), lab) for _, split, lab, f in rows if split == "train" and lab in (0.0, 1.0)]
    w2, _ = descent(np.array([m for m, _ in tr]), np.array([lab for _, lab in tr]), "hinge", "l2", 0.01, 20, None)
    np.testing.assert_allclose([got.w1, got.w2, got.w3], w2, rtol=1e-9, atol=1e-12)
    cells = {"tp": 0, "fp": 0, "tn": 0, "fn": 0}
    for _, split, lab, f in rows:
        if split != "test":
            continue
        pred = 1.0 if meta(f) @ w2 > 0 else 0.0
        if lab == 1 and pred == 1:
            cells["tp"] += 1
        elif lab == 1:
            cells["fn"] += 1
        elif lab in (0, -1) and pred == 1:
            cells["fp"] += 1
        elif lab in (0, -1):
            cells["tn"] += 1
    assert (got.tp, got.fp, got.tn, got.fn) == (cells["tp"], cells["fp"], cells["tn"], cells["fn"])


def test_first_steps_are_exact(spark, small_root):
    """Over ten steps rounding can't grow yet, so weights must agree to the last digits."""
    t = Tables(spark, small_root)
    widths = lm.binary_widths(t.datasets)
    train = lm.training_rows(lm.usable_points(t.points, t.datasets))
    points = usable_by_set(small_root)
    settings = [DescentSetting("logistic", "l2", 0.01, 10), DescentSetting("hinge", "l1", 0.001, 10)]
    for fit in fit_descent(train, [(g, s) for g in sorted(widths) for s in settings], widths):
        s = fit.setting
        want, steps = descent(*train_matrix(points[fit.group]), s.loss, s.reg_type, s.reg_param, s.max_steps)
        assert fit.steps == steps and np.allclose(fit.weights, want, rtol=1e-9, atol=1e-9)
