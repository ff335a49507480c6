"""Jobs on the history of the prediction log equal plain SQL; sketches keep their error bounds."""

import math

import pytest

from layercake.plans import prediction_history as ph
from tests.conftest import assert_same_rows, sql_rows


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
@pytest.mark.parametrize("job, sql", [
    (ph.error_subtotals, ph.ERROR_SUBTOTALS_SQL),
    (ph.point_in_time_meta_table, ph.POINT_IN_TIME_META_TABLE_SQL),
    (ph.outdated_prediction_hours, ph.OUTDATED_PREDICTION_HOURS_SQL),
])
def test_equals_sql(spark, request, root, job, sql):
    root = request.getfixturevalue(root)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_shadow_models(spark, request, root):
    root = request.getfixturevalue(root)
    found = ph.shadow_model_review(spark, root)
    assert_same_rows(found.drop("p_value"), root, ph.SHADOW_MODEL_REVIEW_SQL)
    for r in found.collect():
        n, k = r.shadow_only + r.active_only, min(r.shadow_only, r.active_only)
        assert math.isclose(r.p_value, min(1.0, 2 * sum(math.comb(n, i) for i in range(k + 1)) / 2**n), abs_tol=1e-9)


def test_sign_test():
    assert ph.sign_test(0, 0) == 1 and ph.sign_test(5, 10) == 1 and ph.sign_test(10, 1000) == 0
    assert math.isclose(ph.sign_test(1, 8), 2 * 9 / 256) and 0 < ph.sign_test(499_000, 1_000_000) < 0.05


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_monthly_profiles_keep_their_bounds(spark, request, root):
    root = request.getfixturevalue(root)
    exact = {}
    sql = f"WITH {ph.CURRENT_SQL} SELECT model_id, date_trunc('month', scored_at)::DATE, row_id, score FROM cur WHERE score IS NOT NULL AND NOT isnan(score)"
    for model_id, month, row_id, score in sql_rows(root, sql):
        exact.setdefault((model_id, month), []).append((row_id, score))
    rows = {(r.model_id, r.month): r for r in ph.monthly_score_profiles(spark, root).collect()}
    assert rows.keys() == exact.keys()
    for key, r in rows.items():
        points, scores = len({p for p, _ in exact[key]}), [s for _, s in exact[key]]
        assert r["rows"] == len(scores) and abs(r.distinct_points - points) <= max(1, 0.05 * points)
        for p, q in (0.1, r.q10), (0.5, r.q50), (0.9, r.q90):
            below, upto = (sum(test(s) for s in scores) / len(scores) for test in (lambda s: s < q, lambda s: s <= q))
            assert below <= p + 0.02 and upto >= p - 0.02
