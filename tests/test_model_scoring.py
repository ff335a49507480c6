"""Stored-model scoring jobs against reference SQL (a recursive walk for trees)."""

import pytest

from layercake.plans import model_scoring as msc
from tests.conftest import assert_same_rows, sql_rows

CASES = [
    ("score_linear", msc.SCORE_LINEAR_SQL),
    ("probability_features", msc.PROBABILITY_FEATURES_SQL),
    ("activation_features", msc.ACTIVATION_FEATURES_SQL),
    ("sparse_weight_report", msc.SPARSE_WEIGHT_REPORT_SQL),
    ("logged_prediction_consistency", msc.LOGGED_PREDICTION_CONSISTENCY_SQL),
    ("score_multinomial", msc.SCORE_MULTINOMIAL_SQL),
    ("score_naive_bayes", msc.SCORE_NAIVE_BAYES_SQL),
    ("tree_leaf_assignment", msc.TREE_LEAF_ASSIGNMENT_SQL),
    ("score_boosted_trees", msc.SCORE_BOOSTED_TREES_SQL),
    ("score_tree_ensemble", msc.SCORE_TREE_ENSEMBLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(msc, name)(spark, root), root, sql)


def test_quantiles_have_the_promised_rank(spark, small_root):
    margins = {}
    for model_id, m in sql_rows(small_root, "WITH " + msc.LINEAR_MARGINS_SQL + " SELECT model_id, margin FROM margins WHERE margin IS NOT NULL"):
        margins.setdefault(model_id, []).append(m)
    got = msc.approx_margin_quantiles(spark, small_root).collect()
    assert len(got) == len(margins)
    for r in got:
        values = sorted(margins[r.model_id])
        n = len(values)
        assert r.n == n
        for p, q in ((0.1, r.q10), (0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert q in values
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_tree_structure_summary(spark, small_root):
    rows = {(r.model_id, r.tree_id): r for r in msc.tree_structure_summary(spark, small_root).collect()}
    counts = sql_rows(small_root, """
        SELECT model_id, tree_id, count(*), count(feature), count(*) - count(feature), any_value(tree_weight)
        FROM (SELECT DISTINCT * FROM tree_nodes) GROUP BY ALL""")
    assert len(rows) == len(counts)
    for m, t, n, s, leaves, w in counts:
        r = rows[(m, t)]
        assert (r.nodes, r.splits, r.leaves, r.weight) == (n, s, leaves, w)
        assert leaves == s + 1
        assert 0 <= r.depth <= s
