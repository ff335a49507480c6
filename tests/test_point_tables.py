"""Point-table jobs against reference SQL and brute-force Python."""

import hashlib
import math

import pytest

from layercake.plans import point_tables as pt
from tests.conftest import assert_same_rows, sql_rows

CASES = [
    ("label_distribution", pt.LABEL_DISTRIBUTION_SQL),
    ("validate_points", pt.VALIDATE_POINTS_SQL),
    ("project_labels", pt.PROJECT_LABELS_SQL),
    ("project_features_long", pt.PROJECT_FEATURES_LONG_SQL),
    ("with_ordinal", pt.WITH_ORDINAL_SQL),
    ("take_first", pt.TAKE_FIRST_SQL),
    ("hash_split", pt.HASH_SPLIT_SQL),
    ("conflicting_duplicate_points", pt.CONFLICTING_DUPLICATE_POINTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(pt, name)(spark, root), root, sql)


def _poisson_weight(u):
    total, k = 0.0, 0
    while True:
        total += math.exp(-1.0) / math.factorial(k)
        if u <= total:
            return k
        k += 1


def test_bootstrap_weights_brute_force(spark, odd_root):
    got = {(r.replica, r.row_id): r.weight for r in pt.bootstrap_weights(spark, odd_root, seed=7, replicas=3).collect()}
    train_ids = [r[0] for r in sql_rows(odd_root, "SELECT row_id FROM points WHERE split = 'train'")]
    assert len(got) == 3 * len(train_ids)
    for rid in train_ids:
        for rep in range(3):
            x = int(hashlib.md5(f"7:{rep}:{rid}".encode()).hexdigest()[:8], 16)
            assert got[(rep, rid)] == _poisson_weight((x + 0.5) / 2**32)
    weights = list(got.values())
    assert abs(sum(weights) / len(weights) - 1.0) < 0.1


def test_approx_distinct_within_five_percent(spark, odd_root):
    exact = dict(sql_rows(odd_root, "SELECT dataset_id, count(DISTINCT features) FROM points WHERE features IS NOT NULL GROUP BY 1"))
    for r in pt.approx_distinct_feature_rows(spark, odd_root).collect():
        assert abs(r.distinct_rows - exact[r.dataset_id]) <= 0.05 * exact[r.dataset_id] + 1


def test_hash_split_is_partitioning_independent(spark, small_root):
    a = {r.row_id: r.part for r in pt.hash_split(spark, small_root).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        b = {r.row_id: r.part for r in pt.hash_split(spark, small_root).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    share = sum(1 for v in a.values() if v == 0) / len(a)
    assert 0.55 < share < 0.65
