"""Score reports, feature scales, split shift and reloaded text files against their reference SQL."""

import numpy as np
import pytest

from layercake.plans import feature_scales, ingest, score_reports
from tests.conftest import assert_same_rows, sql_rows
from tests.linear_reference import descent

CASES = [
    (score_reports.best_threshold_report, score_reports.BEST_THRESHOLD_REPORT_SQL),
    (score_reports.calibration_report, score_reports.CALIBRATION_REPORT_SQL),
    (feature_scales.split_shift_report, feature_scales.SPLIT_SHIFT_REPORT_SQL),
    (ingest.reload_point_files, ingest.RELOAD_POINT_FILES_SQL),
]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_standardized_points_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    want = {r[0]: r for r in sql_rows(root, feature_scales.STANDARDIZE_POINTS_SQL)}
    got = feature_scales.standardize_points(spark, root).collect()
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[:4] == want[row.row_id][:4]
        np.testing.assert_allclose(row.scaled, want[row.row_id][4], rtol=1e-6, atol=1e-6)


def test_cross_validation_agrees_with_single_fits(spark, small_root):
    got = {(r.dataset_id, r.spec_id): r for r in feature_scales.cross_validate_settings(spark, small_root).collect()}
    specs = sql_rows(small_root, """SELECT spec_id, family, reg_type, reg_param FROM learner_specs
        WHERE preset = 'binary_compact' AND level = 'base' AND family IN ('logistic', 'svm')""")
    rows = [r for r in sql_rows(small_root, feature_scales.STANDARDIZE_POINTS_SQL) if r[1] == 1012 and r[2] == "train" and r[3] in (0, 1)]
    ids, y, X = np.array([r[0] for r in rows]), np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    for spec_id, family, reg_type, reg_param in specs:
        wrong = 0
        for fold in range(5):
            held = ids % 5 == fold
            w, _ = descent(X[~held], y[~held], "logistic" if family == "logistic" else "hinge", reg_type, reg_param or 0.0)
            wrong += int((((X[held] @ w) > 0) != (y[held] == 1)).sum())
        found = got[1012, spec_id]
        assert found.rows == len(rows) and abs(found.wrong - wrong) <= 1
        assert found.rank == 1 + sum(r.wrong < found.wrong for (g, _), r in got.items() if g == 1012)


def test_token_that_is_no_number_fails(spark, tmp_path):
    folder = tmp_path / "dataset_id=1" / "split=train"
    folder.mkdir(parents=True)
    (folder / "part-00000.txt").write_text("1.0 2.5\t-3e-2  NaN\r\n\n0 Infinity\n")
    rows = ingest.read_point_files(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.position, r.label, str(r.features)) for r in rows] == [(0, 1.0, "[2.5, -0.03, nan]"), (1, 0.0, "[inf]")]
    (folder / "part-00001.txt").write_text("1.0 two\n")
    with pytest.raises(Exception, match="not a number in a point file: 'two'"):
        ingest.read_point_files(spark, str(tmp_path)).collect()
