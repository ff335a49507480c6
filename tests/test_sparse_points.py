import numpy as np
import pytest
from layercake.operators.linear_gd import DescentSetting
from layercake.operators.sparse_gd import STRETCH, fit_sparse, greatest_values
from layercake.plans import ingest
from layercake.plans.sparse_stacks import stack_sparse_points
from layercake.sources import text_points as tp
from tests.conftest import assert_same_rows
from tests.linear_reference import descent

SETTINGS = [DescentSetting("logistic", "l2", 0.01), DescentSetting("hinge", "l1", 0.001), DescentSetting("logistic", "none", 0.0)]


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_sparse_files_give_back_dense_points(spark, request, root):
    root = request.getfixturevalue(root)
    assert_same_rows(ingest.convert_to_sparse_files(spark, root), root, ingest.CONVERT_TO_SPARSE_FILES_SQL)


def folder(spark, tmp_path, *lines):
    path = str(tmp_path / "points")
    rows = spark.createDataFrame([(7, "train", k, line) for k, line in enumerate(lines)], "dataset_id long, split string, k int, line string")
    ingest.write_lines(rows, "k", path)
    return path


def test_reader_takes_dense_lines_too(spark, tmp_path):
    rows = ingest.read_sparse_files(spark, folder(spark, tmp_path, "1 0.5 0 -0.0 2", "0", "1 2:0 4:3e1")).orderBy("position").collect()
    assert [(r.position, r.label, r.indices, r["values"]) for r in rows] == [(0, 1, [0, 3], [0.5, 2]), (1, 0, [], []), (2, 1, [3], [30])]


@pytest.mark.parametrize("line, message", [("1 2:x", "not a number"), ("1 0:1", "not an index"), ("1 3:1 2:1", "don't ascend"), ("1 a 2", "not a number")])
def test_bad_lines_are_errors(spark, tmp_path, line, message):
    with pytest.raises(Exception, match=message):
        ingest.read_sparse_files(spark, folder(spark, tmp_path, line)).collect()


def sparse_rows(spark, width, rows=300):
    """Made-up points with ten features each; the first ones tell the label."""
    draw = np.random.default_rng(5)
    made = []
    for k in range(rows):
        at = sorted({k % 2, *draw.integers(2, width, 9).tolist()})
        made.append((7, float(k % 2), at, [float(v) for v in draw.normal(0, 3, len(at))]))
        made[-1][3][0] = 2.0
    return spark.createDataFrame(made, "dataset_id long, label double, indices array<int>, values array<double>").repartition(3), made


@pytest.mark.parametrize("width", [50, 3 * STRETCH + 11])
def test_weights_equal_the_dense_recurrence(spark, width):
    df, made = sparse_rows(spark, width)
    scales = greatest_values(df, {7: width, 8: 5})
    X = np.zeros((len(made), width))
    for row, (_, _, at, values) in zip(X, made):
        row[at] = values
    assert np.array_equal(scales[7], np.abs(X).max(axis=0)) and not scales[8].any()
    X = X / np.where(scales[7] > 0, scales[7], 1)
    fits = fit_sparse(df, [(g, s) for g in (7, 8) for s in SETTINGS], scales)
    for fit in fits[:3]:
        weights, steps = descent(X, np.array([m[1] for m in made]), fit.setting.loss, fit.setting.reg_type, fit.setting.reg_param)
        assert fit.steps == steps and np.allclose(fit.weights, weights, atol=1e-9)
    assert not any(fit.weights.any() for fit in fits[3:])


def test_very_wide_points_train(spark):
    width = 200_000
    df, made = sparse_rows(spark, width)
    (fit,) = fit_sparse(df, [(7, SETTINGS[0])], greatest_values(df, {7: width}))
    assert fit.weights[1] > 0 > fit.weights[0]
