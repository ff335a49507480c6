"""Raw-text jobs: parsing against SQL and a brute-force parser, holdout, profile and the text round trip."""

import glob
import math
import os
import re
import time

import pytest

from layercake.plans import ingest
from layercake.sources import stores, text_points
from tests.conftest import assert_same_rows, sql_rows

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_read_dense_points_matches_sql(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = ingest.read_dense_points(spark, root, out_dir=str(tmp_path / "out"))
    assert_same_rows(got, root, ingest.READ_DENSE_POINTS_SQL)
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"bad_token", "wrong_width", "unknown_dataset", "unknown_split"}
    assert os.path.isdir(tmp_path / "out" / "points")
    assert any(p.startswith("dataset_id=") for p in os.listdir(tmp_path / "out" / "points"))


def _parse_sparse(line, width):
    text = line.strip()
    if not text:
        return "blank"
    tok = re.split(r"[ \t]+", text)
    if not NUMBER.match(tok[0]):
        return None
    values = [0.0] * width
    last = 0
    for t in tok[1:]:
        m = re.match(r"^([0-9]+):(.*)$", t)
        if not m or not NUMBER.match(m.group(2)):
            return None
        i = int(m.group(1))
        if i < 1 or i > width or i <= last:
            return None
        last = i
        values[i - 1] = float(m.group(2))
    return float(tok[0]), values


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_read_libsvm_points_brute_force(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    widths = dict(sql_rows(root, "SELECT dataset_id, num_features FROM datasets"))
    want = {}
    for line_id, ds, path, line in sql_rows(root, "SELECT DISTINCT ON (line_id) line_id, dataset_id, file_path, line FROM libsvm_lines"):
        parsed = _parse_sparse(line, widths[ds])
        if parsed and parsed != "blank":
            want[line_id] = (ds, "train" if path.endswith(".train") else "test", parsed[0], parsed[1])
    got = {r.line_id: (r.dataset_id, r.split, r.label, list(r.features))
           for r in ingest.read_libsvm_points(spark, root, out_dir=str(tmp_path / "o")).collect()}
    assert got == want
    assert spark.read.parquet(str(tmp_path / "o" / "quarantine")).count() > 0


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_quality_report_and_holdout(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(ingest.raw_line_quality_report(spark, root), root, ingest.RAW_LINE_QUALITY_REPORT_SQL)
    assert_same_rows(ingest.ordered_holdout(spark, root), root, ingest.ORDERED_HOLDOUT_SQL)


def test_write_dense_points_round_trip(spark, odd_root, tmp_path):
    out = str(tmp_path / "export")
    lines = {r.row_id: r for r in ingest.write_dense_points(spark, odd_root, out_root=out).collect()}
    points = sql_rows(odd_root, "SELECT row_id, label, features FROM points WHERE features IS NOT NULL")
    usable = {rid: (lab, f) for rid, lab, f in points if not any(math.isnan(v) for v in f)}
    assert set(lines) == set(usable)
    for rid, (lab, feats) in usable.items():
        tok = lines[rid].line.split(" ")
        assert float(tok[0]) == lab
        assert [float(x) for x in tok[1:]] == list(feats)
        assert "  " not in lines[rid].line and not lines[rid].line.endswith(" ")
    current = stores.current_version(spark, out)
    folder = sorted(glob.glob(current.replace("file:", "") + "/dataset_id=*/split=*"))[0]
    text = []
    for part in sorted(glob.glob(folder + "/part-*")):
        text += open(part).read().splitlines()
    ds = int(folder.split("dataset_id=")[1].split("/")[0])
    split = folder.rsplit("split=", 1)[1]
    expected = [lines[rid].line for rid in sorted(lines) if lines[rid].dataset_id == ds and lines[rid].split == split]
    assert text == expected


def test_wide_sparse_lines_take_no_longer_than_their_length(spark):
    width, values = 1000, [k / 4 for k in range(1000)]
    text = "1 " + " ".join(f"{k + 1}:{v}" for k, v in enumerate(values) if k % 50)
    lines = spark.createDataFrame([(n, 1, "a.train", n, text) for n in range(8)], "line_id long, dataset_id long, file_path string, line_no long, line string")
    datasets = spark.createDataFrame([(1, width)], "dataset_id long, num_features int")
    began = time.monotonic()
    rows = text_points.parse_sparse(lines, datasets).where("reason is null").select("features").collect()
    assert [r.features for r in rows] == [[v if k % 50 else 0.0 for k, v in enumerate(values)]] * 8
    assert time.monotonic() - began < 30  # working out the line anew for each feature takes minutes
