"""The descent learner for sparse points: same steps and results, without dense rows.

Points list the positions and values of their non-zero features, so a data set may have hundreds of thousands
of features.  Training rows are packed once into blocks of row starts, positions and values.  Each step sends
back sums only for the stretches of features that a task has seen.  Only vectors as long as a model are ever
dense.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.operators.linear_gd import DescentFit, DescentSetting, _softplus, _stable_sigmoid, descend

STRETCH = 4096  # features whose sums travel together
BLOCK_SCHEMA = "g bigint, labels binary, sizes binary, indices binary, values binary"
SUMS_SCHEMA = "g bigint, stretch int, sums array<double>"


def greatest_values(rows: DataFrame, widths: dict[int, int]) -> dict[int, np.ndarray]:
    """Per data set, the greatest absolute value of each feature: one number per feature reaches the Spark driver."""
    listed = rows.select("dataset_id", F.explode(F.arrays_zip("indices", "values")).alias("p"))
    found = listed.groupBy("dataset_id", F.col("p.indices").alias("i")).agg(F.max(F.abs("p.values")).alias("v"))
    scales = {g: np.zeros(width) for g, width in widths.items()}
    table = found.where("v > 0").toArrow()
    for g in np.unique(table["dataset_id"].to_numpy()):
        mine = table.filter(pa.compute.equal(table["dataset_id"], pa.scalar(int(g))))
        scales[int(g)][mine["i"].to_numpy()] = mine["v"].to_numpy()
    return scales


def _scaled(lists: tuple[pa.ListArray, pa.ListArray], rows: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sizes, indices, values) of these rows; features without a scale are left out."""
    indices, values = (column.take(pa.array(rows)) for column in lists)
    owner = np.repeat(np.arange(len(rows)), indices.value_lengths().to_numpy())
    at, v = indices.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy()
    known = scale[at] > 0
    owner, at, v = owner[known], at[known], v[known]
    return np.bincount(owner, minlength=len(rows)), at, v / scale[at]


def _margins(sizes: np.ndarray, at: np.ndarray, values: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Rows x fits."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.stack([np.bincount(owner, values * w[at], len(sizes)) for w in fitted], axis=1)


def fit_sparse(
    rows: DataFrame, fits: list[tuple[int, DescentSetting]], scales: dict[int, np.ndarray]
) -> list[DescentFit]:
    """Every (data set, setting) fit on features divided by their scale; a set without rows keeps zero weights.

    ``rows`` has dataset_id, label (0 or 1), indices and values, training rows only.
    """
    shared = rows.sparkSession.sparkContext.broadcast(scales)  # as long as a model

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for g in np.unique(groups):
                mine = np.flatnonzero(groups == g)
                parts = labels[mine], *_scaled((batch.column(2), batch.column(3)), mine, shared.value[int(g)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g], pa.int64()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
                    names=["g", "labels", "sizes", "indices", "values"],
                )

    blocks = rows.select(F.col("dataset_id").cast("bigint"), "label", "indices", "values").mapInArrow(pack, BLOCK_SCHEMA)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def totals_of(state: dict) -> dict[int, np.ndarray]:
        sent = rows.sparkSession.sparkContext.broadcast(state)  # the weights of all fits
        sums = blocks.mapInArrow(lambda batches: _partial_sums(batches, sent.value), SUMS_SCHEMA)
        found = sums.groupBy("g", "stretch").agg(Summarizer.sum(array_to_vector("sums")).alias("v")).collect()
        totals: dict[int, np.ndarray] = {}
        for r in found:
            fitted = state[r["g"]][0]
            whole = totals.setdefault(r["g"], np.zeros((len(fitted), fitted.shape[1] + 2)))
            part = r["v"].toArray().reshape(len(fitted), -1)
            start = 0 if r["stretch"] < 0 else 2 + r["stretch"] * STRETCH
            whole[:, start : start + part.shape[1]] = part
        sent.destroy()
        return totals

    try:
        return descend(totals_of, fits, {g: len(s) for g, s in scales.items()}, keep_empty=True)
    finally:
        blocks.unpersist()


def _partial_sums(batches: Iterator[pa.RecordBatch], state: dict) -> Iterator[pa.RecordBatch]:
    """Per group a row [rows, log loss] for each fit, and gradients for each stretch of features seen here."""
    found: dict[tuple[int, int], np.ndarray] = {}

    def add(key: tuple[int, int], sums: np.ndarray) -> None:
        found[key] = found[key] + sums if key in found else sums

    for batch in batches:
        for i, g in enumerate(batch.column(0).to_pylist()):
            if g not in state:
                continue
            fitted, hinge, _ = state[g]
            y, sizes, at, values = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((1, float), (2, int), (3, int), (4, float)))
            m, y = _margins(sizes, at, values, fitted), y[:, None]
            sign = 2.0 * y - 1.0
            coef = np.where(hinge, np.where(sign * m < 1.0, -sign, 0.0), _stable_sigmoid(m) - y)
            add((g, -1), np.stack([np.full(len(fitted), float(len(y))), _softplus(-sign * m).sum(axis=0)], axis=1))
            owner, stretch = np.repeat(np.arange(len(sizes)), sizes), at // STRETCH
            for k in np.unique(stretch):
                here = stretch == k
                width = min(STRETCH, fitted.shape[1] - k * STRETCH)
                rows, places, v = owner[here], at[here] - k * STRETCH, values[here]
                add((g, int(k)), np.stack([np.bincount(places, c[rows] * v, width) for c in coef.T]))
    for (g, k), sums in found.items():
        flat = pa.ListArray.from_arrays(pa.array([0, sums.size], pa.int32()), pa.array(sums.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([g], pa.int64()), pa.array([k], pa.int32()), flat], names=["g", "stretch", "sums"])


def predict_sparse(rows: DataFrame, fitted: dict[int, np.ndarray], scales: dict[int, np.ndarray], kept: str) -> DataFrame:
    """``rows`` with the classes that all fits of their data set predict, in ``meta``.

    ``fitted`` maps a data set to its weights (fits x width); ``kept`` is the schema of the first columns of
    ``rows``, which stay. The last three are dataset_id, indices and values.
    """
    shared = rows.sparkSession.sparkContext.broadcast((fitted, scales))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, scales = shared.value
        for batch in batches:
            *others, groups, indices, values = batch.columns
            own = groups.to_numpy()
            fits = len(next(iter(fitted.values())))
            meta = np.zeros((batch.num_rows, fits))
            for g in np.unique(own):
                mine = np.flatnonzero(own == g)
                meta[mine] = _margins(*_scaled((indices, values), mine, scales[int(g)]), fitted[int(g)]) > 0
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * fits, pa.int32()), pa.array(meta.ravel()))
            names = [*batch.schema.names[:-3], "dataset_id", "meta"]
            yield pa.RecordBatch.from_arrays([*others, groups, lists], names=names)

    return rows.mapInArrow(predict, f"{kept}, dataset_id bigint, meta array<double>")
