"""Binary linear classifiers by deterministic full-batch gradient descent.

Logistic regression and the linear SVM (hinge loss) are fitted from zero
weights, without an intercept, on unscaled features:

    for t = 1..max_steps, with a = 1/sqrt(t) and s = 2y - 1:
      logistic  g = mean((sigmoid(w.x) - y) * x)
      hinge     g = mean(-s * x where s * (w.x) < 1, else 0)
      none      w' = w - a*g
      l2        w' = w * (1 - a*r) - a*g
      l1        u = w - a*g;  w' = sign(u) * max(0, |u| - a*r)
      from t = 2, stop and keep w' when |w' - w| < tol * max(|w'|, 1)

Many fits run at once and share one scan per step.  Training rows are packed
once into blocks of raw doubles, one per group and batch, and persisted; each
step hands these blocks to numpy without converting a row again, multiplies
them with the weights of all fits that learn from the group, and shuffles only
the per-task sums (fits x width numbers).  Their totals reach the Spark driver,
which applies the update.  A lost block is recomputed from its lineage.

Folds and bootstrap replicas store each row once as well: a fit can learn from
several groups (all folds but its own), and rows can carry one weight per
replica, from which each fit takes its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOSSES = ("logistic", "hinge")
PENALTIES = ("l2", "l1", "none")


@dataclass(frozen=True)
class DescentSetting:
    """One fit configuration: loss, penalty, step budget and stop tolerance (None: never stop early)."""

    loss: str
    reg_type: str = "l2"
    reg_param: float = 0.01
    max_steps: int = 100
    tolerance: float | None = 0.001
    without: int | None = None  # position of a feature that the fit must not use

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}")
        if self.reg_type not in PENALTIES:
            raise ValueError(f"unknown penalty {self.reg_type!r}")


@dataclass
class DescentFit:
    """Result of one fit: the group it ran on, its setting, weights, steps taken and an optional trace."""

    group: int
    setting_index: int
    setting: DescentSetting
    weights: np.ndarray
    steps: int = 0
    rows: float = 0.0
    trace: list = field(default_factory=list)


def _stable_sigmoid(m: np.ndarray) -> np.ndarray:
    out = np.empty_like(m)
    pos = m >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-m[pos]))
    e = np.exp(m[~pos])
    out[~pos] = e / (1.0 + e)
    return out


def _softplus(m: np.ndarray) -> np.ndarray:
    """log(1 + exp(m)) without overflow."""
    return np.maximum(m, 0.0) + np.log1p(np.exp(-np.abs(m)))


BLOCK_SCHEMA = "g bigint, labels binary, features binary, weights binary"
SUMS_SCHEMA = "g bigint, sums array<double>"


def _matrix(lists: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """The lists of these rows, which have equal lengths, as a matrix."""
    offsets = lists.offsets.to_numpy()
    width = offsets[rows[0] + 1] - offsets[rows[0]]
    return lists.values.to_numpy(zero_copy_only=False)[offsets[rows][:, None] + np.arange(width)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each group of a batch: labels, features and weights as bytes of doubles."""
    for batch in batches:
        groups, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        for g in np.unique(groups):
            rows = np.flatnonzero(groups == g)
            parts = labels[rows], _matrix(batch.column(2), rows), _matrix(batch.column(3), rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([g], pa.int64()), *[pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in parts]],
                names=["g", "labels", "features", "weights"],
            )


def _partial_sums(state: dict, with_loss: bool):
    """Build the per-task function: per group a row [weight, log loss, gradient...] for each fit, end to end.

    ``state`` maps a group to (weight matrix fits x width, hinge flags, positions of the fits' row weights).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, g in enumerate(batch.column(0).to_pylist()):
                if g not in state:
                    continue
                fitted, hinge, weight_at = state[g]
                y, X, w = (np.frombuffer(batch.column(c)[i].as_buffer()) for c in (1, 2, 3))
                X, w, y = X.reshape(len(y), -1), w.reshape(len(y), -1)[:, weight_at], y[:, None]
                m = X @ fitted.T
                sign = 2.0 * y - 1.0
                coef = np.empty_like(m)
                coef[:, hinge] = np.where(sign * m[:, hinge] < 1.0, -sign, 0.0)
                coef[:, ~hinge] = _stable_sigmoid(m[:, ~hinge]) - y
                loss = (w * _softplus(-sign * m)).sum(axis=0) if with_loss else np.zeros(len(fitted))
                sums = np.column_stack([w.sum(axis=0), loss, (coef * w).T @ X])
                acc[g] = acc[g] + sums if g in acc else sums
        for g, sums in acc.items():
            values = pa.ListArray.from_arrays(pa.array([0, sums.size], pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array([g], pa.int64()), values], names=["g", "sums"])

    return run


def _reduce(blocks: DataFrame, state: dict, with_loss: bool) -> dict[int, np.ndarray]:
    """Total the per-task sums of every group: one vector sum, a JVM aggregate with a partial step."""
    partial = blocks.mapInArrow(_partial_sums(state, with_loss), SUMS_SCHEMA)
    totals = partial.groupBy("g").agg(Summarizer.sum(array_to_vector("sums")).alias("v")).collect()
    return {r["g"]: r["v"].toArray().reshape(len(state[r["g"]][0]), -1) for r in totals}


def _update(w: np.ndarray, grad: np.ndarray, a: float, s: DescentSetting) -> np.ndarray:
    if s.without is not None:  # a weight that stays 0 leaves margins, norms and the other weights alone
        grad = grad.copy()
        grad[s.without] = 0.0
    if s.reg_type == "l2":
        return w * (1.0 - a * s.reg_param) - a * grad
    if s.reg_type == "l1":
        u = w - a * grad
        return np.sign(u) * np.maximum(0.0, np.abs(u) - a * s.reg_param)
    return w - a * grad


def fit_descent(
    rows: DataFrame,
    fits: list[tuple[int, DescentSetting]],
    widths: dict[int, int],
    group_col: str = "dataset_id",
    label_col: str = "label",
    features_col: str = "features",
    weight_col: str | None = None,
    trace: bool = False,
    keep_empty: bool = False,
    learns_from: dict[int, list[int]] | None = None,
    weight_at: dict[int, int] | None = None,
) -> list[DescentFit]:
    """Run every (group, setting) fit over ``rows``, sharing one scan per step.

    ``rows`` must hold only training rows with labels 0/1 and features of the
    group's width (see ``usable_features``).  With ``trace`` every step
    records (loss after the step, change, would_stop) and fits never stop
    early, which costs one extra pass for the final loss.  A group without
    rows has no fit; with ``keep_empty`` it keeps the zero weights that every
    descent starts from, so that its test rows can still be reported.

    A fit learns from the rows of its own group, or from those of the groups
    that ``learns_from`` lists for it.  ``weight_col`` holds a number, or an
    array of them from which ``weight_at`` picks each fit group's position.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    weights = weight if weight_at else F.array(weight)
    narrow = rows.select(
        F.col(group_col).cast("bigint"), F.col(label_col).cast("double"), F.col(features_col).cast("array<double>"),
        weights.cast("array<double>").alias("_weights"),
    )
    blocks = narrow.mapInArrow(_pack, BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return descend(lambda state: _reduce(blocks, state, trace), fits, widths, trace, keep_empty, learns_from, weight_at)
    finally:
        blocks.unpersist()


def descend(
    totals_of: Callable[[dict], dict[int, np.ndarray]],
    fits: list[tuple[int, DescentSetting]],
    widths: dict[int, int],
    trace: bool = False,
    keep_empty: bool = False,
    learns_from: dict[int, list[int]] | None = None,
    weight_at: dict[int, int] | None = None,
) -> list[DescentFit]:
    """The steps of :func:`fit_descent`, over sums from any kind of stored rows.

    ``totals_of(state)`` makes one pass. ``state`` maps a group to the weights of the fits that learn from it
    (fits x width), their hinge flags and the positions of their row weights; the pass returns per group, for
    each fit, the sum of row weights, the loss and the gradient.
    """
    sources = learns_from or {}
    results = [
        DescentFit(group=g, setting_index=i, setting=s, weights=np.zeros(widths[g]))
        for i, (g, s) in enumerate(fits)
    ]
    active = {i for i, r in enumerate(results)}
    max_steps = max((s.max_steps for _, s in fits), default=0)
    for t in range(1, max_steps + 2):
        live = [i for i in sorted(active) if t <= results[i].setting.max_steps + (1 if trace else 0)]
        if not live:
            break
        learners: dict[int, list[int]] = {}
        for i in live:
            for g in sources.get(results[i].group, [results[i].group]):
                learners.setdefault(g, []).append(i)
        state = {
            g: (
                np.vstack([results[i].weights for i in ids]),
                np.array([results[i].setting.loss == "hinge" for i in ids]),
                np.array([(weight_at or {}).get(results[i].group, 0) for i in ids]),
            )
            for g, ids in learners.items()
        }
        sums: dict[int, np.ndarray] = {}
        for g, totals in totals_of(state).items():
            for i, vec in zip(learners[g], totals):
                sums[i] = sums[i] + vec if i in sums else vec
        for i in live:
            r = results[i]
            vec = sums.get(i)
            if vec is None or not vec[0]:
                active.discard(i)
                continue
            n, loss_sum, grad_sum = vec[0], vec[1], vec[2:]
            r.rows = n
            if trace and t > 1:
                r.trace[-1]["loss"] = float(loss_sum / n)
            if t > r.setting.max_steps:
                active.discard(i)
                continue
            a = 1.0 / np.sqrt(t)
            new = _update(r.weights, grad_sum / n, a, r.setting)
            change = float(np.linalg.norm(new - r.weights))
            stop = (
                r.setting.tolerance is not None
                and t >= 2
                and change < r.setting.tolerance * max(float(np.linalg.norm(new)), 1.0)
            )
            r.weights = new
            r.steps = t
            if trace:
                r.trace.append({"step": t, "change": change, "would_stop": bool(stop)})
            elif stop:
                active.discard(i)
    return [r for r in results if r.steps > 0 or keep_empty]


FIT_SCHEMA = T.StructType(
    [
        T.StructField("group", T.LongType()),
        T.StructField("setting_index", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("steps", T.IntegerType()),
    ]
)


def fits_frame(spark: SparkSession, results: list[DescentFit]) -> DataFrame:
    """The fitted weights as a small DataFrame (one row per fit)."""
    return spark.createDataFrame(
        [(int(r.group), int(r.setting_index), [float(x) for x in r.weights], int(r.steps)) for r in results],
        FIT_SCHEMA,
    )
