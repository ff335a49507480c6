"""Brute-force numpy versions of the descent recurrence and of data selection, for tests."""

import numpy as np

from tests.conftest import sql_rows

USABLE_SQL = """
SELECT p.dataset_id, p.row_id, p.split, p.label, p.features
FROM points p JOIN datasets d USING (dataset_id)
WHERE d.num_classes = 2 AND p.features IS NOT NULL AND len(p.features) = d.num_features
  AND len(list_filter(p.features, lambda v: isnan(v))) = 0
ORDER BY p.row_id
"""


def usable_by_set(root):
    out = {}
    for ds, rid, split, label, feats in sql_rows(root, USABLE_SQL):
        out.setdefault(ds, []).append((rid, split, label, np.array(feats, dtype=float)))
    return out


def train_matrix(rows):
    tr = [(lab, f) for _, split, lab, f in rows if split == "train" and lab in (0.0, 1.0)]
    if not tr:
        return None, None
    return np.array([f for _, f in tr]), np.array([lab for lab, _ in tr])


def sigmoid(m):
    return np.where(m >= 0, 1 / (1 + np.exp(-np.abs(m))), np.exp(-np.abs(m)) / (1 + np.exp(-np.abs(m))))


def descent(X, y, loss, reg_type, reg, steps=100, tol=0.001):
    w = np.zeros(X.shape[1])
    taken = 0
    for t in range(1, steps + 1):
        a = 1 / np.sqrt(t)
        m = X @ w
        if loss == "logistic":
            g = ((sigmoid(m) - y)[:, None] * X).mean(axis=0)
        else:
            s = 2 * y - 1
            g = (np.where(s * m < 1, -s, 0.0)[:, None] * X).mean(axis=0)
        if reg_type == "l2":
            new = w * (1 - a * reg) - a * g
        elif reg_type == "l1":
            u = w - a * g
            new = np.sign(u) * np.maximum(0, np.abs(u) - a * reg)
        else:
            new = w - a * g
        change = np.linalg.norm(new - w)
        w, taken = new, t
        if tol is not None and t >= 2 and change < tol * max(np.linalg.norm(new), 1.0):
            break
    return w, taken
