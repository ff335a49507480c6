"""Walking points through tree models: one path for every tree, whatever its size or shape.

Node tables are model-sized. They are packed into arrays and sent to the tasks in blocks of a bounded number
of nodes; points stay where they are and are never shuffled. Each task walks all trees of a model for many
points at once, one level per step, until every point has stopped. Damaged trees harm only the points that
meet the damage: a missing threshold, value or child, or a way back to an earlier node, ends on no leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_NODES = 1_000_000
PAIRS_AT_ONCE = 1 << 20  # (point, tree) pairs that a task walks together
LEAF, NOWHERE = -1, -1


@dataclass
class PackedTrees:
    """All trees of one model; children are positions in the node arrays."""

    model_id: int
    tree_ids: np.ndarray
    weights: np.ndarray
    roots: np.ndarray
    longest: int
    node_id: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def reach(self, features: np.ndarray) -> np.ndarray:
        """For each point and tree the position of the leaf reached, or NOWHERE."""
        points, trees = len(features), len(self.roots)
        found = np.full(points * trees, NOWHERE, np.int64)
        pair, node = np.arange(points * trees), np.tile(self.roots, points)
        for _ in range(self.longest):  # a longer way would come back to a node
            on = node != NOWHERE
            pair, node = pair[on], node[on]
            feature = self.feature[node]
            leaf = feature == LEAF
            found[pair[leaf]] = node[leaf]
            pair, node, feature = pair[~leaf], node[~leaf], feature[~leaf]
            if not len(pair):
                break
            inside = feature < features.shape[1]
            own = np.where(inside, features[pair // trees, np.where(inside, feature, 0)], np.nan)
            limit = self.threshold[node]
            node = np.where(own <= limit, self.left[node], np.where(own > limit, self.right[node], NOWHERE))
        return found.reshape(points, trees)


def pack(nodes: pa.Table) -> list[PackedTrees]:
    """Arrays for each model of a node table; of repeated nodes one counts."""
    column = {name: nodes.column(name).to_numpy(zero_copy_only=False) for name in nodes.column_names}
    ids = {name: np.nan_to_num(column[name].astype(np.float64), nan=-1).astype(np.int64)
           for name in ("feature", "left_id", "right_id")}
    order = np.lexsort((column["node_id"], column["tree_id"], column["model_id"]))
    model, tree, node = (column[name].astype(np.int64)[order] for name in ("model_id", "tree_id", "node_id"))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(model) != 0) | (np.diff(tree) != 0) | (np.diff(node) != 0)
    order, model, tree, node = order[new], model[new], tree[new], node[new]
    packed = []
    for low, high in _runs(model):
        own, trees = order[low:high], tree[low:high]
        spans = _runs(trees)
        number = np.repeat(np.arange(len(spans)), [b - a for a, b in spans])
        key = (number << 32) + node[low:high]

        def place(wanted: np.ndarray, number: np.ndarray = number, key: np.ndarray = key) -> np.ndarray:
            at = np.minimum(np.searchsorted(key, (number[: len(wanted)] << 32) + wanted), len(key) - 1)
            return np.where((wanted >= 0) & (key[at] == (number[: len(wanted)] << 32) + wanted), at, NOWHERE)

        starts = np.array([a for a, _ in spans])
        roots = place(np.zeros(len(spans), np.int64), np.arange(len(spans)))
        packed.append(PackedTrees(
            int(model[low]), trees[starts], column["tree_weight"].astype(np.float64)[own][starts], roots,
            max(b - a for a, b in spans), node[low:high], ids["feature"][own], column["threshold"].astype(np.float64)[own],
            place(ids["left_id"][own]), place(ids["right_id"][own]), column["prediction"].astype(np.float64)[own],
        ))
    return packed


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return list(zip(edges, edges[1:])) if len(values) else []


def _matrix(features: pa.Array, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose features have this width and no missing value, and their features."""
    lengths = pc.fill_null(pc.list_value_length(features), -1).to_numpy(zero_copy_only=False)
    rows = rows[lengths[rows] == width]
    values = features.values.to_numpy(zero_copy_only=False).astype(np.float64)
    found = values[features.offsets.to_numpy()[rows][:, None] + np.arange(width)]
    whole = ~np.isnan(found).any(axis=1)
    return rows[whole], found[whole]


def _walk(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame, result: Callable, schema: str) -> DataFrame:
    """``result(model, leaves)`` for the usable points of each model's data set, and nulls for the others.

    ``result`` gives arrays for the columns of ``schema``; with ``tree_id`` among these there is a row for
    each tree, and none for unusable points.
    """
    spark = points.sparkSession
    widths = {r[0]: r[1] for r in datasets.select("dataset_id", "num_features").collect()}
    owner = {r[0]: r[1] for r in owners.select("model_id", "dataset_id").collect()}
    sizes = sorted((r[0], r[1]) for r in nodes.groupBy("model_id").count().collect() if r[0] in owner)
    blocks, held = [[]], 0
    for model_id, size in sizes:  # the registry decides the number of blocks, the points don't
        if held and held + size > BLOCK_NODES:
            blocks.append([])
            held = 0
        blocks[-1].append(model_id)
        held += size
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    by_tree = "tree_id" in names

    def walker(by_set: dict) -> Callable:
        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_id, sets, features = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
                for dataset_id in np.unique(sets).tolist():
                    rows = np.flatnonzero(sets == dataset_id)
                    models = by_set.value.get(dataset_id)
                    if not models:
                        continue
                    usable, values = _matrix(features, rows, widths.get(dataset_id, -1))
                    others = np.setdiff1d(rows, usable)
                    for model in models:
                        step = max(1, PAIRS_AT_ONCE // len(model.roots))
                        for at in range(0, len(usable), step):
                            some = row_id[usable[at : at + step]]
                            yield batch_of(model, some, result(model, model.reach(values[at : at + step])))
                        if len(others) and not by_tree:
                            yield batch_of(model, row_id[others], [np.full(len(others), np.nan)] * (len(names) - 2))

        return walk

    def batch_of(model: PackedTrees, rows: np.ndarray, found: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.repeat(rows, len(model.roots)) if by_tree else rows
        columns = [np.full(len(rows), model.model_id), rows, *found]
        arrays = [pa.array(c, mask=np.isnan(c) if c.dtype.kind == "f" else None).cast(t, safe=False) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    narrow = points.select(F.col("row_id").cast("long"), F.col("dataset_id").cast("long"), F.col("features").cast("array<double>"))
    parts = []
    for block in blocks:
        packed = pack(nodes.where(F.col("model_id").isin(block)).toArrow()) if block else []
        by_set: dict[int, list[PackedTrees]] = {}
        for model in packed:
            by_set.setdefault(owner[model.model_id], []).append(model)
        own = narrow.where(F.col("dataset_id").isin(list(by_set)))
        parts.append(own.mapInArrow(walker(spark.sparkContext.broadcast(by_set)), schema))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    bare = [(m, g) for m, g in owner.items() if m not in {model_id for model_id, _ in sizes}]
    if bare and not by_tree:  # a model without nodes predicts nothing, but its points keep their rows
        lost = narrow.join(spark.createDataFrame(bare, "model_id bigint, dataset_id bigint"), "dataset_id")
        out = out.unionByName(lost.select("model_id", "row_id", *[F.lit(None).cast(f.split()[1]).alias(n) for n, f in list(zip(names, schema.split(", ")))[2:]]))
    return out


def _values(model: PackedTrees, leaves: np.ndarray) -> np.ndarray:
    return np.where(leaves == NOWHERE, np.nan, model.value[leaves])


def tree_leaves(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame) -> DataFrame:
    """A row for each usable point and tree: ``leaf_id`` and ``leaf_value``, null where it reaches no leaf.

    ``nodes`` has the columns of the stored node table, ``owners`` says which data set a model scores.
    """

    def result(model: PackedTrees, leaves: np.ndarray) -> list[np.ndarray]:
        ids = np.where(leaves == NOWHERE, np.nan, model.node_id[leaves])
        return [np.tile(model.tree_ids, len(leaves)), ids.ravel(), _values(model, leaves).ravel()]

    return _walk(points, nodes, owners, datasets, result, "model_id bigint, row_id bigint, tree_id int, leaf_id int, leaf_value double")


def tree_votes(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame) -> DataFrame:
    """The class with most trees' votes for each point and model, ties to the smallest, and its votes.

    Points that can't be walked, or reach no leaf in any tree, keep a row with nulls.
    """

    def result(model: PackedTrees, leaves: np.ndarray) -> list[np.ndarray]:
        values = _values(model, leaves)
        classes = np.unique(model.value[~np.isnan(model.value)])
        if not len(classes):
            return [np.full(len(values), np.nan)] * 2
        votes = np.stack([(values == c).sum(axis=1) for c in classes], axis=1)
        most = votes.max(axis=1)
        return [np.where(most > 0, classes[votes.argmax(axis=1)], np.nan), np.where(most > 0, most, np.nan)]

    return _walk(points, nodes, owners, datasets, result, "model_id bigint, row_id bigint, prediction double, votes int")


def tree_margins(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame) -> DataFrame:
    """The weighted sum of the trees' leaf values for each point and model; class 1 when it is positive.

    Points that can't be walked, or reach no leaf in any tree, keep a row with nulls.
    """

    def result(model: PackedTrees, leaves: np.ndarray) -> list[np.ndarray]:
        values = _values(model, leaves)
        margin = np.where(np.isnan(values).all(axis=1), np.nan, np.nansum(values * model.weights, axis=1))
        return [margin, np.where(np.isnan(margin), np.nan, margin > 0)]

    return _walk(points, nodes, owners, datasets, result, "model_id bigint, row_id bigint, margin double, prediction double")


def vote_shares(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame) -> DataFrame:
    """The share of trees that vote for class 1, for each point and model."""

    def result(model: PackedTrees, leaves: np.ndarray) -> list[np.ndarray]:
        return [(_values(model, leaves) == 1.0).mean(axis=1)]

    return _walk(points, nodes, owners, datasets, result, "model_id bigint, row_id bigint, value double")


def leaf_shares(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame) -> DataFrame:
    """The class shares of each leaf: (model_id, tree_id, leaf_id, shares), one share per class of the model.

    They are those of the labelled training points in ``points`` that reach the leaf. A leaf that none reaches
    gives all to its stored class; it is left out if that isn't a class. ``owners`` has ``num_classes``.
    """
    leaf = ["model_id", "tree_id", "leaf_id"]
    classes = owners.select("model_id", "num_classes")
    # A point's class takes the place of its id, so that each task counts what it has walked: no point is joined or kept.
    known = points.where("label = floor(label) and label >= 0").withColumn("row_id", F.col("label").cast("long"))
    reached = tree_leaves(known, nodes, owners, datasets).where("leaf_id is not null").withColumnRenamed("row_id", "class")
    counts = reached.join(F.broadcast(classes), "model_id").where("class < num_classes").groupBy(*leaf).agg(
        F.count("*").alias("n"), *[F.count_if(F.col("class") == c).alias(f"c{c}") for c in range(most_classes(owners))]
    )
    stored = nodes.where("feature is null").dropDuplicates(["model_id", "tree_id", "node_id"]).join(classes, "model_id").select(
        "model_id", "tree_id", F.col("node_id").alias("leaf_id"), "prediction", "num_classes"
    )
    every = F.array(*[F.col(c) for c in counts.columns if c.startswith("c")])
    own = F.transform(F.sequence(F.lit(0), F.col("num_classes") - 1), lambda c: (F.col("prediction") == c).cast("double"))
    shares = F.when(F.col("n") > 0, F.transform(F.slice(every, 1, F.col("num_classes")), lambda c: c / F.col("n"))).otherwise(own)
    joined = stored.join(counts, leaf, "left").withColumn("shares", shares)
    return joined.where(F.exists("shares", lambda s: s > 0)).select(*leaf, "shares")


def most_classes(owners: DataFrame) -> int:
    return owners.agg(F.max("num_classes")).first()[0] or 1


def tree_probabilities(points: DataFrame, nodes: DataFrame, owners: DataFrame, datasets: DataFrame, shares: DataFrame) -> DataFrame:
    """Mean class shares of the leaves that each point reaches, and the class with the greatest one.

    Trees in which a point reaches no leaf of ``shares`` don't count; without any, both columns are null.
    Classes within 1e-9 of the greatest probability tie, and the smallest wins.
    """
    spark, most = points.sparkSession, most_classes(owners)
    table = shares.toArrow()  # as long as the node table, whose models the tasks hold anyway
    model, tree, leaf = (table[c].to_numpy().astype(np.int64) for c in ("model_id", "tree_id", "leaf_id"))
    lists = table["shares"].combine_chunks()
    share = np.zeros((len(model) + 1, most))  # the last row is for leaves that don't count
    length = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    share[np.repeat(np.arange(len(model)), length), np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)] = lists.flatten().to_numpy()
    key = (tree << 32) + leaf
    order = np.lexsort((key, model))
    held = {int(model[order[a]]): (key[order[a:b]], order[a:b]) for a, b in _runs(model[order])}
    sent = spark.sparkContext.broadcast((held, share))

    def result(model: PackedTrees, leaves: np.ndarray) -> list[np.ndarray]:
        held, share = sent.value
        if model.model_id not in held:
            return [np.full(len(leaves), np.nan)] * (most + 1)
        keys, rows = held[model.model_id]
        wanted = (model.tree_ids[None, :] << 32) + model.node_id[leaves]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        at = np.where((leaves != NOWHERE) & (keys[at] == wanted), rows[at], len(share) - 1)
        count = (at < len(share) - 1).sum(axis=1)
        total = np.zeros((len(leaves), most))
        for column in at.T:
            total += share[column]
        mean = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], np.nan)
        best = np.where(count > 0, (mean >= mean.max(axis=1, keepdims=True) - 1e-9).argmax(axis=1), np.nan)
        return [*mean.T, best]

    schema = "model_id bigint, row_id bigint, " + "".join(f"p{c} double, " for c in range(most)) + "prediction double"
    found = _walk(points, nodes, owners, datasets, result, schema).join(F.broadcast(owners.select("model_id", "num_classes")), "model_id")
    every = F.slice(F.array(*[f"p{c}" for c in range(most)]), F.lit(1), F.col("num_classes"))
    return found.select("model_id", "row_id", F.when(F.col("prediction").isNotNull(), every).alias("probabilities"), "prediction")


def tree_shapes(nodes: DataFrame) -> DataFrame:
    """Per tree: ``nodes``, ``splits``, ``leaves``, ``depth`` (most edges from node 0 to a leaf) and ``weight``.

    Only nodes that links from node 0 lead to count for the depth; it is null if no leaf is among them.
    """

    def shape(table: pa.Table) -> pa.Table:
        model = pack(table)[0]
        depth, level, here = None, 0, model.roots[model.roots != NOWHERE]
        seen = np.zeros(len(model.node_id), bool)
        while len(here):
            seen[here] = True
            if (model.feature[here] == LEAF).any():
                depth = level
            inner = here[model.feature[here] != LEAF]
            here = np.unique(np.concatenate([model.left[inner], model.right[inner]]))
            here, level = here[(here != NOWHERE) & ~seen[here]], level + 1
        leaves = int((model.feature == LEAF).sum())
        rows = [[model.model_id], model.tree_ids[:1], [len(seen)], [len(seen) - leaves], [leaves], [depth], model.weights[:1]]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.float64()]
        return pa.table([pa.array(r, k) for r, k in zip(rows, kinds)],
                        names=["model_id", "tree_id", "nodes", "splits", "leaves", "depth", "weight"])

    shape.__annotations__ = {"table": pa.Table, "return": pa.Table}
    return nodes.groupBy("model_id", "tree_id").applyInArrow(
        shape, "model_id bigint, tree_id int, nodes bigint, splits bigint, leaves bigint, depth int, weight double"
    )
