"""Walks through trees agree with following one node after another, on whole and on damaged trees."""

import random

from layercake.operators.tree_walk import tree_leaves, tree_margins, tree_shapes, tree_votes

NODES = "model_id long, tree_id int, node_id int, feature int, threshold double, left_id int, right_id int, prediction double, tree_weight double"


def grown(draw, model, tree, depth):
    """A random tree, with a few links, thresholds and nodes missing or leading back."""
    rows = []

    def grow(level):
        node = len(rows)
        rows.append(None)
        if level == depth or draw.random() < 0.2:
            rows[node] = [model, tree, node, None, None, None, None, float(draw.randrange(3)), 0.5]
        else:
            left, right = grow(level + 1), grow(level + 1)
            rows[node] = [model, tree, node, draw.randrange(4), draw.random(), left, right, None, 0.5]
        return node

    grow(0)
    for row in rows:
        if row[3] is not None and draw.random() < 0.1:
            row[draw.choice((3, 4, 5, 6))] = draw.choice((None, 0, 99))
    return [tuple(r[:4] + [None if r[4] is None else float(r[4])] + r[5:]) for r in rows if draw.random() > 0.02]


def leaf(nodes, features):
    by_id, node, seen = {r[2]: r for r in nodes}, 0, set()
    while node in by_id and node not in seen:
        seen.add(node)
        _, _, _, feature, threshold, left, right, value, _ = by_id[node]
        if feature is None:
            return node, value
        if threshold is None or feature >= len(features):
            break
        node = left if features[feature] <= threshold else right
    return None, None


def test_walks_equal_one_step_at_a_time(spark):
    draw = random.Random(3)
    trees = {(m, t): grown(draw, m, t, 6) for m in (1, 2) for t in range(12)}
    deep = [(3, 0, 2 * k, 0, 0.5, 2 * k + 1, 2 * k + 2, None, 1.0) for k in range(150)]
    deep += [(3, 0, 2 * k + 1, None, None, None, None, 1.0, 1.0) for k in range(150)] + [(3, 0, 300, None, None, None, None, 2.0, 1.0)]
    trees[3, 0] = deep
    points = [(k, 7, [draw.random() for _ in range(4)]) for k in range(60)]
    bad = [(100, 7, None), (101, 7, [0.1]), (102, 7, [0.1, float("nan"), 0.2, 0.3]), (103, 7, [0.1, None, 0.2, 0.3])]
    rows = [r for nodes in trees.values() for r in nodes]
    nodes = spark.createDataFrame(rows + rows[:5], NODES)
    table = spark.createDataFrame(points + bad + [(200, 8, [1.0])], "row_id long, dataset_id long, features array<double>").repartition(3)
    owners = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "model_id long, dataset_id long")
    sets = spark.createDataFrame([(7, 4), (8, 1)], "dataset_id long, num_features int")
    expected = {(m, t, row): leaf(own, x) for (m, t), own in trees.items() if own for row, _, x in points}
    found = {(r.model_id, r.tree_id, r.row_id): (r.leaf_id, r.leaf_value) for r in tree_leaves(table, nodes, owners, sets).collect()}
    assert found == expected

    votes = {(r.model_id, r.row_id): (r.prediction, r.votes) for r in tree_votes(table, nodes, owners, sets).collect()}
    margins = {(r.model_id, r.row_id): r.margin for r in tree_margins(table, nodes, owners, sets).collect()}
    assert len(votes) == len(margins) == 3 * (len(points) + len(bad))
    for (model, row), (prediction, count) in votes.items():
        own = [v for (m, _, r), (_, v) in expected.items() if (m, r) == (model, row) and v is not None]
        best = min(set(own), key=lambda c: (-own.count(c), c), default=None)
        assert (prediction, count) == (best, own.count(best) if own else None)
        weight = 1.0 if model == 3 else 0.5
        assert margins[model, row] is None if not own else abs(margins[model, row] - weight * sum(own)) < 1e-9


def test_depth_follows_links_from_the_first_node(spark):
    rows = [
        (1, 0, 0, None, None, None, None, 1.0, 1.0),
        (1, 1, 0, 0, 0.5, 1, 2, None, 1.0), (1, 1, 1, None, None, None, None, 1.0, 1.0), (1, 1, 2, 0, 0.5, 0, 9, None, 1.0),
        (1, 1, 5, 0, 0.5, 6, None, None, 1.0), (1, 1, 6, 0, 0.5, 7, None, None, 1.0), (1, 1, 7, None, None, None, None, 1.0, 1.0),
        (1, 2, 3, None, None, None, None, 1.0, 1.0),
    ]
    found = {r.tree_id: (r.nodes, r.splits, r.leaves, r.depth) for r in tree_shapes(spark.createDataFrame(rows, NODES)).collect()}
    assert found == {0: (1, 0, 1, 0), 1: (6, 4, 2, 1), 2: (1, 0, 1, None)}
