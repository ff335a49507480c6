"""Jobs that score points with stored models and inspect the stored models.

Scoring is one join of points to registry-sized model rows plus built-in
array expressions; only the tree-vote and boosted-margin jobs aggregate, and
their per-(model, point) sums are combined inside each task first because the
join emits all trees of a model for one point next to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.vectors import sign_class, stable_sigmoid
from layercake.operators import model_store as ms
from layercake.operators import tree_walk
from layercake.sources import stores
from layercake.sources.tables import Tables

# Margins of stored logistic and SVM models for every point of their data sets (null when unusable).
LINEAR_MARGINS_SQL = """
lin AS (SELECT m.model_id, m.dataset_id, m.family, any_value(w.weights) AS weights, any_value(w.intercept) AS intercept
        FROM models m JOIN model_weights w USING (model_id)
        WHERE m.family IN ('logistic', 'svm') GROUP BY ALL),
margins AS (
  SELECT l.model_id, l.family, p.row_id,
         CASE WHEN p.features IS NOT NULL AND len(p.features) = len(l.weights)
                   AND len(list_filter(p.features, lambda v: isnan(v))) = 0
              THEN list_sum(list_transform(list_zip(p.features, l.weights), lambda z: z[1] * z[2])) + l.intercept END AS margin
  FROM lin l JOIN points p ON p.dataset_id = l.dataset_id)
"""


def _linear(spark: SparkSession, root: str, families=ms.LINEAR_FAMILIES) -> DataFrame:
    t = Tables(spark, root)
    return ms.linear_margins(t.points, ms.linear_models(t.models, t.model_weights, families))


def score_linear(spark: SparkSession, root: str) -> DataFrame:
    """Margin and predicted class of every point under each stored logistic and SVM model."""
    return _linear(spark, root).select("model_id", "row_id", "margin", sign_class("margin").alias("prediction"))


SCORE_LINEAR_SQL = "WITH " + LINEAR_MARGINS_SQL + """
SELECT model_id, row_id, margin, CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM margins
"""


def probability_features(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 probability of every point under each stored logistic model (overflow-safe sigmoid)."""
    return _linear(spark, root, ("logistic",)).select(
        "model_id", "row_id", stable_sigmoid("margin").alias("probability")
    )


PROBABILITY_FEATURES_SQL = "WITH " + LINEAR_MARGINS_SQL + """
SELECT model_id, row_id,
       CASE WHEN margin IS NULL THEN NULL WHEN margin >= 0 THEN 1 / (1 + exp(-margin))
            ELSE exp(margin) / (1 + exp(margin)) END AS probability
FROM margins WHERE family = 'logistic'
"""


def activation_features(spark: SparkSession, root: str) -> DataFrame:
    """ReLU, logistic and tanh activations of stored linear models' margins, as new meta features."""
    m = F.col("margin")
    return _linear(spark, root).select(
        "model_id", "row_id",
        F.when(m.isNotNull(), F.greatest(m, F.lit(0.0))).alias("relu"),
        stable_sigmoid(m).alias("sigmoid"),
        F.tanh(m).alias("tanh"),
    )


ACTIVATION_FEATURES_SQL = "WITH " + LINEAR_MARGINS_SQL + """
SELECT model_id, row_id, CASE WHEN margin IS NULL THEN NULL ELSE greatest(margin, 0.0) END AS relu,
       CASE WHEN margin IS NULL THEN NULL WHEN margin >= 0 THEN 1 / (1 + exp(-margin))
            ELSE exp(margin) / (1 + exp(margin)) END AS sigmoid,
       tanh(margin) AS tanh
FROM margins
"""


def approx_margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of each stored linear model's margins (rank error under 0.1%)."""
    margins = _linear(spark, root).filter(F.col("margin").isNotNull())
    q = F.percentile_approx("margin", [0.1, 0.25, 0.5, 0.75, 0.9], 10000)
    return margins.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q10", "q25", "q50", "q75", "q90"))]
    )


def sparse_weight_report(spark: SparkSession, root: str) -> DataFrame:
    """Zero weights per stored linear model, flagging models that can only predict class 0."""
    t = Tables(spark, root)
    lin = ms.linear_models(t.models, t.model_weights)
    zeros = F.size(F.filter("weights", lambda w: w == 0.0))
    return lin.select(
        "model_id",
        F.size("weights").alias("width"),
        zeros.alias("zeros"),
        ((zeros == F.size("weights")) & (F.col("intercept") == 0.0)).alias("all_zero"),
    )


SPARSE_WEIGHT_REPORT_SQL = """
SELECT m.model_id, len(any_value(w.weights))::INTEGER AS width,
       len(list_filter(any_value(w.weights), lambda x: x = 0))::INTEGER AS zeros,
       len(list_filter(any_value(w.weights), lambda x: x = 0)) = len(any_value(w.weights)) AND any_value(w.intercept) = 0 AS all_zero
FROM models m JOIN model_weights w USING (model_id) WHERE m.family IN ('logistic', 'svm') GROUP BY m.model_id
"""


def logged_prediction_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of logged linear-model predictions with predictions recomputed from stored weights."""
    from layercake.operators.current import current_predictions

    t = Tables(spark, root)
    recomputed = _linear(spark, root).filter(F.col("margin").isNotNull()).select(
        "model_id", "row_id", sign_class("margin").alias("recomputed")
    )
    logged = current_predictions(t.predictions).filter(F.col("prediction").isNotNull()).select(
        "model_id", "row_id", "prediction"
    )
    pairs = logged.join(recomputed, ["model_id", "row_id"], "inner")
    return pairs.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("prediction") == F.col("recomputed")).alias("agree"),
    ).withColumn("agreement", F.col("agree") / F.col("compared"))


LOGGED_PREDICTION_CONSISTENCY_SQL = "WITH " + LINEAR_MARGINS_SQL + """,
cur AS (SELECT * FROM predictions
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY arrived_at DESC) = 1)
SELECT c.model_id, count(*)::BIGINT AS compared,
       count(*) FILTER (WHERE c.prediction = CASE WHEN g.margin > 0 THEN 1.0 ELSE 0.0 END)::BIGINT AS agree,
       (count(*) FILTER (WHERE c.prediction = CASE WHEN g.margin > 0 THEN 1.0 ELSE 0.0 END)) / count(*) AS agreement
FROM cur c JOIN margins g ON g.model_id = c.model_id AND g.row_id = c.row_id
WHERE c.prediction IS NOT NULL AND g.margin IS NOT NULL GROUP BY c.model_id
"""


def score_multinomial(spark: SparkSession, root: str) -> DataFrame:
    """Class with the largest margin under each stored multinomial model, for every point of its data set."""
    t = Tables(spark, root)
    classes = ms.class_models(t.models, t.model_weights, "multinomial")
    return ms.class_scores(t.points, classes).select("model_id", "row_id", "prediction")


def score_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Class with the largest log posterior under each stored naive Bayes model (nonnegative features only)."""
    t = Tables(spark, root)
    classes = ms.class_models(t.models, t.model_weights, "naive_bayes")
    return ms.class_scores(t.points, classes, nonnegative=True).select("model_id", "row_id", "prediction")


def _class_scores_sql(family: str, nonnegative: bool) -> str:
    extra = "AND len(list_filter(p.features, lambda v: v < 0)) = 0" if nonnegative else ""
    return f"""
WITH cls AS (SELECT DISTINCT ON (model_id, class_label) model_id, class_label, weights, intercept FROM model_weights),
mm AS (SELECT model_id, dataset_id FROM models WHERE family = '{family}'),
width AS (SELECT model_id, any_value(len(weights)) AS d FROM cls GROUP BY model_id),
s AS (
  SELECT mm.model_id, p.row_id, c.class_label,
         CASE WHEN p.features IS NOT NULL AND len(p.features) = width.d
                   AND len(list_filter(p.features, lambda v: isnan(v))) = 0 {extra}
              THEN list_sum(list_transform(list_zip(p.features, c.weights), lambda z: z[1] * z[2])) + c.intercept END AS score
  FROM mm JOIN width USING (model_id) JOIN cls c USING (model_id) JOIN points p ON p.dataset_id = mm.dataset_id)
SELECT model_id, row_id,
       CASE WHEN max(score) IS NULL THEN NULL ELSE arg_max(class_label, score * 1.0 - class_label * 1e-12) END AS prediction
FROM s GROUP BY model_id, row_id
"""


SCORE_MULTINOMIAL_SQL = _class_scores_sql("multinomial", False)
SCORE_NAIVE_BAYES_SQL = _class_scores_sql("naive_bayes", True)


def tree_leaf_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The leaf every usable point reaches in every stored tree of its data set's tree models."""
    t = Tables(spark, root)
    return tree_walk.tree_leaves(t.points, t.tree_nodes, t.models, t.datasets).select(
        "model_id", "tree_id", "row_id", "leaf_id", "leaf_value"
    )


def score_tree_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Forest and decision-tree predictions by one vote per tree; ties go to the smallest class."""
    t = Tables(spark, root)
    models = t.models.filter(F.col("family").isin("random_forest", "decision_tree"))
    return tree_walk.tree_votes(t.points, t.tree_nodes, models, t.datasets)


def forest_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of stored forests and decision trees, from the training points in each leaf.

    The class shares of all leaves are saved next to the trees' nodes before any point is scored.
    """
    t = Tables(spark, root)
    models = t.models.where(F.col("family").isin("random_forest", "decision_tree")).select("model_id", "dataset_id", "num_classes")
    nodes = t.tree_nodes.join(models.select("model_id"), "model_id", "left_semi")
    shares = stores.saved(spark, tree_walk.leaf_shares(t.points.where("split = 'train'"), nodes, models, t.datasets), "leaf_shares")
    return tree_walk.tree_probabilities(t.points, nodes, models, t.datasets, shares)


def score_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree margins (weighted sum of leaf values) and classes (1 when the margin is positive)."""
    t = Tables(spark, root)
    models = t.models.filter(F.col("family") == "boosted_trees")
    return tree_walk.tree_margins(t.points, t.tree_nodes, models, t.datasets)


def tree_structure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored tree: node, split and leaf counts, depth and weight -- a queryable model dump."""
    return tree_walk.tree_shapes(Tables(spark, root).tree_nodes)


# Walk every usable point through every stored tree with a recursive query. UNION drops repeated steps, so a
# way back to an earlier node ends the walk.
TREE_WALK_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT * FROM tree_nodes),
usable AS (SELECT p.row_id, p.dataset_id, p.features FROM points p JOIN datasets d USING (dataset_id)
           WHERE p.features IS NOT NULL AND len(p.features) = d.num_features
             AND len(list_filter(p.features, lambda v: isnan(v))) = 0),
trees AS (SELECT DISTINCT n.model_id, n.tree_id, m.dataset_id, m.family FROM nodes n JOIN models m USING (model_id)),
walk(model_id, tree_id, row_id, node_id) AS (
  SELECT t.model_id, t.tree_id, u.row_id, 0 FROM trees t JOIN usable u ON u.dataset_id = t.dataset_id
  UNION
  SELECT w.model_id, w.tree_id, w.row_id,
         CASE WHEN u.features[n.feature + 1] <= n.threshold THEN n.left_id
              WHEN u.features[n.feature + 1] > n.threshold THEN n.right_id END
  FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN usable u ON u.row_id = w.row_id
  WHERE n.feature IS NOT NULL),
reached AS (SELECT w.model_id, w.tree_id, w.row_id, w.node_id AS leaf_id, n.prediction AS leaf_value, n.tree_weight
            FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
            WHERE n.feature IS NULL),
pairs AS (SELECT DISTINCT t.model_id, t.family, p.row_id FROM trees t JOIN points p ON p.dataset_id = t.dataset_id)
"""

TREE_LEAF_ASSIGNMENT_SQL = TREE_WALK_SQL + """
SELECT t.model_id, t.tree_id, u.row_id, r.leaf_id, r.leaf_value FROM trees t JOIN usable u ON u.dataset_id = t.dataset_id
LEFT JOIN reached r ON r.model_id = t.model_id AND r.tree_id = t.tree_id AND r.row_id = u.row_id
"""

SCORE_BOOSTED_TREES_SQL = TREE_WALK_SQL + """,
margins AS (SELECT model_id, row_id, sum(tree_weight * leaf_value) AS margin FROM reached GROUP BY ALL)
SELECT model_id, row_id, margin, CASE WHEN margin > 0 THEN 1.0 WHEN margin <= 0 THEN 0.0 END AS prediction
FROM pairs LEFT JOIN margins USING (model_id, row_id) WHERE family = 'boosted_trees'
"""

SCORE_TREE_ENSEMBLE_SQL = TREE_WALK_SQL + """,
votes AS (SELECT model_id, row_id, leaf_value, count(*) AS n FROM reached WHERE leaf_value IS NOT NULL GROUP BY ALL),
best AS (SELECT model_id, row_id, arg_max(leaf_value, n * 1e6 - leaf_value) AS prediction, max(n)::INTEGER AS votes
         FROM votes GROUP BY model_id, row_id)
SELECT model_id, row_id, prediction, votes
FROM pairs LEFT JOIN best USING (model_id, row_id) WHERE family IN ('random_forest', 'decision_tree')
"""
