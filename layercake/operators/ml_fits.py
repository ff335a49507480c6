"""Fitting ``pyspark.ml`` classifiers per data set, and reading fitted trees back as node tables.

Spark's estimators fit one table at a time.  The training rows are first
written partitioned by group, so each fit reads only its own partition, and
the fits run as concurrent Spark jobs from a small thread pool (the same
mechanism as ``Estimator.fitMultiple``).  Every fit is itself distributed.

A fitted tree model is saved with ``model.write()`` and its node data read
back as a DataFrame in the same shape as the stored ``tree_nodes`` table, so
fitted and stored trees share one scorer (one vote per tree).
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.ml import Estimator, classification
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.boosting import fit_boosted
from layercake.operators.forests import grow_forest
from layercake.session import job_dir
from layercake.sources import stores

DEFAULT_PARALLELISM = 8
TREE_ROWS_PER_TASK = 4_000_000  # rows x trees, some seconds of work
DEEPEST_GROWN = 8  # forests of deeper trees have too many places that are never reached
#: Settings of a forest that :func:`grow_forest` follows, or that only matter to the model or to Spark's own fit.
GROWN_SETTINGS = {"numTrees", "maxDepth", "seed", "maxMemoryInMB", "predictionCol", "rawPredictionCol", "probabilityCol"}
NODE_SCHEMA = "tree_id int, node_id int, feature int, threshold double, left_id int, right_id int, prediction double, tree_weight double"


class GroupedInput:
    """Training rows written partitioned by group for one run of a job; ``drop()`` removes them after the fits."""

    def __init__(self, spark: SparkSession, rows: DataFrame, group_col: str, name: str):
        self.spark = spark
        self.path = stores.fresh_dir(spark, "fit-input", name)
        # One file for each small group, several for a large one: a fit starts a task for every file.
        rows.hint("rebalance", group_col).write.partitionBy(group_col).parquet(self.path)
        self.reader = spark.read.parquet(self.path)

        # What a group's rows are, whatever their order and files: a model of the same rows needs no second fit.
        of_row = F.xxhash64(*[c for c in self.reader.columns if c != group_col]).cast("decimal(38,0)")
        states = self.reader.groupBy(group_col).agg(F.count("*"), F.sum(of_row))
        self.states = {r[0]: f"{r[1]}-{r[2]}" for r in states.collect()}
        self.groups = sorted(self.states)

    def drop(self) -> None:
        stores.remove_own(self.spark, self.path)


def materialize_by_group(spark: SparkSession, rows: DataFrame, group_col: str, name: str) -> GroupedInput:
    """Write ``rows`` partitioned by ``group_col``; reading with a filter on the group prunes to its files.

    The groups list is one value per partition folder (registry-sized).
    """
    return GroupedInput(spark, rows, group_col, name)


def fit_each(items, fit, parallelism: int | None = None) -> list:
    """Run ``fit(item)`` for every item as concurrent Spark jobs; results keep the item order."""
    parallelism = parallelism or DEFAULT_PARALLELISM
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        return list(pool.map(fit, items))


def vectors(rows: DataFrame, weight_col: str | None = None) -> DataFrame:
    cols = [F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features")]
    if weight_col:
        cols.append(F.col(weight_col).cast("double").alias(weight_col))
    return rows.select(*cols)


def with_classes(df: DataFrame, num_classes: int) -> DataFrame:
    """Declare the label as nominal with ``num_classes`` values, so a missing top class still gets a slot."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": "label"}}
    return df.withColumn("label", F.col("label").alias("label", metadata=meta))


def decision_tree(max_depth: int, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=32, minInstancesPerNode=1, seed=seed)


class RandomForestClassifier(classification.RandomForestClassifier):
    """Spark's classifier and model, but forests of shallow trees are grown many trees at a time.

    Other settings than ``GROWN_SETTINGS``, or a label without a declared number of classes, leave the fit to Spark.
    """

    def _fit_java(self, dataset: DataFrame):
        classes = int(dataset.schema["label"].metadata.get("ml_attr", {}).get("num_vals", 0)) if "label" in dataset.columns else 0
        changed = {param.name for param, value in self._paramMap.items() if self._defaultParamMap.get(param) != value}
        rows = dataset.count()
        if not (rows and classes and changed <= GROWN_SETTINGS and self.getMaxDepth() <= DEEPEST_GROWN):
            return super()._fit_java(spread(dataset, rows, self.getNumTrees()))
        train = dataset.select("label", vector_to_array("features").alias("features"))
        nodes = grow_forest(train, rows, classes, self.getNumTrees(), self.getMaxDepth(), self.getSeed())
        spark = dataset.sparkSession
        path = stores.fresh_dir(spark, "grown-forests")
        self._write_model(spark, path, nodes, len(dataset.select("features").first()[0]), classes)
        model = spark.sparkContext._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(path)
        stores.remove_own(spark, path)
        return model

    def _write_model(self, spark: SparkSession, path: str, nodes: pa.Table, width: int, classes: int) -> None:
        """The files that Spark saves a forest in."""

        def described(kind: str, **more) -> str:
            settings = [{p.name: v for p, v in own.items() if kind.startswith("Random")} for own in (self._paramMap, self._defaultParamMap)]
            return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                               "uid": self.uid, "paramMap": settings[0], "defaultParamMap": settings[1], **more})

        trees = self.getNumTrees()
        about = described("RandomForestClassificationModel", numFeatures=width, numClasses=classes, numTrees=trees)
        stores.write_text_file(spark, f"{path}/metadata/part-00000", about)
        own = described("DecisionTreeClassificationModel")
        spark.createDataFrame([(k, own, 1.0) for k in range(trees)], "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(nodes).coalesce(1).selectExpr(
            "int(tree_id) as treeID",
            """named_struct('id', int(node_id), 'prediction', prediction, 'impurity',
                1 - aggregate(counts, 0D, (a, c) -> a + c * c) / pow(greatest(aggregate(counts, 0D, (a, c) -> a + c), 1D), 2),
                'impurityStats', counts, 'rawCount', bigint(aggregate(counts, 0D, (a, c) -> a + c)),
                'gain', if(feature < 0, -1D, gain), 'leftChild', int(left_id), 'rightChild', int(right_id),
                'split', named_struct('featureIndex', int(feature), 'leftCategoriesOrThreshold',
                    if(feature < 0, array(), array(threshold)), 'numCategories', -1)) as nodeData""",
        ).write.parquet(f"{path}/data")


def random_forest(num_trees: int, max_depth: int = 4, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, impurity="gini", maxBins=32, featureSubsetStrategy="auto", seed=seed,
        maxMemoryInMB=1024,  # a level of a large forest in one pass instead of several
    )


def boosted_trees(iterations: int = 100, max_depth: int = 3, step_size: float = 0.1, seed: int = 42) -> GBTClassifier:
    return GBTClassifier(
        maxIter=iterations, maxDepth=max_depth, stepSize=step_size, lossType="logistic", maxBins=32, seed=seed
    )


def multinomial(reg_type: str, reg_param: float, max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    """Multinomial logistic regression with intercepts on unscaled features; L2, L1 or no penalty."""
    if reg_type == "none":
        reg_param = 0.0
    return LogisticRegression(
        family="multinomial",
        regParam=float(reg_param),
        elasticNetParam=1.0 if reg_type == "l1" else 0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )


def spread(train: DataFrame, rows: int, trees: int) -> DataFrame:
    """``train`` in enough tasks for a forest of so many trees.

    Files are cut by size, but a large forest works long on every row: a small file can keep one task busy for
    minutes. More tasks than cores would only add to the sums that each task sends for every node.
    """
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, -(-rows * trees // TREE_ROWS_PER_TASK))
    return train.repartition(tasks) if tasks > 1 and tasks > train.rdd.getNumPartitions() else train


def model_folder(spark: SparkSession, estimator: Estimator, train: DataFrame, state: str) -> str:
    """Where the node table of ``estimator`` fitted on ``train``, whose rows are known as ``state``, is kept."""
    settings = sorted((param.name, str(value)) for param, value in estimator.extractParamMap().items())
    named = f"{type(estimator).__name__}|{settings}|{train.schema['label'].metadata}|{state}"
    return job_dir(spark, "tree-models", f"model=m{hashlib.sha1(named.encode()).hexdigest()}")


def saved_nodes(spark: SparkSession, estimator: Estimator, train: DataFrame, state: str) -> str:
    """The folder with the node table of ``estimator`` fitted on ``train``, whose rows are known as ``state``.

    A model that an earlier run has saved is used again, so a stopped sweep goes on where it stopped, and
    stacks share their base models.
    """
    folder = model_folder(spark, estimator, train, state)
    done = stores.completed_children(spark, folder)
    if done:
        return done[0]
    # The model stays in the JVM. Its Python form would wrap every tree, which takes longer than the fit.
    model = estimator._fit_java(train)
    files = stores.fresh_dir(spark, "fitted-models")
    model.write().save(files)
    path = f"{folder}/run={stores.run_stamp()}"
    _nodes_of(spark, files).write.parquet(path)
    stores.remove_own(spark, files)
    return path


def save_boosted(spark: SparkSession, grouped: GroupedInput, folders: dict[int, str], estimator: GBTClassifier) -> None:
    """Fit the boosted trees of all groups whose folder has no model yet, together, and save their node tables."""
    missing = [g for g in folders if not stores.completed_children(spark, folders[g])]
    if not missing:
        return
    fitted = fit_boosted(
        grouped.reader.where(F.col("dataset_id").isin(missing)), {g: int(grouped.states[g].split("-")[0]) for g in missing},
        estimator.getMaxIter(), estimator.getMaxDepth(), estimator.getStepSize(),
    )
    fit_each(missing, lambda g: spark.createDataFrame(fitted[g], NODE_SCHEMA).coalesce(1).write.parquet(f"{folders[g]}/run={stores.run_stamp()}"))


def node_table(spark: SparkSession, model, name: str) -> DataFrame:
    """Nodes of a fitted tree model: tree_id, node_id, feature, threshold, left_id, right_id, prediction, tree_weight.

    Split nodes carry feature and threshold (rows go left when value <= threshold);
    leaves carry the prediction (a class, or a boosted tree's leaf value).
    """
    path = stores.fresh_dir(spark, "fitted-models", name)
    model.write().save(path)
    return _nodes_of(spark, path)


def _nodes_of(spark: SparkSession, path: str) -> DataFrame:
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        weights = spark.read.parquet(f"{path}/treesMetadata").select(
            F.col("_1").cast("int").alias("tree_id"), F.col("_3").cast("double").alias("tree_weight")
        )
        nodes = data.select(F.col("treeID").alias("tree_id"), F.col("nodeData.*")).join(weights, "tree_id", "inner")
    else:
        nodes = data.select(F.lit(0).alias("tree_id"), "*", F.lit(1.0).alias("tree_weight"))
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_id"),
        F.when(leaf, F.col("prediction")).alias("prediction"),
        "tree_weight",
    )
