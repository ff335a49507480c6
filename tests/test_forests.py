"""Forests grown many trees at a time follow the rules of Spark's own classifier."""

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector

from layercake.operators import ml_fits


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up training rows of three classes, in several blocks."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(9000, 6))
    y = (x[:, 0] + 0.2 * rng.normal(size=len(x)) > 0) + (x[:, 1] > 0.5)
    found = spark.createDataFrame([(float(c), own) for c, own in zip(y, x.tolist())], "label double, features array<double>")
    return ml_fits.with_classes(found.select("label", array_to_vector("features").alias("features")), 3).localCheckpoint()


def right(model, rows):
    return model.transform(rows).where("prediction = label").count() / rows.count()


def test_grown_forest_is_as_good_as_that_of_spark(spark, rows):
    rows = ml_fits.with_classes(rows, 3)
    own = ml_fits.random_forest(300).fit(rows)
    theirs = classification.RandomForestClassifier(numTrees=300, maxDepth=4, seed=42).fit(rows)
    assert own.getNumTrees == 300 and own.numClasses == 3 and own.numFeatures == 6
    assert right(own, rows) == pytest.approx(right(theirs, rows), abs=0.02)
    assert own.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=0.1)
    assert own.totalNumNodes == pytest.approx(theirs.totalNumNodes, rel=0.1)


def test_passes_do_not_grow_with_the_trees(spark, rows):
    def jobs(trees):
        spark.sparkContext.setJobGroup(f"forest-{trees}", "")
        ml_fits.random_forest(trees).fit(ml_fits.with_classes(rows, 3))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{trees}"))

    assert 0 < jobs(300) <= jobs(3)
