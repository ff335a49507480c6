"""Classifiers of any kind under one handle, for stacks that don't depend on a preset.

A learner is a name from ``LEARNERS``, any ``pyspark.ml`` classifier with its own settings, or a ``Learner``,
which builds its classifier from the number of features and classes of a data set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame

from layercake.operators import ml_fits


@dataclass(frozen=True)
class Learner:
    """``build(width, classes)`` gives the classifier for a data set."""

    name: str
    build: Callable[[int, int], Estimator]
    binary_only: bool = False


def _svm(width: int, classes: int) -> Estimator:
    # Near its optimum the hinge loss has kinks, where a finer tolerance costs many line searches for no gain.
    return LinearSVC(regParam=0.01, fitIntercept=False, standardization=False, tol=1e-3)


def _perceptron(width: int, classes: int) -> Estimator:
    return MultilayerPerceptronClassifier(layers=[width, 8, classes], maxIter=50, seed=42)


LEARNERS = {
    found.name: found
    for found in (
        Learner("svm", _svm, binary_only=True),
        Learner("multinomial", lambda w, c: ml_fits.multinomial("l2", 0.01)),
        Learner("decision_tree", lambda w, c: ml_fits.decision_tree(5)),
        Learner("random_forest", lambda w, c: ml_fits.random_forest(25)),
        Learner("perceptron", _perceptron),
    )
}


def learner(wanted: str | Estimator | Learner) -> Learner:
    """The learner that ``wanted`` stands for; anything unknown is an error."""
    if isinstance(wanted, Learner):
        return wanted
    if isinstance(wanted, Estimator) and wanted.hasParam("predictionCol") and wanted.hasParam("labelCol"):
        return Learner(type(wanted).__name__, lambda w, c: wanted)
    if isinstance(wanted, str) and wanted in LEARNERS:
        return LEARNERS[wanted]
    raise ValueError(f"unknown learner {wanted!r}: pass a pyspark.ml classifier or one of {sorted(LEARNERS)}")


def fit_all(learners: list[Learner], train: DataFrame, width: int, classes: int) -> list:
    """Each learner's model; the k-th one adds its predicted class as column ``p<k>``."""
    models = []
    for k, found in enumerate(learners):
        own = {"predictionCol": f"p{k}", "rawPredictionCol": f"raw{k}", "probabilityCol": f"share{k}"}
        estimator = found.build(width, classes)
        names = {estimator.getParam(param): column for param, column in own.items() if estimator.hasParam(param)}
        models.append(estimator.copy(names).fit(train))
    return models


def predict_all(models: list, rows: DataFrame) -> DataFrame:
    """``rows`` with the predicted class of every model of ``fit_all``."""
    kept = rows.columns
    for model in models:
        rows = model.transform(rows)
    return rows.select(*kept, *[f"p{k}" for k in range(len(models))])
