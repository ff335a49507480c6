"""layercake: two-level stacking of classifiers on Spark DataFrames.

The package reads labelled points (typed tables or raw text lines), fits
families of base classifiers, turns their predictions into a meta table,
fits a second-level model on it and reports error, confusion counts,
precision, recall and F1.  Every step is a DataFrame plan or a
``pyspark.ml`` estimator, so rows stay distributed from scan to report.

Layout:

* ``sources``   -- table loading, raw text parsing and writing, stores.
* ``functions`` -- Column expressions shared by operators (dot products,
  validity checks, seeded hashing, outcome cells).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (current
  predictions, metrics, ordinals, learners, scorers).
* ``plans``     -- the jobs: each takes ``(spark, root)`` where ``root`` is
  a folder of Parquet tables and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over arriving lines and
  predictions.
"""

__version__ = "0.1.0"
