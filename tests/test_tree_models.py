"""Tree and multinomial learners: node tables walked by our scorer agree with Spark's own models."""

import numpy as np

from layercake.operators import ml_fits


def test_large_forests_use_more_tasks_than_files(spark, tmp_path):
    spark.range(20_000).selectExpr("id % 2.0 as label", "array(double(id)) as features").coalesce(1).write.parquet(str(tmp_path / "rows"))
    train = ml_fits.with_classes(ml_fits.vectors(spark.read.parquet(str(tmp_path / "rows"))), 2)
    wide = ml_fits.spread(train, 20_000, 1000)
    assert wide.rdd.getNumPartitions() == 5 and wide.count() == 20_000
    assert wide.schema["label"].metadata == train.schema["label"].metadata
    assert ml_fits.spread(train, 20_000, 100) is train
