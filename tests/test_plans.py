"""Physical plan checks: no row-at-a-time Python, no single-partition gathering, partial aggregation."""

from layercake.plans import model_scoring, point_tables, prediction_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_in_the_jvm_and_broadcasts_models(spark, small_root):
    plan = _final_plan(model_scoring.score_linear(spark, small_root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_ordinal_never_gathers_one_partition(spark, small_root):
    plan = _final_plan(point_tables.with_ordinal(spark, small_root))
    assert "SinglePartition" not in plan


def test_current_rows_use_partial_hash_aggregation(spark, small_root):
    df = prediction_log.confusion_counts(spark, small_root)
    plan = _plan(df)
    assert "SortAggregate" not in plan
    assert "partial_max_by" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "predictions" in line]
    assert scan and "score" not in scan[0] and "run_id" not in scan[0]
