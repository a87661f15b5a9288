"""The physical plans use Spark's own operators where it matters for scale."""

from __future__ import annotations

from stakescope.operators import metrics, trailing, zscore
from stakescope.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_analyses(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/sf0.001", "ledger")
    for df in (zscore.zscore_outliers(tx), metrics.user_volatility(tx), trailing.trailing_average(tx), metrics.tax_summary(tx)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scores_broadcast_one_row_of_statistics(spark, data_dir):
    plan = _plan(zscore.zscore_outliers(read_table(spark, f"{data_dir}/sf0.001", "ledger")))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_windows_are_partitioned(spark, data_dir):
    plan = _plan(trailing.trailing_average(read_table(spark, f"{data_dir}/sf0.001", "ledger")))
    assert "SinglePartition" not in plan


def test_volatility_aggregates_partially_before_the_shuffle(spark, data_dir):
    plan = _plan(metrics.user_volatility(read_table(spark, f"{data_dir}/sf0.001", "ledger")))
    assert plan.count("HashAggregate") >= 2 or plan.count("ObjectHashAggregate") >= 2
