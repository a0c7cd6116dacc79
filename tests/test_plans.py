"""Physical plans: no Python in the hot paths, hash aggregation, broadcasts, pushed filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from barflow.plans import bar_jobs, capture_jobs, market_jobs
from barflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for df in (bar_jobs.bars_all_intervals(spark, sf001), market_jobs.adjusted_daily_bars(spark, sf001),
               capture_jobs.fill_missing_sticky(spark, sf001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bars_aggregate_by_hash_with_partial_aggregation(spark, sf001):
    plan = _plan(bar_jobs.bars_daily(spark, sf001))
    assert "SortAggregate" not in plan
    assert "partial_min_by" in plan and "partial_max_by" in plan


def test_split_adjustment_broadcasts_the_checked_intervals(spark, sf001):
    plan = _plan(market_jobs.split_adjusted_ticks(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = read_table(spark, sf001, "ticks").filter(F.col("symbol") == "NORVA:ZELQ").select("ts", "price")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,NORVA:ZELQ)]" in plan
    assert "ReadSchema: struct<symbol:string,ts:timestamp_ntz,price:double>" in plan
