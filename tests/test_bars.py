"""Bar jobs against their SQL statements, plus the laws bars must obey."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from barflow.operators.bars import latest_bars, rebar, resample_all, resample_ticks
from barflow.plans import bar_jobs, market_jobs
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("bars_daily", bar_jobs.BARS_DAILY_SQL),
    ("bars_all_intervals", bar_jobs.BARS_ALL_INTERVALS_SQL),
    ("rebar_from_minute_bars", bar_jobs.REBAR_FROM_MINUTE_BARS_SQL),
    ("monthly_manifest", bar_jobs.MONTHLY_MANIFEST_SQL),
    ("latest_bars", bar_jobs.LATEST_BARS_SQL),
    ("latest_1500_daily_bars", bar_jobs.LATEST_1500_DAILY_BARS_SQL),
    ("latest_daily_archive_manifest", bar_jobs.LATEST_DAILY_ARCHIVE_MANIFEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_bar_jobs_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(bar_jobs, name)(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_bar_jobs_match_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(bar_jobs, name)(spark, odd), duckdb_result(odd, sql))


def _ticks(spark, rows):
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, seq long, price double, size double")


def test_open_close_tie_broken_by_seq(spark):
    t = dt.datetime(2024, 1, 2, 10, 0, 0)
    df = _ticks(spark, [("X:A", t, 5, 2.0, 1.0), ("X:A", t, 3, 1.0, None), ("X:A", t, 9, 3.0, 2.0),
                        ("X:A", None, 1, 9.0, 1.0), ("X:A", t, 11, None, 4.0)])
    row = resample_ticks(df, "1D").collect()[0]
    assert (row.open, row.high, row.low, row.close, row.volume) == (1.0, 3.0, 1.0, 3.0, 3.0)
    assert row.datetime == dt.datetime(2024, 1, 2)


def test_volume_zero_when_no_size(spark):
    df = _ticks(spark, [("X:A", dt.datetime(2024, 1, 2, 10), 1, 2.0, None)])
    assert resample_ticks(df, "1").collect()[0].volume == 0.0


def test_week_starts_monday_and_month_on_first(spark):
    df = _ticks(spark, [("X:A", dt.datetime(2024, 1, 7, 23, 59), 1, 1.0, 1.0)])  # a Sunday
    out = {r.interval_code: r.datetime for r in resample_all(df, ["1W", "1M", "45", "4H"]).collect()}
    assert out == {"1W": dt.datetime(2024, 1, 1), "1M": dt.datetime(2024, 1, 1),
                   "45": dt.datetime(2024, 1, 7, 23, 15), "4H": dt.datetime(2024, 1, 7, 20)}


def test_repeated_trades_count_once_in_all_intervals(spark):
    t = dt.datetime(2024, 1, 2, 10)
    rows = [(1, "X:A", t, 1, 2.0, 5.0), (1, "X:A", t, 1, 2.0, 5.0), (2, "X:A", t, 2, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "trade_id long, symbol string, ts timestamp_ntz, seq long, price double, size double")
    assert {r.volume for r in resample_all(df, ["1", "1D", "1M"]).collect()} == {6.0}
    assert {r.volume for r in resample_all(df.drop("trade_id"), ["1", "1D", "1M"]).collect()} == {11.0}


@pytest.mark.parametrize("job", [bar_jobs.bars_all_intervals, market_jobs.adjusted_bars_all_intervals,
                                 bar_jobs.rebar_from_minute_bars], ids=lambda job: job.__name__)
def test_bars_of_up_to_a_day_are_built_where_the_trades_are(spark, sf0001, job):
    within = job(spark, sf0001).filter(~F.col("interval_code").isin("1W", "1M"))
    plan = within._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any(re.match(r"symbol#\d+, day#\d+", keys) for keys in shuffled_by)
    assert not any("trade_id" in keys for keys in shuffled_by)


def test_rebar_rejects_intervals_that_do_not_nest(spark):
    bars = resample_ticks(_ticks(spark, [("X:A", dt.datetime(2024, 1, 2), 1, 1.0, 1.0)]), "30")
    with pytest.raises(ValueError):
        rebar(bars, "30", "45")
    with pytest.raises(ValueError):
        rebar(bars, "1W", "1M")


def test_laws_on_all_intervals(spark, sf001):
    out = bar_jobs.bars_all_intervals(spark, sf001)
    bad = out.filter((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close")))
    assert bad.count() == 0
    totals = out.groupBy("interval_code", "symbol").agg(F.sum("volume").alias("v"))
    spread = totals.groupBy("symbol").agg((F.max("v") - F.min("v")).alias("d"))
    assert spread.filter(F.col("d") > 1e-6).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = bar_jobs.bars_daily(spark, sf001)
    ticks = bar_jobs.trades(spark, sf001).repartition(13, "seq")
    b = resample_ticks(ticks, "1D").select(*a.columns)
    left, right = sorted(a.collect()), sorted(b.collect())
    assert len(left) == len(right)
    for x, y in zip(left, right):
        # Sums of fractional sizes may differ in the last bit with the summation order.
        assert tuple(x)[:-1] == tuple(y)[:-1]
        assert x.volume == pytest.approx(y.volume, rel=1e-9)


def test_latest_bars_counts_bars_not_days(spark):
    df = _ticks(spark, [("X:A", dt.datetime(2024, 1, d), 1, 1.0, 1.0) for d in (1, 5, 20)])
    bars = resample_ticks(df, "1D")
    assert [r.datetime.day for r in latest_bars(bars, 2).orderBy("datetime").collect()] == [5, 20]
    assert latest_bars(bars, 10).count() == 3
    with pytest.raises(ValueError):
        latest_bars(bars, 0)
