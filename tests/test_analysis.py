"""Bar versions, indicators, similar instruments and completed histories."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barflow.operators import analysis
from barflow.plans import analysis_jobs, bar_jobs
from tests.compare import assert_same_rows, duckdb_result

BAR = "symbol string, datetime timestamp_ntz, open double, high double, low double, close double, volume double"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["daily_bar_versions", "similar_instruments"])
def test_job_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(analysis_jobs, name)(spark, folder), duckdb_result(folder, getattr(analysis_jobs, name.upper() + "_SQL")))


def test_last_version_is_the_daily_bar(spark, sf0001):
    versions = analysis_jobs.daily_bar_versions(spark, sf0001)
    last = versions.groupBy("symbol", "datetime").agg(F.max_by(F.struct("open", "high", "low", "close", "volume"), "version").alias("b"))
    assert_same_rows(last.select("symbol", "datetime", "b.*"), bar_jobs.bars_daily(spark, sf0001).toPandas())


def closes(spark, series: dict[str, list[float]], step: int = 1):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(symbol, start + dt.timedelta(days=step * i), c, c, c, c, 1.0)
                                  for symbol, values in series.items() for i, c in enumerate(values)], BAR)


def averages(values: list[float], n: int) -> list[float]:
    out = values[:1]
    for x in values[1:]:
        out.append(out[-1] + 2 / (n + 1) * (x - out[-1]))
    return out


def test_indicators_match_plain_loops(spark):
    rng = random.Random(5)
    series = {"X:A": [rng.uniform(5, 15) for _ in range(60)], "X:FLAT": [3.0] * 25, "X:NEW": [1.0, 2.0]}
    rows = analysis.price_indicators(closes(spark, series)).orderBy("datetime").collect()
    for symbol, values in series.items():
        macd = [a - b for a, b in zip(averages(values, 12), averages(values, 26))]
        signal = averages(macd, 9)
        rises, falls = ([max(sign * (b - a), 0) for a, b in zip(values, values[1:])] for sign in (1, -1))
        rise = fall = None
        for i, row in enumerate(r for r in rows if r.symbol == symbol):
            assert (row.close, row.macd, row.macd_signal) == (values[i], pytest.approx(macd[i], abs=2e-6), pytest.approx(signal[i], abs=2e-6))
            if i < 19:
                assert row.sma_20 is row.upper_band is row.lower_band is None
            else:
                last = values[i - 19:i + 1]
                mean = sum(last) / 20
                spread = 2 * math.sqrt(sum((x - mean) ** 2 for x in last) / 20)
                assert (row.sma_20, row.upper_band, row.lower_band) == pytest.approx((mean, mean + spread, mean - spread))
            if i == 14:
                rise, fall = sum(rises[:14]) / 14, sum(falls[:14]) / 14
            elif i > 14:
                rise, fall = (13 * rise + rises[i - 1]) / 14, (13 * fall + falls[i - 1]) / 14
            want = 100 * rise / (rise + fall) if i >= 14 and rise + fall else None
            assert row.rsi_14 == (want if want is None else pytest.approx(want))


def test_similar_instruments_do_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(7)
    series = {f"X:{i:02}": [rng.uniform(5, 15) for _ in range(60)] for i in range(12)}
    series |= {"X:TWICE": [2 * x for x in series["X:03"]], "X:FLAT": [4.0] * 60, "X:SHORT": [1.0, 2.0] * 10}
    bars = closes(spark, series, step=7)
    whole = analysis.similar_instruments(bars, k=3).toPandas()
    monkeypatch.setattr(analysis, "BLOCK_SYMBOLS", 3)
    assert_same_rows(analysis.similar_instruments(bars, k=3), whole)
    best = {r.symbol: (r.other_symbol, round(r.correlation, 9), r.n_weeks) for r in whole[whole["place"] == 1].itertuples()}
    assert best["X:03"] == ("X:TWICE", 1.0, 59) and best["X:TWICE"] == ("X:03", 1.0, 59)
    assert "X:FLAT" not in best and "X:SHORT" not in best and len(best) == 13


def test_no_bars_give_no_rows(spark):
    none = spark.createDataFrame([], BAR)
    assert analysis.price_indicators(none).count() == analysis.similar_instruments(none).count() == 0


def test_latest_request_wins_and_trades_fill_missing_days(spark):
    day = lambda d, hour=0: dt.datetime(2024, 3, d, hour)
    captured = spark.createDataFrame([
        ("X:A", day(1, 9), day(9), 1, 0, 1.0), ("X:A", day(1, 10), day(9), 2, 0, 2.0), ("X:A", day(1), day(8), 3, 0, 3.0),
        ("X:A", day(2), day(8), 3, 1, 4.0), ("X:A", day(2), day(8), 3, 2, 5.0), ("X:A", None, day(9), 3, 3, 6.0),
    ], "symbol string, datetime timestamp_ntz, requested_at timestamp_ntz, request_id long, pos int, close double")
    for name in ("open", "high", "low", "volume"):
        captured = captured.withColumn(name, F.col("close"))
    out = analysis.complete_history(captured, closes(spark, {"X:A": [9.0] * 62, "x:a": [7.0]}))
    got = {(r.symbol, r.datetime): (r.close, r.source) for r in out.collect()}
    assert got["X:A", day(1)] == (2.0, "capture") and got["X:A", day(2)] == (5.0, "capture")
    assert got["x:a", dt.datetime(2024, 1, 1)] == (7.0, "trades")
    assert len(got) == 63 and sum(source == "capture" for _, source in got.values()) == 2
