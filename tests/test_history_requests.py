"""Serving history requests, checked against a direct per-request composition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.functions.symbols import qualify_symbol
from barflow.operators import market
from barflow.operators.bars import latest_bars, resample_ticks
from barflow.plans.bar_jobs import trades
from barflow.sources.tables import read_table


def _one_request_by_hand(spark, tables_dir, req):
    """Series -> session -> splits -> interval -> newest n, for one request, step by step."""
    t = trades(spark, tables_dir)
    contracts = read_table(spark, tables_dir, "contracts")
    roots = {r.root for r in contracts.select("root").distinct().collect()}
    series = t.filter(F.col("symbol") == req.qualified)
    import re
    m = re.match(r"^(.+?)([0-9]+)!$", req.qualified)
    if m and m.group(1) in roots and int(m.group(2)) >= 1:
        sched = market.contract_roll_schedule(contracts, (int(m.group(2)),)).filter(F.col("root") == m.group(1))
        series = series.unionByName(market.continuous_contract(t, sched).drop("contract_symbol"))
    session = "extended" if req.extended else "regular"
    series = market.filter_session(series, read_table(spark, tables_dir, "calendars"), session)
    series = market.adjust_splits(series, read_table(spark, tables_dir, "splits"))
    bars = resample_ticks(series, req.interval)
    return {(req.request_id, r.datetime): tuple(r)[2:] for r in latest_bars(bars, req.n_bars).collect()}


def test_qualify_symbol_cases(spark):
    rows = [("ABC", "EX", "1"), ("ABC", "EX", None), ("ABC", "EX", "0"), ("OTHER:ABC", "EX", "x"), ("ABC", None, None)]
    df = spark.createDataFrame(rows, "symbol string, exchange string, contract string")
    q = df.select(qualify_symbol(F.col("symbol"), F.col("exchange"), F.col("contract"),
                                 df.schema["contract"].dataType).alias("q"))
    assert [r.q for r in q.collect()] == ["EX:ABC1!", "EX:ABC", "EX:ABC0!", "OTHER:ABC", None]
    bad = spark.createDataFrame([("ABC", "EX", "x")], "symbol string, exchange string, contract string")
    with pytest.raises(Exception):
        bad.select(qualify_symbol(F.col("symbol"), F.col("exchange"), F.col("contract"),
                                  bad.schema["contract"].dataType)).collect()
