"""Bar jobs over the trades table.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over the tables (DuckDB dialect); the tests
compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.intervals import FIXED_MINUTES, INTERVAL_CODES
from barflow.operators.archive_rows import monthly_manifest as month_manifest
from barflow.operators.bars import dedupe_trades, latest_bars as newest_bars, rebar_days, resample_all, resample_ticks, \
    trades_by_day
from barflow.schemas import BAR_COLUMNS
from barflow.sources.tables import read_table

# The intervals that one-minute bars are re-aggregated into.
REBAR_TARGETS = ["5", "15", "1H", "1D", "1W", "1M"]


def trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades, one row per ``trade_id``."""
    return dedupe_trades(read_table(spark, tables_dir, "ticks"))


def bars_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars of every symbol from raw trades."""
    return resample_ticks(trades(spark, tables_dir), "1D").select(*BAR_COLUMNS)


def bars_all_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars of every symbol at all thirteen intervals, tagged ``interval_code``."""
    return resample_all(read_table(spark, tables_dir, "ticks"), INTERVAL_CODES)


def rebar_from_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars re-aggregated into 5 and 15 minutes, 1 hour, 1 day, 1 week and 1 month."""
    placed = trades_by_day(read_table(spark, tables_dir, "ticks"))
    return rebar_days(resample_ticks(placed, "1", group_cols=("symbol", "day")), "1", REBAR_TARGETS)


def monthly_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly archive files that the daily bars fill: key and row count per month."""
    return month_manifest(bars_daily(spark, tables_dir), "datetime", "bars")


def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest ten daily bars, the default history request size."""
    return newest_bars(bars_daily(spark, tables_dir), 10)


def latest_1500_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest 1,500 daily bars, the download script's request."""
    return newest_bars(bars_daily(spark, tables_dir), 1500)


def latest_daily_archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which monthly files each symbol's newest 1,500 daily bars fill, and with how many rows."""
    return month_manifest(latest_1500_daily_bars(spark, tables_dir), "datetime", "bars")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), over the tables registered under their own names.

TRADES_SQL = """
SELECT trade_id, any_value(symbol) AS symbol, any_value(ts) AS ts, any_value(seq) AS seq,
       any_value(price) AS price, any_value(size) AS size
FROM ticks GROUP BY trade_id
"""


def _bucket_sql(code: str, col: str = "ts") -> str:
    if code in FIXED_MINUTES:
        return f"time_bucket(INTERVAL {FIXED_MINUTES[code]} MINUTE, {col}, TIMESTAMP '1970-01-01')"
    if code == "1W":
        return f"CAST(date_trunc('week', {col}) AS TIMESTAMP)"
    return f"CAST(date_trunc('month', {col}) AS TIMESTAMP)"


def tick_bars_sql(code: str, trades_sql: str = TRADES_SQL) -> str:
    """Bars of one interval from a trades query, in SQL."""
    b = _bucket_sql(code)
    return f"""
SELECT symbol, {b} AS datetime,
       arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, coalesce(sum(size), 0.0) AS volume
FROM ({trades_sql}) t WHERE ts IS NOT NULL AND price IS NOT NULL
GROUP BY symbol, {b}
"""


BARS_DAILY_SQL = tick_bars_sql("1D")

BARS_ALL_INTERVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS interval_code, * FROM ({tick_bars_sql(c)})" for c in INTERVAL_CODES)

REBAR_FROM_MINUTE_BARS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS interval_code, * FROM ({tick_bars_sql(c)})" for c in REBAR_TARGETS)

MONTHLY_MANIFEST_SQL = f"""
SELECT year(datetime) AS year, strftime(datetime, '%m') AS month,
       strftime(datetime, '%Y') || '/bars_' || strftime(datetime, '%Y') || '_' || strftime(datetime, '%m') || '.csv' AS archive_key,
       count(*) AS n_rows
FROM ({BARS_DAILY_SQL}) GROUP BY ALL
"""

LATEST_BARS_SQL = f"""
SELECT symbol, datetime, open, high, low, close, volume FROM ({BARS_DAILY_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 10
"""

LATEST_1500_DAILY_BARS_SQL = LATEST_BARS_SQL.replace("<= 10", "<= 1500")

LATEST_DAILY_ARCHIVE_MANIFEST_SQL = MONTHLY_MANIFEST_SQL.replace(BARS_DAILY_SQL, LATEST_1500_DAILY_BARS_SQL)
