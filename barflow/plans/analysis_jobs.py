"""Jobs that analyse daily bars.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import instant_to_wall, utc_to_zone
from barflow.operators import analysis
from barflow.operators.bars import TRADE_COLUMNS, dedupe_trades
from barflow.operators.market import with_split_factor
from barflow.operators.requests import validate_requests
from barflow.plans.capture_jobs import exchange_time_history, with_exchange_zone
from barflow.plans.market_jobs import ADJUSTED_DAILY_BARS_SQL, adjusted_daily_bars, adjusted_session_daily_bars
from barflow.schemas import OHLCV
from barflow.sources.tables import read_table


def daily_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each daily bar, by the day on which late trades made it known."""
    return analysis.bar_versions(dedupe_trades(read_table(spark, tables_dir, "ticks"), [*TRADE_COLUMNS, "recv_ts"]))


def price_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving average with bands, MACD and RSI of every instrument's split-adjusted daily bars."""
    return analysis.price_indicators(adjusted_daily_bars(spark, tables_dir))


def similar_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each instrument, the ten others whose weekly price moves resemble its own most."""
    return analysis.similar_instruments(adjusted_daily_bars(spark, tables_dir))


def complete_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily history per instrument on today's price scale, from captured downloads and, where they lack days, trades.

    The feed restates prices for the splits before a request, so captured bars are
    restated for those since. Only the responses to daily requests are decoded.
    """
    requests = read_table(spark, tables_dir, "history_requests")
    daily = validate_requests(requests).where("interval = '1D' AND NOT extended AND error IS NULL").select("request_id")
    asked = requests.join(daily, "request_id", "left_semi").select("request_id", "requested_at")
    bars = with_exchange_zone(spark, tables_dir, exchange_time_history(spark, tables_dir, asked).join(asked, "request_id"))
    timed = bars.withColumn("ts", utc_to_zone(instant_to_wall(F.col("requested_at")), F.col("_tz")))
    restated = with_split_factor(timed, read_table(spark, tables_dir, "splits")).select(
        "symbol", "datetime", "requested_at", "request_id", "pos",
        *[(F.col(name) / F.col("factor")).alias(name) for name in OHLCV if name != "volume"],
        (F.col("volume") * F.col("factor")).alias("volume"))
    return analysis.complete_history(restated, adjusted_session_daily_bars(spark, tables_dir))


DAILY_BAR_VERSIONS_SQL = """
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, seq, price, size, CAST(ts AS DATE) AS day,
                  CAST(recv_ts AT TIME ZONE 'UTC' AS DATE) AS known_on
           FROM ticks WHERE ts IS NOT NULL AND price IS NOT NULL),
v AS (SELECT DISTINCT symbol, day, known_on FROM t)
SELECT v.symbol, CAST(v.day AS TIMESTAMP) AS datetime, v.known_on,
       CAST(row_number() OVER (PARTITION BY v.symbol, v.day ORDER BY v.known_on) AS INTEGER) AS version,
       arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, coalesce(sum(size), 0.0) AS volume
FROM v JOIN t ON t.symbol = v.symbol AND t.day = v.day AND t.known_on <= v.known_on
GROUP BY v.symbol, v.day, v.known_on
"""

SIMILAR_INSTRUMENTS_SQL = f"""
WITH w AS (SELECT symbol, CAST(date_trunc('week', datetime) AS DATE) AS week, arg_max(close, datetime) AS close
           FROM ({ADJUSTED_DAILY_BARS_SQL}) GROUP BY ALL),
m AS (SELECT a.symbol, a.week, a.close / b.close AS move
      FROM w a JOIN w b ON a.symbol = b.symbol AND a.week = b.week + 7 WHERE b.close <> 0),
p AS (SELECT a.symbol, b.symbol AS other_symbol, corr(a.move, b.move) AS correlation, CAST(count(*) AS INTEGER) AS n_weeks
      FROM m a JOIN m b ON a.week = b.week AND a.symbol <> b.symbol GROUP BY ALL
      HAVING count(*) >= 52 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS place,
       other_symbol, correlation, n_weeks FROM p QUALIFY place <= 10
"""
