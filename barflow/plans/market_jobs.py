"""Session, split and continuous-futures jobs over the trades table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import market
from barflow.operators.bars import latest_bars, resample_all, resample_ticks
from barflow.plans.bar_jobs import INTERVAL_CODES, TRADES_SQL, tick_bars_sql, trades
from barflow.schemas import BAR_COLUMNS
from barflow.sources.tables import read_table

TICK_COLUMNS = ["trade_id", "symbol", "ts", "seq", "price", "size"]


def _session_trades(spark: SparkSession, tables_dir: str, session: str) -> DataFrame:
    return market.filter_session(trades(spark, tables_dir).select(*TICK_COLUMNS),
                                 read_table(spark, tables_dir, "calendars"), session)


def regular_session_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades printed during their exchange's regular session."""
    return _session_trades(spark, tables_dir, "regular").select(*TICK_COLUMNS)


def extended_session_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades printed during their exchange's extended session (regular hours included)."""
    return _session_trades(spark, tables_dir, "extended").select(*TICK_COLUMNS)


def split_adjusted_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trades restated for later stock splits, with the factor applied."""
    return market.adjust_splits(trades(spark, tables_dir).select(*TICK_COLUMNS),
                                read_table(spark, tables_dir, "splits")).select(*TICK_COLUMNS, "factor")


def split_factor_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split symbol, the intervals between splits and the price divisor in each."""
    return market.split_factor_intervals(read_table(spark, tables_dir, "splits"))


def contract_roll_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each futures contract is the nearest (n = 1) or second-nearest (n = 2) unexpired one."""
    return market.contract_roll_schedule(read_table(spark, tables_dir, "contracts"), (1, 2))


def _continuous(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    schedule = market.contract_roll_schedule(read_table(spark, tables_dir, "contracts"), (n,))
    return market.continuous_contract(trades(spark, tables_dir).select(*TICK_COLUMNS), schedule)


def continuous_front_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each futures root's continuous front-month series ROOT1!."""
    return _continuous(spark, tables_dir, 1).select(*TICK_COLUMNS, "contract_symbol")


def continuous_second_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each futures root's continuous second-nearest series ROOT2!."""
    return _continuous(spark, tables_dir, 2).select(*TICK_COLUMNS, "contract_symbol")


def _adjusted_session_trades(spark: SparkSession, tables_dir: str, session: str) -> DataFrame:
    return market.adjust_splits(_session_trades(spark, tables_dir, session),
                                read_table(spark, tables_dir, "splits"))


def adjusted_session_5min_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars of split-adjusted trades within the regular session."""
    return resample_ticks(_adjusted_session_trades(spark, tables_dir, "regular"), "5").select(*BAR_COLUMNS)


def adjusted_bars_all_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars at all thirteen intervals of split-adjusted trades within the regular session."""
    # Copies stay alike under the filter and the adjustment, and are dropped where the bars are built.
    printed = market.filter_session(read_table(spark, tables_dir, "ticks").select(*TICK_COLUMNS),
                                    read_table(spark, tables_dir, "calendars"), "regular")
    return resample_all(market.adjust_splits(printed, read_table(spark, tables_dir, "splits")))


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and month: growth of the price, how much it varied, and how far it fell from its peak."""
    return market.monthly_performance(adjusted_daily_bars(spark, tables_dir))


def extended_hourly_adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars of split-adjusted trades within the extended session."""
    return resample_ticks(_adjusted_session_trades(spark, tables_dir, "extended"), "1H").select(*BAR_COLUMNS)


def adjusted_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of all trades restated for stock splits."""
    adjusted = market.adjust_splits(trades(spark, tables_dir), read_table(spark, tables_dir, "splits"))
    return resample_ticks(adjusted, "1D").select(*BAR_COLUMNS)


def continuous_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of each futures root's continuous front-month series."""
    return resample_ticks(_continuous(spark, tables_dir, 1), "1D").select(*BAR_COLUMNS)


def adjusted_session_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of split-adjusted trades within the regular session."""
    return resample_ticks(_adjusted_session_trades(spark, tables_dir, "regular"), "1D").select(*BAR_COLUMNS)


def latest_1500_adjusted_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 1,500 split-adjusted regular-session daily bars of every instrument."""
    return latest_bars(adjusted_session_daily_bars(spark, tables_dir), 1500)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

def session_ticks_sql(session: str) -> str:
    return f"""
WITH t AS ({TRADES_SQL}),
cal AS (SELECT DISTINCT exchange, open_minute AS o, close_minute AS c FROM calendars WHERE session = '{session}')
SELECT t.trade_id, t.symbol, t.ts, t.seq, t.price, t.size
FROM t LEFT JOIN cal ON split_part(t.symbol, ':', 1) = cal.exchange
WHERE t.ts IS NOT NULL AND (cal.exchange IS NULL OR CASE WHEN cal.o <= cal.c
      THEN hour(t.ts) * 60 + minute(t.ts) >= cal.o AND hour(t.ts) * 60 + minute(t.ts) < cal.c
      ELSE hour(t.ts) * 60 + minute(t.ts) >= cal.o OR hour(t.ts) * 60 + minute(t.ts) < cal.c END)
"""


REGULAR_SESSION_TICKS_SQL = session_ticks_sql("regular")
EXTENDED_SESSION_TICKS_SQL = session_ticks_sql("extended")

CONFIRMED_SPLITS_SQL = "SELECT DISTINCT symbol, effective_ts, ratio FROM splits WHERE ratio IS NOT NULL"


def adjusted_sql(trades_sql: str) -> str:
    return f"""
SELECT t.trade_id, t.symbol, t.ts, t.seq, t.price / f.factor AS price, t.size * f.factor AS size, f.factor
FROM ({trades_sql}) t, LATERAL (SELECT coalesce(product(s.ratio), 1.0) AS factor
  FROM ({CONFIRMED_SPLITS_SQL}) s WHERE s.symbol = t.symbol AND s.effective_ts > t.ts) f
"""


SPLIT_ADJUSTED_TICKS_SQL = adjusted_sql(TRADES_SQL)

SPLIT_FACTOR_INTERVALS_SQL = f"""
WITH s AS ({CONFIRMED_SPLITS_SQL}),
e AS (SELECT DISTINCT symbol, effective_ts FROM s),
iv AS (SELECT symbol, lag(effective_ts) OVER (PARTITION BY symbol ORDER BY effective_ts) AS valid_from,
              effective_ts AS valid_to FROM e
       UNION ALL SELECT symbol, max(effective_ts), CAST(NULL AS TIMESTAMP) FROM e GROUP BY symbol)
SELECT iv.symbol, iv.valid_from, iv.valid_to,
       coalesce((SELECT product(s.ratio) FROM s WHERE s.symbol = iv.symbol AND s.effective_ts >= iv.valid_to), 1.0) AS factor
FROM iv
"""

CONTRACT_ROLL_SCHEDULE_SQL = """
WITH c AS (SELECT DISTINCT root, contract_symbol, expiry FROM contracts),
r AS (SELECT *, row_number() OVER (PARTITION BY root ORDER BY expiry, contract_symbol) AS i FROM c),
n AS (SELECT 1 AS n UNION ALL SELECT 2)
SELECT r.root, CAST(n.n AS INTEGER) AS n, r.contract_symbol, r.root || n.n || '!' AS continuous_symbol,
       lo.expiry AS valid_from, hi.expiry AS valid_to
FROM r JOIN n ON r.i >= n.n
LEFT JOIN r lo ON lo.root = r.root AND lo.i = r.i - n.n
JOIN r hi ON hi.root = r.root AND hi.i = r.i - n.n + 1
"""


def continuous_sql(n: int) -> str:
    return f"""
SELECT t.trade_id, s.continuous_symbol AS symbol, t.ts, t.seq, t.price, t.size, t.symbol AS contract_symbol
FROM ({TRADES_SQL}) t JOIN ({CONTRACT_ROLL_SCHEDULE_SQL}) s
  ON s.n = {n} AND t.symbol = s.contract_symbol AND (s.valid_from IS NULL OR t.ts >= s.valid_from) AND t.ts < s.valid_to
"""


CONTINUOUS_FRONT_CONTRACT_SQL = continuous_sql(1)
CONTINUOUS_SECOND_CONTRACT_SQL = continuous_sql(2)

ADJUSTED_SESSION_5MIN_BARS_SQL = tick_bars_sql("5", adjusted_sql(REGULAR_SESSION_TICKS_SQL))
EXTENDED_HOURLY_ADJUSTED_BARS_SQL = tick_bars_sql("1H", adjusted_sql(EXTENDED_SESSION_TICKS_SQL))
ADJUSTED_DAILY_BARS_SQL = tick_bars_sql("1D", SPLIT_ADJUSTED_TICKS_SQL)
CONTINUOUS_DAILY_BARS_SQL = tick_bars_sql("1D", CONTINUOUS_FRONT_CONTRACT_SQL)
LATEST_1500_ADJUSTED_DAILY_SQL = f"""
SELECT * FROM ({tick_bars_sql("1D", adjusted_sql(REGULAR_SESSION_TICKS_SQL))})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) <= 1500
"""

ADJUSTED_BARS_ALL_INTERVALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{code}' AS interval_code, * FROM ({tick_bars_sql(code, adjusted_sql(REGULAR_SESSION_TICKS_SQL))})" for code in INTERVAL_CODES)

MONTHLY_PERFORMANCE_SQL = f"""
WITH d AS (SELECT *, CAST(date_trunc('month', datetime) AS DATE) AS month FROM ({ADJUSTED_DAILY_BARS_SQL})),
r AS (SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY datetime), 0) AS ratio,
             close / nullif(max(close) OVER (PARTITION BY symbol, month ORDER BY datetime), 0) AS of_peak FROM d),
m AS (SELECT symbol, month, count(*) AS n_days, arg_max(close, datetime) AS close, sum(volume) AS volume,
             stddev_samp(ratio) AS volatility, min(of_peak) AS from_peak FROM r GROUP BY symbol, month)
SELECT symbol, month, n_days, close, volume,
       close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY month), 0) AS growth, volatility, from_peak FROM m
"""
