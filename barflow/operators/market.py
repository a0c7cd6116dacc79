"""Trading sessions, stock splits and continuous futures.

The lookup tables here (calendars, split intervals, contract schedules)
are small next to the trades. They are broadcast only after a bounded row
count proves them small (:func:`barflow.session.bounded_broadcast`);
otherwise the join shuffles on the symbol and adaptive execution splits the
partitions of a hot symbol (skew join), so no task receives a third of the
trades.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.symbols import exchange_of
from barflow.functions.times import minute_of_day
from barflow.session import bounded_broadcast

# Upper bound on rows of a lookup table that may be broadcast.
MAX_BROADCAST_ROWS = 200_000


def session_hours(calendars: DataFrame, session: str) -> DataFrame:
    """``exchange, open_minute, close_minute`` of one session, one row per exchange."""
    return (calendars.filter(F.col("session") == session)
            .select("exchange", "open_minute", "close_minute")
            .distinct())


def in_session(minute: Column, open_minute: Column, close_minute: Column) -> Column:
    """``open <= minute < close``; a session with ``open > close`` wraps past midnight.

    Without hours (no calendar row) the exchange trades all day.
    """
    return (F.when(open_minute.isNull() | close_minute.isNull(), F.lit(True))
            .when(open_minute <= close_minute, (minute >= open_minute) & (minute < close_minute))
            .otherwise((minute >= open_minute) | (minute < close_minute)))


def filter_session(ticks: DataFrame, calendars: DataFrame, session: str = "regular",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Keep the trades printed inside their exchange's ``session`` hours.

    The exchange is the part of ``symbol`` before ':'. Trades with a null time
    are dropped. ``extended`` hours include the regular ones.
    """
    hours = session_hours(calendars, session).select(
        F.col("exchange").alias("_cal_exchange"),
        F.col("open_minute").alias("_open"), F.col("close_minute").alias("_close"))
    timed = ticks.filter(F.col("ts").isNotNull())
    joined = timed.join(bounded_broadcast(hours, max_broadcast_rows),
                        exchange_of(timed["symbol"]) == F.col("_cal_exchange"), "left")
    keep = in_session(minute_of_day(F.col("ts")), F.col("_open"), F.col("_close"))
    return joined.filter(keep).drop("_cal_exchange", "_open", "_close")


def split_factor_intervals(splits: DataFrame) -> DataFrame:
    """Per split symbol, the time intervals and the price divisor in each.

    With distinct effective times ``e1 < ... < ek`` the intervals are
    ``[null, e1), [e1, e2), ..., [ek, null)``; the factor of an interval is
    the product of the ratios of all later splits, 1 for the last. Unconfirmed
    splits (null ratio) and copies are ignored.
    """
    confirmed = (splits.filter(F.col("ratio").isNotNull())
                 .select("symbol", "effective_ts", "ratio").dropDuplicates())
    per_time = confirmed.groupBy("symbol", "effective_ts").agg(F.product("ratio").alias("_ratio"))
    later_first = Window.partitionBy("symbol").orderBy(F.col("effective_ts").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("symbol").orderBy("effective_ts")
    closed = per_time.select(
        "symbol",
        F.lag("effective_ts").over(in_order).alias("valid_from"),
        F.col("effective_ts").alias("valid_to"),
        F.product("_ratio").over(later_first).alias("factor"))
    last = per_time.groupBy("symbol").agg(
        F.max("effective_ts").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(1.0).alias("factor"))
    return closed.unionByName(last)


def with_split_factor(rows: DataFrame, splits: DataFrame,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``factor``: the product of the ratios of the symbol's splits effective after ``ts``.

    Rows with no later split (or a null time) get factor 1.
    """
    intervals = split_factor_intervals(splits).select(
        F.col("symbol").alias("_split_symbol"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), F.col("factor").alias("_factor"))
    ts = F.col("ts")
    cond = ((F.col("symbol") == F.col("_split_symbol"))
            & (F.col("_from").isNull() | (ts >= F.col("_from")))
            & (F.col("_to").isNull() | (ts < F.col("_to"))))
    joined = rows.join(bounded_broadcast(intervals, max_broadcast_rows), cond, "left")
    return (joined.withColumn("factor", F.coalesce(F.col("_factor"), F.lit(1.0)))
            .drop("_split_symbol", "_from", "_to", "_factor"))


def adjust_splits(ticks: DataFrame, splits: DataFrame,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Restate prices and sizes on the scale after the latest split.

    Price is divided and size multiplied by the ``factor`` that :func:`with_split_factor` adds.
    """
    return (with_split_factor(ticks, splits, max_broadcast_rows)
            .withColumn("price", F.col("price") / F.col("factor"))
            .withColumn("size", F.col("size") * F.col("factor")))


def ranked_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts numbered ``_i`` = 1, 2, ... per root by (expiry, contract_symbol)."""
    w = Window.partitionBy("root").orderBy("expiry", "contract_symbol")
    return (contracts.select("root", "contract_symbol", "expiry").distinct()
            .withColumn("_i", F.row_number().over(w)))


def roll_schedule(contracts: DataFrame, wanted: DataFrame) -> DataFrame:
    """When each contract is the n-th nearest unexpired one of its root.

    ``wanted`` holds the ``(root, n)`` pairs to schedule. Contract ``c_i``
    (i >= n) is active for ``ts`` in ``[e(i-n), e(i-n+1))``, with no lower
    bound when ``i = n``. Returns ``root, n, contract_symbol,
    continuous_symbol, valid_from, valid_to``.
    """
    ranked = ranked_contracts(contracts)
    pairs = wanted.select("root", F.col("n").cast("int").alias("n")).dropDuplicates()
    base = ranked.join(pairs, "root").filter(F.col("_i") >= F.col("n"))
    lower = ranked.select(F.col("root").alias("_lr"), F.col("_i").alias("_li"),
                          F.col("expiry").alias("valid_from"))
    upper = ranked.select(F.col("root").alias("_ur"), F.col("_i").alias("_ui"),
                          F.col("expiry").alias("valid_to"))
    out = (base.join(lower, (F.col("_lr") == F.col("root")) & (F.col("_li") == F.col("_i") - F.col("n")), "left")
           .join(upper, (F.col("_ur") == F.col("root")) & (F.col("_ui") == F.col("_i") - F.col("n") + 1)))
    return out.select("root", "n", "contract_symbol",
                      F.concat(F.col("root"), F.col("n").cast("string"), F.lit("!")).alias("continuous_symbol"),
                      "valid_from", "valid_to")


def contract_roll_schedule(contracts: DataFrame, ns: Iterable[int] = (1, 2)) -> DataFrame:
    """:func:`roll_schedule` for every root and each ``n`` in ``ns``."""
    roots = contracts.select("root").distinct()
    pairs = None
    for n in ns:
        part = roots.withColumn("n", F.lit(int(n)))
        pairs = part if pairs is None else pairs.unionByName(part)
    return roll_schedule(contracts, pairs)


def continuous_contract(ticks: DataFrame, schedule: DataFrame,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Relabel the trades of each scheduled contract while it is active.

    Keeps trades (null time dropped) whose symbol is the active contract of
    its root at ``ts``; ``symbol`` becomes the continuous id ``ROOT<n>!`` and
    ``contract_symbol`` keeps the source. Prices are not adjusted at rolls.
    """
    sched = schedule.select(
        F.col("contract_symbol").alias("_contract"), F.col("continuous_symbol").alias("_cont"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    ts = F.col("ts")
    cond = ((F.col("symbol") == F.col("_contract"))
            & (F.col("_from").isNull() | (ts >= F.col("_from"))) & (ts < F.col("_to")))
    joined = ticks.filter(ts.isNotNull()).join(bounded_broadcast(sched, max_broadcast_rows), cond)
    return (joined.withColumn("contract_symbol", F.col("symbol"))
            .withColumn("symbol", F.col("_cont"))
            .drop("_contract", "_cont", "_from", "_to"))


def monthly_performance(bars: DataFrame) -> DataFrame:
    """``symbol, month, n_days, close, volume, growth, volatility, from_peak`` of daily bars.

    ``growth`` is the month's last close divided by that of the symbol's month before. ``volatility`` is the
    sample deviation of each close divided by the one before it. ``from_peak`` is the
    least of each close divided by the highest so far in its month. Ratios to 0 don't count.
    """
    by_day = Window.partitionBy("symbol").orderBy("datetime")
    in_month = Window.partitionBy("symbol", "month").orderBy("datetime")
    ratio = lambda before: F.col("close") / F.nullif(before, F.lit(0.0))
    months = (
        bars.withColumn("month", F.trunc("datetime", "month"))
        .withColumn("_ratio", ratio(F.lag("close").over(by_day))).withColumn("_of_peak", ratio(F.max("close").over(in_month)))
        .groupBy("symbol", "month").agg(
            F.count("*").alias("n_days"), F.max_by("close", "datetime").alias("close"), F.sum("volume").alias("volume"),
            F.stddev_samp("_ratio").alias("volatility"), F.min("_of_peak").alias("from_peak")))
    growth = ratio(F.lag("close").over(Window.partitionBy("symbol").orderBy("month")))
    return months.select("symbol", "month", "n_days", "close", "volume", growth.alias("growth"), "volatility", "from_peak")
