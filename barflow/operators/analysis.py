"""Analysis of bars: their versions as late trades arrive, chart indicators, and instruments that move alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.intervals import bucket_start, check_code
from barflow.functions.times import order_key
from barflow.schemas import OHLCV
from barflow.session import shared_dir

BLOCK_SYMBOLS = 512

INDICATORS = "symbol string, datetime timestamp_ntz, close double, sma_20 double, upper_band double, lower_band double, " \
             "macd double, macd_signal double, rsi_14 double"


def bar_versions(ticks: DataFrame, interval: str = "1D") -> DataFrame:
    """Every bar as it was known at the end of each UTC day on which one of its trades arrived.

    ``ticks`` has ``symbol, ts, seq, price, size, recv_ts`` without copies; trades with a null time or
    price are skipped. Trades are summed up per arrival day first, so the running totals of a bar
    meet one row per day, however many trades it has.
    """
    check_code(interval)
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("recv_ts") / 86_400_000_000).cast("int"))
    per_day = (
        ticks.where("ts IS NOT NULL AND price IS NOT NULL")
        .select("symbol", bucket_start(F.col("ts"), interval).alias("datetime"), arrived.alias("known_on"),
                "price", "size", order_key(F.col("ts"), F.col("seq")).alias("at"))
        .groupBy("symbol", "datetime", "known_on").agg(
            F.min_by("price", "at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.max_by("price", "at").alias("close"), F.sum("size").alias("volume"), F.min("at").alias("first"), F.max("at").alias("last")))
    by_day = Window.partitionBy("symbol", "datetime").orderBy("known_on")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "symbol", "datetime", "known_on", F.row_number().over(by_day).alias("version"),
        F.min_by("open", "first").over(so_far).alias("open"), F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"), F.max_by("close", "last").over(so_far).alias("close"),
        F.coalesce(F.sum("volume").over(so_far), F.lit(0.0)).alias("volume"))


def relative_strength(close: np.ndarray, n: int = 14) -> np.ndarray:
    """100 * rises / (rises + falls), both smoothed over ``n`` changes; NaN before there are ``n``, or if nothing moved."""
    out = np.full(len(close), np.nan)
    if len(close) > n:
        change = np.diff(close)
        smooth = []
        for moves in (np.maximum(change, 0), np.maximum(-change, 0)):
            series = np.concatenate([[moves[:n].mean()], moves[n:]])
            smooth.append(pd.Series(series).ewm(alpha=1 / n, adjust=False).mean().to_numpy())
        rises, total = smooth[0], smooth[0] + smooth[1]
        out[n:] = np.divide(100 * rises, total, out=np.full(len(total), np.nan), where=total > 0)
    return out


def price_indicators(bars: DataFrame) -> DataFrame:
    """Moving average with bands, MACD and RSI of every bar, counted in bars per symbol.

    The exponential averages depend on all bars before, so each symbol's series is worked through in
    one piece. It is bounded by the days of the time span, not by the number of trades.
    """
    def indicators(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("datetime", ignore_index=True)
        close = group["close"]
        mean, spread = np.full(len(close), np.nan), np.full(len(close), np.nan)
        if len(close) >= 20:
            last = np.lib.stride_tricks.sliding_window_view(close.to_numpy(), 20)
            mean[19:], spread[19:] = last.mean(axis=1), last.std(axis=1)
        average = lambda series, n: series.ewm(span=n, adjust=False).mean()
        macd = average(close, 12) - average(close, 26)
        return group.assign(sma_20=mean, upper_band=mean + 2 * spread, lower_band=mean - 2 * spread, macd=macd.round(6),
                            macd_signal=average(macd, 9).round(6), rsi_14=relative_strength(close.to_numpy()))

    return bars.select("symbol", "datetime", "close").groupBy("symbol").applyInPandas(indicators, INDICATORS)


def weekly_moves(bars: DataFrame) -> DataFrame:
    """``symbol, week, move``: a week's last close divided by that of the calendar week before; weeks count from 1970."""
    week = F.floor((F.unix_date(F.to_date("datetime")) + 3) / 7).cast("int")  # 1970-01-01 was a Thursday
    closes = bars.groupBy("symbol", week.alias("week")).agg(F.max_by("close", "datetime").alias("close"))
    before = Window.partitionBy("symbol").orderBy("week").rangeBetween(-1, -1)
    return (closes.withColumn("move", F.col("close") / F.nullif(F.max("close").over(before), F.lit(0.0)))
            .where("move IS NOT NULL").select("symbol", "week", "move"))


def correlations(moves: np.ndarray, others: np.ndarray, min_weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row with every other row over the weeks that both have, and their number.

    Missing weeks are NaN. Pairs with too few weeks, or where a side never changes, get NaN.
    """
    has, other_has = ~np.isnan(moves), ~np.isnan(others)
    # Moves lie around 1; taking 1 off changes no correlation and keeps the sums exact.
    x, y = np.where(has, moves - 1, 0), np.where(other_has, others - 1, 0)
    a, b = has.astype(float), other_has.astype(float)
    n = a @ b.T
    sum_x, sum_y, square_x, square_y = x @ b.T, a @ y.T, (x * x) @ b.T, a @ (y * y).T
    spread_x, spread_y = n * square_x - sum_x ** 2, n * square_y - sum_y ** 2
    enough = n >= min_weeks
    # Rounding can hide that all moves are equal; such pairs are looked at one by one.
    for i, j in zip(*np.nonzero(enough & ((spread_x <= 1e-9 * n * square_x) | (spread_y <= 1e-9 * n * square_y)))):
        both = has[i] & other_has[j]
        enough[i, j] = np.ptp(moves[i, both]) > 0 and np.ptp(others[j, both]) > 0
    enough &= (spread_x > 0) & (spread_y > 0)
    with np.errstate(all="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    # Equal series tie whatever the order in which their sums were taken.
    return np.where(enough, np.clip(found, -1, 1).round(12), np.nan), n


def similar_instruments(bars: DataFrame, k: int = 10, min_weeks: int = 52) -> DataFrame:
    """For each symbol, the ``k`` others whose weekly moves correlate most with its own.

    Symbols are dealt to blocks of about ``BLOCK_SYMBOLS``. Each two blocks meet in one task, which
    compares them by matrix products and passes on only the best ``k`` of each symbol.
    """
    shared_dir(bars.sparkSession)
    series = (
        weekly_moves(bars).groupBy("symbol").agg(F.collect_list("week").alias("weeks"), F.collect_list("move").alias("moves"))
        .where(F.size("weeks") >= min_weeks).checkpoint())
    blocks = 1 + series.count() // BLOCK_SYMBOLS
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    meetings = series.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "symbol", "weeks", "moves", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("symbol", ignore_index=True)
        first = min(weeks.min() for weeks in group["weeks"])
        table = np.full((len(group), max(weeks.max() for weeks in group["weeks"]) - first + 1), np.nan)
        for row, (weeks, moves) in enumerate(zip(group["weeks"], group["moves"])):
            table[row, weeks - first] = moves
        symbols = group["symbol"].to_numpy()
        left, right = (np.flatnonzero(group["block"] == group[side]) for side in ("low", "high"))
        found, n = correlations(table[left], table[right], min_weeks)
        if group["low"][0] != group["high"][0]:
            parts = [*top(symbols, left, right, found, n), *top(symbols, right, left, found.T, n.T)]
        else:  # one block with itself: each pair counts once, seen from both sides
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
            parts = [*top(symbols, left, right, found, n)]
        return pd.concat(parts) if parts else pd.DataFrame(columns=["symbol", "other_symbol", "correlation", "n_weeks"])

    def top(symbols: np.ndarray, rows: np.ndarray, columns: np.ndarray, found: np.ndarray, n: np.ndarray) -> Iterator[pd.DataFrame]:
        for row, scores, weeks in zip(rows, found, n):
            order = np.argsort(-scores, kind="stable")[:k]
            order = order[~np.isnan(scores[order])]
            if len(order):
                yield pd.DataFrame({"symbol": symbols[row], "other_symbol": symbols[columns[order]],
                                    "correlation": scores[order], "n_weeks": weeks[order].astype(int)})

    by_likeness = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol")
    return (
        meetings.groupBy("low", "high").applyInPandas(best, "symbol string, other_symbol string, correlation double, n_weeks int")
        .withColumn("place", F.row_number().over(by_likeness)).where(F.col("place") <= k)
        .select("symbol", "place", "other_symbol", "correlation", "n_weeks"))


def complete_history(captured: DataFrame, traded: DataFrame) -> DataFrame:
    """One daily series per symbol: the latest captured bar of each day, and bars from trades on days without one.

    ``captured`` has ``symbol, datetime``, the bar's values, and ``requested_at, request_id, pos``, of which
    the greatest wins. Both are on one price scale. Captured bars without a time don't count.
    """
    latest = F.max(F.struct("requested_at", "request_id", "pos", *OHLCV)).alias("bar")
    days = (captured.where("datetime IS NOT NULL")
            .groupBy("symbol", F.to_date("datetime").cast("timestamp_ntz").alias("datetime")).agg(latest)
            .select("symbol", "datetime", *[f"bar.{name}" for name in OHLCV], F.lit("capture").alias("source")))
    fill = traded.select("symbol", "datetime", *OHLCV, F.lit("trades").alias("source")).join(days, ["symbol", "datetime"], "left_anti")
    return days.unionByName(fill)
