"""OHLCV bars: building them from trades, resampling them, and taking the newest.

Bars are keyed by ``(symbol, datetime)`` where ``datetime`` is the start of
the bucket in the trades' wall-clock time. Open and close are the first and
last trade by ``(ts, seq)``; volume is the sum of the known sizes.

Scale notes. Every aggregation here is hash-based with map-side partial
aggregation: the open/close ordering is a single decimal key (see
:func:`barflow.functions.times.order_key`) rather than a struct, which would
force a sort-based plan. A hot symbol therefore reaches the shuffle as one
partial row per bucket and map task, whatever share of the trades it holds.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.intervals import INTERVAL_CODES, bucket_start, check_code, nests_in
from barflow.functions.times import order_key
from barflow.schemas import BAR_COLUMNS, OHLCV


# Trades that one task turns into bars of all intervals. Up to eleven bars come from a trade, and they have to fit in memory.
TRADES_PER_TASK = 100_000
TRADE_COLUMNS = ("trade_id", "symbol", "ts", "seq", "price", "size")


def dedupe_trades(ticks: DataFrame, columns: Iterable[str] = TRADE_COLUMNS) -> DataFrame:
    """One row per ``trade_id``, keeping ``columns``; re-delivered prints are exact copies.

    Because copies are identical, a ``distinct`` over the kept columns removes
    them: a hash aggregation with map-side partial de-duplication (keying on
    ``trade_id`` alone would need ``first()`` over strings, which plans as a
    sort of the whole table). The shuffle hashes whole rows, so it spreads
    evenly whatever the symbol skew, and unused columns are pruned at the scan.
    """
    return ticks.select(*columns).distinct()


def trades_by_day(ticks: DataFrame, group_cols: Iterable[str] = ("symbol",)) -> DataFrame:
    """The priced trades with a ``day``, all those of a group's day in one partition.

    Bars of up to a day, grouped by ``group_cols`` and ``day``, then need no further shuffle.
    Rows that repeat a ``trade_id`` count once; without that column all count.
    """
    keys = list(group_cols)
    columns = [*keys, *[c for c in TRADE_COLUMNS if c in ticks.columns and c not in keys]]
    priced = ticks.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())
    parts = max(ticks.sparkSession.sparkContext.defaultParallelism, -(-ticks.count() // TRADES_PER_TASK))
    placed = priced.select(*columns, F.to_date("ts").alias("day")).repartition(parts, *keys, "day")
    return dedupe_trades(placed, placed.columns) if "trade_id" in columns else placed


def _tick_bar_aggs(price: Column, size: Column, key: Column) -> list[Column]:
    return [
        F.min_by(price, key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
        F.coalesce(F.sum(size), F.lit(0.0)).alias("volume"),
    ]


def resample_ticks(ticks: DataFrame, interval: str = "1D", *,
                   group_cols: Iterable[str] = ("symbol",)) -> DataFrame:
    """Bars of ``interval`` from trades (``symbol, ts, seq, price, size``).

    Trades with a null time or price are skipped; a bucket with no trade gives
    no bar. Copies must already be removed (:func:`dedupe_trades`).
    """
    check_code(interval)
    keys = list(group_cols)
    valid = ticks.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())
    bucketed = valid.select(
        *keys,
        bucket_start(F.col("ts"), interval).alias("datetime"),
        F.col("price"), F.col("size"),
        order_key(F.col("ts"), F.col("seq")).alias("_order"))
    return (bucketed.groupBy(*keys, "datetime")
            .agg(*_tick_bar_aggs(F.col("price"), F.col("size"), F.col("_order")))
            .select(*keys, "datetime", *OHLCV))


def _rebar_aggs() -> list[Column]:
    return [
        F.min_by("open", "datetime").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "datetime").alias("close"),
        F.sum("volume").alias("volume"),
    ]


def rebar(bars: DataFrame, source: str, target: str, *,
          group_cols: Iterable[str] = ("symbol",)) -> DataFrame:
    """Resample bars of interval ``source`` into the coarser ``target``.

    Exact because every ``source`` bucket lies inside one ``target`` bucket;
    a target that the source does not nest in (30 -> 45 minutes, week ->
    month) is rejected.
    """
    if not nests_in(source, target):
        raise ValueError(f"interval {source!r} does not nest in {target!r}")
    keys = list(group_cols)
    if source == target:
        return bars.select(*keys, "datetime", *OHLCV)
    return (bars.select(*keys, bucket_start(F.col("datetime"), target).alias("_bucket"),
                        "datetime", *OHLCV)
            .groupBy(*keys, "_bucket").agg(*_rebar_aggs())
            .withColumnRenamed("_bucket", "datetime")
            .select(*keys, "datetime", *OHLCV))


def rebar_many(bars: DataFrame, source: str, targets: Iterable[str], *,
               group_cols: Iterable[str] = ("symbol",)) -> DataFrame:
    """Resample bars of interval ``source`` into several coarser intervals at once.

    Each source bar is tagged with its bucket in every target (an explode of
    one row per target) and a single aggregation builds all of them, so the
    whole set costs one shuffle, with map-side partial aggregation.
    """
    keys = list(group_cols)
    targets = [check_code(t) for t in targets]
    for t in targets:
        if not nests_in(source, t):
            raise ValueError(f"interval {source!r} does not nest in {t!r}")
    tags = F.array(*[F.struct(F.lit(t).alias("code"), bucket_start(F.col("datetime"), t).alias("start"))
                     for t in targets])
    tagged = bars.select(*keys, "datetime", *OHLCV, F.explode(tags).alias("_tag"))
    return (tagged.groupBy(F.col("_tag.code").alias("interval_code"), *keys,
                           F.col("_tag.start").alias("_bucket"))
            .agg(*_rebar_aggs())
            .select("interval_code", *keys, F.col("_bucket").alias("datetime"), *OHLCV))


def rebar_days(bars: DataFrame, source: str, targets: Iterable[str], *,
               group_cols: Iterable[str] = ("symbol",)) -> DataFrame:
    """:func:`rebar_many` of bars placed by :func:`trades_by_day`, which have a ``day``.

    Targets of up to a day are built where the bars are. Only daily bars are shuffled, for weeks and months.
    """
    keys, targets = list(group_cols), list(targets)
    within = [t for t in targets if nests_in(t, "1D")]
    beyond = [t for t in targets if t not in within]
    parts = []
    if within:
        parts.append(rebar_many(bars, source, within, group_cols=[*keys, "day"]).drop("day"))
    if beyond:
        daily = rebar(bars, source, "1D", group_cols=[*keys, "day"])
        parts.append(rebar_many(daily, "1D", beyond, group_cols=keys))
    return reduce(DataFrame.unionByName, parts)


def resample_all(ticks: DataFrame, intervals: Iterable[str] = INTERVAL_CODES, *,
                 group_cols: Iterable[str] = ("symbol",)) -> DataFrame:
    """Bars at several intervals, tagged with ``interval_code``.

    The trades are shuffled once, to their group and day, and copies are dropped there
    (:func:`trades_by_day`). One-minute bars are aggregated from them, and every requested
    interval from those (:func:`rebar_days`).
    """
    keys = list(group_cols)
    minute = resample_ticks(trades_by_day(ticks, keys), "1", group_cols=[*keys, "day"])
    return rebar_days(minute, "1", intervals, group_cols=keys)


def latest_bars(bars: DataFrame, n_bars: int = 10, *, key: str = "symbol") -> DataFrame:
    """The newest ``n_bars`` bars per ``key`` (all of them if fewer).

    Counts bars, not calendar periods. Bars per key are bounded by the number
    of buckets in the time span, not by trade volume, and the planner applies
    the limit per partition before the shuffle.
    """
    if n_bars < 1:
        raise ValueError("n_bars must be at least 1")
    w = Window.partitionBy(key).orderBy(F.col("datetime").desc())
    return (bars.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n_bars).drop("_rank"))


def preview(bars: DataFrame, n: int = 5,
            order: Iterable[str] = ("datetime", "symbol")) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered ``rank`` 1..n (a top-n report)."""
    cols = list(order)
    return (bars.orderBy(*cols).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*cols)).cast("int")))


def count_history(bars: DataFrame, by: Iterable[str] = ("symbol",)) -> DataFrame:
    """Row count ``n_rows`` of a history per ``by``; ``by=()`` gives one total row."""
    by = list(by)
    if not by:
        return bars.agg(F.count(F.lit(1)).alias("n_rows"))
    return bars.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))


def bars_columns(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)
