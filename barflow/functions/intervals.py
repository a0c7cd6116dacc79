"""The thirteen bar intervals and their bucket expressions.

Codes are the request codes: ``"1"`` is one minute and ``"1M"`` one month.
Fixed widths all divide a day, so buckets align to midnight of the wall-clock
time; weeks start on Monday 00:00 and months on the 1st.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.times import day_start, minute_of_day

# Interval codes in ascending width, with the enum names they stand for.
INTERVAL_NAMES = {
    "1": "min_1", "3": "min_3", "5": "min_5", "15": "min_15", "30": "min_30",
    "45": "min_45", "1H": "hour_1", "2H": "hour_2", "3H": "hour_3",
    "4H": "hour_4", "1D": "daily", "1W": "weekly", "1M": "monthly",
}
INTERVAL_CODES = list(INTERVAL_NAMES)

# Width in minutes of the fixed-width intervals; 1W and 1M are calendar-based.
FIXED_MINUTES = {
    "1": 1, "3": 3, "5": 5, "15": 15, "30": 30, "45": 45,
    "1H": 60, "2H": 120, "3H": 180, "4H": 240, "1D": 1440,
}


def check_code(code: str) -> str:
    if code not in INTERVAL_NAMES:
        raise ValueError(f"unknown interval code {code!r}; expected one of {INTERVAL_CODES}")
    return code


def nests_in(fine: str, coarse: str) -> bool:
    """Whether every bucket of ``fine`` lies inside one bucket of ``coarse``."""
    check_code(fine)
    check_code(coarse)
    if fine == coarse:
        return True
    if coarse in FIXED_MINUTES:
        return fine in FIXED_MINUTES and FIXED_MINUTES[coarse] % FIXED_MINUTES[fine] == 0
    # Weeks and months are made of whole days, but a week can straddle two months.
    if fine in FIXED_MINUTES:
        return True
    return False


def _fixed_start(ts: Column, minutes: Column | int) -> Column:
    if isinstance(minutes, int) and minutes == 1440:
        return day_start(ts)
    width = minutes if isinstance(minutes, Column) else F.lit(minutes)
    mod = minute_of_day(ts)
    return F.timestamp_add("MINUTE", mod - F.pmod(mod, width), day_start(ts))


def _week_start(ts: Column) -> Column:
    day = F.to_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")


def _month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def bucket_start(ts: Column, code: str) -> Column:
    """Start of the ``code`` bucket holding wall-clock time ``ts`` (timestamp_ntz).

    Plain date and minute arithmetic on the wall-clock fields: no time zone
    is involved and no extra predicates are generated, so the expression
    stays small when bars are re-aggregated level after level.
    """
    check_code(code)
    if code in FIXED_MINUTES:
        return _fixed_start(ts, FIXED_MINUTES[code])
    return _week_start(ts) if code == "1W" else _month_start(ts)


def bucket_start_by_code(ts: Column, code: Column) -> Column:
    """Like :func:`bucket_start`, with the interval code taken from a column.

    Used when each row carries its own requested interval. Unknown codes give
    null.
    """
    width = None
    for c, minutes in FIXED_MINUTES.items():
        width = F.when(code == c, F.lit(minutes)) if width is None else width.when(code == c, F.lit(minutes))
    return (F.when(code == "1W", _week_start(ts))
            .when(code == "1M", _month_start(ts))
            .when(width.isNotNull(), _fixed_start(ts, width)))
