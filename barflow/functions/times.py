"""Time conversions that do not depend on the session time zone.

Wall-clock times are ``timestamp_ntz``; epochs are seconds since
1970-01-01 00:00 UTC. All arithmetic is on microseconds, so the results are
the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = "1970-01-01 00:00:00"

# Offset that maps a signed 64-bit sequence number onto 0 .. 2**64 - 1.
_SEQ_OFFSET = 2 ** 63


def epoch_ntz() -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{_EPOCH_TEXT}'")


def day_start(ts: Column) -> Column:
    """Midnight of the wall-clock day of ``ts``."""
    return F.to_date(ts).cast("timestamp_ntz")


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to wall-clock time ``ts``.

    Built from the date and time fields, which for ``timestamp_ntz`` involve
    no zone. (``timestampdiff`` would cast to the session zone and shift
    times that fall in a daylight-saving gap.)
    """
    days = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * 86_400_000_000 + clock * 1_000_000 + seconds


def micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def epoch_to_utc(epoch_seconds: Column) -> Column:
    """Fractional epoch seconds to UTC wall-clock time, rounded to the microsecond; null if out of range."""
    return micros_to_ntz(F.round(epoch_seconds * F.lit(1_000_000)).try_cast("long"))


def utc_to_zone(utc_wall: Column, tz: Column) -> Column:
    """The instant given as UTC wall-clock, as wall-clock time in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall)


def wall_to_instant(ts: Column) -> Column:
    """A ``timestamp`` instant whose UTC rendering is the wall-clock ``ts``.

    Structured Streaming watermarks need a zoned ``timestamp`` column; this
    gives one that preserves the order and spacing of wall-clock times.
    """
    return F.timestamp_micros(ntz_micros(ts))


def instant_to_wall(instant: Column) -> Column:
    """Inverse of :func:`wall_to_instant`."""
    return micros_to_ntz(F.unix_micros(instant))


def order_key(ts: Column, seq: Column) -> Column:
    """A single decimal that sorts like the pair ``(ts, seq)``.

    ``min_by``/``max_by`` with a struct key falls back to sort-based
    aggregation; one fixed-point decimal key keeps the aggregation hash-based
    with map-side partial aggregation. ``seq`` is shifted to be non-negative
    and takes the low 20 digits; wall-clock microseconds take the rest.
    """
    micros = ntz_micros(ts).cast("decimal(38,0)")
    shifted_seq = seq.cast("decimal(38,0)") + F.expr(f"CAST({_SEQ_OFFSET} AS DECIMAL(38,0))")
    return micros * F.expr("CAST(100000000000000000000 AS DECIMAL(38,0))") + shifted_seq


def month_text(ts: Column) -> Column:
    """Two-digit month of ``ts``, '01' to '12'."""
    return F.lpad(F.month(ts).cast("string"), 2, "0")
