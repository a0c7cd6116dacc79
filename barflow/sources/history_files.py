"""Downloaded daily-history CSV files, held as a table of text lines.

Each ``file_name`` is one headered CSV file whose lines are rows
``(file_name, line_no, line)``; line 0 is the header. Columns bind by header
name, so files with extra or reordered columns read correctly. The header of
each file is joined to its data lines by ``file_name``; headers are one row
per file and broadcast only when a bounded count proves them small.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import bounded_broadcast

REQUIRED_COLUMN = "datetime"
NUMERIC_COLUMNS = {"open": "double", "high": "double", "low": "double", "close": "double",
                   "volume": "double", "trades": "bigint"}
# Accepted time text: date-time 'yyyy-MM-dd HH:mm:ss', or a date alone for midnight.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# Saved histories also have a fraction of the second.
SAVED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
MAX_BROADCAST_HEADERS = 1_000_000


def _headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == 0).select(
        "file_name", F.split(F.col("line"), ",", -1).alias("_header"))


def _field(cells: Column, header: Column, name: str) -> Column:
    at = F.array_position(header, F.lit(name)).cast("int")
    return F.when(at > 0, F.get(cells, at - 1))


def history_rows(lines: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_HEADERS) -> DataFrame:
    """Data lines bound to their file's header.

    Returns ``file_name, line_no, line, has_datetime`` and the columns
    ``datetime`` (text, blank as null), ``symbol``, ``open..volume`` (double)
    and ``trades`` (bigint); an unparsable number or a column the file lacks
    is null. ``header`` and ``cells`` hold all columns of the file as text.
    """
    data = lines.filter(F.col("line_no") >= 1)
    joined = data.join(bounded_broadcast(_headers(lines), max_broadcast_rows), "file_name", "left")
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    cells = F.split(F.col("line"), ",", -1)
    text = _field(cells, header, REQUIRED_COLUMN)
    cols = [
        F.col("file_name"), F.col("line_no"), F.col("line"),
        F.array_contains(header, REQUIRED_COLUMN).alias("has_datetime"),
        F.when(F.trim(text) != "", text).alias("datetime"),
        _field(cells, header, "symbol").alias("symbol"),
    ]
    cols += [_field(cells, header, c).try_cast(t).alias(c) for c, t in NUMERIC_COLUMNS.items()]
    return joined.select(*cols, header.alias("header"), cells.alias("cells"))


def fitting_names(written: Iterable[str], taken: list[str]) -> dict[str, str]:
    """A column name for each name that files have beside the usual ones.

    Names are made identifiers, and get a trailing underscore while they
    equal one in ``taken`` or one before, whatever the case.
    """
    used, fitting = {name.lower() for name in taken}, {}
    for name in sorted(set(written) - {REQUIRED_COLUMN, "symbol", *NUMERIC_COLUMNS}):
        if name.strip():
            fitting[name] = re.sub(r"^(?=[0-9])|[^A-Za-z0-9_]", "_", name.strip())
            while fitting[name].lower() in used:
                fitting[name] += "_"
            used.add(fitting[name].lower())
    return fitting


def extra_columns(lines: DataFrame, taken: list[str]) -> dict[str, Column]:
    """The other columns of all readable files: a fitting name for each, and its text in :func:`history_rows`.

    Blank cells are null.
    """
    headers = lines.filter(F.col("line_no") == 0).select(F.split(F.col("line"), ",", -1).alias("header"))
    names = (headers.filter(F.array_contains("header", REQUIRED_COLUMN))
             .select(F.explode("header").alias("name")).distinct().collect())
    text = lambda written: _field(F.col("cells"), F.col("header"), written)
    return {name: F.when(F.trim(text(written)) != "", text(written))
            for written, name in fitting_names((row.name for row in names), taken).items()}


def files_without_datetime(lines: DataFrame) -> DataFrame:
    """Files whose header has no ``datetime`` column: ``file_name, header``."""
    return (lines.filter(F.col("line_no") == 0)
            .filter(~F.array_contains(F.split(F.col("line"), ",", -1), REQUIRED_COLUMN))
            .select("file_name", F.col("line").alias("header")))


def parse_time_text(text: Column, strict: bool = False, pattern: str = TIME_TEXT_PATTERN) -> Column:
    """Time text to ``timestamp_ntz``: date-time or date-only (midnight).

    Other formats, blanks and impossible dates give null; with ``strict`` the
    query fails on them instead.
    """
    parsed = F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(text.isNull() | parsed.isNull(),
                  F.raise_error(F.concat(F.lit("malformed datetime: "), F.coalesce(text, F.lit("<blank>"))))
                  .cast("timestamp_ntz")).otherwise(parsed)


def read_history_files(lines: DataFrame) -> DataFrame:
    """Data lines of the files that have a ``datetime`` column, times still as text."""
    return (history_rows(lines).filter(F.col("has_datetime"))
            .select("file_name", "line_no", "datetime", "symbol", *NUMERIC_COLUMNS))


def parse_history_times(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``file_name, line_no, datetime_text, datetime`` for every data line of a readable file."""
    rows = history_rows(lines).filter(F.col("has_datetime"))
    return rows.select("file_name", "line_no", F.col("datetime").alias("datetime_text"),
                       parse_time_text(F.col("datetime"), strict).alias("datetime"))


def classify_history_rows(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed time and ``reason`` (null when it can be archived)."""
    rows = history_rows(lines)
    parsed = parse_time_text(F.col("datetime"))
    reason = (F.when(~F.col("has_datetime"), F.lit("no_datetime_column"))
              .when(parsed.isNull(), F.lit("bad_time")))
    return rows.withColumn("datetime_text", F.col("datetime")).withColumn("datetime", parsed) \
        .withColumn("reason", reason)


def valid_history_rows(lines: DataFrame) -> DataFrame:
    """Lines that can be archived: parsed ``datetime``, ``symbol``, ``open..volume``, ``trades``.

    Repeated lines are kept; ``file_name`` and ``line_no`` are kept too.
    """
    return (classify_history_rows(lines).filter(F.col("reason").isNull())
            .select("file_name", "line_no", "datetime", "symbol", *NUMERIC_COLUMNS))


def history_bad_rows(lines: DataFrame) -> DataFrame:
    """Quarantine: lines that cannot be archived, with the reason."""
    return (classify_history_rows(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))
