"""Jobs over captured chart-feed messages.

Each ``(spark, tables_dir)`` job returns a lazy DataFrame; jobs that save
histories write under a fresh folder of the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.symbols import exchange_of
from barflow.functions.times import month_text, utc_to_zone
from barflow.operators import decode
from barflow.operators.bars import count_history as count_rows, preview
from barflow.operators.requests import validate_requests
from barflow.schemas import OHLCV
from barflow.session import bounded_broadcast, new_run_dir
from barflow.sources.csv_files import read_history_csv, write_history_csv as save_history_csv, \
    write_request_histories
from barflow.sources.tables import read_table

FILLED_COLUMNS = ["request_id", "pos", "symbol", "datetime"] + OHLCV


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def split_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each captured socket read split into its framed messages, with method and parameters."""
    return decode.split_frames(_messages(spark, tables_dir))


def assemble_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's reads joined into one capture, up to the terminator or a silence over 5 s."""
    return decode.assemble_captures(_messages(spark, tables_dir))


def decode_first_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bars of each capture's first series, tagged with request, position and symbol."""
    return decode.decode_first_series(decode.assemble_captures(_messages(spark, tables_dir)))


def fill_missing_sticky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable values zeroed; from a request's first gap on, volume is zero."""
    raw = decode_first_series(spark, tables_dir)
    return decode.fill_missing_values(raw, sticky=True).select(*FILLED_COLUMNS)


def fill_missing_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the unreadable values zeroed."""
    raw = decode_first_series(spark, tables_dir)
    return decode.fill_missing_values(raw, sticky=False).select(*FILLED_COLUMNS)


def save_capture_histories(spark: SparkSession, messages: DataFrame, output_dir: str) -> DataFrame:
    """Decode captured responses and save one history CSV per request.

    Writes the decoded bars as a Parquet table (``bars``), which also cuts the
    lineage, then one CSV per request under ``histories`` and the row count
    per request under ``counts``. Returns the bars table.
    """
    decode.decode_history(messages).write.mode("overwrite").parquet(f"{output_dir}/bars")
    bars = spark.read.parquet(f"{output_dir}/bars")
    write_request_histories(bars, f"{output_dir}/histories").write.mode("overwrite").parquet(
        f"{output_dir}/counts")
    return bars


def capture_to_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured history response decoded into bars, saved as one CSV per request."""
    return save_capture_histories(spark, _messages(spark, tables_dir), new_run_dir(spark, "captures"))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_history(_messages(spark, tables_dir))


def count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded history rows per symbol."""
    return count_rows(_history(spark, tables_dir), ("symbol",))


def count_history_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All decoded history rows as one total."""
    return count_rows(_history(spark, tables_dir), ())


def preview_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five decoded history rows by time, symbol, request and position."""
    out = preview(_history(spark, tables_dir), 5, ("datetime", "symbol", "request_id", "pos"))
    return out.select("rank", "request_id", "pos", "datetime", "symbol", *OHLCV)


def write_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded history written as one headered CSV dataset and read back."""
    path = f"{new_run_dir(spark, 'history-csv')}/downloads/history.csv"
    save_history_csv(_history(spark, tables_dir), path)
    return read_history_csv(spark, path)


def with_exchange_zone(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """Add ``_tz``, the time zone of the exchange in ``symbol``; UTC if it has none."""
    zones = read_table(spark, tables_dir, "calendars").select(F.col("exchange").alias("_ex"), "tz").distinct()
    joined = df.join(bounded_broadcast(zones, 100_000), exchange_of(df["symbol"]) == F.col("_ex"), "left")
    return joined.withColumn("_tz", F.coalesce(F.col("tz"), F.lit("UTC"))).drop("_ex", "tz")


def exchange_time_history(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Decoded history with bars stamped in exchange time; only that of ``requests`` if they are given."""
    messages = _messages(spark, tables_dir)
    if requests is not None:
        messages = messages.join(requests, "request_id", "left_semi")
    bars = with_exchange_zone(spark, tables_dir, decode.decode_history(messages))
    return bars.withColumn("datetime", utc_to_zone(F.col("datetime"), F.col("_tz"))).drop("_tz")


def epoch_to_exchange_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded bar epochs as UTC wall-clock time and as the exchange's wall-clock time."""
    raw = with_exchange_zone(spark, tables_dir, decode_first_series(spark, tables_dir))
    return raw.select("request_id", "pos", "epoch", F.col("datetime").alias("datetime_utc"),
                      utc_to_zone(F.col("datetime"), F.col("_tz")).alias("datetime_exchange"))


def save_exchange_time_histories(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Decode captures with bars stamped in exchange time; save one CSV per request."""
    local = exchange_time_history(spark, tables_dir)
    local = local.withColumn("year", F.year("datetime")).withColumn("month", month_text(F.col("datetime")))
    local.write.mode("overwrite").parquet(f"{output_dir}/bars")
    out = spark.read.parquet(f"{output_dir}/bars")
    write_request_histories(out, f"{output_dir}/histories")
    return out.select("request_id", "pos", "datetime", "symbol", *OHLCV, "year", "month")


def capture_to_history_exchange_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses decoded into bars stamped in each exchange's own time zone."""
    return save_exchange_time_histories(spark, tables_dir, new_run_dir(spark, "captures-local"))


def capture_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: captured responses that completed, timed out, or brought no bars."""
    captures = decode.assemble_captures(_messages(spark, tables_dir))
    return decode.capture_status(captures, decode.decode_first_series(captures))


def decode_quality_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured request: series elements decoded, dropped, zero-filled, and left with zero volume."""
    return decode.decode_quality(decode.assemble_captures(_messages(spark, tables_dir)))


def empty_history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history request that produced no bars, with the reason."""
    checked = validate_requests(read_table(spark, tables_dir, "history_requests"))
    messages = _messages(spark, tables_dir)
    with_bars = _history(spark, tables_dir).select("request_id").distinct()
    captured = messages.select("request_id").distinct().withColumn("_captured", F.lit(True))
    empty = checked.join(with_bars, "request_id", "left_anti").join(captured, "request_id", "left")
    reason = (F.when(F.col("error").isNotNull(), F.lit("invalid"))
              .when(F.col("_captured").isNull(), F.lit("no_capture"))
              .otherwise(F.lit("no_bars")))
    return empty.select("request_id", reason.alias("reason"), "error")
