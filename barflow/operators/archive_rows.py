"""Archive keys and month manifests of timed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.times import month_text


def archive_keys(df: DataFrame, time_col: str = "datetime", prefix: str = "bars") -> DataFrame:
    """Add ``year``, two-digit ``month`` and ``archive_key``.

    The key names the month's file in the flat layout:
    ``<yyyy>/<prefix>_<yyyy>_<MM>.csv``.
    """
    ts = F.col(time_col)
    out = df.withColumn("year", F.year(ts)).withColumn("month", month_text(ts))
    return out.withColumn("archive_key", F.format_string(
        f"%d/{prefix}_%d_%s.csv", F.col("year"), F.col("year"), F.col("month")))


def monthly_manifest(df: DataFrame, time_col: str = "datetime", prefix: str = "bars") -> DataFrame:
    """One row per month holding rows: ``year, month, archive_key, n_rows``."""
    ts = F.col(time_col)
    counts = (df.filter(ts.isNotNull())
              .groupBy(F.year(ts).alias("year"), month_text(ts).alias("month"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.select("year", "month", F.format_string(
        f"%d/{prefix}_%d_%s.csv", F.col("year"), F.col("year"), F.col("month")).alias("archive_key"),
        "n_rows")


def month_symbol_counts(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Rows per ``(year, month, symbol)``."""
    ts = F.col(time_col)
    return (df.filter(ts.isNotNull())
            .groupBy(F.year(ts).alias("year"), month_text(ts).alias("month"), F.col("symbol"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
