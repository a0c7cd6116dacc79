"""Archive and catalog jobs: downloaded history files -> monthly archive -> catalog table.

Each ``(spark, tables_dir)`` job returns a lazy DataFrame; archives and
tables are written under a fresh folder of the shared checkpoint folder.
The ``*_SQL`` constants state results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators import archive_rows
from barflow.operators.bars import resample_ticks
from barflow.operators.decode import decode_history
from barflow.schemas import OHLCV
from barflow.session import new_run_dir
from barflow.sources import catalog, history_files
from barflow.sources.archive import scan_archive, write_monthly_archive as write_archive
from barflow.sources.csv_files import scan_csv, write_request_histories
from barflow.sources.layouts import narrowed, stored_columns
from barflow.sources.tables import read_table
from barflow.plans.bar_jobs import MONTHLY_MANIFEST_SQL

ARCHIVE_COLUMNS = ["datetime", "symbol"] + OHLCV + ["trades"]
DATABASE = "mkt_db"
TABLE_PREFIX = "mkt_"
TABLE_NAME = "bars"
DATABASE_DESCRIPTION = "Market price history archived by month"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_lines")


def read_history_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded history CSV lines bound to their header by name; files without datetime skipped."""
    return history_files.read_history_files(_lines(spark, tables_dir))


def parse_history_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datetime text of each downloaded history line, parsed where valid and null otherwise."""
    return history_files.parse_history_times(_lines(spark, tables_dir))


def archive_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid history line tagged with its archive year, month and file key."""
    rows = history_files.valid_history_rows(_lines(spark, tables_dir))
    return archive_rows.archive_keys(rows).select("file_name", "line_no", "datetime", "year", "month",
                                                  "archive_key")


def history_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines the archive job cannot archive, with the reason."""
    return history_files.history_bad_rows(_lines(spark, tables_dir))


def archive_month_symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid history rows per instrument in each archive month."""
    return archive_rows.month_symbol_counts(history_files.valid_history_rows(_lines(spark, tables_dir)))


def archive_history_files(spark: SparkSession, lines: DataFrame, root: str, prefix: str = "bars",
                          quarantine: str | None = None) -> DataFrame:
    """The archive job: validate downloaded history lines and archive them by month.

    Files without a datetime column are rejected whole and lines with a bad
    time are quarantined (written to ``quarantine`` when given). Valid lines
    (repeats included) replace their months in the archive at ``root``. Other
    columns of the files follow the usual ones by name, in the narrowest types that
    hold their values, after those that the archive has already.
    Returns the month manifest ``year, month, archive_key, n_rows``.
    """
    classified = history_files.classify_history_rows(lines)
    if quarantine:
        (classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(quarantine))
    extra = history_files.extra_columns(lines, [*ARCHIVE_COLUMNS, "year", "month"])
    valid = classified.filter(F.col("reason").isNull()).select(
        *ARCHIVE_COLUMNS, *[column.alias(name) for name, column in extra.items()])
    return _archive(spark, valid, list(extra), root, prefix)


def _archive(spark: SparkSession, valid: DataFrame, extra: list[str], root: str, prefix: str) -> DataFrame:
    """Archive rows by month, with other columns in their narrowest types behind the usual ones."""
    if extra:  # a catalog table binds by position, so columns of earlier months keep their places
        valid = narrowed(valid, extra)
        known = {name.lower(): name for name in extra}
        stored = [name for name in stored_columns(spark, root) if name not in ARCHIVE_COLUMNS]
        valid = valid.select(
            *ARCHIVE_COLUMNS,
            *[F.col(known[name.lower()]).alias(name) if name.lower() in known else F.lit(None).cast("string").alias(name) for name in stored],
            *[name for name in extra if name.lower() not in {other.lower() for other in stored}])
    return write_archive(valid, root, "datetime", prefix=prefix)


def archive_csv_folder(spark: SparkSession, folder: str, root: str, prefix: str = "bars",
                       quarantine: str | None = None) -> DataFrame:
    """The archive job for a folder of CSV files: validate them and archive their rows by month.

    Takes downloaded files and saved histories alike, with columns in any order, and
    keeps all columns. Files without a datetime column are left out; rows with a
    bad time too. With ``quarantine``, both are written there, as ``files`` and ``rows``.
    Months in the folder replace those of the archive. Returns the month manifest.
    """
    rows, rejected = scan_csv(spark, folder)
    names = history_files.fitting_names(set(rows.columns) - {"file_path"}, [*ARCHIVE_COLUMNS, "year", "month"])
    time = history_files.parse_time_text(F.col("datetime"), pattern=history_files.SAVED_TIME_PATTERN)
    if quarantine:
        spark.createDataFrame([(file, ",".join(header)) for file, header in rejected.items()], "file_path string, header string") \
            .write.mode("overwrite").parquet(f"{quarantine}/files")
        cells = F.to_json(F.struct(*[F.col(f"`{name}`") for name in rows.columns if name != "file_path"]))
        rows.where(time.isNull()).select("file_path", cells.alias("row")).write.mode("overwrite").parquet(f"{quarantine}/rows")
    has = lambda name, kind: (F.col(name).try_cast(kind) if name in rows.columns else F.lit(None).cast(kind)).alias(name)
    valid = rows.select(time.alias("datetime"), has("symbol", "string"), *[has(name, kind) for name, kind in history_files.NUMERIC_COLUMNS.items()],
                        *[F.col(f"`{written}`").alias(name) for written, name in names.items()]).where("datetime IS NOT NULL")
    return _archive(spark, valid, list(names.values()), root, prefix)


def history_files_to_monthly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded history files validated and archived by month; the month manifest."""
    run = new_run_dir(spark, "archive")
    return archive_history_files(spark, _lines(spark, tables_dir), f"{run}/archive", "bars",
                                 f"{run}/quarantine")


def _archived(spark: SparkSession, tables_dir: str, name: str) -> str:
    run = new_run_dir(spark, name)
    archive_history_files(spark, _lines(spark, tables_dir), f"{run}/archive", "bars", f"{run}/quarantine")
    return f"{run}/archive"


def write_monthly_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid history rows written as one sorted file per month, read back with year and month."""
    return scan_archive(spark, _archived(spark, tables_dir, "archive"))


def scan_archive_month_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the archived rows of March and April 2023, reading no other month's files."""
    return scan_archive(spark, _archived(spark, tables_dir, "archive"), year=2023, months=["03", "04"])


def read_in_file_order(spark: SparkSession, root: str) -> DataFrame:
    """Archived rows with ``row_in_file``, their 1-based position inside their month's file.

    A file may be read in several splits; rows keep their order inside a
    split, and splits are ordered by their byte offset.
    """
    rows = scan_archive(spark, root, hidden=("_metadata.file_path", "_metadata.file_block_start")).withColumn(
        "_seq", F.monotonically_increasing_id())
    w = Window.partitionBy("file_path").orderBy("file_block_start", "_seq")
    return rows.withColumn("row_in_file", F.row_number().over(w).cast("long")) \
        .select("year", "month", "row_in_file", "datetime", "symbol")


def sort_within_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's archive file read in file order: time, then symbol, never decreasing."""
    return read_in_file_order(spark, _archived(spark, tables_dir, "archive"))


def archive_write_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after running the archive job twice on the same input, counted per month."""
    run = new_run_dir(spark, "archive-twice")
    for _ in range(2):
        archive_history_files(spark, _lines(spark, tables_dir), f"{run}/archive", "bars")
    return scan_archive(spark, f"{run}/archive").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"))


def rebar_archive_weekly_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived daily history bars resampled into weekly and monthly bars per instrument."""
    from barflow.functions.intervals import bucket_start
    rows = history_files.valid_history_rows(_lines(spark, tables_dir))
    order = F.struct("datetime", "file_name", "line_no")
    parts = []
    for code in ("1W", "1M"):
        part = (rows.withColumn("_bucket", bucket_start(F.col("datetime"), code))
                .groupBy("symbol", "_bucket").agg(
                    F.min_by("open", order).alias("open"), F.max("high").alias("high"),
                    F.min("low").alias("low"), F.max_by("close", order).alias("close"),
                    F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))
                .select(F.lit(code).alias("interval_code"), "symbol", F.col("_bucket").alias("datetime"),
                        *OHLCV))
        parts.append(part)
    return parts[0].unionByName(parts[1])


# -- catalog ----------------------------------------------------------------

def _register(spark: SparkSession, root: str, description: str = DATABASE_DESCRIPTION) -> DataFrame:
    return catalog.register_table(spark, root, DATABASE, TABLE_NAME, TABLE_PREFIX, description)


def _per_partition(table: DataFrame) -> DataFrame:
    return table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def register_archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive registered twice as mkt_db.mkt_bars: table name, partitions and rows."""
    root = _archived(spark, tables_dir, "catalog-archive")
    _register(spark, root)
    table = _register(spark, root, "A second description leaves the database as it was")
    parts = catalog.registered_partitions(spark, f"{DATABASE}.{TABLE_PREFIX}{TABLE_NAME}")
    n_parts = parts.agg(F.count(F.lit(1)).alias("n_partitions"))
    n_rows = table.agg(F.count(F.lit(1)).alias("n_rows"))
    return n_parts.crossJoin(n_rows).select(F.lit(TABLE_PREFIX + TABLE_NAME).alias("table_name"),
                                            "n_partitions", "n_rows")


def register_archive_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History files archived and registered as a catalog table, twice; rows per partition."""
    run = new_run_dir(spark, "catalog")
    for _ in range(2):
        archive_history_files(spark, _lines(spark, tables_dir), f"{run}/archive", "bars", f"{run}/quarantine")
        table = _register(spark, f"{run}/archive")
    return _per_partition(table)


def ticks_daily_archive_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of all trades archived by month and registered; rows per partition."""
    from barflow.operators.bars import dedupe_trades
    run = new_run_dir(spark, "ticks-catalog")
    bars = resample_ticks(dedupe_trades(read_table(spark, tables_dir, "ticks")), "1D")
    bars.select("datetime", "symbol", *OHLCV).write.mode("overwrite").parquet(f"{run}/bars")
    daily = spark.read.parquet(f"{run}/bars")
    for _ in range(2):
        write_archive(daily, f"{run}/archive")
        table = _register(spark, f"{run}/archive")
    return _per_partition(table)


def download_history_to_catalog(spark: SparkSession, messages: DataFrame, output_dir: str) -> DataFrame:
    """The three download steps in order: decode captures, archive by month, register.

    Writes one history CSV per request, the monthly archive and the catalog
    table. Months are replaced whole, so a run that stopped part-way is
    resumed by running it again. Returns the registered table.
    """
    decode_history(messages).write.mode("overwrite").parquet(f"{output_dir}/bars")
    bars = spark.read.parquet(f"{output_dir}/bars")
    write_request_histories(bars, f"{output_dir}/histories")
    write_archive(bars.select("datetime", "symbol", *OHLCV), f"{output_dir}/archive")
    return catalog.register_table(spark, f"{output_dir}/archive", DATABASE, TABLE_NAME, TABLE_PREFIX,
                                  DATABASE_DESCRIPTION)


def download_archive_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured history decoded, archived by month and registered; the registered table's rows."""
    table = download_history_to_catalog(spark, read_table(spark, tables_dir, "messages"),
                                        new_run_dir(spark, "download"))
    return table.select("datetime", "symbol", *OHLCV, "year", "month")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

_LINES = """
WITH h AS (SELECT file_name, string_split(line, ',') AS header FROM history_lines WHERE line_no = 0),
d AS (SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS cells, h.header
      FROM history_lines l LEFT JOIN h USING (file_name) WHERE l.line_no >= 1),
f AS (SELECT file_name, line_no, line, list_contains(header, 'datetime') AS has_dt,
        nullif(trim(cells[list_position(header, 'datetime')]), '') AS dt_text,
        cells[list_position(header, 'symbol')] AS symbol,
        TRY_CAST(cells[list_position(header, 'open')] AS DOUBLE) AS open,
        TRY_CAST(cells[list_position(header, 'high')] AS DOUBLE) AS high,
        TRY_CAST(cells[list_position(header, 'low')] AS DOUBLE) AS low,
        TRY_CAST(cells[list_position(header, 'close')] AS DOUBLE) AS close,
        TRY_CAST(cells[list_position(header, 'volume')] AS DOUBLE) AS volume,
        TRY_CAST(cells[list_position(header, 'trades')] AS BIGINT) AS trades
      FROM d),
p AS (SELECT *, CASE WHEN regexp_matches(dt_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                     THEN TRY_CAST(dt_text AS TIMESTAMP) END AS datetime FROM f)
"""

VALID_ROWS_SQL = _LINES + "SELECT * FROM p WHERE has_dt AND datetime IS NOT NULL"

READ_HISTORY_FILES_SQL = _LINES + """
SELECT file_name, line_no, dt_text AS datetime, symbol, open, high, low, close, volume, trades FROM p WHERE has_dt
"""

PARSE_HISTORY_TIMES_SQL = _LINES + """
SELECT file_name, line_no, dt_text AS datetime_text, datetime FROM p WHERE has_dt
"""

HISTORY_BAD_ROWS_SQL = _LINES + """
SELECT file_name, line_no, line, CASE WHEN NOT has_dt THEN 'no_datetime_column' ELSE 'bad_time' END AS reason
FROM p WHERE NOT has_dt OR datetime IS NULL
"""

ARCHIVE_KEYS_SQL = f"""
SELECT file_name, line_no, datetime, year(datetime) AS year, strftime(datetime, '%m') AS month,
       strftime(datetime, '%Y') || '/bars_' || strftime(datetime, '%Y') || '_' || strftime(datetime, '%m') || '.csv' AS archive_key
FROM ({VALID_ROWS_SQL})
"""

HISTORY_FILES_TO_MONTHLY_ARCHIVE_SQL = f"""
SELECT year, month, archive_key, count(*) AS n_rows FROM ({ARCHIVE_KEYS_SQL}) GROUP BY ALL
"""

ARCHIVE_MONTH_SYMBOL_COUNTS_SQL = f"""
SELECT year(datetime) AS year, strftime(datetime, '%m') AS month, symbol, count(*) AS n_rows
FROM ({VALID_ROWS_SQL}) GROUP BY ALL
"""

WRITE_MONTHLY_ARCHIVE_SQL = f"""
SELECT datetime, symbol, open, high, low, close, volume, trades, year(datetime) AS year,
       strftime(datetime, '%m') AS month FROM ({VALID_ROWS_SQL})
"""

SCAN_ARCHIVE_MONTH_SLICE_SQL = f"""
SELECT * FROM ({WRITE_MONTHLY_ARCHIVE_SQL}) WHERE year = 2023 AND month IN ('03', '04')
"""

ARCHIVE_WRITE_IDEMPOTENT_SQL = f"""
SELECT year, month, n_rows FROM ({HISTORY_FILES_TO_MONTHLY_ARCHIVE_SQL})
"""

REGISTER_ARCHIVE_CATALOG_SQL = ARCHIVE_WRITE_IDEMPOTENT_SQL

REGISTER_ARCHIVE_TABLE_SQL = f"""
SELECT 'mkt_bars' AS table_name, count(DISTINCT (year, month)) AS n_partitions, count(*) AS n_rows
FROM ({WRITE_MONTHLY_ARCHIVE_SQL})
"""

REBAR_ARCHIVE_WEEKLY_MONTHLY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{code}' AS interval_code, symbol, CAST(date_trunc('{unit}', datetime) AS TIMESTAMP) AS datetime,
       arg_min(open, (datetime, file_name, line_no)) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, (datetime, file_name, line_no)) AS close, coalesce(sum(volume), 0.0) AS volume
FROM ({VALID_ROWS_SQL}) GROUP BY symbol, date_trunc('{unit}', datetime)
""" for code, unit in (("1W", "week"), ("1M", "month")))

TICKS_DAILY_ARCHIVE_CATALOG_SQL = """
SELECT year, month, n_rows FROM (__MANIFEST__)
""".replace("__MANIFEST__", MONTHLY_MANIFEST_SQL)
