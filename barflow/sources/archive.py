"""The monthly archive: one time-sorted CSV file per calendar month.

Layout ``<root>/year=<yyyy>/month=<MM>/part-*.csv``. A write replaces the
months present in its input and leaves every other month alone (dynamic
partition overwrite): each month's output is staged and swapped in whole at
commit. A run stopped during the commit can leave a month missing until it is
run again, which gives the same archive. Reads prune by ``year``/``month`` before touching files.

The flat layout ``<root>/<yyyy>/<prefix>_<yyyy>_<MM>.csv`` (one file per
month) is read as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.times import month_text, ntz_micros
from barflow.operators.archive_rows import monthly_manifest
from barflow.schemas import OHLCV
from barflow.sources import layouts

ARCHIVE_TIME_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ARCHIVE_TIME_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
PARTITION_FIELDS = [T.StructField("year", T.IntegerType()), T.StructField("month", T.StringType())]

# Data columns of an archive of history bars, in file order.
ARCHIVE_DATA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in OHLCV],
    T.StructField("trades", T.LongType()),
])
BAR_DATA = T.StructType(ARCHIVE_DATA.fields[:-1])


NULL_TIME = "row without a time"


class NullTimeError(ValueError):
    """Rows without a time cannot be placed in a month."""


def _stretches(tagged: DataFrame, time: Column, max_rows: int) -> tuple[int, Column] | None:
    """How many files the months need, and for each row which stretch of its month it is in.

    Months of up to ``max_rows`` rows are one stretch. Larger ones are cut at sampled
    quantiles of the time. None if no month is that large.
    """
    counts = tagged.groupBy("year", "month").count().collect()
    large = [m for m in counts if m["count"] > max_rows]
    if not large:
        return None
    pieces = max(-(-m["count"] // max_rows) for m in large)
    in_large = F.struct("year", "month").isin(*[F.struct(F.lit(m.year), F.lit(m.month)) for m in large])
    cuts = tagged.where(in_large).groupBy("year", "month").agg(
        F.percentile_approx(time, [i / pieces for i in range(1, pieces)]).alias("cuts")).collect()
    cuts_of = F.create_map(*[part for m in cuts for part in (F.lit(f"{m.year} {m.month}"), F.array(*map(F.lit, m.cuts)))])
    passed = F.size(F.filter(F.try_element_at(cuts_of, F.concat_ws(" ", "year", "month")), lambda cut: cut < time))
    return len(counts) + pieces * len(large), F.greatest(passed, F.lit(0))


def write_monthly_archive(df: DataFrame, root: str, time_col: str = "datetime",
                          max_rows_per_file: int | None = None, prefix: str = "bars") -> DataFrame:
    """Write ``df`` as one time-sorted CSV file per calendar month under ``root``.

    Rows are ordered by ``time_col`` then ``symbol`` inside each file. Months in
    the input replace the archived months whole; other months are untouched.
    A row with a null time fails the write, and nothing of it is kept. Months with more
    than ``max_rows_per_file`` rows become several files, each with the next stretch of
    time, so that no task has to sort a whole hot month. The columns are logged for
    later reads (:mod:`barflow.sources.layouts`). Returns the month manifest of the input.
    """
    ts = F.col(time_col)
    data_cols = [c for c in df.columns if c not in ("year", "month")]
    timed = F.when(ts.isNull(), F.raise_error(F.lit(NULL_TIME)).cast("int")).otherwise(F.year(ts))
    seen = Observation()
    tagged = df.select(*data_cols, timed.alias("year"), month_text(ts).alias("month"))
    order = ["year", "month", time_col] + (["symbol"] if "symbol" in data_cols else [])
    stretches = _stretches(tagged, ntz_micros(ts), max_rows_per_file) if max_rows_per_file else None
    counted = tagged.observe(seen, *[F.count(F.col(f"`{c}`")).alias(c) for c in data_cols])
    dealt = (counted.repartition("year", "month") if stretches is None
             else counted.repartitionByRange(stretches[0], "year", "month", stretches[1]))
    try:
        (dealt.sortWithinPartitions(*order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("header", True).option("timestampNTZFormat", ARCHIVE_TIME_WRITE_FORMAT)
         .partitionBy("year", "month").csv(root))
    except Exception as error:
        if NULL_TIME in str(error):
            raise NullTimeError(f"rows with a null {time_col} cannot be archived") from error
        raise
    layouts.log_written(df.sparkSession, root, lambda: [
        layouts.Column(c, df.schema[c].dataType.simpleString(), seen.get[c] > 0) for c in data_cols])
    return monthly_manifest(df, time_col, prefix)


def _scans(spark: SparkSession, root: str, data_schema: T.StructType | None, hidden: list[str],
           partitions: list[T.StructField], **options) -> DataFrame:
    """All files under ``root``, each read by its own header, with the columns of ``data_schema``."""
    if data_schema is None:
        data_schema = T.StructType([T.StructField(c.name, T.DataType.fromDDL(c.type)) for c in layouts.archive_columns(spark, root)])
    names = data_schema.fieldNames()
    options["timestampNTZFormat"] = ARCHIVE_TIME_READ_FORMAT
    found = layouts.archive_headers(spark, root)
    if all(list(header) == names[:len(header)] for header in found):
        read = [spark.read.schema(T.StructType([*data_schema, *partitions])).options(header=True, **options).csv(root)]
    else:
        types = {field.name: field.dataType for field in data_schema}
        read = [layouts.read_with_header(spark, header, paths, types, partitions, basePath=root, **options)
                for header, paths in found.items() if header]
    extra = [field.name for field in partitions]
    return reduce(DataFrame.unionByName, [df.select(
        *[F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in data_schema],
        *extra, *hidden) for df in read])


def scan_archive(spark: SparkSession, root: str, year: int | None = None, months: list[str] | None = None,
                 data_schema: T.StructType | None = ARCHIVE_DATA, hidden: tuple[str, ...] = ()) -> DataFrame:
    """Read a partitioned monthly archive as one table with ``year`` and ``month``.

    Columns bind by the name in each file's header; a column that a file lacks is null there.
    Without a ``data_schema`` all columns of all files are read, in the types that their
    values need. Selecting ``year``/``months`` prunes the other months' folders before
    any file is opened. ``hidden`` names file metadata to keep, such as ``_metadata.file_path``.
    """
    df = _scans(spark, root, data_schema, list(hidden), PARTITION_FIELDS)
    if year is not None:
        df = df.filter(F.col("year") == F.lit(int(year)))
    if months:
        df = df.filter(F.col("month").isin(*months))
    return df


def scan_flat_archive(spark: SparkSession, root: str, data_schema: T.StructType | None = ARCHIVE_DATA,
                      prefix: str = "bars") -> DataFrame:
    """Read the flat layout, by column name too; ``year`` and ``month`` come from each file's name."""
    df = _scans(spark, root, data_schema, ["_metadata.file_name"], [], recursiveFileLookup=True, pathGlobFilter=f"{prefix}_*.csv")
    pattern = rf"^{prefix}_([0-9]{{4}})_([0-9]{{2}})\.csv$"
    name = F.col("file_name")
    return (df.withColumn("year", F.regexp_extract(name, pattern, 1).cast("int"))
            .withColumn("month", F.regexp_extract(name, pattern, 2)).drop("file_name"))


def month_files(spark: SparkSession, root: str, data_schema: T.StructType | None = ARCHIVE_DATA) -> DataFrame:
    """``year, month, n_files, n_rows, n_unsorted_files`` of the files that an archive stores.

    A file is unsorted if ``(datetime, symbol)`` decreases from one row to the next. Large files are read
    in several splits; each is checked on its own, and then against the one before it by first and last row.
    """
    key = F.struct("datetime", "symbol")
    rows = scan_archive(spark, root, data_schema=data_schema, hidden=("_metadata.file_path", "_metadata.file_block_start")).select(
        "year", "month", "file_path", "file_block_start", key.alias("key"), F.monotonically_increasing_id().alias("place"))
    in_split = Window.partitionBy("year", "month", "file_path", "file_block_start").orderBy("place")
    splits = (rows.withColumn("falls", F.col("key") < F.lag("key").over(in_split))
              .groupBy("year", "month", "file_path", "file_block_start").agg(
                  F.count("*").alias("n_rows"), F.coalesce(F.bool_or("falls"), F.lit(False)).alias("falls"),
                  F.min_by("key", "place").alias("first"), F.max_by("key", "place").alias("last")))
    in_file = Window.partitionBy("year", "month", "file_path").orderBy("file_block_start")
    files = (splits.withColumn("falls", F.col("falls") | F.coalesce(F.col("first") < F.lag("last").over(in_file), F.lit(False)))
             .groupBy("year", "month", "file_path").agg(F.sum("n_rows").alias("n_rows"), F.bool_or("falls").alias("unsorted")))
    return files.groupBy("year", "month").agg(
        F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"), F.count_if("unsorted").alias("n_unsorted_files"))


def compact_months(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Rewrite each month that has several files or an unsorted one as one sorted file; returns those months.

    Other months' files stay as they are. A month is replaced whole or not at all, so after a
    stop another run does the rest.
    """
    layouts.archive_columns(spark, root)  # logs the columns, so that each file's header is opened only once
    untidy = [(m.year, m.month) for m in month_files(spark, root).where("n_files > 1 OR n_unsorted_files > 0").select("year", "month").collect()]
    if untidy:
        is_untidy = F.struct("year", "month").isin([F.struct(F.lit(year), F.lit(month)) for year, month in untidy])
        write_monthly_archive(scan_archive(spark, root, data_schema=None).where(is_untidy), root)
    return untidy
