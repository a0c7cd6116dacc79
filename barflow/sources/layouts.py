"""Which columns the CSV files of a folder have.

CSV binds by position, so files with other or reordered columns must be read
by their own header. Headers are the first lines of the files; only those are
read. An archive also keeps a log of its files (path, size, time of change,
columns with types) in a hidden folder beside the months. Writers add what they
wrote, and a file is opened again only if the log doesn't know it.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "_columns"
LOG_SCHEMA = ("path string, length long, modified timestamp, "
              "columns array<struct<name: string, type: string, filled: boolean>>")
OPENED_AT_ONCE = 32
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
# Widening order of column types; a timestamp meeting a number becomes text.
LADDER = ["int", "bigint", "double", "string"]
# Files of one Spark write share this part of their names.
_WRITE_ID = re.compile(r"part-[0-9]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")


class Column(NamedTuple):
    name: str
    type: str
    filled: bool  # whether any file holds a value


def widen(a: str | None, b: str | None) -> str | None:
    """The narrowest type holding values of types ``a`` and ``b``."""
    if a is None or a == b:
        return b
    if b is None:
        return a
    if a in LADDER and b in LADDER:
        return LADDER[max(LADDER.index(a), LADDER.index(b))]
    return "string"


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modified`` of the CSV files under ``root``, without opening any."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
            .load(root).select("path", "length", F.col("modificationTime").alias("modified")))


def headers(spark: SparkSession, paths: Iterable[str]) -> dict[str, tuple[str, ...]]:
    """The column names in the first line of each file; none for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(path: str) -> tuple[str, ...]:
        file = jvm.org.apache.hadoop.fs.Path(path)
        stream = file.getFileSystem(conf).open(file)
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))

    paths = list(paths)
    with ThreadPoolExecutor(OPENED_AT_ONCE) as pool:
        return dict(zip(paths, pool.map(first_line, paths)))


def by_header(found: dict[str, tuple[str, ...]]) -> dict[tuple[str, ...], list[str]]:
    """The files of each distinct header, longest header first."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in sorted(found.items()):
        groups.setdefault(header, []).append(path)
    return dict(sorted(groups.items(), key=lambda group: (-len(group[0]), group[0])))


def read_with_header(spark: SparkSession, header: tuple[str, ...], paths: list[str] | str, types: dict[str, T.DataType],
                     partitions: Iterable[T.StructField] = (), **options) -> DataFrame:
    """Read files that all have ``header``, with the columns in ``types`` under their names.

    Other columns, and repeats of a name, are there as text under ``_column_<position>``.
    """
    fields, taken = [], set()
    for place, name in enumerate(header):
        known = name in types and name not in taken
        taken.add(name)
        fields.append(T.StructField(name if known else f"_column_{place}", types[name] if known else T.StringType()))
    return spark.read.schema(T.StructType([*fields, *partitions])).options(header=True, **options).csv(paths)


def narrowest_types(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """The narrowest types that hold all values of text columns: whole or other numbers, times or text."""
    names, counts = list(names), []
    for place, name in enumerate(names):
        cell = F.col(f"`{name}`")
        fits = {"n": cell, "bigint": cell.try_cast("bigint"), "double": cell.try_cast("double"),
                "timestamp_ntz": F.when(cell.rlike(TIME_TEXT), cell.try_cast("timestamp_ntz"))}
        counts.append(F.struct(*[F.count(value).alias(kind) for kind, value in fits.items()]).alias(str(place)))
    found = []
    for name, fit in zip(names, rows.agg(*counts).first() if names else []):
        kind = next((kind for kind in ("bigint", "double", "timestamp_ntz") if 0 < fit.n == fit[kind]), "string")
        found.append(Column(name, kind, fit.n > 0))
    return found


def narrowed(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """``rows`` with text columns ``names`` in their narrowest types."""
    return rows.withColumns({c.name: F.col(f"`{c.name}`").cast(c.type) for c in narrowest_types(rows, names) if c.type != "string"})


def column_types(spark: SparkSession, header: tuple[str, ...], paths: list[str]) -> list[Column]:
    """The columns of files that have ``header``, with their narrowest types."""
    rows = read_with_header(spark, header, paths, {})
    return [found._replace(name=name) for name, found in zip(header, narrowest_types(rows, rows.columns))]


def exists(spark: SparkSession, path: str) -> bool:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def logged_files(spark: SparkSession, root: str) -> dict[str, tuple]:
    """``length, modified, columns`` of every stored file; columns are None where the log lacks the file as it is."""
    files = stored_files(spark, root)
    if not exists(spark, f"{root}/{LOG}"):
        rows = files.withColumn("columns", F.lit(None))
    else:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
        rows = files.join(log.dropDuplicates(["path", "length", "modified"]), ["path", "length", "modified"], "left")
    return {row.path: (row.length, row.modified, row["columns"] and tuple(Column(*c) for c in row["columns"]))
            for row in rows.collect()}


def _add_to_log(spark: SparkSession, root: str, files: dict[str, tuple], columns: dict[str, list[Column]]) -> None:
    rows = [(path, *files[path][:2], list(found)) for path, found in columns.items()]
    if rows:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def log_written(spark: SparkSession, root: str, columns: Callable[[], list[Column]]) -> None:
    """Log ``columns`` for the files of the write that was last to add files to ``root``, if it added any."""
    files = logged_files(spark, root)
    new = {path: found.group(1) for path, (_, _, known) in files.items() if known is None and (found := _WRITE_ID.search(path))}
    if new:
        last = new[max(new, key=lambda path: files[path][1])]
        _add_to_log(spark, root, files, dict.fromkeys((path for path, write in new.items() if write == last), columns()))


def archive_headers(spark: SparkSession, root: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each distinct header of an archive, opening only those that its log doesn't know."""
    files = logged_files(spark, root)
    found = {path: tuple(c.name for c in columns) for path, (_, _, columns) in files.items() if columns is not None}
    return by_header(found | headers(spark, files.keys() - found.keys()))


def archive_columns(spark: SparkSession, root: str) -> list[Column]:
    """All columns of an archive's files in order, with the types that hold all their values.

    Files that the log doesn't know are read once and logged. Longer headers come first,
    so a file that lacks trailing columns still lists them.
    """
    files = logged_files(spark, root)
    columns = {path: known for path, (_, _, known) in files.items() if known is not None}
    new = {}
    for header, paths in by_header(headers(spark, files.keys() - columns.keys())).items():
        found = column_types(spark, header, paths) if header else []
        new |= {path: found for path in paths}
    _add_to_log(spark, root, files, new)
    merged: dict[str, Column] = {}
    for layout in sorted({tuple(c) for c in (columns | new).values()}, key=lambda c: (-len(c), c)):
        for column in layout:
            seen = merged.get(column.name)
            if seen is None or (column.filled and not seen.filled):
                merged[column.name] = column
            elif column.filled:
                merged[column.name] = Column(column.name, widen(seen.type, column.type), True)
    return list(merged.values())


def stored_columns(spark: SparkSession, root: str) -> list[str]:
    """Names of an archive's columns in order, none if there is no archive yet."""
    found = archive_headers(spark, root) if exists(spark, root) else []
    return list(dict.fromkeys(name for header in found for name in header))
