"""Keeping a monthly archive registered as a partitioned catalog table.

* :func:`discover_schema` scans the archive's files and reports the combined
  columns and their types, plus the ``year``/``month`` partition columns.
* :func:`register_table` creates the database if it is missing (an existing
  one is left as is) and creates or refreshes the external table over the
  archive; repeating it changes nothing.
* :func:`evolve_schema` appends new trailing columns and widens types along
  ``int -> bigint -> double -> string``; a column is never dropped.
* :func:`deprecate_missing` records partitions whose folders have vanished
  in table properties instead of dropping them; marks clear when the files
  return. Data is never deleted.

Discovery goes by the archive's log of its files (:mod:`barflow.sources.layouts`),
so registering again opens no file that has not changed. Only metadata
(headers, partition names, column types) reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import shared_dir
from barflow.sources.archive import ARCHIVE_TIME_READ_FORMAT
from barflow.sources.layouts import archive_columns, stored_files, widen

PARTITION_COLUMNS = [("year", "int"), ("month", "string")]
DEPRECATED_PARTITIONS = "archive.deprecated_partitions"
DEPRECATED = "archive.deprecated"

SCHEMA_REPORT = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()), T.StructField("is_partition", T.BooleanType())])
CHANGE_REPORT = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("change", T.StringType()),
    T.StructField("data_type", T.StringType())])
STATUS_REPORT = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.StringType()),
    T.StructField("status", T.StringType())])


def discover_columns(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Data columns of the archive in order, with the types that hold all their values.

    A column holding no values has the type it was written with, or text.
    """
    return [(column.name, column.type) for column in archive_columns(spark, root)]


def discover_schema(spark: SparkSession, root: str) -> DataFrame:
    """``column, position, data_type, is_partition`` of the archive at ``root``."""
    cols = [(n, t, False) for n, t in discover_columns(spark, root)]
    cols += [(n, t, True) for n, t in PARTITION_COLUMNS]
    rows = [(n, i + 1, t, p) for i, (n, t, p) in enumerate(cols)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").collect()
    return rows[0].data_type if rows else None


def _same_path(a: str | None, b: str) -> bool:
    def norm(p):
        return (p or "").replace("file://", "").replace("file:", "").rstrip("/")
    return norm(a) == norm(b)


def _create_table(spark: SparkSession, table: str, root: str, columns: list[tuple[str, str]],
                  properties: dict[str, str] | None = None) -> None:
    cols = ", ".join(f"`{n}` {t}" for n, t in columns + PARTITION_COLUMNS)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING csv "
        f"OPTIONS (header 'true', timestampNTZFormat {_quote(ARCHIVE_TIME_READ_FORMAT)}) "
        f"PARTITIONED BY (year, month) LOCATION {_quote(root)}{props}")


def _data_columns(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    parts = {n for n, _ in PARTITION_COLUMNS}
    return [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields
            if f.name not in parts]


def _own_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {r.key: r.value for r in rows if r.key.startswith("archive.")}


def evolve_schema(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """Bring a registered table's columns up to date with its files.

    New trailing columns are added (null in older months); a type that the
    files now need wider is widened by re-registering the external table
    (data untouched). Columns are never dropped or narrowed. A new column
    that is not trailing cannot be bound by position and is reported as a
    ``conflict``. Returns ``column, change, data_type``.
    """
    root = root or _table_location(spark, table)
    current = _data_columns(spark, table)
    columns = archive_columns(spark, root)
    while columns and not columns[-1].filled and columns[-1].name not in dict(current):
        columns.pop()  # a new last column that holds nothing yet can wait
    found = [(column.name, column.type) for column in columns]
    cur_names = [n for n, _ in current]
    cur_types = dict(current)
    changes: list[tuple[str, str, str]] = []
    widened = []
    for n, t in found:
        if n in cur_types:
            w = widen(cur_types[n], t)
            if w != cur_types[n]:
                widened.append((n, w))
    found_names = [n for n, _ in found]
    new = [(n, t) for n, t in found if n not in cur_types]
    trailing = found_names[:len(cur_names)] == cur_names
    if new and not trailing:
        changes += [(n, "conflict", t) for n, t in new]
        new = []
    if widened:
        props = _own_properties(spark, table)
        merged = [(n, dict(widened).get(n, t)) for n, t in current] + new
        spark.sql(f"DROP TABLE {table}")
        _create_table(spark, table, root, merged, props)
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        changes += [(n, "widened", t) for n, t in widened] + [(n, "added", t) for n, t in new]
    elif new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (" + ", ".join(f"`{n}` {t}" for n, t in new) + ")")
        changes += [(n, "added", t) for n, t in new]
    return spark.createDataFrame(changes, CHANGE_REPORT)


def stored_partitions(spark: SparkSession, root: str) -> DataFrame:
    """``year, month`` of the partition folders that hold files under ``root``.

    Lists file metadata only; file contents are not read.
    """
    files = stored_files(spark, root)
    pattern = r"/year=([0-9]+)/month=([0-9]+)/"
    return files.select(F.regexp_extract("path", pattern, 1).cast("int").alias("year"),
                        F.regexp_extract("path", pattern, 2).alias("month")).filter(
        F.col("month") != "").distinct()


def registered_partitions(spark: SparkSession, table: str) -> DataFrame:
    spec = spark.sql(f"SHOW PARTITIONS {table}")
    return spec.select(F.regexp_extract("partition", r"year=([0-9]+)", 1).cast("int").alias("year"),
                       F.regexp_extract("partition", r"month=([^/]+)", 1).alias("month"))


def deprecate_missing(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """Mark registered partitions whose folders have vanished; never drop them.

    The missing partitions are listed in table property
    ``archive.deprecated_partitions``; ``archive.deprecated`` is true only
    when no registered partition has files left. Both clear when the files
    return. Returns ``year, month, status`` (``active`` or ``deprecated``).
    """
    root = root or _table_location(spark, table)
    registered = registered_partitions(spark, table)
    present = stored_partitions(spark, root).withColumn("_present", F.lit(True))
    status = registered.join(present, ["year", "month"], "left").select(
        "year", "month", F.when(F.col("_present"), F.lit("active")).otherwise(F.lit("deprecated")).alias("status"))
    rows = [(r.year, r.month, r.status) for r in status.collect()]
    missing = sorted(f"year={y}/month={m}" for y, m, s in rows if s == "deprecated")
    none_left = bool(rows) and len(missing) == len(rows)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_quote(DEPRECATED_PARTITIONS)} = {_quote(';'.join(missing))}, "
              f"{_quote(DEPRECATED)} = {_quote(str(none_left).lower())})")
    return spark.createDataFrame(rows, STATUS_REPORT)


def register_table(spark: SparkSession, root: str, database: str, name: str, prefix: str = "",
                   description: str = "", database_location: str | None = None) -> DataFrame:
    """Create or refresh table ``<database>.<prefix><name>`` over the archive at ``root``.

    Creates the database with ``description`` when it is missing and leaves
    an existing one as it is. A new table is created partitioned by
    ``year``/``month``; an existing one gets :func:`evolve_schema`. Then new
    partitions are added and vanished ones marked (:func:`deprecate_missing`).
    Safe to repeat. Returns the table.
    """
    table = f"{database}.{prefix}{name}"
    location = database_location or f"{shared_dir(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {_quote(description)} "
              f"LOCATION {_quote(location)}")
    if spark.catalog.tableExists(table) and not _same_path(_table_location(spark, table), root):
        props = _own_properties(spark, table)
        spark.sql(f"DROP TABLE {table}")
        _create_table(spark, table, root, discover_columns(spark, root), props)
    elif spark.catalog.tableExists(table):
        evolve_schema(spark, table, root)
    else:
        _create_table(spark, table, root, discover_columns(spark, root))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    deprecate_missing(spark, table, root)
    return spark.table(table)


