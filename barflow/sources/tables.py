"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as Parquet with its declared schema.

    A declared schema skips footer-based inference, and makes a changed column
    type fail at read time instead of silently flowing downstream.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
