"""The corpus pipeline: documents in, training sequences out.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before
kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.jaccard import near_duplicates
from barflow.llm.jobs import read
from barflow.llm.lines import drop_repeated_chunks
from barflow.llm.packing import pack_documents
from barflow.llm.quality import quality
from barflow.llm.suffixes import drop_repeated_bytes
from barflow.session import new_run_dir

PASSAGE_BYTES = 290


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality(F.col("text"))["kept"])


def with_whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the whole row, so that a stage's own names never meet those of ``docs``."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))


def rows_again(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from their whole rows, with ``text`` as it is beside them, where any is left."""
    return found.where("text != ''").select(*[F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of lines that came earlier; those with nothing left go."""
    return rows_again(drop_repeated_chunks(with_whole_rows(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    Rows that repeat a ``doc_id`` are one document, and one of them stays. Rows without one all stay.
    """
    kept = near_duplicates(docs).where("component_id = doc_id").select(F.col("doc_id").alias("kept_id")).distinct()
    copies = Window.partitionBy("doc_id").orderBy("text")
    rows = with_whole_rows(docs)
    one_each = (rows.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")
                .withColumn("copy_number", F.row_number().over(copies)).where("copy_number = 1").drop("copy_number"))
    return rows_again(one_each.unionByName(rows.where("doc_id IS NULL")), docs)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that came earlier; those with nothing left go.

    A passage is ``PASSAGE_BYTES`` long or more, about 50 words. Rows without a ``doc_id`` stay as they are.
    """
    kept = drop_repeated_bytes(docs, PASSAGE_BYTES, keep_first=True).select(
        F.col("doc_id").alias("kept_id"), F.col("kept").cast("string").alias("text"))
    rows = with_whole_rows(docs)
    left = rows.drop("text").join(kept, F.col("doc_id") == F.col("kept_id")).drop("kept_id")
    return rows_again(left.unionByName(rows.where("doc_id IS NULL")), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: every piece of every document with its place."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept as Parquet in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
