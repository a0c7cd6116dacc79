"""The text operators applied to whole tables.

Every job takes ``(spark, tables_dir)`` and returns one row per input row or
per result, with digests where a text or a list would be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.bpe import encode_documents
from barflow.llm.credentials import STRONG, find_secrets
from barflow.llm.divergence import audit
from barflow.llm.html import extract
from barflow.llm.jaccard import near_duplicates
from barflow.llm.lines import drop_repeated_chunks
from barflow.llm.neighbours import nearest
from barflow.llm.packing import pack_documents
from barflow.llm.quality import quality
from barflow.llm.substrings import drop_repeated_passages
from barflow.llm.suffixes import drop_repeated_bytes


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return read(spark, tables_dir, "documents").select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated chunks of lines leaves of every document."""
    kept = drop_repeated_chunks(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed_lines", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_documents(read(spark, tables_dir, "documents"))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    kept = drop_repeated_passages(read(spark, tables_dir, "documents"), min_words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that start elsewhere too."""
    kept = drop_repeated_bytes(read(spark, tables_dir, "documents"), min_bytes=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of 4,096 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), capacity=4096)


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their four-word shingles."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=4, percent=85)


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, tables_dir, "pages"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source of documents is from the others of its language, and the terms that set it apart."""
    return audit(read(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document spells out credentials: counts, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
