"""One-minute bars maintained continuously from a stream of trades.

Trades arrive out of order, with no limit on how late, and some are delivered
twice. The stream drops copies by ``trade_id``. It keeps every id it has seen and
uses no watermark, which would silently drop trades behind it; use the RocksDB
state store where the ids outgrow memory. Each micro-batch then writes
*partial* bars for the trades it brought, under its own ``batch_id`` folder; a
replayed batch rewrites the same folder, so a restart from the checkpoint
neither loses nor doubles anything. Partial bars
are mergeable (first/last by the ``(ts, seq)`` key, max, min, sum), and
:func:`read_minute_bars` merges them into the final bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.intervals import bucket_start
from barflow.functions.times import order_key
from barflow.schemas import BAR_COLUMNS


def partial_minute_bars(trades: DataFrame) -> DataFrame:
    """Mergeable one-minute bars of a batch of trades, with their order keys."""
    valid = trades.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())
    keyed = valid.select("symbol", bucket_start(F.col("ts"), "1").alias("datetime"), "price", "size",
                         order_key(F.col("ts"), F.col("seq")).alias("_key"))
    return keyed.groupBy("symbol", "datetime").agg(
        F.min("_key").alias("open_key"), F.min_by("price", "_key").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max("_key").alias("close_key"), F.max_by("price", "_key").alias("close"),
        F.sum("size").alias("volume"))


def start_minute_bars(trades_stream: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps one-minute bars of ``trades_stream`` at ``table_path``."""
    deduped = trades_stream.dropDuplicates(["trade_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (partial_minute_bars(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_path))

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_minute_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """The current one-minute bars: partial bars of all batches merged."""
    parts = spark.read.parquet(table_path)
    return parts.groupBy("symbol", "datetime").agg(
        F.min_by("open", "open_key").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "close_key").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume")).select(*BAR_COLUMNS)
