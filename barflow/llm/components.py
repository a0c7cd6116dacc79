"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``: the smallest node reachable from it.

    Each round, every node takes the smallest label around it and then its
    label's own label, which halves paths. Rounds end when no label changes.
    """
    shared_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")).checkpoint()
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("near")))
        nearer = labels.join(around, "node").select("node", F.least("component", "near").alias("near"), F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = nearer.join(jump, "near").select("node", F.least("near", "far").alias("component"), "before").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
