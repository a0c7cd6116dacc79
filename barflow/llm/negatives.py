"""Hard-negative mining: rows of other labels that score close to an anchor's positives.

A negative suits a positive if its score lies between two shares of the
positive's. The upper limits of an anchor's positives cut the scores into disjoint
slots. The best rows of each slot are enough for all positives: what lies under
a limit is its own slot and those below, which already are in order. So scores are
searched once however many windows overlap, and only the best of each slot leave a task.

All anchors have to meet all rows. They do so in blocks of bounded size, each
a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 64 << 20  # of vectors on either side of a block
SCORES = 1 << 22  # scores held at a time
LARGEST = 2.0 ** 62


def whole(table: pa.Table, scale: int) -> np.ndarray:
    """The vectors of ``table`` with components multiplied by ``scale`` and rounded down."""
    values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(scale * values), -LARGEST, LARGEST).reshape(len(table), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those outside the range of a long become its limits."""
    about = left @ right.T
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1]) < 2 ** 53:
        return about
    exact = left.astype(np.int64) @ right.T.astype(np.int64)  # wraps around, so it is right if the result fits
    limits = np.where(about > 0, np.iinfo(np.int64).max, -np.iinfo(np.int64).max)
    return np.where(np.abs(about) < 2.0 ** 63, exact, limits)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by smaller id."""
    at = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def once(table: pa.Table) -> pa.Table:
    """One row per id: the smallest label, then the smallest vector."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    same = np.flatnonzero(ids[order][1:] == ids[order][:-1])
    if not len(same):
        return table.take(order)
    rows = table.take(order).to_pylist()
    rows.sort(key=lambda row: (row["vec_id"], row["label"], row["embedding"]))
    return pa.Table.from_pylist([row for i, row in enumerate(rows) if not i or row["vec_id"] != rows[i - 1]["vec_id"]], table.schema)


def gathered(found: list[tuple], names: list[str]) -> pa.Table:
    """The rows of ``found``, a tuple of arrays per anchor or slot, as one table of whole numbers."""
    columns = zip(*found) if found else [[np.zeros(0)]] * len(names)
    return pa.table({name: np.concatenate(parts).astype(np.int64) for name, parts in zip(names, columns)})


def met(table: pa.Table, scale: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors of a block and, a few anchors at a time, their scores with all its rows."""
    asks = table.column("asks").to_numpy(zero_copy_only=False)
    anchors, rows = once(table.filter(asks)), once(table.filter(~asks))
    if not len(anchors) or not len(rows):
        return
    left, right = whole(anchors, scale), whole(rows, scale)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(zero_copy_only=False)
    step = max(1, SCORES // len(rows))
    for start in range(0, len(anchors), step):
        some = anchors.slice(start, step)
        scores = products(left[start:start + step], right)
        for anchor, line in zip(some.to_pylist(), scores):
            yield anchor, line, ids, labels


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   from_percent: int = 30, to_percent: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored. A score is the
    inner product with the anchor, after every component x became floor(``scale`` * x).
    The positives of an anchor are the ``positives`` best other rows of its label. For each,
    the best ``negatives`` rows of other labels follow that score from ``from_percent`` to
    ``to_percent`` per cent of what the positive does. Ties go to the smaller ``vec_id``.

    Rows take no part if their id, label or vector is null, or if a component is null or not
    finite. Vectors meet others of their length only. Of rows that repeat an id, the one with
    the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.size("embedding").alias("width"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")).where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.coalesce(F.max("width"), F.lit(1)).alias("width")).first()
    a_block = max(1, BLOCK_BYTES // (8 * max(1, size.width)))
    across = max(size.rows // a_block + 1, vectors.sparkSession.sparkContext.defaultParallelism)
    down = size.anchors // a_block + 1
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def blocks(anchors: DataFrame):
        """Anchors and rows, so dealt that each anchor meets each row in one block."""
        rest = rows.withColumn("asks", F.lit(False)).withColumn("across", dealt(across)).withColumn("down", every(down))
        asking = anchors.withColumn("down", dealt(down)).withColumn("across", every(across))
        return asking.unionByName(rest, allowMissingColumns=True).groupBy("width", "across", "down")

    def alike(table: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, labels in met(table, scale):
            at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
            at = at[best(scores[at], ids[at], positives)]
            found.append((np.full(len(at), anchor["vec_id"]), ids[at], scores[at]))
        return gathered(found, ["anchor_id", "positive_id", "positive_score"])

    def in_slots(table: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, labels in met(table, scale):
            other = np.flatnonzero(labels != anchor["label"])
            below = None  # the limit of the slot under this one
            for window in anchor["windows"]:  # lowest first
                inside = (scores[other] >= window["least"]) & (scores[other] <= window["most"])
                at = other[inside if below is None else inside & (scores[other] > below)]
                at, below = at[best(scores[at], ids[at], negatives)], window["most"]
                found.append((np.full(len(at), anchor["vec_id"]), np.full(len(at), below), ids[at], scores[at]))
        return gathered(found, ["anchor_id", "slot", "negative_id", "negative_score"])

    def top(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")

    percent = lambda share, added: F.call_function(
        "div", F.col("positive_score").cast("decimal(20,0)") * F.lit(share) + F.lit(added), F.lit(100).cast("decimal(3,0)"))
    chosen = top(blocks(rows.where("asks")).applyInArrow(alike, "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_score", "positive_id", positives
                 ).withColumn("least", percent(from_percent, 99)).withColumn("most", percent(to_percent, 0)).checkpoint()
    # A negative score has no window: its upper limit is under its lower one.
    windows = chosen.where("positive_score >= 0").groupBy("anchor_id", "most").agg(F.min("least").alias("least")).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("most", "least"))).alias("windows"))
    slots = top(blocks(rows.where("asks").join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
                .applyInArrow(in_slots, "anchor_id long, slot long, negative_id long, negative_score long"),
                ["anchor_id", "slot"], "negative_score", "negative_id", negatives)
    # Slots one after the other are in order, so a positive's answer starts at its own and runs on downwards.
    downwards = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("negative_score")).alias("lowness"), "negative_id", "negative_score", "slot"))).alias("slots"))
    under = F.slice(F.filter("slots", lambda n: n["slot"] <= F.col("most")), 1, negatives)
    return (
        chosen.where("positive_score >= 0").join(downwards, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score",
                F.posexplode(F.filter(under, lambda n: n["negative_score"] >= F.col("least"))).alias("at", "n"))
        .selectExpr("anchor_id", "positive_id", "CAST(at + 1 AS int) AS rank", "n.negative_id", "positive_score", "n.negative_score"))

