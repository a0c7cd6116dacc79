"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by pseudo-rotations (random signs, then a fast Hadamard
transform, three times) and hashed to the signed axis it is nearest to. Each of
several tables turns it differently. A query looks into the cells of its
nearest few axes in every table; what it finds there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 16
PROBES = 5
CELL = 20_000  # vectors of one cell that a task compares at a time


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of unit vectors, padded to a power of two."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        step = 1
        while step < size:  # fast Hadamard transform
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
    return out


def axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each vector, nearest first."""
    along = turned(vectors, table)
    return np.argsort(-np.concatenate([along, -along], axis=1), axis=1, kind="stable")[:, :count]


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every query row, by cosine.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored. Equal vectors
    are searched and found once, then stand for their rows, so a vector that
    many rows share costs no more than another. Ties go to the smaller
    ``vec_id``. Null, zero and non-finite vectors take no part, and vectors meet
    only others of their length. A query with fewer candidates gets fewer rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    own = Window.partitionBy("embedding").orderBy("vec_id")
    # Of the rows that share a vector, k + 1 are enough to answer any query.
    distinct = (rows.dropDuplicates(["vec_id"]).withColumn("place", F.row_number().over(own)).where(F.col("place") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = rows.where("asks").groupBy("embedding").agg(F.lit(True).alias("asks"))
    searched = distinct.join(asked, "embedding", "left").select(
        "embedding", "ids", F.coalesce("asks", F.lit(False)).alias("asks"))
    chunks = 1 + vectors.count() // (CELL * 64)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                matrix = np.stack(part["embedding"])
                unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
                raw = [row.tobytes() for row in matrix]
                first = part["ids"].map(lambda ids: ids[0]).to_numpy()
                ask = np.flatnonzero(part["asks"])
                for table in range(tables):
                    near = axes(unit, table, probes)
                    stored = pd.DataFrame({"cell": near[:, 0], "chunk": first % chunks, "asks": False, "ids": part["ids"].to_numpy(), "vector": raw})
                    looks = pd.DataFrame({"cell": near[ask].ravel(), "asks": True, "ids": part["ids"].to_numpy()[ask].repeat(probes),
                                          "vector": np.array(raw, object)[ask].repeat(probes)})
                    looks = looks.merge(pd.DataFrame({"chunk": range(chunks)}), how="cross")
                    yield pd.concat([stored, looks])[["cell", "chunk", "asks", "ids", "vector"]].assign(size=size, table=table)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, stored = group[group["asks"]], group[~group["asks"]].reset_index(drop=True)
        found = []
        if len(asks) and len(stored):
            left, right = stacked(asks["vector"]), stacked(stored["vector"])
            norms = np.linalg.norm(right, axis=1)
            count = min(k + 1, len(stored))
            for query, ids in zip(left, asks["ids"]):
                score = (right @ query) / norms
                # Ties at the edge stay in, so that the smaller id can win.
                at = np.flatnonzero(score >= np.partition(score, -count)[-count] - 1e-9 * np.linalg.norm(query))
                exact = (right[at] * query).sum(axis=1) / (norms[at] * np.linalg.norm(query))
                best = sorted(zip(-exact, (stored["ids"][i][0] for i in at), at))[:count]
                found += [(ids[0], stored["ids"][i], -score) for score, _, i in best]
        return pd.DataFrame(found, columns=["asker", "ids", "score"])

    by_score = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    found = (
        searched.mapInPandas(cells, "cell int, chunk long, asks boolean, ids array<long>, vector binary, size int, table int")
        .groupBy("size", "table", "cell", "chunk").applyInPandas(compare, "asker long, ids array<long>, score double")
        .withColumn("vec_id", F.get("ids", F.lit(0))).groupBy("asker", "vec_id").agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
        .withColumn("rank", F.row_number().over(by_score("asker"))).where(F.col("rank") <= k + 1)
        .groupBy("asker").agg(F.collect_list(F.struct("ids", "score")).alias("found")))
    askers = rows.where("asks").select("vec_id", "embedding").distinct().join(
        distinct.select("embedding", F.get("ids", F.lit(0)).alias("asker")), "embedding").select(F.col("vec_id").alias("query_id"), "asker")
    return (
        askers.join(found, "asker").select("query_id", F.explode("found").alias("f"))
        .select("query_id", "f.score", F.explode("f.ids").alias("vec_id")).where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(by_score("query_id"))).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))
