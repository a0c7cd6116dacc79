"""N-gram Jaccard join: documents linked by the similarity of their word shingles.

The universe of shingles is hashed into segments, as many as the size of a set
calls for. Two similar sets differ in few shingles, so by the pigeonhole
principle they agree on more than ``slack`` whole segments. Each set is indexed by the
fingerprints of its segments; in bands of small sets, whose exact segments would
hold next to nothing, segments are fewer and larger and are also indexed without
each one of their shingles. Cost-based allocation then leaves out the
``slack`` most frequent fingerprints of every set: of those that two similar sets share,
the rarest always stays in both. Sets that still share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.llm.repeats import BLOCK, Windows, mixed, runs
from barflow.llm.substrings import word_marks
from barflow.session import shared_dir

TOGETHER = 256  # sets compared with as many others at a time
SMALL = 40  # sets up to this size are indexed by one-deletion neighbourhoods
WINDOWS = Windows()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Fingerprints of the distinct shingles of ``text``, A-Z in lower case, ascending."""
    marks = word_marks((text or "").encode().lower())
    if not len(marks):
        return np.zeros(0, np.uint64)
    size = min(words, len(marks))
    return np.unique(WINDOWS.at(marks, np.arange(len(marks) - size + 1), size))


def bands(percent: int, largest: int) -> list[int]:
    """The largest set size of each band; similar sets are in the same or neighbouring bands."""
    edges = [1]
    while edges[-1] < largest:
        edges.append((edges[-1] + 1) * 100 // percent)
    return edges


def signatures(tokens: np.ndarray, edge: int, percent: int) -> tuple[np.ndarray, int]:
    """Fingerprints of the segments of a set, in the band of sets up to ``edge``, and how many may be left out."""
    differ = edge * (100 - percent) // percent
    small = edge <= SMALL
    slack = 1 + (differ + 1) // 4
    count = (differ // 2 if small else differ) + 1 + slack
    segment = ((tokens >> np.uint64(17)) % np.uint64(count)).astype(np.int64)
    own = mixed(tokens + np.uint64(edge))
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, segment, own)
    place = np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(edge)
    whole = mixed(sums + place)
    if small:
        whole = np.unique(np.concatenate([whole, mixed(sums[segment] - own + place[segment])]))
        slack = 0  # a shared neighbourhood is no longer one fingerprint of each
    return whole, slack


def indexed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``signature, slack, doc_id`` for signatures that at least two rows share.

    Of equal sets within a block of documents only the first is indexed.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("slack", pa.binary()), ("docs", pa.binary())])
    result = pa.schema([("signature", pa.int64()), ("slack", pa.int32()), ("doc_id", pa.int64())])

    def block(parts: list) -> pa.RecordBatch:
        keys = np.concatenate([keys for _, keys, _ in parts])
        sizes = [len(keys) for _, keys, _ in parts]
        docs = np.repeat(np.array([doc for doc, _, _ in parts], np.int64), sizes)
        slack = np.repeat(np.array([slack for _, _, slack in parts], np.uint32), sizes)
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        return pa.RecordBatch.from_pylist([
            {"bucket": i, "keys": keys[order[a:b]].tobytes(), "slack": slack[order[a:b]].tobytes(), "docs": docs[order[a:b]].tobytes()}
            for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a], packed)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, seen = [], 0, set()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = shingles(text, words)
                if doc_id is None or not len(tokens) or (same := (len(tokens), int(tokens.sum()))) in seen:
                    continue
                seen.add(same)
                edges = bands(percent, len(tokens))
                for edge in edges[-2:]:
                    if edge * (100 - percent) >= percent:  # smaller sets are similar only if equal
                        keys, slack = signatures(tokens, edge, percent)
                        parts.append((doc_id, keys, slack))
                        held += len(keys)
                if held > BLOCK:
                    yield block(parts)
                    parts, held, seen = [], 0, set()
        if parts:
            yield block(parts)

    def share(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys = column("keys", np.uint64)
        order, starts, run = runs(keys)
        shared = order[(np.diff(np.append(starts, len(order))) > 1)[run]]
        return pa.Table.from_arrays([pa.array(keys[shared].view(np.int64)), pa.array(column("slack", np.uint32)[shared].astype(np.int32)),
                                     pa.array(column("docs", np.int64)[shared])], schema=result)

    return (docs.mapInArrow(send, "bucket int, keys binary, slack binary, docs binary")
            .groupBy("bucket").applyInArrow(share, "signature long, slack int, doc_id long"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by similarity among ``sets``."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)[counts[columns] > 1]
    columns = (np.cumsum(counts > 1) - 1)[columns[counts[columns] > 1]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 8192):
        a, b = np.searchsorted(columns, [start, start + 8192])
        part = np.zeros((len(sets), 8192), np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(similar, True)
    first = np.arange(len(sets))
    while True:
        nearest = np.where(similar, first, len(sets)).min(axis=1)
        nearest = nearest[nearest]
        if (nearest == first).all():
            return first
        first = nearest


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when their sets of ``words``-word shingles have at least
    ``percent`` per cent in common; ``component_id`` is the smallest ``doc_id``
    reachable by links. A text with fewer words is one shingle; one without words, or
    null, has none and is its own component. Rows with equal ``doc_id`` count as
    one document with all their links; rows without one are their own; other
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("mark", pa.binary())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            marks = [np.array([tokens.sum(), mixed(tokens).sum()]).tobytes() if len(tokens) else None for tokens in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t) for t in sets], pa.int64()), pa.array(marks, pa.binary())], schema=schema)

    measured = docs.mapInArrow(measure, "doc_id long, n_shingles long, mark binary").checkpoint()
    equal = measured.where("mark IS NOT NULL AND doc_id IS NOT NULL")
    classes = (equal.join(equal.groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("class")), ["n_shingles", "mark"])
               .select("doc_id", "class").distinct())
    same = Window.partitionBy("signature")
    rarest = Window.partitionBy("class", "slack").orderBy(F.desc("sharing"), "signature")
    candidates = (
        indexed(docs, words, percent).join(classes, "doc_id").select("signature", "slack", "class").distinct()
        .withColumn("sharing", F.count("*").over(same)).where("sharing > 1")
        .withColumn("place", F.row_number().over(rarest)).where("place > slack")
        .select(F.col("class").alias("a"), F.min("class").over(same).alias("b")).where("a != b"))
    groups = components(candidates)
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"))
    dealt = (groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .select("node", "component", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .groupBy("node", "component", "part").agg(F.collect_list("other").alias("others")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(text, words).tobytes() for text in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "component", "part", "others")), sets],
                                             names=["doc_id", "component", "part", "others", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("doc_id"))
        order = np.argsort(ids)
        sets = [np.frombuffer(tokens, np.uint64) for tokens in table.column("tokens").to_pylist()]
        first = linked([sets[i] for i in order], percent)
        return pa.table({"a": ids[order], "b": ids[order][first]})

    links = (
        docs.join(dealt, F.col("doc_id") == F.col("node")).select("doc_id", "text", "component", "part", "others")
        .mapInArrow(gather, "doc_id long, component long, part int, others array<int>, tokens binary")
        .select("doc_id", "component", "part", "tokens", F.explode("others").alias("other"))
        .groupBy("component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
        .applyInArrow(compare, "a long, b long").where("a != b"))
    joined = components(links)
    return (
        measured.select("doc_id", "n_shingles")
        .join(classes, "doc_id", "left").join(joined, F.col("class") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")))
