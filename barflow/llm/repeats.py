"""Finding equal fingerprints across all documents.

The repeat operators fingerprint many places of every text. One row per
fingerprint would cost more than the texts, so a task packs the fingerprints
of a block of documents into one row per bucket. Spark shuffles the buckets;
each is sorted with NumPy, neighbours are compared, and what was found goes
back to the documents. Within a block only the first document with a
fingerprint sends it, so a passage that a third of all documents share reaches
its bucket once per block. Packed rows name their documents themselves, so a
task that is run again after a lost executor changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATED, EARLIER, EARLIER_DOC, OTHER_DOC = 1, 2, 4, 8
BLOCK = 1 << 21
PACKED = "docs binary, counts binary, places binary, bits binary"

# An entry is a place of a document: (document index, position, fingerprint).
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class Windows:
    """Fingerprints of all windows of a sequence, from one running sum.

    Polynomial hashes modulo 2**64 with an odd base, so that the sum before a
    window can be divided out; the result is mixed.
    """

    BASE = 0x9E3779B97F4A7C15
    PART = 1 << 20
    BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def table(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.powers) < size:
            factors = np.full((2, 2 * size), [[self.BASE], [pow(self.BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            self.powers, self.inverses = np.multiply.accumulate(factors, axis=1)
        return self.powers, self.inverses

    def at(self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Fingerprints of ``values[start:start + length]``; ``starts`` ascend."""
        if len(values) > 2 * self.PART and len(starts):  # long sequences in parts, for bounded memory
            cuts = np.searchsorted(starts, np.arange(0, len(values), self.PART)).tolist() + [len(starts)]
            span = lambda a, b: lengths if np.isscalar(lengths) else lengths[a:b]
            longest = int(np.max(lengths))
            return np.concatenate([
                self.part(values[i * self.PART:(i + 1) * self.PART + longest], starts[a:b] - i * self.PART, span(a, b))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])
        return self.part(values, starts, lengths)

    def part(self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        powers, inverses = self.table(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=sums[1:])
        return mixed((sums[starts + lengths] - sums[starts]) * inverses[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(31))


def squeezed(values: np.ndarray, width: int) -> bytes:
    """Small integers by byte planes, which shuffle compression shrinks well."""
    return np.ascontiguousarray(values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T).tobytes()


def unsqueezed(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def pack(doc_ids: np.ndarray, positions: np.ndarray, flags: np.ndarray) -> dict[str, bytes]:
    """Places of documents; those of one document are together, and ascend but where a repeated row begins again."""
    first = np.flatnonzero(np.concatenate([[True], doc_ids[1:] != doc_ids[:-1]])) if len(doc_ids) else np.zeros(0, np.int64)
    steps = np.diff(positions, prepend=0)
    steps[first] = positions[first]
    return {"docs": squeezed(np.diff(doc_ids[first], prepend=0), 8), "counts": squeezed(np.diff(np.append(first, len(doc_ids))), 4),
            "places": squeezed(steps, 4), "bits": flags.astype(np.uint8).tobytes()}


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, counts, steps = np.cumsum(unsqueezed(row["docs"], 8)), unsqueezed(row["counts"], 4), unsqueezed(row["places"], 4)
    sums = np.cumsum(steps)
    first = np.cumsum(counts) - counts
    positions = (sums - np.repeat(sums[first] - steps[first], counts)) & 0xFFFFFFFF  # a step back was stored modulo 2**32
    return np.repeat(docs, counts), positions, np.frombuffer(row["bits"], np.uint8)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of ``keys``, where each run of equal keys starts, and the run of each sorted key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def blocks(ids: np.ndarray, entries: Entries, buckets: int, width: int, known: list[np.ndarray]) -> Iterator[dict]:
    """Packed rows of one block of documents: fingerprints by bucket, and places that are settled."""
    doc, position, key = entries
    origin = uuid.uuid4().int >> 65
    if known:
        at = ids[known[0]] % buckets
        for bucket in np.unique(at):
            these = at == bucket
            yield {"bucket": int(bucket), "origin": origin, "keys": None, **pack(ids[known[0][these]], known[1][these], known[2][these])}
    if not len(key):
        return
    order, starts, run = runs(key)
    ordered = ids[doc[order]]  # rows that repeat a doc_id are one document
    later = ordered != ordered[starts][run]
    shared = np.logical_or.reduceat(later, starts)[run]
    settled, flags = np.zeros(len(key), bool), np.zeros(len(key), np.uint8)
    settled[order], flags[order] = later, np.where(later, REPEATED | EARLIER | EARLIER_DOC | OTHER_DOC, shared)
    bucket = (key % np.uint64(buckets)).astype(np.int32)
    short = (key // np.uint64(buckets)).astype(f"<u{width}")
    order = np.lexsort((settled, bucket))
    group = bucket[order] * 2 + settled[order]
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    for a, b in zip(edges[:-1], edges[1:]):
        these = order[a:b]
        yield {"bucket": int(group[a] >> 1), "origin": origin, "keys": None if group[a] & 1 else short[these].tobytes(),
               **pack(ids[doc[these]], position[these], flags[these])}


def compared(rows: list[dict], width: int, wanted: int) -> Iterator[dict]:
    """Sorts the fingerprints of one bucket and says of each place what equals it."""
    yield from ({k: row[k] for k in ("origin", "docs", "counts", "places", "bits")} for row in rows if row["keys"] is None)
    rows = [row for row in rows if row["keys"] is not None]
    if not rows:
        return
    docs, positions, flags = map(np.concatenate, zip(*map(unpack, rows)))
    order, starts, run = runs(np.concatenate([np.frombuffer(row["keys"], f"<u{width}") for row in rows]))
    doc, position = docs[order], positions[order]
    first_doc = np.minimum.reduceat(doc, starts)[run]
    first = np.minimum.reduceat(np.where(doc == first_doc, position, 1 << 40), starts)[run]
    shared = np.maximum.reduceat(flags[order], starts)[run] > 0
    others = shared | (np.maximum.reduceat(doc, starts)[run] != first_doc)
    size = np.diff(np.append(starts, len(order)))[run]
    bits = np.zeros(len(order), np.uint8)
    bits[order] = (REPEATED * (shared | (size > 1)) | EARLIER * ((doc != first_doc) | (position != first))
                   | EARLIER_DOC * (doc != first_doc) | OTHER_DOC * others)
    ends = np.cumsum([len(row["bits"]) for row in rows])
    for row, a, b in zip(rows, [0, *ends[:-1]], ends):
        these = a + np.flatnonzero(bits[a:b] & wanted)
        if len(these):
            yield {"origin": row["origin"], **pack(docs[these], positions[these], bits[these])}


def find(docs: DataFrame, fingerprints: Callable[[dict], tuple], wanted: int, width: int = 8) -> DataFrame:
    """Which places of ``docs`` share their fingerprint with another place.

    ``fingerprints`` takes a row and returns ascending positions, their 64-bit
    fingerprints, and None or (positions, bits) of places that are settled already and
    passed on. Returns ``found_in`` (the ``doc_id``) and ``found``, a list of packed
    ``positions`` (int32) and ``bits`` (what equals the place: see the constants),
    for places with any of the ``wanted`` bits. ``width`` is the number of bytes of a
    fingerprint that are compared, besides those that choose its bucket.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = pa.schema([("bucket", pa.int32()), ("origin", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()),
                        ("counts", pa.binary()), ("places", pa.binary()), ("bits", pa.binary())])
    answered = pa.schema([packed.field(name) for name in ("origin", "docs", "counts", "places", "bits")])
    result = pa.schema([("doc_id", pa.int64()), ("positions", pa.binary()), ("bits", pa.binary())])

    def block(parts: list) -> Iterator[pa.RecordBatch]:
        parts.sort(key=lambda part: part[0])
        ids = np.array([part[0] for part in parts], np.int64)
        index = lambda sizes: np.repeat(np.arange(len(parts)), sizes)
        entries = (index([len(p[1]) for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64),
                   np.concatenate([p[2] for p in parts]).astype(np.uint64))
        settled = [(i, *part[3]) for i, part in enumerate(parts) if part[3] is not None]
        known = [np.concatenate(column) for column in zip(*((np.full(len(at), i), at, bits) for i, at, bits in settled))]
        for row in blocks(ids, entries, buckets, width, known):
            yield pa.RecordBatch.from_pylist([row], packed)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["doc_id"] is None:
                    continue
                positions, keys, known = fingerprints(row)
                if len(positions) or known is not None:
                    parts.append((row["doc_id"], positions, keys, known))
                    held += len(positions)
                if held > BLOCK:
                    yield from block(parts)
                    parts, held = [], 0
        if parts:
            yield from block(parts)

    def compare(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(compared(table.to_pylist(), width, wanted)), answered)

    def by_document(table: pa.Table) -> pa.Table:
        docs, positions, bits = map(np.concatenate, zip(*map(unpack, table.to_pylist())))
        order = np.lexsort((positions, docs))
        docs, positions, bits = docs[order], positions[order].astype(np.int32), bits[order]
        edges = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1], [True]]))
        return pa.Table.from_pydict({
            "doc_id": docs[edges[:-1]], "positions": [positions[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])],
            "bits": [bits[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]}, result)

    return (
        docs.mapInArrow(send, f"bucket int, origin long, keys binary, {PACKED}")
        .groupBy("bucket").applyInArrow(compare, f"origin long, {PACKED}")
        .groupBy("origin").applyInArrow(by_document, "doc_id long, positions binary, bits binary")
        .groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_list(F.struct("positions", "bits")).alias("found")))


def places(found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and bits of one document, ascending."""
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    positions = np.concatenate([np.frombuffer(part["positions"], np.int32) for part in found]).astype(np.int64)
    bits = np.concatenate([np.frombuffer(part["bits"], np.uint8) for part in found])
    order = np.argsort(positions, kind="stable")
    return positions[order], bits[order]


def with_found(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the places found in each, null where none were."""
    return docs.join(found, F.col("doc_id") == F.col("found_in"), "left").drop("found_in")


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``size`` places lie in any ``[start, start + length)``."""
    steps = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(starts + lengths, minlength=size + 1)[:size + 1]
    return np.cumsum(steps)[:size] > 0
