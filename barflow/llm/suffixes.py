"""Suffix-array dedup: bytes in strings that also start somewhere else.

A suffix array would bring equal prefixes together by sorting all suffixes.
Only prefixes of the asked length matter here, so the difference-cover scheme
for building one is cut down to them:

1. Sample the suffixes whose position modulo a period is in a difference cover. Any
   two copies of a string have a sampled suffix at the same offset within the
   first period. Sort the samples by what must still be equal from there.
2. Samples that tie with a neighbour get longer names, which also cover
   the rest of a period before them. Where these tie too, all the suffixes between
   are known to repeat.
3. Merge in the remaining suffixes around tied samples, sort them by
   their prefix of the asked length, and compare neighbours. Of places known to
   repeat only the first copy takes part, to be found by the others.

Prefixes are sorted by 64-bit fingerprints, since only equality matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.repeats import EARLIER, REPEATED, Windows, covered, find, places, with_found
from barflow.session import shared_dir

# Difference covers by period: modulo it, every residue is the difference of two members.
COVERS = {
    273: np.array([1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256]),
    133: np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109]),
}
COMPARED = 128  # least bytes by which samples are compared, so that few tie by chance
AROUND = 16
WINDOWS = Windows()


def byte_windows(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    return WINDOWS.at(Windows.BYTES[np.frombuffer(text, np.uint8)], starts, length)


def period_for(length: int) -> int:
    """The longest period, so the fewest samples, that suits strings of ``length`` bytes."""
    fitting = [period for period in COVERS if length - period + 1 >= COMPARED]
    if not fitting:
        raise ValueError(f"strings of at least {min(COVERS) + COMPARED - 1} bytes are needed")
    return max(fitting)


def samples(count: int, period: int) -> np.ndarray:
    """Sampled positions below ``count``."""
    all_samples = (np.arange(0, count + period, period)[:, None] + COVERS[period]).ravel()
    return all_samples[:np.searchsorted(all_samples, count)]


def repeated_bytes(docs: DataFrame, length: int) -> DataFrame:
    """Places from which bytes repeat: starts of repeated strings, and samples with ``AROUND`` set."""
    period = period_for(length)

    def sampled(row: dict) -> tuple:
        text = (row["text"] or "").encode()
        if len(text) < length:
            return (), (), None
        starts = samples(len(text) - (length - period), period)
        return starts, byte_windows(text, starts, length - period + 1), None

    def longer(row: dict) -> tuple:
        if not row["found"]:
            return (), (), None
        text, (ties, _) = row["text"].encode(), places(row["found"])
        ties = ties[(ties >= period - 1) & (ties + length <= len(text))]
        return ties, byte_windows(text, ties - (period - 1), length + period - 1), None

    def remaining(row: dict) -> tuple:
        if not row["found"]:
            return (), (), None
        text, (ties, _), (known, bits) = row["text"].encode(), places(row["found"]), places(row["known"])
        count = len(text) - length + 1
        near = lambda at: covered(len(text), np.maximum(at - (period - 1), 0), at - np.maximum(at - (period - 1), 0) + 1)[:count]
        starts = np.flatnonzero(near(ties) & ~near(known[bits & EARLIER > 0]))
        return starts, byte_windows(text, starts, length), (known, AROUND | bits & EARLIER)

    shared_dir(docs.sparkSession)
    tied = find(docs, sampled, REPEATED, width=4).checkpoint()
    known = find(with_found(docs, tied), longer, REPEATED)
    both = with_found(with_found(docs, tied).withColumnRenamed("found", "tied"), known).select(
        "doc_id", "text", F.col("tied").alias("found"), F.col("found").alias("known"))
    return find(both, remaining, REPEATED)


def whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """``gone`` with every character of ``text`` that loses a byte losing all of them."""
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(gone))))


def drop_repeated_bytes(docs: DataFrame, min_bytes: int = 400, keep_first: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without repeated strings.

    Every byte goes that is covered by a string of ``min_bytes`` bytes which
    also starts anywhere else, in the same document or another. Strings never
    cross documents and are judged on the input, so all copies go. ``n_spans``
    counts the removed runs and ``kept`` is binary, since a run may cut a
    character. With ``keep_first``, the copy in the smallest ``doc_id``, there the first one, stays, and
    characters go whole. Null texts count as empty; rows with equal ``doc_id`` are copies of
    each other; rows without one are kept whole; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    period = period_for(min_bytes)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "found"))):
                text = kept = (text or "").encode()
                spans = 0
                if found:
                    at, bits = places(found)
                    if keep_first:
                        at, bits = at[bits & EARLIER > 0], bits[bits & EARLIER > 0]
                    around = bits & AROUND > 0
                    gone = covered(len(text), np.concatenate([at[~around], at[around] - (period - 1)]),
                                   np.where(np.arange(len(at)) < (~around).sum(), min_bytes, min_bytes + period - 1))
                    gone = whole_characters(text, gone) if keep_first else gone
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append({"doc_id": doc_id, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return with_found(docs, repeated_bytes(docs, min_bytes)).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
