"""Substring dedup: word passages that an earlier document has already.

Level-wise doubling: short windows are looked up first, and only windows that
repeat at one length are extended to twice that length, until none is left or
the asked length is reached. Coverage by longer windows is coverage by those of
the asked length, so the doubling ends there. On the short levels a passage is
represented by the window with the smallest fingerprint inside it, which is
the same one wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.repeats import EARLIER_DOC, OTHER_DOC, Windows, covered, find, mixed, places, with_found

SHORTEST = 6
WINDOWS = Windows()


def levels(length: int) -> list[int]:
    """Window lengths, each at most twice (and one) the one before, up to ``length``."""
    found = [length]
    while found[0] > 2 * SHORTEST:
        found.insert(0, found[0] // 2)
    return found


def word_marks(text: bytes) -> np.ndarray:
    """A fingerprint of every word; words are split as ``bytes.split`` does."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    return mixed(WINDOWS.at(Windows.BYTES[data], starts, ends - starts) + (ends - starts).astype(np.uint64))


def chosen(marks: np.ndarray, length: int, asked: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``asked`` words the place of its representative of ``length`` words, and all fingerprints."""
    keys = WINDOWS.at(marks, np.arange(len(marks) - length + 1), length)
    inner = np.lib.stride_tricks.sliding_window_view(keys, asked - length + 1)
    return np.arange(len(inner)) + inner.argmin(axis=1), keys


def repeated_windows(docs: DataFrame, asked: int) -> DataFrame:
    """Starts of windows of ``asked`` words that a document with a smaller ``doc_id`` has too."""
    found, before = None, None
    for length in levels(asked):
        def fingerprints(row: dict, length: int = length, before: int | None = before) -> tuple:
            marks = word_marks((row["text"] or "").encode()) if before is None or row["found"] else ()
            if len(marks) < asked:
                return (), (), None
            picks, keys = chosen(marks, length, asked)
            if before is not None:
                alive = np.zeros(len(marks), bool)
                alive[places(row["found"])[0]] = True
                picks = picks[alive[chosen(marks, before, asked)[0]]]
            picks = np.unique(picks)
            return picks, keys[picks], None

        last = length == asked
        found = find(docs if before is None else with_found(docs, found), fingerprints,
                     EARLIER_DOC if last else OTHER_DOC, width=8 if last else 4)
        before = length
    return found


def drop_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: the words of each text outside repeated passages.

    A word goes if a window of ``min_words`` words around it also starts in a
    document with a smaller ``doc_id``. All windows are judged on the input.
    ``kept`` joins the remaining words by one space. Null and short texts lose
    nothing; rows with equal ``doc_id`` do not count as each other's copies; rows
    without one are kept whole; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "found"))):
                words = (text or "").encode().split()
                n = len(words)
                if found:
                    gone = covered(n, places(found)[0], min_words)
                    words = [word for word, drop in zip(words, gone.tolist()) if not drop]
                rows.append({"doc_id": doc_id, "n_words": n, "n_removed": n - len(words), "kept": b" ".join(words).decode()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return with_found(docs, repeated_windows(docs, min_words)).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
