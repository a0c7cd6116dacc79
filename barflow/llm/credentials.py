"""Secret scans: credentials in texts, found whole or linked from their parts.

Some strings give themselves away: an access key, a long hexadecimal number, a
value assigned to a name like ``password``. Others mean nothing alone, such as
an account name, an address or a random-looking word. Those are reported only
where the part that completes them stands close by in the same scope, a stretch
of text without a blank line. The parts of a scope are joined by position, in
order, so long texts cost no more per part than short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

NEAR = 300  # characters between parts of one credential

# Kinds in the order in which spans with equal starts are listed. Each has its pattern, the least
# length of what counts (of the last group, if there is one), and whether it is the secret part.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6, True),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, False),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24, True),
}
WEAK = {
    "account": (re.compile(r"""(?<![A-Za-z0-9])(?:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]+""", re.I | re.A), 8, False),
    "random": (re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}", re.A), 32, True),
    "endpoint": (re.compile(r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s\"'<>]+"), 10, False),
}
KINDS = [*STRONG, *WEAK]
BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("credential", pa.int32())]))


def parts_in(text: str, kinds: dict) -> list[tuple[int, int, int, bool]]:
    """``(start, order of the kind, end, is secret)`` of every part, leftmost first within a kind."""
    return [(m.start(), KINDS.index(kind), m.end(), secret) for kind, (pattern, least, secret) in kinds.items()
            for m in pattern.finditer(text) if len(m[pattern.groups]) >= least]


def completed(parts: np.ndarray, others: np.ndarray, scopes: np.ndarray, near: int) -> np.ndarray:
    """Whether each of ``parts`` has one of ``others`` in its scope at most ``near`` characters away.

    Both hold starts and ends as rows, by start; ``scopes`` are the positions where scopes end.
    """
    if not len(others):
        return np.zeros(len(parts), bool)
    reach = np.maximum.accumulate(others[:, 1])
    after = np.searchsorted(others[:, 0], parts[:, 0])
    scope = lambda starts: np.searchsorted(scopes, starts, side="right")
    before, behind = np.maximum(after - 1, 0), np.minimum(after, len(others) - 1)
    follows = (after > 0) & (scope(others[before, 0]) == scope(parts[:, 0])) & (parts[:, 0] - reach[before] <= near)
    leads = (after < len(others)) & (scope(others[behind, 0]) == scope(parts[:, 0])) & (others[behind, 0] - parts[:, 1] <= near)
    return follows | leads


def secrets_in(text: str, near: int = NEAR) -> list[dict]:
    """The spans of ``text`` by start: ``kind, start, end`` and the number of their credential.

    Weak parts inside strong ones say nothing new and are left out.
    """
    found = sorted(parts_in(text, STRONG))
    weak = sorted(parts_in(text, WEAK))
    if not found and len(weak) < 2:
        return []
    scopes = np.array([m.start() for m in BLANK_LINE.finditer(text)], np.int64)
    ends = np.maximum.accumulate([end for _, _, end, _ in found] or [0])
    starts = np.array([part[0] for part in found], np.int64)

    def is_new(part: tuple) -> bool:
        before = int(np.searchsorted(starts, part[2]))  # strong parts that start before this one ends
        return before == 0 or ends[before - 1] <= part[0]

    weak = [part for part in weak if is_new(part)]
    everything = sorted(found + weak)
    for secret in (False, True):
        mine = [part for part in weak if part[3] == secret]
        if mine:
            spans = lambda parts: np.array([(part[0], part[2]) for part in parts], np.int64).reshape(-1, 2)
            whole = completed(spans(mine), spans([part for part in everything if part[3] != secret]), scopes, near)
            found += [part for part, linked in zip(mine, whole) if linked]
    spans, credential, reach, scope = [], -1, -near - 1, -1
    for start, kind, end, _ in sorted(found):
        inside = int(np.searchsorted(scopes, start, side="right"))
        if inside != scope or start - reach > near:
            credential, reach = credential + 1, end
        scope, reach = inside, max(reach, end)
        spans.append({"kind": KINDS[kind], "start": start, "end": end, "credential": credential})
    return spans


def find_secrets(docs: DataFrame, near: int = NEAR) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; each span is ``kind, start, end, credential``.

    Positions count code points and ends are exclusive. Spans with the same
    ``credential`` stand close together and are likely parts of one. Null and
    empty texts have no spans, repeated rows are read one by one, and other columns
    are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [secrets_in(text.as_py() or "", near) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, credential: int>>"
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(scan, schema)
