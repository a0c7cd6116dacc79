"""Capture assembly and bar decoding against plain-Python versions, plus hand-traced cases."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from barflow.operators import decode
from barflow.plans import capture_jobs
from tests import bruteforce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root
    import os
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def _messages(path):
    return pd.read_parquet(f"{path}/messages.parquet")


def test_captures_match_bruteforce(spark, tables):
    want = bruteforce.captures(_messages(tables))
    got = {r.request_id: r.asDict() for r in capture_jobs.assemble_captures(spark, tables).collect()}
    assert got.keys() == want.keys()
    for rid, row in want.items():
        assert got[rid] == row, rid


def test_decoded_bars_match_bruteforce(spark, tables):
    caps = bruteforce.captures(_messages(tables))
    raw = [r for c in caps.values() for r in bruteforce.decode(c)]
    got = {(r.request_id, r.pos): r.asDict() for r in capture_jobs.decode_first_series(spark, tables).collect()}
    assert len(got) == len(raw)
    for r in raw:
        assert got[(r["request_id"], r["pos"])] == r
    for sticky, job in ((True, capture_jobs.fill_missing_sticky), (False, capture_jobs.fill_missing_per_cell)):
        want = {}
        by_req = {}
        for r in raw:
            by_req.setdefault(r["request_id"], []).append(r)
        for rows in by_req.values():
            for r in bruteforce.fill(rows, sticky):
                r.pop("epoch")
                want[(r["request_id"], r["pos"])] = r
        got = {(r.request_id, r.pos): r.asDict() for r in job(spark, tables).collect()}
        assert got == want


def test_frames_match_bruteforce(spark, tables):
    want = sorted(bruteforce.frames(_messages(tables)))
    got = sorted(tuple(r) for r in capture_jobs.split_frames(spark, tables).collect())
    assert got == want


# Payloads below are made up for the test, in the feed's frame format.
def _frame(obj) -> str:
    body = json.dumps(obj, separators=(",", ":"))
    return f"~m~{len(body)}~m~{body}"


def _update(values):
    return _frame({"m": "update", "p": ["cs", {"s1": {"s": [{"i": i, "v": v} for i, v in enumerate(values)]}}]})


DONE = _frame({"m": "series_completed", "p": ["cs", "s1"]})
T0 = 1609459200.0


def _capture_rows(spark, payloads, gaps=None):
    start = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    gaps = gaps or [0] * len(payloads)
    rows, t = [], start
    for seq, (p, g) in enumerate(zip(payloads, gaps)):
        t = t + dt.timedelta(seconds=g)
        rows.append((1, "EX:ABC", seq, t, p))
    return spark.createDataFrame(rows, "request_id long, symbol string, seq long, recv_ts timestamp, payload string")


def _decoded(spark, values, sticky=True):
    msgs = _capture_rows(spark, [_update(values), DONE])
    bars = decode.fill_missing_values(decode.decode_first_series(decode.assemble_captures(msgs)), sticky=sticky)
    return [tuple(r[c] for c in ("open", "high", "low", "close", "volume")) for r in bars.orderBy("pos").collect()]


def test_hand_traced_fill_cases(spark):
    assert _decoded(spark, [[T0, 10, 12, 9, 11]]) == [(10, 12, 9, 11, 0)]
    assert [r[4] for r in _decoded(spark, [[T0, 1, 1, 1, 1, 5], [T0, 1, 1, 1, 1], [T0, 1, 1, 1, 1, 7]])] == [5, 0, 0]
    assert [r[4] for r in _decoded(spark, [[T0, 1, 1, 1, 1, 5], [T0, 1, 1, 1, 1], [T0, 1, 1, 1, 1, 7]],
                                   sticky=False)] == [5, 0, 7]
    assert _decoded(spark, [[T0, 10, None, 9, 11, 5], [T0, 1, 1, 1, 1, 7]]) == [(10, 0, 9, 11, 0), (1, 1, 1, 1, 0)]
    assert _decoded(spark, [[T0, 10, 12, 9]]) == [(10, 12, 9, 0, 0)]
    assert _decoded(spark, [[T0, 10, 12, 9, 11, 5, 99]]) == [(10, 12, 9, 11, 5)]
    assert _decoded(spark, [[T0, 10, 12], [None, 1, 1, 1, 1, 1], [T0, "n/a", 1, 1, 1, 1]]) == [(0, 1, 1, 1, 0)]


def test_capture_ends_at_terminator_or_silence(spark):
    caps = decode.assemble_captures(_capture_rows(spark, [_update([[T0, 1, 1, 1, 1, 1]]), DONE, _update([])]))
    row = caps.collect()[0]
    assert (row.n_messages, row.complete) == (2, True)
    silent = _capture_rows(spark, ["a", "b", "c", "d"], gaps=[0, 3, 5, 6])
    row = decode.assemble_captures(silent).collect()[0]
    assert (row.n_messages, row.complete, row.raw) == (3, False, "a\nb\nc\n")


def test_only_first_series_and_no_series(spark):
    two = _capture_rows(spark, [_update([[T0, 1, 1, 1, 1, 1]]), _update([[T0, 2, 2, 2, 2, 2]] * 3), DONE])
    assert decode.decode_first_series(decode.assemble_captures(two)).count() == 1
    none = _capture_rows(spark, [DONE])
    assert decode.decode_first_series(decode.assemble_captures(none)).count() == 0
    assert decode.decode_quality(decode.assemble_captures(none)).collect()[0].n_elements == 0


def test_unusual_frames(spark):
    """Made-up frames: a status before the series, a member after p, blanks after colons, a time out of range."""
    frames = ['{"m":"timescale_update","p":["cs",{"s":"ok"}],"t":1704067200}',
              '{"m": "du", "p": "x"}', '{"m":1,"p":[]}',
              '{"m":"du","p":[{"s": [{"i":0,"v":[1704067200,1,2,0.5,1.5,9]},{"i":1,"v":[1e300,1,2,0.5,1.5,9]}]}]}']
    payload = "".join(f"~m~{len(frame)}~m~{frame}" for frame in frames)
    messages = spark.createDataFrame([(1, "A:B", 0, None, payload)],
                                     "request_id long, symbol string, seq long, recv_ts timestamp, payload string")
    got = [(row.frame_pos, row.method, row.params) for row in decode.split_frames(messages).orderBy("frame_pos").collect()]
    assert got[:2] == [(0, "timescale_update", '["cs",{"s":"ok"}]'), (1, "du", '"x"')] and len(got) == 3
    bars = decode.decode_first_series(decode.assemble_captures(messages)).collect()
    assert [(bar.pos, bar.open, bar.volume) for bar in bars] == [(0, 1.0, 9.0)]


def test_params_are_compact_and_end_with_p(spark):
    """Made-up frames with blanks, and with members after p."""
    cases = {'{"m":"x","p":[1,2],"q":{"z":1}}': "[1,2]", '{"m": "x", "p": [1, {"b": "a  b", "a": 1.50}]}': '[1,{"b":"a  b","a":1.50}]',
             '{"m":"x","p":{"b":1,"a":[]},"t":5}': '{"b":1,"a":[]}', '{"m":"x"}': None}
    payload = "".join(f"~m~{len(frame)}~m~{frame}" for frame in cases)
    messages = spark.createDataFrame([(1, "A:B", 0, None, payload)],
                                     "request_id long, symbol string, seq long, recv_ts timestamp, payload string")
    assert [row.params for row in decode.split_frames(messages).orderBy("frame_pos").collect()] == list(cases.values())
