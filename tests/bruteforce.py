"""Plain-Python versions of the decoding rules, row by row, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

EPOCH = dt.datetime(1970, 1, 1)
OHLCV = ["open", "high", "low", "close", "volume"]


def _utc(ts) -> dt.datetime:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def captures(messages: pd.DataFrame) -> dict[int, dict]:
    msgs = messages.drop_duplicates(["request_id", "seq"]).sort_values(["request_id", "seq"])
    out = {}
    for rid, group in msgs.groupby("request_id"):
        kept, complete, prev = [], False, None
        for row in group.itertuples(index=False):
            if prev is not None and (_utc(row.recv_ts) - _utc(prev)).total_seconds() > 5:
                break
            kept.append(row)
            prev = row.recv_ts
            if "series_completed" in row.payload:
                complete = True
                break
        out[rid] = {"request_id": rid, "symbol": kept[0].symbol,
                    "raw": "".join(r.payload + "\n" for r in kept),
                    "n_messages": len(kept), "complete": complete}
    return out


def _number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def series(raw: str):
    found = re.search(r'"s"\s*:\s*\[', raw)
    if not found:
        return None
    try:
        arr, _ = json.JSONDecoder().raw_decode(raw[found.end() - 1:])
    except ValueError:
        return None
    return arr if isinstance(arr, list) else None


def decode(capture: dict) -> list[dict]:
    arr = series(capture["raw"]) or []
    rows = []
    for pos, el in enumerate(arr):
        v = el.get("v") if isinstance(el, dict) else None
        if not isinstance(v, list) or len(v) < 4:
            continue
        epoch = _number(v[0])
        if epoch is None:
            continue
        cells = [_number(v[k]) if k < len(v) else None for k in range(1, 6)]
        rows.append({"request_id": capture["request_id"], "pos": pos, "symbol": capture["symbol"],
                     "epoch": epoch, "datetime": EPOCH + dt.timedelta(microseconds=round(epoch * 1e6)),
                     **dict(zip(OHLCV, cells))})
    return rows


def fill(rows: list[dict], sticky: bool) -> list[dict]:
    out, flag = [], False
    for r in sorted(rows, key=lambda r: r["pos"]):
        missing = any(r[c] is None for c in OHLCV)
        flag = flag or missing
        new = dict(r)
        for c in OHLCV:
            new[c] = 0.0 if new[c] is None else new[c]
        if sticky and flag:
            new["volume"] = 0.0
        out.append(new)
    return out


def search_hits(responses: pd.DataFrame) -> list[tuple]:
    rows = []
    for r in responses.itertuples(index=False):
        body = r.body.replace("<em>", "").replace("</em>", "")
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        if not isinstance(parsed, list) or not all(isinstance(h, dict) for h in parsed):
            continue
        for pos, hit in enumerate(parsed):
            rows.append((r.response_id, pos) + tuple(
                None if hit.get(k) is None else str(hit.get(k))
                for k in ("symbol", "description", "type", "exchange", "currency_code")))
    return rows


def frames(messages: pd.DataFrame) -> list[tuple]:
    rows = []
    for r in messages.drop_duplicates(["request_id", "seq"]).itertuples(index=False):
        bodies = re.split(r"~m~[0-9]+~m~", r.payload)[1:]
        for pos, body in enumerate(bodies):
            try:
                obj = json.loads(body)
            except ValueError:
                continue
            if not isinstance(obj, dict) or not isinstance(obj.get("m"), str):
                continue
            params = json.dumps(obj["p"], separators=(",", ":"), ensure_ascii=False) if "p" in obj else None
            rows.append((r.request_id, r.seq, pos, obj["m"], params))
    return rows
