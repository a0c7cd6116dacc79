"""Decoding captured chart-feed traffic into bars.

A history request's response arrives as socket reads (``messages``), each a
run of frames ``~m~<length>~m~<json>``. The reads of one request are joined
into a capture that ends at the ``series_completed`` message or at a silence
of more than five seconds; the first bar series in the capture is decoded
into OHLCV rows.

Everything is built from Spark's JSON, regex and window functions. Windows
and groupings are keyed by ``request_id``: one response is bounded by its
requested bar count, so no key grows with the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.times import epoch_to_utc
from barflow.schemas import OHLCV

FRAME_MARKER = r"~m~[0-9]+~m~"
TERMINATOR = "series_completed"
TIMEOUT_SECONDS = 5
# The series of bars: the first JSON array that is the value of a member "s".
_SERIES_START = r'(?s)"s"\s*:\s*(\[.*)'
# An empty array, or an array of objects up to the first "}]".
_SERIES_ARRAY = r"^(\[\s*\]|\[\s*\{.*?\}\s*\])"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_OR_BLANKS = rf"({_STRING})|\s+"
# The text of p after m, up to the end of the frame or to further members with plain values.
_PARAMS = (rf'(?s)^\{{\s*"m"\s*:\s*{_STRING}\s*,\s*"p"\s*:\s*(.*?)'
           rf'(?:\s*,\s*{_STRING}\s*:\s*(?:{_STRING}|[^\s,"\[\]{{}}]+))*\s*\}}$')
ELEMENT_SCHEMA = "array<struct<i:long,v:array<string>>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(request_id, seq)``; repeated rows are exact copies.

    ``distinct`` keeps the de-duplication hash-based (no sort of the payloads).
    """
    return messages.distinct()


def split_frames(messages: DataFrame) -> DataFrame:
    """One row per framed JSON message: ``request_id, seq, frame_pos, method, params``.

    ``frame_pos`` counts all frames of the payload (heartbeats included);
    frames whose body is not a JSON object with a string member ``m`` give no
    row. ``params`` is the JSON text of ``p`` without blanks (null when absent), as sent for the
    feed's own member order, else written anew.
    """
    pieces = dedupe_messages(messages).select(
        "request_id", "seq", F.posexplode(F.split(F.col("payload"), FRAME_MARKER)).alias("_pos", "body"))
    frames = pieces.filter(F.col("_pos") >= 1).withColumn("frame_pos", (F.col("_pos") - 1).cast("int"))
    body = F.trim(F.col("body"))
    parsed = F.from_json(body, "struct<m:string,p:string>", _STRICT_JSON)
    kind = lambda path: F.schema_of_variant(F.variant_get("_json", path, "variant"))
    written_again = F.when(kind("$.p") == "STRING", F.to_json(F.variant_get("_json", "$.p", "variant"))).otherwise(F.col("_parsed")["p"])
    sent = F.regexp_extract(body, _PARAMS, 1)
    as_sent = F.when(sent.rlike(r"\s"), F.regexp_replace(sent, _STRING_OR_BLANKS, "$1")).otherwise(sent)
    # The text can run into later members that hold objects; then it is no JSON value.
    params = (F.when(F.col("_parsed")["p"].isNull(), F.lit(None).cast("string"))
              .when((sent != "") & F.try_parse_json(F.concat(F.lit("["), sent, F.lit("]"))).isNotNull(), as_sent).otherwise(written_again))
    return (frames.withColumn("_parsed", parsed).withColumn("_json", F.try_parse_json(body))
            .filter(body.startswith("{") & (kind("$.m") == "STRING"))
            .select("request_id", "seq", "frame_pos", F.col("_parsed")["m"].alias("method"), params.alias("params")))


def cut_captures(messages: DataFrame, terminator: str = TERMINATOR, timeout_s: float = TIMEOUT_SECONDS) -> DataFrame:
    """:func:`assemble_captures`, and what tells whether a capture can still grow.

    ``closed`` says that the terminator or a silence ended it, ``gapless`` that no read
    is missing up to there (``seq`` counts from 0), and ``last_recv_ts`` when its last read came.
    """
    # One grouping removes the copies, orders the reads and cuts them, so payloads move once.
    reads = messages.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "recv_ts", "symbol", "payload"))).alias("_all"))
    before = lambda name, i: F.get(name, i - 1)
    once = reads.select("request_id", F.filter(
        "_all", lambda r, i: (i == 0) | (r["seq"] != before("_all", i)["seq"])).alias("_reads"))
    ends = F.transform("_reads", lambda r: r["payload"].contains(terminator))
    waits = F.transform("_reads", lambda r, i: F.unix_micros(r["recv_ts"]) - F.unix_micros(before("_reads", i)["recv_ts"])
                        > int(timeout_s * 1_000_000))
    found = once.select("request_id", "_reads", F.array_position(ends, True).alias("_end"),
                        F.array_position(waits, True).alias("_late"))
    complete = (F.col("_end") > 0) & ((F.col("_late") == 0) | (F.col("_end") < F.col("_late")))
    length = F.when(complete, F.col("_end")).when(F.col("_late") > 0, F.col("_late") - 1).otherwise(F.size("_reads"))
    kept = found.select("request_id", F.slice("_reads", F.lit(1), length.cast("int")).alias("_kept"),
                        complete.alias("complete"), (complete | (F.col("_late") > 0)).alias("closed"))
    raw = F.concat_ws("", F.transform("_kept", lambda r: F.concat(r["payload"], F.lit("\n"))))
    last = F.element_at("_kept", -1)
    return kept.select(
        "request_id", F.col("_kept")[0]["symbol"].alias("symbol"), raw.alias("raw"), F.size("_kept").alias("n_messages"),
        "complete", "closed", (last["seq"] == F.size("_kept") - 1).alias("gapless"), last["recv_ts"].alias("last_recv_ts"))


def assemble_captures(messages: DataFrame, terminator: str = TERMINATOR,
                      timeout_s: float = TIMEOUT_SECONDS) -> DataFrame:
    """Join each request's reads into one capture.

    Per request in ``seq`` order, the capture ends at the first message whose
    payload contains ``terminator`` (kept), or just before a message that
    follows a gap of more than ``timeout_s`` seconds in ``recv_ts`` (a gap of
    exactly ``timeout_s`` does not end it). Rows that repeat a ``seq`` are copies. Returns
    ``request_id, symbol, raw, n_messages, complete``; ``raw`` is the kept payloads each
    followed by a newline.
    """
    return cut_captures(messages, terminator, timeout_s).select("request_id", "symbol", "raw", "n_messages", "complete")


def first_series_text(raw):
    """Text of the first JSON array after ``"s":`` in ``raw``; null when there is none.

    Members ``"s"`` with another kind of value, such as a status text, are passed over.
    """
    text = F.regexp_extract(F.regexp_extract(raw, _SERIES_START, 1), _SERIES_ARRAY, 1)
    return F.when(text != "", text)


def series_elements(captures: DataFrame, keep=("request_id", "symbol")) -> DataFrame:
    """Every element of each capture's first series: ``keep``, ``pos`` and the value list ``v``."""
    parsed = F.from_json(first_series_text(F.col("raw")), ELEMENT_SCHEMA, _STRICT_JSON)
    return captures.select(*keep, F.posexplode(parsed).alias("pos", "_el")).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("_el")["v"].alias("v"))


def _cell(v, k: int):
    return F.get(v, F.lit(k)).try_cast("double")


def decode_first_series(captures: DataFrame) -> DataFrame:
    """Raw bars of each capture's first series, before any filling.

    One row per element that has a numeric time within range and at least four values:
    ``request_id, pos, symbol, epoch, datetime`` (UTC wall-clock) and the five
    values, null where a cell is missing, null or not a number. Values past
    the sixth are ignored; a capture with no series gives no rows.
    """
    els = series_elements(captures)
    v = F.col("v")
    out = els.select(
        "request_id", "pos", "symbol", _cell(v, 0).alias("epoch"),
        *[_cell(v, k + 1).alias(name) for k, name in enumerate(OHLCV)],
        F.size(v).alias("_n"))
    out = out.filter(v_ok(out)).drop("_n")
    return out.select("request_id", "pos", "symbol", "epoch",
                      epoch_to_utc(F.col("epoch")).alias("datetime"), *OHLCV).filter(F.col("datetime").isNotNull())


def v_ok(df: DataFrame):
    return F.col("epoch").isNotNull() & (F.col("_n") >= 4) & ~F.isnan("epoch")


def fill_missing_values(bars: DataFrame, key: str = "request_id", order: str = "pos",
                        sticky: bool = True) -> DataFrame:
    """Unreadable values become 0.0.

    With ``sticky`` (the download client's behaviour) the first bar of a
    request with any unreadable value also zeroes the volume of itself and
    every later bar of that request.
    """
    any_missing = F.lit(False)
    for c in OHLCV:
        any_missing = any_missing | F.col(c).isNull()
    out = bars
    if sticky:
        upto = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("_flag", F.bool_or(any_missing).over(upto))
    for c in OHLCV:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    if sticky:
        out = out.withColumn("volume", F.when(F.col("_flag"), F.lit(0.0)).otherwise(F.col("volume"))).drop("_flag")
    return out


def decode_history(messages: DataFrame) -> DataFrame:
    """Bars of every captured request with the client's fill rules.

    ``request_id, pos, datetime, symbol, open, high, low, close, volume``.
    """
    return capture_bars(assemble_captures(messages))


def capture_bars(captures: DataFrame) -> DataFrame:
    """:func:`decode_history` of captures that are assembled already."""
    bars = fill_missing_values(decode_first_series(captures), sticky=True)
    return bars.select("request_id", "pos", "datetime", "symbol", *OHLCV)


def capture_status(captures: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Per symbol: captures, completed, timed out, and captures that gave no bar."""
    per_request = raw_bars.groupBy("request_id").agg(F.count(F.lit(1)).alias("_bars"))
    joined = captures.join(per_request, "request_id", "left")
    return joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("complete"), 1)).alias("n_complete"),
        F.count(F.when(~F.col("complete"), 1)).alias("n_incomplete"),
        F.count(F.when(F.col("_bars").isNull(), 1)).alias("n_without_bars"))


def decode_quality(captures: DataFrame) -> DataFrame:
    """Per capture: series elements, decoded bars, dropped, filled, zero volume."""
    els = series_elements(captures, keep=("request_id",)).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_elements"))
    raw = decode_first_series(captures)
    any_missing = F.lit(False)
    for c in OHLCV:
        any_missing = any_missing | F.col(c).isNull()
    filled = fill_missing_values(raw.withColumn("_missing", any_missing), sticky=True)
    per_bar = filled.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_bars"),
        F.count(F.when(F.col("_missing"), 1)).alias("_filled"),
        F.count(F.when(F.col("volume") == 0.0, 1)).alias("_zero"))
    out = captures.select("request_id").join(els, "request_id", "left").join(per_bar, "request_id", "left")
    n_el = F.coalesce(F.col("_elements"), F.lit(0))
    n_bars = F.coalesce(F.col("_bars"), F.lit(0))
    return out.select(
        "request_id", n_el.cast("int").alias("n_elements"), n_bars.cast("int").alias("n_bars"),
        (n_el - n_bars).cast("int").alias("n_dropped"),
        F.coalesce(F.col("_filled"), F.lit(0)).cast("int").alias("n_filled"),
        F.coalesce(F.col("_zero"), F.lit(0)).cast("int").alias("n_zero_volume"))
