"""Declared schemas of the input tables and of the bar outputs."""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("recv_ts", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

HISTORY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("contract", T.IntegerType()),
    T.StructField("interval", T.StringType()),
    T.StructField("n_bars", T.IntegerType()),
    T.StructField("extended", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("currency", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

HISTORY_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SPLITS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("effective_ts", T.TimestampNTZType()),
    T.StructField("ratio", T.DoubleType()),
])

CALENDARS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("open_minute", T.IntegerType()),
    T.StructField("close_minute", T.IntegerType()),
    T.StructField("tz", T.StringType()),
])

CONTRACTS = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("contract_symbol", T.StringType()),
    T.StructField("expiry", T.TimestampNTZType()),
])

TABLES = {
    "ticks": TICKS,
    "messages": MESSAGES,
    "history_requests": HISTORY_REQUESTS,
    "listings": LISTINGS,
    "search_responses": SEARCH_RESPONSES,
    "history_lines": HISTORY_LINES,
    "splits": SPLITS,
    "calendars": CALENDARS,
    "contracts": CONTRACTS,
}

# A bar history as the download script saves it, datetime first.
BARS = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

OHLCV = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "datetime"] + OHLCV
