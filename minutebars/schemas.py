"""Declared schemas of the stored tables and the published results.

Every read names its schema, so no job pays for inference and a symbol such
as ``'0391'`` is never turned into a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

MINUTE_BARS = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FEED_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("outputsize", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

SYMBOL_LIST = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tick_decimals", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

ACCOUNT_PUTS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("salt", T.StringType()),
    T.StructField("put_at", T.TimestampType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

# One bar per symbol and minute, as merged from the downloads.
HISTORY = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TABLES = {
    "minute_bars": MINUTE_BARS,
    "feed_replies": FEED_REPLIES,
    "symbol_list": SYMBOL_LIST,
    "account_puts": ACCOUNT_PUTS,
    "login_attempts": LOGIN_ATTEMPTS,
}

# The four published results: schema and the order they are published in.
DAILY_AVG = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("avg_open", T.DoubleType()),
    T.StructField("avg_high", T.DoubleType()),
    T.StructField("avg_low", T.DoubleType()),
    T.StructField("avg_close", T.DoubleType()),
    T.StructField("total_volume", T.LongType()),
])
HOURLY_MAX = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("max_high", T.DoubleType()),
])
DAILY_VOLUME = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_volume", T.LongType()),
])
MOVING_AVG_CLOSE = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("moving_avg_close", T.DoubleType()),
])

RESULTS = {
    "daily_avg": (DAILY_AVG, ["stock_symbol", "date"]),
    "hourly_max": (HOURLY_MAX, ["stock_symbol", "date", "hour"]),
    "daily_volume": (DAILY_VOLUME, ["stock_symbol", "date"]),
    "moving_avg_close": (MOVING_AVG_CLOSE, ["stock_symbol", "timestamp"]),
}

# The (label, value) pair each result is charted with.
CHART_PAIRS = {
    "daily_avg": ("date", "avg_close"),
    "hourly_max": ("hour", "max_high"),
    "daily_volume": ("date", "total_volume"),
    "moving_avg_close": ("timestamp", "moving_avg_close"),
}
