"""Roll-ups of the bar history to days, hours and fixed buckets.

All are grouped aggregations: Spark combines each group partially before the
shuffle, so a heavy symbol costs no more than a light one.  Where an order
inside a day matters, the window is partitioned by (symbol, date), which holds
at most one bar per minute of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGULAR_OPEN_MINUTE = 9 * 60 + 30   # 09:30, first minute of the regular session
REGULAR_CLOSE_MINUTE = 16 * 60      # 16:00, first minute after it


def with_date(history: DataFrame) -> DataFrame:
    return history.withColumn("date", F.to_date("timestamp"))


def minute_of_day(ts: str = "timestamp"):
    return F.hour(ts) * 60 + F.minute(ts)


def daily_avg(history: DataFrame) -> DataFrame:
    """Per (symbol, date): plain means of the four prices and the total volume.

    Means skip nulls and are not weighted by volume; the volume sum is 64-bit.
    """
    return (with_date(history).groupBy("stock_symbol", "date").agg(
        F.avg("open").alias("avg_open"),
        F.avg("high").alias("avg_high"),
        F.avg("low").alias("avg_low"),
        F.avg("close").alias("avg_close"),
        F.sum("volume").alias("total_volume"),
    ))


def hourly_max(history: DataFrame) -> DataFrame:
    """Per (symbol, date, clock hour): the highest high."""
    return (history
            .withColumns({"date": F.to_date("timestamp"), "hour": F.date_trunc("hour", "timestamp")})
            .groupBy("stock_symbol", "date", "hour")
            .agg(F.max("high").alias("max_high")))


def daily_volume(history: DataFrame) -> DataFrame:
    """Per (symbol, date): total traded volume (null when every volume is null)."""
    return with_date(history).groupBy("stock_symbol", "date").agg(F.sum("volume").alias("total_volume"))


def _ohlcv(grouped_cols: list[str], df: DataFrame) -> DataFrame:
    """First open, highest high, lowest low, last close, volume and bar count.

    ``min_by``/``max_by`` skip rows whose ordering value is null, so the first
    open is taken among bars whose open is not null (and likewise the close).
    """
    return df.groupBy(*grouped_cols).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("timestamp"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def daily_candles(history: DataFrame) -> DataFrame:
    """A true daily candle per (symbol, date)."""
    return _ohlcv(["stock_symbol", "date"], with_date(history)).select(
        "stock_symbol", "date", "open", "high", "low", "close", "volume", "bars")


def resample_bars(history: DataFrame, minutes: int = 5) -> DataFrame:
    """Roll minute bars up into ``minutes``-long bars aligned to midnight."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("minutes must divide a day")
    step = minutes * 60
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / step) * step)
    return _ohlcv(["stock_symbol", "bucket_start"], history.withColumn("bucket_start", bucket)).select(
        "stock_symbol", "bucket_start", "open", "high", "low", "close", "volume", "bars")


def session_of_day():
    """``pre``, ``regular`` or ``post``, by the bar's minute."""
    mod = minute_of_day()
    return (F.when(mod < REGULAR_OPEN_MINUTE, "pre")
            .when(mod < REGULAR_CLOSE_MINUTE, "regular").otherwise("post"))


def vwap_session(history: DataFrame) -> DataFrame:
    """:func:`vwap_daily` for each session of a day that has a bar."""
    return vwap_daily(history.withColumn("session", session_of_day()), ("session",))


def vwap_daily(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Volume-weighted average of the typical price (high + low + close) / 3.

    Only bars with high, low, close and volume all present count.
    """
    counted = (F.col("high").isNotNull() & F.col("low").isNotNull()
               & F.col("close").isNotNull() & F.col("volume").isNotNull())
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    vol = F.sum(F.when(counted, F.col("volume")).otherwise(F.lit(0)))
    pv = F.sum(F.when(counted, typical * F.col("volume")))
    return (with_date(history).groupBy("stock_symbol", "date", *by)
            .agg(vol.alias("volume"), pv.alias("pv"))
            .select("stock_symbol", "date", *by, "volume",
                    F.when(F.col("volume") != 0, F.col("pv") / F.col("volume")).alias("vwap")))


def intraday_range_stats(history: DataFrame) -> DataFrame:
    """Statistics of the bars' high - low spread per (symbol, date)."""
    rng = F.when(F.col("high").isNotNull() & F.col("low").isNotNull(), F.col("high") - F.col("low"))
    pct = F.when(F.col("low") > 0, rng / F.col("low"))
    return (with_date(history).groupBy("stock_symbol", "date").agg(
        F.count(rng).alias("ranged_bars"),
        F.avg(rng).alias("mean_range"),
        F.max(rng).alias("max_range"),
        F.avg(pct).alias("mean_range_pct"),
    ))


def session_bar_counts(history: DataFrame) -> DataFrame:
    """Bars and volume before (pre), during (regular) and after (post) the session."""
    df = with_date(history).withColumn("session", session_of_day())
    aggs = []
    for name in ("pre", "regular", "post"):
        inside = F.col("session") == name
        aggs.append(F.count(F.when(inside, 1)).alias(f"{name}_bars"))
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("volume"))), F.lit(0)).alias(f"{name}_volume"))
    out = df.groupBy("stock_symbol", "date").agg(*aggs)
    return out.select("stock_symbol", "date", "pre_bars", "regular_bars", "post_bars",
                      "pre_volume", "regular_volume", "post_volume")


def hourly_volume_profile(history: DataFrame) -> DataFrame:
    """Average volume per clock hour of day over the symbol's trading days.

    Days without a bar in that hour count as zero, so the divisor is the
    symbol's number of days with any bar.
    """
    df = with_date(history).withColumn("hour_of_day", F.hour("timestamp"))
    by_hour = df.groupBy("stock_symbol", "hour_of_day").agg(F.sum("volume").alias("volume"))
    days = df.groupBy("stock_symbol").agg(F.countDistinct("date").alias("days"))
    return (by_hour.join(days, "stock_symbol")
            .select("stock_symbol", "hour_of_day", "volume", "days",
                    (F.col("volume") / F.col("days")).alias("avg_volume")))


def minute_gaps(history: DataFrame) -> DataFrame:
    """How complete each (symbol, date) minute series is."""
    day = Window.partitionBy("stock_symbol", "date").orderBy("timestamp")
    df = with_date(history).withColumn(
        "gap", (F.unix_seconds("timestamp") - F.unix_seconds(F.lag("timestamp").over(day))) / 60 - 1)
    out = df.groupBy("stock_symbol", "date").agg(
        F.min("timestamp").alias("first_minute"),
        F.max("timestamp").alias("last_minute"),
        F.count(F.lit(1)).alias("bars"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    spanned = (F.unix_seconds("last_minute") - F.unix_seconds("first_minute")) / 60 + 1
    return out.select("stock_symbol", "date", "first_minute", "last_minute", "bars",
                      (spanned - F.col("bars")).cast("bigint").alias("missing"), "longest_gap")


def intraday_volume_curve(history: DataFrame) -> DataFrame:
    """Average share of a day's regular-session volume traded by each minute.

    For each symbol and regular-session minute m (09:30 = 570 .. 15:59 = 959):
    over the symbol's days with regular-session volume above 0, the mean of
    (volume of that day's bars at or before m) / (the day's regular volume).
    The mean of cumulative shares equals the cumulative sum of each minute's
    mean share, so no per-day minute grid is built: one grouped sum per
    (symbol, minute) and a running sum over at most 390 rows per symbol.
    """
    mod = minute_of_day()
    regular = with_date(history).withColumn("m", mod).where(
        (F.col("m") >= REGULAR_OPEN_MINUTE) & (F.col("m") < REGULAR_CLOSE_MINUTE))
    day_total = regular.groupBy("stock_symbol", "date").agg(F.sum("volume").alias("day_volume"))
    active = day_total.where(F.col("day_volume") > 0)
    days = active.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("days"))
    shares = (regular.join(active, ["stock_symbol", "date"])
              .groupBy("stock_symbol", "m")
              .agg(F.sum(F.coalesce("volume", F.lit(0)) / F.col("day_volume")).alias("share_sum")))
    grid = days.select("stock_symbol", "days", F.explode(
        F.sequence(F.lit(REGULAR_OPEN_MINUTE), F.lit(REGULAR_CLOSE_MINUTE - 1))).alias("m"))
    curve = grid.join(shares, ["stock_symbol", "m"], "left")
    w = Window.partitionBy("stock_symbol").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.select(
        "stock_symbol", F.col("m").cast("int").alias("minute_of_day"), "days",
        (F.coalesce(F.sum("share_sum").over(w), F.lit(0.0)) / F.col("days")).alias("cum_volume_share"))
