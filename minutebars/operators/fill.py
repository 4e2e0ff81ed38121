"""A complete regular-session minute grid with the last close carried forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.rollups import REGULAR_CLOSE_MINUTE, REGULAR_OPEN_MINUTE, minute_of_day, with_date


def fill_forward_minutes(history: DataFrame) -> DataFrame:
    """Every minute 09:30-15:59 of each (symbol, date) with a regular-session bar.

    ``filled`` marks minutes without a bar (volume 0 there); ``close`` is the
    latest non-null close of that symbol and date at or before the minute,
    counting bars before the session too.  The grid and the carry are built
    inside (symbol, date), which has a fixed number of minutes.
    """
    h = with_date(history)
    mod = minute_of_day()
    regular = (mod >= REGULAR_OPEN_MINUTE) & (mod < REGULAR_CLOSE_MINUTE)
    # One aggregate gives both the days that need a grid and the last close
    # before the session, so the history is read once for both.
    days = (h.groupBy("stock_symbol", "date").agg(
        F.max(regular).alias("has_regular"),
        F.max_by("close", F.when((mod < REGULAR_OPEN_MINUTE) & F.col("close").isNotNull(),
                                 F.col("timestamp"))).alias("pre_close"))
        .where("has_regular"))
    start = F.col("date").cast("timestamp") + F.expr(f"INTERVAL {REGULAR_OPEN_MINUTE} MINUTES")
    end = F.col("date").cast("timestamp") + F.expr(f"INTERVAL {REGULAR_CLOSE_MINUTE - 1} MINUTES")
    grid = days.select("stock_symbol", "date", "pre_close",
                       F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MINUTE"))).alias("timestamp"))
    bars = h.select("stock_symbol", "date", "timestamp", "close", "volume", F.lit(True).alias("has_bar"))
    joined = grid.join(bars, ["stock_symbol", "date", "timestamp"], "left")
    w = (Window.partitionBy("stock_symbol", "date").orderBy("timestamp")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.coalesce(F.last("close", ignorenulls=True).over(w), F.col("pre_close"))
    filled = F.col("has_bar").isNull()
    return joined.select(
        "stock_symbol", "timestamp", filled.alias("filled"), carried.alias("close"),
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("volume")).alias("volume"))
