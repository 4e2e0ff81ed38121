"""Trading rules tried out on the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.rollups import with_date
from minutebars.operators.running import SYMBOL_DAY, neighbour, with_bars_before


def breakout_trades(history: DataFrame, bars: int = 20) -> DataFrame:
    """Buy on a close above the last ``bars`` closes, sell on one below them all.

    Only bars with a close above 0 count.  A symbol holds one position at most:
    after a high it does, after a low it does not, so a purchase is a high whose
    previous signal was none or a low, and a sale is a low whose previous signal
    was a high.  Returns one row per purchase; what is never sold is valued at
    the symbol's last close.
    """
    priced = with_date(history).where(F.col("close") > 0).select(*SYMBOL_DAY, "timestamp", "close")
    day = Window.partitionBy(*SYMBOL_DAY).orderBy("timestamp")
    before = day.rowsBetween(-bars, -1)
    rows = with_bars_before(priced, bars).withColumns({
        "full": F.count(F.lit(1)).over(before) == bars,
        "top": F.max("close").over(before), "bottom": F.min("close").over(before),
        "in_day": F.count(F.when(F.col("own"), 1)).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    signals = rows.where(F.col("own") & F.col("full") & ((F.col("close") > F.col("top")) | (F.col("close") < F.col("bottom"))))

    by_day = Window.partitionBy("stock_symbol").orderBy("date")
    days = priced.groupBy(*SYMBOL_DAY).agg(F.count(F.lit(1)).alias("n"), F.max_by("close", "timestamp").alias("day_close"))
    days = days.withColumn("earlier_bars", F.sum("n").over(by_day) - F.col("n"))
    signals = signals.join(days.select(*SYMBOL_DAY, "earlier_bars"), SYMBOL_DAY).select(
        *SYMBOL_DAY, "timestamp", "close", (F.col("earlier_bars") + F.col("in_day")).alias("number"),
        (F.col("close") > F.col("top")).alias("high"))
    orders = neighbour(signals, F.col("high"), "holding").where(F.col("high") != F.coalesce("holding", F.lit(False)))
    trades = neighbour(orders, F.struct("timestamp", "close", "number"), "sale", later=True).where("high")

    last = days.groupBy("stock_symbol").agg(F.max_by("day_close", "date").alias("last_close"), F.sum("n").alias("last_number"))
    return trades.join(last, "stock_symbol").select(
        "stock_symbol", F.col("timestamp").alias("entry_timestamp"), F.col("close").alias("entry_close"),
        F.col("sale.timestamp").alias("exit_timestamp"), F.col("sale.close").alias("exit_close"),
        (F.coalesce("sale.number", "last_number") - F.col("number")).alias("bars_held"),
        (F.coalesce("sale.close", "last_close") / F.col("close") - 1).alias("ret"))


def momentum_portfolio(candles: DataFrame, lookback: int = 5, one_in: int = 10) -> DataFrame:
    """Hold, from each market date to the next, the symbols that rose most before it.

    Symbols with a close on the date and ``lookback`` market dates earlier are ranked
    by the ratio of the two; one in ``one_in``, rounded up, is held in equal parts, ties
    going to the smaller symbol.  One that has no close on the next market date returns 0.
    Returns a row per date: symbols ``ranked`` and ``held``, their mean return
    ``ret``, and the ``value`` that 1 has grown to.
    """
    priced = candles.where(F.col("close") > 0).select("stock_symbol", "date", "close")
    # One row per market date, so the calendar bounds the windows over all dates.
    calendar = Window.orderBy("date")
    dates = priced.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("number"), F.lead("date").over(calendar).isNotNull().alias("goes_on"))
    by_number = Window.partitionBy("stock_symbol").orderBy("number")
    close_at = lambda shift: F.max("close").over(by_number.rangeBetween(shift, shift))
    ranked = priced.join(dates, "date").withColumns({
        "score": F.col("close") / close_at(-lookback), "ret": F.coalesce(close_at(1) / F.col("close") - 1, F.lit(0.0)),
    }).where(F.col("score").isNotNull() & F.col("goes_on"))
    by_date = Window.partitionBy("date")
    held = (F.row_number().over(by_date.orderBy(F.desc("score"), "stock_symbol")) - 1) * one_in < F.count(F.lit(1)).over(by_date)
    days = ranked.withColumn("held", held).groupBy("date").agg(
        F.count(F.lit(1)).alias("ranked"), F.count(F.when(F.col("held"), 1)).alias("held"),
        F.avg(F.when(F.col("held"), F.col("ret"))).alias("ret"))
    return days.withColumn("value", F.product(1 + F.col("ret")).over(calendar.rowsBetween(Window.unboundedPreceding, 0)))
