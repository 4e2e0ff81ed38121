"""Per-bar running values that carry across days.

A plain ``Window.partitionBy(symbol)`` would put a whole symbol into one task,
and one symbol can hold a large share of all bars.  Every operator here works
in two levels instead:

1. inside each (symbol, date) partition, which holds at most one bar per
   minute of the day, compute the running value of the day alone;
2. per symbol, combine one summary row per day (bounded by the calendar, not
   by the data) into the state each day starts from, and join that back on
   (symbol, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.rollups import with_date

SYMBOL_DAY = ["stock_symbol", "date"]


def _day_running(order_col: str = "timestamp"):
    return (Window.partitionBy(*SYMBOL_DAY).orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _earlier_days():
    return (Window.partitionBy("stock_symbol").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, -1))


def day_closes(history: DataFrame) -> DataFrame:
    """Every bar with the sum (``day_sum``) and number (``day_n``) of the closes of its
    symbol that day, through itself."""
    h = with_date(history).select("stock_symbol", "date", "timestamp", "close")
    day = _day_running()
    return h.withColumns({
        "day_sum": F.coalesce(F.sum("close").over(day), F.lit(0.0)),
        "day_n": F.count("close").over(day),
    })


def day_sums(history: DataFrame) -> DataFrame:
    """Sum ``s`` and number ``n`` of the closes of every symbol and date."""
    return with_date(history).groupBy(*SYMBOL_DAY).agg(F.sum("close").alias("s"), F.count("close").alias("n"))


def means_across_days(closes: DataFrame, sums: DataFrame) -> DataFrame:
    """Cumulative means from sums inside days and one sum per symbol and date.

    A bar that arrives late changes the sums of its own day; what earlier days add
    is put together here.
    """
    offsets = sums.select(
        *SYMBOL_DAY,
        F.coalesce(F.sum("s").over(_earlier_days()), F.lit(0.0)).alias("prior_sum"),
        F.coalesce(F.sum("n").over(_earlier_days()), F.lit(0)).alias("prior_n"),
    )
    n = F.col("prior_n") + F.col("day_n")
    mean = F.when(n > 0, (F.col("prior_sum") + F.col("day_sum")) / n)
    return (closes.join(offsets, SYMBOL_DAY)
            .select("timestamp", "stock_symbol", "close", mean.alias("moving_avg_close")))


def moving_avg_close(history: DataFrame) -> DataFrame:
    """Cumulative mean close per symbol, from its first bar through each bar.

    It never resets, skips null closes (a null close repeats the previous
    mean) and is null until the first close.  Columns: timestamp,
    stock_symbol, close, moving_avg_close.
    """
    return means_across_days(day_closes(history), day_sums(history))


def cumulative_daily_volume(history: DataFrame) -> DataFrame:
    """Volume traded so far that day, through each bar (0 while all are null)."""
    h = with_date(history)
    cum = F.coalesce(F.sum("volume").over(_day_running()), F.lit(0)).cast("bigint")
    return h.select("stock_symbol", "timestamp", "volume", cum.alias("cum_volume"))


def with_bars_before(bars: DataFrame, count: int) -> DataFrame:
    """Every (symbol, date)'s bars with the ``count`` bars of its symbol before them.

    The latter come from one earlier day or several short ones and have ``own``
    false.  Frames that reach back ``count`` bars can then be evaluated inside
    (symbol, date) partitions.  A bar is copied only to the days that need it.
    """
    by_day = Window.partitionBy("stock_symbol").orderBy("date")
    days = bars.groupBy(*SYMBOL_DAY).agg(F.count(F.lit(1)).alias("n")).withColumn("seen", F.sum("n").over(by_day))
    before = F.struct("date", (F.col("seen") - F.col("n")).alias("before"))
    days = days.select(*SYMBOL_DAY, "seen", F.collect_list(before).over(by_day.rowsBetween(1, count)).alias("later"))
    from_end = F.row_number().over(Window.partitionBy(*SYMBOL_DAY).orderBy(F.col("timestamp").desc()))
    tails = bars.withColumn("from_end", from_end).where(F.col("from_end") <= count).join(days, SYMBOL_DAY)
    reached = F.filter("later", lambda d: d["before"] - F.col("seen") + F.col("from_end") <= count)
    copies = tails.withColumn("date", F.explode(F.transform(reached, lambda d: d["date"])))
    return bars.withColumn("own", F.lit(True)).unionByName(copies.select(*bars.columns, F.lit(False).alias("own")))


def neighbour(rows: DataFrame, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add the (never null) ``value`` of the symbol's row before, or after, each row."""
    rows = rows.withColumn(name, value)
    day = Window.partitionBy(*SYMBOL_DAY).orderBy("timestamp")
    by_day = Window.partitionBy("stock_symbol").orderBy("date")
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    edges = rows.groupBy(*SYMBOL_DAY).agg(edge(name, "timestamp").alias("edge"))
    edges = edges.select(*SYMBOL_DAY, step("edge").over(by_day).alias("edge"))
    return (rows.withColumn(name, step(name).over(day)).join(edges, SYMBOL_DAY)
            .withColumn(name, F.coalesce(name, "edge")).drop("edge"))


def rolling_mean_close(history: DataFrame, bars: int = 20) -> DataFrame:
    """Mean close over each bar and the ``bars - 1`` bars of its symbol before it.

    The window counts bars, not clock minutes, and reaches back across days.
    """
    if bars < 1:
        raise ValueError("bars must be positive")
    back = bars - 1
    h = with_date(history).select("stock_symbol", "date", "timestamp", "close")
    if back == 0:
        return h.select("stock_symbol", "timestamp", "close",
                        F.lit(1).alias("window_bars"), F.col("close").alias("mean_close"))
    rows = with_bars_before(h, back)
    frame = Window.partitionBy(*SYMBOL_DAY).orderBy("timestamp").rowsBetween(-back, Window.currentRow)
    return (rows.withColumns({"window_bars": F.count(F.lit(1)).over(frame).cast("int"),
                              "mean_close": F.avg("close").over(frame)})
            .where("own")
            .select("stock_symbol", "timestamp", "close", "window_bars", "mean_close"))


def states_before(steps: DataFrame, group: list[str], order: str, keep: float) -> DataFrame:
    """Chain steps that each map a state s to ``keep ** k * s + b``.

    Returns per group the whole chain as ``k`` and ``b``, and ``steps``: for each
    ``order`` value the chain of all steps before it, as ``k_before`` and
    ``b_before``.
    """
    chain = F.array_sort(F.collect_list(F.struct(order, "k", "b")))
    order_type = steps.schema[order].dataType.simpleString()
    first = F.struct(F.lit(0).cast("long").alias("k"), F.lit(0.0).alias("b"),
                     F.array().cast(f"array<struct<{order}:{order_type},k_before:bigint,b_before:double>>").alias("steps"))

    def add(acc: Column, s: Column) -> Column:
        here = F.struct(s[order].alias(order), acc["k"].alias("k_before"), acc["b"].alias("b_before"))
        return F.struct((acc["k"] + s["k"]).alias("k"), (F.pow(F.lit(keep), s["k"]) * acc["b"] + s["b"]).alias("b"),
                        F.concat(acc["steps"], F.array(here)).alias("steps"))

    return steps.groupBy(*group).agg(chain.alias("chain")).select(
        *group, F.aggregate("chain", first, add).alias("c")).select(*group, "c.k", "c.b", "c.steps")


def ema_close(history: DataFrame, span: int = 20) -> DataFrame:
    """Exponential moving average of the close, alpha = 2 / (span + 1).

    Per symbol in minute order across days: null until the first close, equal
    to it there, then ``alpha * close + (1 - alpha) * previous``; a null close
    repeats the previous value.

    Inside a clock hour the recursion is a running sum of closes scaled by
    powers of ``1 - alpha``.  Hours are chained inside their day and days inside
    their symbol, which gives the state each hour starts from.
    """
    if span <= 1:
        raise ValueError("span must be over 1")
    alpha = 2.0 / (span + 1)
    keep = 1.0 - alpha
    power = lambda n: F.pow(F.lit(keep), n)
    hour = Window.partitionBy(*SYMBOL_DAY, "hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = with_date(history).select(*SYMBOL_DAY, F.hour("timestamp").alias("hour"), "timestamp", "close")
    h = h.withColumn("n", F.count("close").over(hour))
    h = h.withColumn("scaled", F.coalesce(F.sum(F.col("close") * power(-F.col("n"))).over(hour), F.lit(0.0)))
    hours = h.groupBy(*SYMBOL_DAY, "hour").agg(
        F.max("n").alias("k"), F.max_by("scaled", "timestamp").alias("last"),
        F.min(F.when(F.col("close").isNotNull(), F.struct("timestamp", "close"))).alias("first"))
    hours = hours.withColumn("b", alpha * power(F.col("k")) * F.col("last"))
    days = states_before(hours, SYMBOL_DAY, "hour", keep)
    symbols = states_before(days, ["stock_symbol"], "date", keep).select("stock_symbol", F.explode("steps").alias("day"))
    firsts = hours.groupBy("stock_symbol").agg(F.min("first")["close"].alias("start"))
    starts = symbols.join(firsts, "stock_symbol").select("stock_symbol", "day.date", "start", "day.k_before", "day.b_before")
    starts = days.select(*SYMBOL_DAY, F.explode("steps").alias("h")).join(starts, SYMBOL_DAY).select(
        *SYMBOL_DAY, "h.hour", (F.col("k_before") + F.col("h.k_before")).alias("k_before"),
        # The state before the first close is that close itself, so it stays as it is there.
        (power(F.col("h.k_before")) * (power(F.col("k_before")) * F.col("start") + F.col("b_before")) + F.col("h.b_before")).alias("state"))
    ema = power(F.col("n")) * (F.col("state") + alpha * F.col("scaled"))
    return h.join(starts, [*SYMBOL_DAY, "hour"]).select(
        "stock_symbol", "timestamp", "close", F.when(F.col("k_before") + F.col("n") > 0, ema).alias("ema"))


def max_drawdown(history: DataFrame) -> DataFrame:
    """Deepest fall of the close from its running peak, per symbol.

    Over bars with a close above 0 in minute order: the running peak is the
    largest close so far and a bar's drawdown is ``close / peak - 1``.  The
    trough is the earliest minute with the smallest drawdown; the peak time is
    the earliest minute at which that trough's peak value was reached.
    """
    h = with_date(history).where(F.col("close").isNotNull() & (F.col("close") > 0))
    h = h.select("stock_symbol", "date", "timestamp", "close")
    in_day = h.withColumn("day_peak", F.max("close").over(_day_running()))
    prior = (h.groupBy(*SYMBOL_DAY).agg(F.max("close").alias("m"))
             .select(*SYMBOL_DAY, F.max("m").over(_earlier_days()).alias("prior_peak")))
    peaked = (in_day.join(prior, SYMBOL_DAY)
              .withColumn("peak", F.greatest("prior_peak", "day_peak"))
              .withColumn("dd", F.col("close") / F.col("peak") - 1))
    trough = peaked.groupBy("stock_symbol").agg(
        F.min(F.struct("dd", "timestamp", "peak")).alias("t"))
    trough = trough.select("stock_symbol", F.col("t.dd").alias("max_drawdown"),
                           F.col("t.timestamp").alias("trough_timestamp"), F.col("t.peak").alias("peak"))
    bars = h.select("stock_symbol", F.col("timestamp").alias("at"), F.col("close").alias("peak"))
    first_at_peak = (bars.join(trough, ["stock_symbol", "peak"])
                     .where(F.col("at") <= F.col("trough_timestamp"))
                     .groupBy("stock_symbol").agg(F.min("at").alias("peak_timestamp")))
    return (trough.join(first_at_peak, "stock_symbol")
            .select("stock_symbol", "max_drawdown", "peak_timestamp", "trough_timestamp"))


def activity_sessions(history: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each symbol's bars into sessions wherever more than ``gap_minutes`` pass.

    Sessions are first cut inside each (symbol, date), which spreads a symbol's bars
    over many tasks.  What is left of a day, one row per session, is then joined
    across days wherever a session starts within the gap after the previous one.
    """
    def numbered(rows: DataFrame, start: str, end: str, keys: list[str]) -> DataFrame:
        """``rows`` with the number of pauses before them (``session``)."""
        order = Window.partitionBy(*keys).orderBy(start)
        pause = F.unix_seconds(start) - F.unix_seconds(F.lag(end).over(order))
        return rows.withColumn("paused", F.when(pause > gap_minutes * 60, 1).otherwise(0)).withColumn(
            "session", F.sum("paused").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    h = with_date(history).where(F.col("stock_symbol").isNotNull() & F.col("date").isNotNull())
    in_day = numbered(h, "timestamp", "timestamp", SYMBOL_DAY).groupBy(*SYMBOL_DAY, "session").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v")).drop("session")
    out = numbered(in_day, "first", "last", ["stock_symbol"]).groupBy("stock_symbol", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("bars"), F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("volume"))
    return out.select("stock_symbol", "session_start", "session_end", "bars", "volume")
