"""Returns, gaps and volume ratios derived from the history and its roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.rollups import (
    REGULAR_CLOSE_MINUTE,
    REGULAR_OPEN_MINUTE,
    minute_of_day,
    with_date,
)


def _ratio_minus_one(num: str, den: str):
    return F.when(F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) != 0),
                  F.col(num) / F.col(den) - 1)


def minute_returns(history: DataFrame) -> DataFrame:
    """Bar-to-bar close returns within each (symbol, date).

    The previous bar is the symbol's previous bar of the same calendar date;
    a null close is not skipped, so the next bar's ``prev_close`` is null.
    """
    day = Window.partitionBy("stock_symbol", "date").orderBy("timestamp")
    df = with_date(history).withColumns({
        "prev_timestamp": F.lag("timestamp").over(day),
        "prev_close": F.lag("close").over(day),
    })
    return df.select("stock_symbol", "timestamp", "prev_timestamp", "close", "prev_close",
                     _ratio_minus_one("close", "prev_close").alias("ret"))


def price_jumps(returns: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Bars whose close moved more than ``threshold`` from the previous bar."""
    return (returns.where(F.col("ret").isNotNull() & (F.abs("ret") > threshold))
            .select("stock_symbol", "timestamp", "prev_timestamp", "prev_close", "close", "ret"))


def daily_volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation of minute log returns per (symbol, date)."""
    ok = (F.col("close").isNotNull() & F.col("prev_close").isNotNull()
          & (F.col("close") > 0) & (F.col("prev_close") > 0))
    log_ret = F.when(ok, F.log(F.col("close") / F.col("prev_close")))
    out = (returns.withColumns({"date": F.to_date("timestamp"), "lr": log_ret})
           .groupBy("stock_symbol", "date")
           .agg(F.count("lr").alias("n_returns"), F.stddev_samp("lr").alias("sd")))
    return out.select("stock_symbol", "date", "n_returns",
                      F.when(F.col("n_returns") >= 2, F.col("sd")).alias("volatility"))


def daily_returns(candles: DataFrame) -> DataFrame:
    """Close-to-close returns between a symbol's consecutive candle dates.

    The window runs over one row per (symbol, date), so its size is bounded by
    the calendar rather than by the number of bars.
    """
    w = Window.partitionBy("stock_symbol").orderBy("date")
    df = candles.withColumns({"prev_date": F.lag("date").over(w), "prev_close": F.lag("close").over(w)})
    return df.select("stock_symbol", "date", "prev_date", "close", "prev_close",
                     _ratio_minus_one("close", "prev_close").alias("ret"))


def market_beta(returns: DataFrame) -> DataFrame:
    """How each symbol's daily returns move with the mean return of all symbols.

    ``beta`` is the slope of the least-squares line over the symbol's own dates;
    null with fewer than three or when the market return never changes.
    """
    rets = returns.where(F.col("ret").isNotNull()).select("stock_symbol", "date", "ret")
    market = rets.groupBy("date").agg(F.avg("ret").alias("market"))
    moved = (F.col("days") >= 3) & (F.col("low") < F.col("high"))
    return (rets.join(market, "date").groupBy("stock_symbol").agg(
        F.count("ret").alias("days"), F.avg("ret").alias("mean_ret"), F.avg("market").alias("mean_market_ret"),
        F.min("market").alias("low"), F.max("market").alias("high"), F.regr_slope("ret", "market").alias("slope"))
        .select("stock_symbol", "days", "mean_ret", "mean_market_ret", F.when(moved, F.col("slope")).alias("beta")))


def market_overview(history: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per exchange, currency and date: symbols that traded, rose and fell, and turnover.

    A symbol rises if its close is above that of its date before.  Symbols missing
    from ``symbols`` have neither exchange nor currency and form a group of their own.
    """
    days = with_date(history).groupBy("stock_symbol", "date").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("close"),
        F.sum(F.col("close") * F.col("volume")).alias("turnover"))
    before = F.lag("close").over(Window.partitionBy("stock_symbol").orderBy("date"))
    listed = symbols.select("stock_symbol", "exchange", "currency")
    count = lambda condition: F.count(F.when(condition, 1))
    return days.withColumn("before", before).join(listed, "stock_symbol", "left").groupBy("exchange", "currency", "date").agg(
        F.count(F.lit(1)).alias("symbols"), count(F.col("close") > F.col("before")).alias("rose"),
        count(F.col("close") < F.col("before")).alias("fell"), count(F.col("close") == F.col("before")).alias("unchanged"),
        F.sum("turnover").alias("turnover"))


def gap_open_returns(history: DataFrame) -> DataFrame:
    """Regular-session open against the previous date's regular-session close."""
    mod = minute_of_day()
    regular = with_date(history).where((mod >= REGULAR_OPEN_MINUTE) & (mod < REGULAR_CLOSE_MINUTE))
    days = regular.groupBy("stock_symbol", "date").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("timestamp"))).alias("day_open"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("day_close"),
    )
    earlier = Window.partitionBy("stock_symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    has_close = F.col("day_close").isNotNull()
    days = days.withColumns({
        "prev_date": F.last(F.when(has_close, F.col("date")), ignorenulls=True).over(earlier),
        "prev_close": F.last(F.when(has_close, F.col("day_close")), ignorenulls=True).over(earlier),
    })
    gap = F.when(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0),
                 F.col("day_open") / F.col("prev_close") - 1)
    return (days.where(F.col("day_open").isNotNull())
            .select("stock_symbol", "date", "day_open", "prev_date", "prev_close", gap.alias("gap")))


def relative_volume_daily(volume: DataFrame, lookback: int = 10) -> DataFrame:
    """A day's volume against the mean of the symbol's previous ``lookback`` days."""
    w = Window.partitionBy("stock_symbol").orderBy("date").rowsBetween(-lookback, -1)
    df = volume.where(F.col("total_volume").isNotNull()).withColumns({
        "prior_days": F.count("total_volume").over(w).cast("int"),
        "avg_prior": F.avg("total_volume").over(w),
    })
    rvol = F.when(F.col("avg_prior").isNotNull() & (F.col("avg_prior") != 0),
                  F.col("total_volume") / F.col("avg_prior"))
    return df.select("stock_symbol", "date", "total_volume", "prior_days", "avg_prior", rvol.alias("rvol"))


def daily_volume_share(volume: DataFrame) -> DataFrame:
    """Each symbol's share of all symbols' volume on its date."""
    totals = volume.groupBy("date").agg(F.sum("total_volume").alias("day_volume"))
    share = F.when(F.col("total_volume").isNotNull() & F.col("day_volume").isNotNull()
                   & (F.col("day_volume") != 0), F.col("total_volume") / F.col("day_volume"))
    return (volume.join(totals, "date")
            .select("stock_symbol", "date", "total_volume", "day_volume", share.alias("share")))


def top_volume_symbols_daily(volume: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` symbols with the largest total volume on each date.

    A rank filter over a window lets Spark keep only the top ``k`` rows per
    date in each task before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("total_volume").desc(), F.col("stock_symbol").asc())
    return (volume.where(F.col("total_volume").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "stock_symbol", "total_volume"))


def unaligned_correlation(history: DataFrame, anchor: str, bucket_minutes: int = 10) -> DataFrame:
    """How other symbols move with ``anchor`` within a day, whatever minutes they trade.

    Every return belongs to the interval from one bar to the next.  The covariance adds
    up the products of all pairs of returns whose intervals overlap (the
    Hayashi-Yoshida estimator), so no minute is filled.  Intervals meet in buckets of a
    few minutes; a pair counts in the bucket where its overlap begins.

    One row per date and symbol on which both have a return: ``overlaps`` (pairs) and
    ``correlation``, null if one of them never moved.
    """
    priced = with_date(history.where("close > 0"))
    day = Window.partitionBy("stock_symbol", "date").orderBy("timestamp")
    moves = priced.select("stock_symbol", "date", F.unix_seconds(F.lag("timestamp").over(day)).alias("start"), F.unix_seconds("timestamp").alias("end"),
                          (F.col("close") / F.lag("close").over(day) - 1).alias("ret")).where("start is not null")
    size = 60 * bucket_minutes
    spread = moves.withColumn("bucket", F.explode(F.sequence(F.expr(f"start div {size}"), F.expr(f"(end - 1) div {size}"))))
    own = spread.where(F.col("stock_symbol") == anchor).select("date", "bucket", *[F.col(c).alias(f"a_{c}") for c in ("start", "end", "ret")])
    others = F.col("stock_symbol") != anchor
    begins = F.greatest("start", "a_start")
    pairs = spread.where(others).join(own, ["date", "bucket"]).where(
        (begins < F.least("end", "a_end")) & (F.col("bucket") == F.floor(begins / size)))
    shared = pairs.groupBy("date", "stock_symbol").agg(F.count("*").alias("overlaps"), F.sum(F.col("ret") * F.col("a_ret")).alias("product"))

    squares = moves.groupBy("date", "stock_symbol").agg(F.sum(F.col("ret") * F.col("ret")).alias("squares"))
    of_anchor = squares.where(~others).select("date", F.col("squares").alias("a_squares"))
    scale = F.sqrt(F.col("squares") * F.col("a_squares"))
    moved = (F.col("squares") > 0) & (F.col("a_squares") > 0)
    return squares.where(others).join(of_anchor, "date").join(shared, ["date", "stock_symbol"], "left").select(
        "date", "stock_symbol", F.coalesce("overlaps", F.lit(0)).alias("overlaps"),
        F.when(moved, F.coalesce("product", F.lit(0.0)) / scale).alias("correlation"))
