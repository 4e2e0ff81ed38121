"""Jobs over the stored bar downloads (``minute_bars``)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.operators import correlation, fill, history as hist, quality, ranking, returns, rollups, running, trades
from minutebars.plans.common import history, table
from minutebars.schemas import DAILY_AVG, DAILY_VOLUME, HISTORY, MINUTE_BARS
from minutebars.session import work_dir
from minutebars.sources.keyed import KeyedTable, PartTable, bar_part, month_part

# The moment history_as_of reconstructs by default.
AS_OF = "2024-04-01 00:00:00"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored bar history: unique by (symbol, minute), in parts by date."""
    return KeyedTable(spark, path, HISTORY, keys=["stock_symbol", "timestamp"],
                      order=["fetched_at", "volume", "close", "open", "high", "low"],
                      part=bar_part())


def bar_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table if absent, upsert every stored download, read it back."""
    raw = table(spark, data_dir, "minute_bars")
    store = history_table(spark, work_dir(spark, "history")).ensure()
    store.upsert(hist.merge_history(raw), unique=True)
    return store.read()


def strict_bar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each download only if all its time texts are usable, and report on all.

    The good ones are merged into a stored history; the others change nothing.
    """
    raw = table(spark, data_dir, "minute_bars")
    report = hist.download_report(raw)
    good = raw.withColumn("symbol", hist.strip_spaces("stock_symbol")).join(
        report.where("loaded").select(F.col("stock_symbol").alias("symbol"), "fetched_at"), ["symbol", "fetched_at"], "left_semi")
    store = history_table(spark, work_dir(spark, "strict-history")).ensure()
    store.upsert(hist.merge_history(good), unique=True)
    return report


def vwap_session(spark, data_dir):
    return rollups.vwap_session(history(spark, data_dir))


def market_beta(spark, data_dir):
    return returns.market_beta(returns.daily_returns(rollups.daily_candles(history(spark, data_dir))))


def normalize_bars(spark, data_dir):
    return hist.normalize_bars(table(spark, data_dir, "minute_bars"))


def bar_dedup_exact(spark, data_dir):
    return hist.dedup_exact(table(spark, data_dir, "minute_bars"))


def history_as_of(spark, data_dir, as_of: str = AS_OF):
    return hist.history_as_of(table(spark, data_dir, "minute_bars"), as_of)


def replace_window_history(spark, data_dir):
    return hist.replace_window_history(table(spark, data_dir, "minute_bars"))


def daily_avg(spark, data_dir):
    return rollups.daily_avg(history(spark, data_dir))


def hourly_max(spark, data_dir):
    return rollups.hourly_max(history(spark, data_dir))


def daily_volume(spark, data_dir):
    return rollups.daily_volume(history(spark, data_dir))


def moving_avg_close(spark, data_dir):
    return running.moving_avg_close(history(spark, data_dir))


def sorted_result_rank(spark, data_dir):
    """daily_avg in published order (symbol, date) with each row's 1-based position."""
    ranked = ranking.with_position(rollups.daily_avg(history(spark, data_dir)), ["stock_symbol", "date"])
    return ranked.select("position", "stock_symbol", "date", "avg_open", "avg_high", "avg_low",
                         "avg_close", "total_volume")


def daily_candles(spark, data_dir):
    return rollups.daily_candles(history(spark, data_dir))


def resample_bars(spark, data_dir, minutes: int = 5):
    return rollups.resample_bars(history(spark, data_dir), minutes)


def vwap_daily(spark, data_dir):
    return rollups.vwap_daily(history(spark, data_dir))


def intraday_range_stats(spark, data_dir):
    return rollups.intraday_range_stats(history(spark, data_dir))


def session_bar_counts(spark, data_dir):
    return rollups.session_bar_counts(history(spark, data_dir))


def hourly_volume_profile(spark, data_dir):
    return rollups.hourly_volume_profile(history(spark, data_dir))


def minute_gaps(spark, data_dir):
    return rollups.minute_gaps(history(spark, data_dir))


def cumulative_daily_volume(spark, data_dir):
    return running.cumulative_daily_volume(history(spark, data_dir))


def rolling_mean_close(spark, data_dir, bars: int = 20):
    return running.rolling_mean_close(history(spark, data_dir), bars)


def ema_close(spark, data_dir, span: int = 20):
    return running.ema_close(history(spark, data_dir), span)


def max_drawdown(spark, data_dir):
    return running.max_drawdown(history(spark, data_dir))


def minute_returns(spark, data_dir):
    return returns.minute_returns(history(spark, data_dir))


def price_jumps(spark, data_dir, threshold: float = 0.05):
    return returns.price_jumps(returns.minute_returns(history(spark, data_dir)), threshold)


def daily_volatility(spark, data_dir):
    return returns.daily_volatility(returns.minute_returns(history(spark, data_dir)))


def daily_returns(spark, data_dir):
    return returns.daily_returns(rollups.daily_candles(history(spark, data_dir)))


def gap_open_returns(spark, data_dir):
    return returns.gap_open_returns(history(spark, data_dir))


def relative_volume_daily(spark, data_dir, lookback: int = 10):
    return returns.relative_volume_daily(rollups.daily_volume(history(spark, data_dir)), lookback)


def daily_volume_share(spark, data_dir):
    return returns.daily_volume_share(rollups.daily_volume(history(spark, data_dir)))


def top_volume_symbols_daily(spark, data_dir, k: int = 3):
    return returns.top_volume_symbols_daily(rollups.daily_volume(history(spark, data_dir)), k)


def return_correlation_pairs(spark, data_dir):
    daily = returns.daily_returns(rollups.daily_candles(history(spark, data_dir)))
    return correlation.return_correlation_pairs(daily)


def fill_forward_minutes(spark, data_dir):
    return fill.fill_forward_minutes(history(spark, data_dir))


def approx_close_quantiles(spark, data_dir):
    return quality.approx_close_quantiles(history(spark, data_dir))


def bars_by_symbol_write(spark, data_dir):
    """Store the history one folder per symbol, rewrite one symbol, and read it all back.

    The rewrite carries only the most active symbol, so every other symbol's
    folder must come back unchanged.
    """
    from minutebars.operators.compare import most_active_symbols
    from minutebars.sources.bar_store import read_by_symbol, write_by_symbol

    h = history(spark, data_dir)
    path = work_dir(spark, "bars-by-symbol")
    write_by_symbol(h, path)
    top = most_active_symbols(h, 1)
    stored = read_by_symbol(spark, path, HISTORY)
    write_by_symbol(stored.where(F.col("stock_symbol").isin(top)), path)
    return read_by_symbol(spark, path, HISTORY)


def intraday_volume_curve(spark, data_dir):
    """Average cumulative share of regular-session volume by minute of day, per symbol."""
    return rollups.intraday_volume_curve(history(spark, data_dir))


def breakout_backtest(spark, data_dir, bars: int = 20):
    """Every purchase of a breakout rule, and what it earned."""
    return trades.breakout_trades(history(spark, data_dir), bars)


def momentum_backtest(spark, data_dir, lookback: int = 5):
    """What holding the strongest tenth of all symbols would have earned, day by day."""
    return trades.momentum_portfolio(rollups.daily_candles(history(spark, data_dir)), lookback)


def exchange_daily_overview(spark, data_dir):
    """Symbols that traded, rose and fell per exchange, currency and date, and the turnover."""
    return returns.market_overview(history(spark, data_dir), table(spark, data_dir, "symbol_list"))


SENT_DOWNLOADS = 2_000_000  # so many keys of downloads, about 200 MB, fit every executor


def download_store(spark: SparkSession, path: str) -> PartTable:
    """Raw downloads as they came, in parts by the date they were fetched."""
    return PartTable(spark, path, MINUTE_BARS)


def archive_replaced(store: PartTable, archive: PartTable) -> DataFrame:
    """Move downloads that the history no longer needs from one store to another.

    Only parts that hold such downloads are written again, and the archive is
    written first: a stop in between leaves rows in both stores, and the next run
    puts that right.  Returns the report on all downloads that were stored.
    """
    part = F.date_format("fetched_at", "yyyy-MM-dd")
    report = hist.download_retention(store.read()).checkpoint()
    gone = report.where("live_bars = 0").select(F.col("stock_symbol").alias("_symbol"), "fetched_at")
    dates = gone.groupBy(part).count().collect()
    touched = [r[0] for r in dates]
    few = sum(r[1] for r in dates) <= SENT_DOWNLOADS
    if few:  # then the stored rows stay in their tasks
        gone = F.broadcast(gone)
    if touched:
        matched = lambda rows, how: rows.withColumn("_symbol", hist.strip_spaces("stock_symbol")).join(gone, ["_symbol", "fetched_at"], how)
        stored = store.read(touched)
        archive.replace(matched(archive.read(touched), "left_anti").unionByName(matched(stored, "left_semi")), part, arranged=few)
        store.replace(matched(stored, "left_anti"), part, touched, arranged=few)
    return report


def download_retention(spark, data_dir):
    """Store every download, archive those that later ones replaced, and report on all."""
    root = work_dir(spark, "downloads")
    store = download_store(spark, f"{root}/current")
    store.replace(table(spark, data_dir, "minute_bars"), F.date_format("fetched_at", "yyyy-MM-dd"))
    return archive_replaced(store, download_store(spark, f"{root}/archive"))


def daily_results_refresh(spark: SparkSession, data_dir: str, since: str = AS_OF) -> DataFrame:
    """Bring stored daily results up to date after new downloads.

    The results stand as of ``since``; only the rows that later downloads touched
    are computed again and replaced.  Returns these with their old and new values.
    """
    raw = table(spark, data_dir, "minute_bars")
    root = work_dir(spark, "daily-results")
    before = hist.history_as_of(raw, since)
    stores = [KeyedTable(spark, f"{root}/{name}", schema, ["stock_symbol", "date"], [], month_part())
              for name, schema in (("daily_avg", DAILY_AVG), ("daily_volume", DAILY_VOLUME))]
    for store, compute in zip(stores, (rollups.daily_avg, rollups.daily_volume)):
        store.ensure().replace(compute(before), store.part)
    changes = hist.daily_changes(raw, since).checkpoint()
    for store in stores:
        store.put(changes)
    return changes.select("stock_symbol", "date", "added_bars", "revised_bars", "old_avg_close", "avg_close",
                          "old_total_volume", "total_volume")


def update_and_clean(store: KeyedTable, updates: Iterable[tuple[str, DataFrame]], keep: int = 3) -> DataFrame:
    """Upsert named updates of raw bars one by one, then free what they left behind.

    The newest ``keep`` versions stay readable.  Returns them as read after the
    clean-up, one row each: the update's name (``version``), its symbols, bars, total
    volume and oldest fetch time.
    """
    names = {}
    for name, raw in updates:
        # An upsert reads its rows to find the parts they touch and again to write them.
        # Kept on disk, they are merged once and take no memory from its tasks.
        merged = hist.merge_history(raw).persist(StorageLevel.DISK_ONLY)
        try:
            store.upsert(merged, unique=True)
        finally:
            merged.unpersist()
        names[store.versions()[-1]] = name
    store.clean(keep)
    found = [store.read(version=v).agg(
        F.count_distinct("stock_symbol").alias("symbols"), F.count("*").alias("bars"), F.sum("volume").alias("total_volume"),
        F.min("fetched_at").alias("oldest_fetch")).select(F.lit(names[v]).alias("version"), "*") for v in store.versions()[-keep:] if v in names]
    empty = "version string, symbols long, bars long, total_volume long, oldest_fetch timestamp"
    return reduce(DataFrame.union, found, store.spark.createDataFrame([], empty))
