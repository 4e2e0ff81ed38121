"""Cleaning raw bar rows and merging overlapping downloads into one history.

A download is one symbol's reply stored as a file; downloads overlap, so the
same (symbol, minute) arrives many times, sometimes with values that were still
forming.  The history keeps one bar per (symbol, minute): the version from the
most recently fetched download.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions import parse_minute, strip_spaces

BAR_COLUMNS = ["stock_symbol", "timestamp", "open", "high", "low", "close", "volume", "fetched_at"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]
TASK_ROWS = 500_000  # about what one task groups


def winner_key() -> Column:
    """Ordering of competing versions of one bar, largest wins.

    Greatest ``fetched_at``, then the largest volume, close, open, high and
    low.  Struct comparison puts nulls lowest, which is the tie rule.
    """
    return F.struct("fetched_at", "volume", "close", "open", "high", "low")


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of at most ``rows`` rows, shuffled by ``keys`` before anything is grouped.

    It pays where grouping would hardly shrink a task's input: then no task holds the
    groups of a whole file.  The number of tasks follows ``rows``, so what one of them
    holds does not grow with the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return df.repartition(tasks, *keys)


def union_bars(*frames: DataFrame) -> DataFrame:
    """UNION ALL of bar tables by column name; repeats stay (the merge removes them)."""
    if not frames:
        raise ValueError("no bar tables given")
    out = frames[0].select(*BAR_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*BAR_COLUMNS))
    return out


def is_bad_time() -> Column:
    """Whether a row has time text that names no minute."""
    return F.col("timestamp").isNotNull() & parse_minute("timestamp").isNull()


def download_report(raw: DataFrame) -> DataFrame:
    """One row per download: its rows, those with bad time text, and the least such text."""
    bad = F.when(is_bad_time(), F.col("timestamp"))
    return raw.groupBy(strip_spaces("stock_symbol").alias("stock_symbol"), "fetched_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count(bad).alias("bad_rows"), F.min(bad).alias("bad_text")
    ).withColumn("loaded", F.col("bad_rows") == 0)


def clean_bars(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Symbol with outer spaces removed and the time text parsed.

    ``timestamp`` becomes null for rows without valid time text; all other
    columns pass unchanged.  With ``strict`` such text is an error that names it.
    """
    minute = parse_minute("timestamp")
    if strict:
        error = F.raise_error(F.concat(F.lit("unusable time text: "), F.col("timestamp")))
        minute = F.when(is_bad_time(), error.cast("timestamp")).otherwise(minute)
    return raw.select(
        strip_spaces("stock_symbol").alias("stock_symbol"),
        minute.alias("timestamp"),
        "open", "high", "low", "close", "volume", "fetched_at",
    )


def normalize_bars(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The batch job's normalization: clean symbol and time, add date and hour.

    No row is dropped; ``date`` is the calendar date of the bar minute and
    ``hour`` the minute floored to its clock hour (a timestamp that keeps the
    date).  Both are null where the time text is not valid; with ``strict`` such
    text is an error that names it.
    """
    clean = clean_bars(raw, strict)
    return clean.withColumns({
        "date": F.to_date("timestamp"),
        "hour": F.date_trunc("hour", "timestamp"),
    })


def merge_clean(clean: DataFrame) -> DataFrame:
    """One bar per (symbol, minute) from the cleaned rows that have a valid minute.

    A grouped ``max`` over the winner struct: partial aggregation collapses
    repeated downloads before the shuffle, and the grouping key is the minute,
    so a symbol holding a large share of rows is spread over many tasks.
    """
    # Rows without a minute are grouped under a fixed one but never win, and a group
    # without a winner is dropped.  A filter before the grouping would parse every time
    # text twice.  It also keeps the minute non-null, so the optimizer adds null checks to
    # no branch of a plan that reads the history twice (that would stop Spark from
    # reusing the merge's shuffle).
    rows = clean.withColumns({"timestamp": F.coalesce(F.col("timestamp"), F.lit(0).cast("timestamp")),
                              "_valid": F.col("timestamp").isNotNull()})
    won = (rows.groupBy("stock_symbol", "timestamp").agg(F.max(F.when(F.col("_valid"), winner_key())).alias("w"))
           .where(F.col("w").isNotNull()))
    return won.select(
        "stock_symbol", "timestamp",
        F.col("w.open").alias("open"), F.col("w.high").alias("high"),
        F.col("w.low").alias("low"), F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"), F.col("w.fetched_at").alias("fetched_at"),
    )


def merge_history(raw: DataFrame) -> DataFrame:
    """Merge raw bar downloads into the bar history.

    Rows without a valid minute are left out.  Per (symbol, minute) the row of
    the latest ``fetched_at`` wins, ties broken by volume, close, open, high,
    low (nulls lowest).  Row order and repeats do not matter, and a download
    fetched earlier never changes a minute a later one covers.
    """
    return merge_clean(clean_bars(raw))


def history_as_of(raw: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The history as it stood at ``as_of``: only downloads fetched by then.

    The filter is on a stored column, so it reaches the Parquet scan.
    """
    limit = F.lit(as_of).cast("timestamp")
    return merge_history(raw.where(F.col("fetched_at") <= limit))


def daily_changes(raw: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Daily results of each (symbol, date) that downloads after ``since`` changed.

    A bar is added if no earlier download had it, and revised if any of its
    values differs.  Only days that a later download mentions are compared.  Both
    versions of their bars come from one grouping, the old one over downloads fetched
    by ``since`` only.  Besides the new daily means and
    volume, ``old_avg_close`` and ``old_total_volume`` tell what they replace.
    """
    known = F.col("fetched_at") <= F.lit(since).cast("timestamp")
    dated = lambda rows: clean_bars(rows).where(F.col("timestamp").isNotNull()).withColumn("date", F.to_date("timestamp"))
    mentioned = dated(raw.where(~known)).select("stock_symbol", "date").distinct()
    bars = dated(raw).join(mentioned, ["stock_symbol", "date"], "left_semi").groupBy("stock_symbol", "timestamp").agg(
        F.max(winner_key()).alias("new"), F.max(F.when(known, winner_key())).alias("old"))
    added = F.col("old").isNull()
    same = reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in VALUE_COLUMNS])
    days = bars.groupBy("stock_symbol", F.to_date("timestamp").alias("date")).agg(
        F.count(F.when(added, 1)).alias("added_bars"), F.count(F.when(~added & ~same, 1)).alias("revised_bars"),
        F.avg("old.close").alias("old_avg_close"), F.sum("old.volume").alias("old_total_volume"),
        *[F.avg(f"new.{c}").alias(f"avg_{c}") for c in VALUE_COLUMNS[:4]], F.sum("new.volume").alias("total_volume"))
    return days.where("added_bars + revised_bars > 0")


def download_retention(raw: DataFrame) -> DataFrame:
    """One row per download: how many bars of the history still come from it.

    ``rows`` counts repeats, ``minutes`` the different valid minutes.  A bar lives
    until the same symbol's next download that has its minute; ``live_bars`` of the
    download's bars were never replaced.  With none left, ``redundant_since`` is when
    the last of them was, or the download's own ``fetched_at`` if it has no valid minute.
    """
    # One shuffle brings the downloads of a minute together, for the counts and for the
    # order.  Rows without a minute have no order; they are dealt out by download, so that
    # a symbol with many of them is no single task.
    minute = ["stock_symbol", "timestamp", "no_minute_from"]
    rows = clean_bars(raw).withColumn("no_minute_from", F.when(F.col("timestamp").isNull(), F.col("fetched_at")))
    held = deal(rows.select(*minute, "fetched_at"), raw.count(), *minute).groupBy(*minute, "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    later = F.lead("fetched_at").over(Window.partitionBy(*minute).orderBy("fetched_at"))
    valid = F.col("timestamp").isNotNull()
    out = held.withColumn("replaced_at", later).groupBy("stock_symbol", "fetched_at").agg(
        F.sum("n").alias("rows"), F.count("timestamp").alias("minutes"),
        F.count(F.when(valid & F.col("replaced_at").isNull(), 1)).alias("live_bars"),
        F.max(F.when(valid, F.col("replaced_at"))).alias("last"))
    return out.select("stock_symbol", "fetched_at", "rows", "minutes", "live_bars",
                      F.when(F.col("live_bars") == 0, F.coalesce("last", "fetched_at")).alias("redundant_since"))


def dedup_exact(raw: DataFrame) -> DataFrame:
    """Drop exact repeated rows, comparing every column (nulls equal)."""
    return deal(raw, raw.count(), "stock_symbol", "timestamp", "fetched_at").distinct()


def replace_window_history(raw: DataFrame) -> DataFrame:
    """History as if each download replaced all its symbol's bars in its span.

    Applied in ``fetched_at`` order, a download deletes every stored bar of its
    symbol between its earliest and latest minute, then inserts its own.  The
    final state keeps a minute only when the latest download that contains it
    is also the latest download whose span covers it; the bar is then that
    download's version, chosen as :func:`merge_history` chooses.

    Spans are cut into calendar days so the coverage test is an anti join on
    (symbol, date) with a range condition, never a pairing of whole symbols.
    """
    clean = clean_bars(raw).where(F.col("timestamp").isNotNull())
    merged = merge_clean(clean).withColumn("date", F.to_date("timestamp"))
    spans = (clean.groupBy("stock_symbol", "fetched_at")
             .agg(F.min("timestamp").alias("span_start"), F.max("timestamp").alias("span_end")))
    span_days = spans.select(
        "stock_symbol",
        F.col("fetched_at").alias("span_fetched_at"),
        "span_start", "span_end",
        F.explode(F.sequence(F.to_date("span_start"), F.to_date("span_end"))).alias("date"),
    )
    m = merged.alias("m")
    s = span_days.alias("s")
    survivors = m.join(
        s,
        (F.col("m.stock_symbol") == F.col("s.stock_symbol"))
        & (F.col("m.date") == F.col("s.date"))
        & (F.col("s.span_fetched_at") > F.col("m.fetched_at"))
        & (F.col("s.span_start") <= F.col("m.timestamp"))
        & (F.col("s.span_end") >= F.col("m.timestamp")),
        "left_anti",
    )
    return survivors.select(*BAR_COLUMNS)
