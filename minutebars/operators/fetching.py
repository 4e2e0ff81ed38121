"""What the feed should be asked for next, and what it was never asked for in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.operators.history import clean_bars
from minutebars.operators.ranking import with_position

DAY_MICROS = 24 * 3600 * 1_000_000


def fetch_plan(coverage: DataFrame) -> DataFrame:
    """Active symbols in the order to request them: ``priority`` 1 comes first.

    Stalest last good reply first, then stalest stored minute, then by symbol;
    what is missing altogether comes before any time.  ``coverage`` is what
    :func:`minutebars.operators.feed.fetch_coverage` returns.
    """
    ordered = with_position(coverage.select("stock_symbol", "last_ok_at", "last_minute"),
                            ["last_ok_at", "last_minute", "stock_symbol"])
    return ordered.select(F.col("position").alias("priority"), "stock_symbol", "last_ok_at", "last_minute")


def coverage_holes(raw: DataFrame, symbols: DataFrame, reach_days: int = 20) -> DataFrame:
    """Stretches of an active symbol's history that no download covered.

    A download covers all time from its first to its last minute.  A hole's
    length is the number of minutes inside it at which any symbol has a bar, so
    nights and holidays do not count.  ``recoverable_minutes`` are those a full
    download, reaching ``reach_days`` back from the latest fetch, still brings.

    All market minutes are numbered once; a hole begins and ends at such
    minutes, so its length is a difference of two numbers.
    """
    rows = clean_bars(raw).where(F.col("timestamp").isNotNull())
    minutes = with_position(rows.select("timestamp").distinct(), ["timestamp"]).select("timestamp", "position")
    latest = raw.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    reached = F.unix_micros("timestamp") >= F.lit(latest).cast("long") - reach_days * DAY_MICROS
    first_reached = F.lit(minutes.where(reached).agg(F.min("position")).first()[0]).cast("long")

    active = symbols.where("active").select("stock_symbol").distinct()
    downloads = (rows.groupBy("stock_symbol", "fetched_at").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
                 .join(active, "stock_symbol", "left_semi"))
    earlier = Window.partitionBy("stock_symbol").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    holes = downloads.select("stock_symbol", F.max("last").over(earlier).alias("covered_until"), F.col("first").alias("covered_from"))
    numbered = (holes.where("covered_from > covered_until")
                .join(minutes.select(F.col("timestamp").alias("covered_until"), F.col("position").alias("a")), "covered_until")
                .join(minutes.select(F.col("timestamp").alias("covered_from"), F.col("position").alias("b")), "covered_from"))
    recoverable = F.col("b") - F.greatest(F.col("a") + 1, first_reached)
    return numbered.where("b - a > 1").select(
        "stock_symbol", "covered_until", "covered_from", (F.col("b") - F.col("a") - 1).alias("missed_minutes"),
        F.when(first_reached.isNotNull(), F.greatest(recoverable, F.lit(0))).otherwise(0).cast("long").alias("recoverable_minutes"))
