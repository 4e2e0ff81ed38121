"""Lining symbols up for charts: by time, by position, as-of, and as series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.schemas import CHART_PAIRS


def most_active_symbols(history: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` symbols with the most history bars; ties to the smaller text.

    Only ``n`` names reach the Spark driver; they become literals, so later filters
    on them reach the scans.
    """
    counts = history.groupBy("stock_symbol").count()
    top = counts.orderBy(F.col("count").desc(), F.col("stock_symbol").asc()).limit(n).collect()
    return [row["stock_symbol"] for row in top]


def filter_symbols(df: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Keep rows whose symbol is in ``symbols`` (exact, case-sensitive); None keeps all."""
    if symbols is None:
        return df
    return df.where(F.col("stock_symbol").isin(list(symbols)))


def as_label(col: str) -> F.Column:
    """A chart label as a timestamp: dates become midnight."""
    return F.col(col).cast("timestamp")


def compare_by_time(result: DataFrame, label: str, value: str, left: str, right: str) -> DataFrame:
    """One row per label where either symbol has a row; each symbol's value in its own column."""
    pair = result.where(F.col("stock_symbol").isin(left, right))
    out = pair.groupBy(label).agg(
        F.max(F.when(F.col("stock_symbol") == left, F.col(value))).alias("left_value"),
        F.max(F.when(F.col("stock_symbol") == right, F.col(value))).alias("right_value"),
    )
    return out.select(as_label(label).alias("label"), F.lit(left).alias("left_symbol"),
                      F.lit(right).alias("right_symbol"),
                      F.col("left_value").cast("double").alias("left_value"),
                      F.col("right_value").cast("double").alias("right_value"))


def compare_by_position(result: DataFrame, label: str, value: str, left: str, right: str) -> DataFrame:
    """Pair the n-th row of each symbol, the left symbol supplying the labels.

    This is how a chart with one shared label axis and two datasets pairs
    points: a gap in the right symbol shifts every later point onto the wrong
    label.  Right rows beyond the left symbol's count are dropped.
    """
    w = Window.partitionBy("stock_symbol").orderBy(label)
    ranked = (result.where(F.col("stock_symbol").isin(left, right))
              .withColumn("position", F.row_number().over(w).cast("bigint")))
    a = ranked.where(F.col("stock_symbol") == left).select(
        "position", as_label(label).alias("label"), F.col(value).cast("double").alias("left_value"))
    b = ranked.where(F.col("stock_symbol") == right).select(
        "position", F.col(value).cast("double").alias("right_value"))
    return a.join(b, "position", "left").select("position", "label", "left_value", "right_value")


def asof_compare(history: DataFrame, left: str, right: str) -> DataFrame:
    """For each bar of ``left``, the latest bar of ``right`` at or before it that day.

    Both symbols' bars are interleaved inside (date) partitions, right before
    left at equal minutes, and the last right bar seen is carried forward.
    """
    both = (history.where(F.col("stock_symbol").isin(left, right))
            .withColumns({"date": F.to_date("timestamp"),
                          "is_left": F.col("stock_symbol") == left}))
    w = (Window.partitionBy("date").orderBy("timestamp", "is_left")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    right_bar = F.when(~F.col("is_left"), F.struct(F.col("timestamp").alias("ts"), F.col("close").alias("c")))
    carried = both.withColumn("b", F.last(right_bar, ignorenulls=True).over(w))
    ratio = F.when(F.col("b.c").isNotNull() & (F.col("b.c") != 0) & F.col("close").isNotNull(),
                   F.col("close") / F.col("b.c"))
    return (carried.where("is_left")
            .select("timestamp", F.col("close").alias("a_close"), F.col("b.ts").alias("b_timestamp"),
                    F.col("b.c").alias("b_close"), ratio.alias("ratio")))


def series_arrays(result: DataFrame, name: str, symbols: list[str] | None = None) -> DataFrame:
    """Chart series of one result: per symbol, label and value arrays in time order.

    Nulls keep their place in the value array.  Each series is sorted in
    per-day pieces first and the pieces are then concatenated, so no task
    sorts a whole series at once; the output row still holds the whole
    series, as a chart needs it.
    """
    label, value = CHART_PAIRS[name]
    df = filter_symbols(result, symbols).select(
        "stock_symbol", as_label(label).alias("label"), F.col(value).cast("double").alias("value"))
    pieces = (df.withColumn("day", F.to_date("label"))
              .groupBy("stock_symbol", "day")
              .agg(F.array_sort(F.collect_list(F.struct("label", "value"))).alias("points")))
    series = (pieces.groupBy("stock_symbol")
              .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("day", "points"))),
                                         lambda p: p["points"])).alias("points")))
    return series.select(
        F.lit(name).alias("result"), "stock_symbol",
        F.transform("points", lambda p: p["label"]).alias("labels"),
        F.transform("points", lambda p: p["value"]).alias("values"))


def chart_outline(history: DataFrame, width: int = 1000) -> DataFrame:
    """The bars that draw a symbol's closes on a chart ``width`` pixels wide.

    Each pixel column keeps the first, last, lowest and highest close that falls into
    it (the earliest of equal ones).  A line through them covers the same pixels as one
    through all bars, and a symbol has at most ``4 * width`` of them.  Bars without a
    close are left out.
    """
    bars = history.where("close is not null").select("stock_symbol", "timestamp", "close", F.unix_seconds("timestamp").alias("t"))
    spans = bars.groupBy("stock_symbol").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    column = F.when(F.col("last") > F.col("first"), F.least(F.lit(width - 1), F.expr(f"{width} * (t - first) div (last - first)"))).otherwise(0)
    bar = F.struct("timestamp", "close")
    kept = bars.join(spans, "stock_symbol").groupBy("stock_symbol", column.cast("int").alias("chart_column")).agg(F.array_distinct(F.array(
        F.min(bar), F.max(bar), F.min_by(bar, F.struct("close", "t")), F.max_by(bar, F.struct(F.col("close"), -F.col("t"))))).alias("bars"))
    return kept.select("stock_symbol", F.explode("bars").alias("b"), "chart_column").select("stock_symbol", "b.timestamp", "b.close", "chart_column")
