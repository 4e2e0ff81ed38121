"""Chart-facing jobs: series arrays and two-symbol comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import compare, returns, rollups
from minutebars.plans.batch import RESULT_NAMES, compute_results
from minutebars.plans.common import history
from minutebars.session import checkpoint_root


def chart_series(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Per result and symbol, time-ordered label and value arrays."""
    checkpoint_root(spark)
    results = compute_results(history(spark, data_dir).checkpoint())  # merged once, read by all four
    out = None
    for name in RESULT_NAMES:
        s = compare.series_arrays(results[name], name, symbols)
        out = s if out is None else out.unionByName(s)
    return out


def compare_by_time(spark, data_dir):
    """Average close of the two most active symbols side by side, per date."""
    h = history(spark, data_dir)
    left, right = compare.most_active_symbols(h, 2)
    return compare.compare_by_time(rollups.daily_avg(h), "date", "avg_close", left, right)


def compare_by_position(spark, data_dir):
    """Hourly highs of the two most active symbols paired by position, as charts pair them."""
    h = history(spark, data_dir)
    left, right = compare.most_active_symbols(h, 2)
    return compare.compare_by_position(rollups.hourly_max(h), "hour", "max_high", left, right)


def asof_compare(spark, data_dir):
    """The second most active symbol's latest bar at or before each bar of the first."""
    h = history(spark, data_dir)
    left, right = compare.most_active_symbols(h, 2)
    return compare.asof_compare(h, left, right)


def close_chart_outline(spark, data_dir, width: int = 1000):
    """Few points per symbol that draw the same line as all its closes."""
    return compare.chart_outline(history(spark, data_dir), width)


def unaligned_correlation(spark, data_dir):
    """How every symbol moves with the most traded one within each day."""
    h = history(spark, data_dir)
    anchor = compare.most_active_symbols(h, 1)
    return returns.unaligned_correlation(h, anchor[0] if anchor else "")
