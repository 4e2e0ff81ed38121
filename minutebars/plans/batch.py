"""The batch job: merge bar files, compute the four results, publish them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.operators import compare, feed, rollups, running
from minutebars.operators.history import merge_history
from minutebars.plans.bars import history_table
from minutebars.plans.common import table
from minutebars.plans.feed import quarantine
from minutebars.schemas import CHART_PAIRS, RESULTS
from minutebars.session import use_wall_clock, work_dir
from minutebars.sources import results as io
from minutebars.sources.tables import table_path

RESULT_NAMES = list(RESULTS)
# One row per bar: published as sorted part files by many tasks.
LARGE_RESULTS = ["moving_avg_close"]


def compute_results(history: DataFrame) -> dict[str, DataFrame]:
    """The four results of the batch job from one bar history."""
    return {
        "daily_avg": rollups.daily_avg(history),
        "hourly_max": rollups.hourly_max(history),
        "daily_volume": rollups.daily_volume(history),
        "moving_avg_close": running.moving_avg_close(history),
    }


def run_bar_analytics(spark: SparkSession, inputs: Sequence[str], output_dir: str,
                      symbols: Sequence[str] | None = None, fmt: str = "parquet",
                      staging_dir: str | None = None,
                      split_results: Sequence[str] = (), fetched_at: str | None = None) -> dict[str, str]:
    """Read bar files, merge them, and publish ``<name>.csv`` for the four results.

    ``symbols`` keeps only those symbols (exact match).  The merged history is
    persisted once and shared by the four results.  Results named in
    ``split_results`` (for instance ``moving_avg_close``, one row per bar) are
    written as a folder ``<name>.csv/`` of sorted part files by many tasks
    instead of one file by one task.  ``fetched_at`` is for files without that
    column (see :func:`minutebars.sources.results.read_bar_files`).
    """
    use_wall_clock(spark)
    raw = io.read_bar_files(spark, inputs, fmt, fetched_at)
    history = compare.filter_symbols(merge_history(raw), list(symbols) if symbols else None)
    return publish_results(spark, history, output_dir, staging_dir, split_results)


def publish_results(spark: SparkSession, history: DataFrame, output_dir: str, staging_dir: str | None = None,
                    split_results: Sequence[str] = ()) -> dict[str, str]:
    """Compute the four results of a history and publish them together."""
    history = history.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staging = staging_dir or work_dir(spark, "publish-staging")
        return io.publish_csv(spark, compute_results(history), output_dir, staging, split_results)
    finally:
        history.unpersist()


def stack_results(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack results as (result, stock_symbol, label, value) by their chart pair."""
    frames = []
    for name, df in tables.items():
        label, value = CHART_PAIRS[name]
        frames.append(df.select(F.lit(name).alias("result"), "stock_symbol",
                                F.col(label).cast("timestamp").alias("label"),
                                F.col(value).cast("double").alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bar_analytics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the stored downloads and read back what it published."""
    out = work_dir(spark, "published")
    run_bar_analytics(spark, [table_path(data_dir, "minute_bars")], out, split_results=LARGE_RESULTS)
    return stack_results({n: io.read_result(spark, out, n) for n in RESULT_NAMES})


def single_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every result as one sorted file and list the records as they lie in it."""
    out = work_dir(spark, "single-files")
    run_bar_analytics(spark, [table_path(data_dir, "minute_bars")], out)
    frames = []
    for name in RESULT_NAMES:
        label, value = CHART_PAIRS[name]
        frames.append(io.read_positions(spark, out, name).select(
            F.lit(f"{name}.csv").alias("file"), "position", "stock_symbol", F.col(label).cast("timestamp").alias("label"), F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, frames)


def feed_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """From feed replies to published results.

    Bars of usable replies join the stored downloads in one history, as if
    fetched when they were requested; the rest is kept in quarantine.
    """
    root = work_dir(spark, "feed-to-results")
    store = history_table(spark, f"{root}/history").ensure()
    store.upsert(merge_history(table(spark, data_dir, "minute_bars")), unique=True)
    parsed = feed.parse_replies(table(spark, data_dir, "feed_replies")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(parsed, f"{root}/quarantine")
        store.upsert(feed.ingest_bars(parsed, "requested_at").withColumnRenamed("requested_at", "fetched_at"), unique=True)
    finally:
        parsed.unpersist()
    publish_results(spark, store.read(), f"{root}/published", split_results=LARGE_RESULTS)
    return stack_results({n: io.read_result(spark, f"{root}/published", n) for n in RESULT_NAMES})


def results_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four results, read each with its schema, export JSON lines per result."""
    root = work_dir(spark, "json-export")
    run_bar_analytics(spark, [table_path(data_dir, "minute_bars")], f"{root}/published", split_results=LARGE_RESULTS)
    frames = []
    for name in RESULT_NAMES:
        io.export_json_lines(io.read_result(spark, f"{root}/published", name), f"{root}/json/{name}")
        frames.append(spark.read.text(f"{root}/json/{name}")
                      .select(F.lit(name).alias("result"), F.col("value").alias("record")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
