"""Keeping the bar history and its results current as downloads land.

Downloads arrive as Parquet files in a landing folder.  A file-source stream
hands each micro-batch to :meth:`BarStream.process`, which

1. upserts the batch into the history table (unique by symbol and minute,
   kept in parts by date), so a re-delivered batch or a late, older download
   changes nothing;
2. recomputes every maintained result only where the batch touched it, and
   replaces those parts of the result tables.

A later version of a bar must *replace* the earlier one in every aggregate,
which Spark's incremental streaming aggregations cannot retract; recomputing
the touched parts from the history gives exact results instead.  Every
write is keyed by part or by batch id, so a batch replayed after a crash
from the checkpoint leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.functions import parse_minute, strip_spaces
from minutebars.operators import rollups, running
from minutebars.operators.history import merge_history
from minutebars.schemas import DAILY_AVG, DAILY_VOLUME, HISTORY, HOURLY_MAX, MINUTE_BARS
from minutebars.session import use_wall_clock
from minutebars.sources.keyed import KeyedTable, PartTable, bar_part, month_part, symbol_bucket

VIEWS = ("daily_avg", "hourly_max", "daily_volume", "moving_avg_close", "activity_sessions", "late_bars")
LATE_WATERMARK_MINUTES = 60


class BarStream:
    """A streaming job that maintains the history and chosen results under ``state_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str,
                 views: Sequence[str] = VIEWS, session_gap_minutes: int = 30, symbol_buckets: int = 1):
        unknown = set(views) - set(VIEWS)
        if unknown:
            raise ValueError(f"unknown views: {sorted(unknown)}")
        self.spark = use_wall_clock(spark)
        self.landing_dir = landing_dir
        self.state_dir = state_dir.rstrip("/")
        self.views = list(views)
        self.session_gap_minutes = session_gap_minutes
        self.history = KeyedTable(spark, f"{self.state_dir}/history", HISTORY,
                                  keys=["stock_symbol", "timestamp"],
                                  order=["fetched_at", "volume", "close", "open", "high", "low"],
                                  part=bar_part(buckets=symbol_buckets))

    # -- running -----------------------------------------------------------------
    def run(self, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has landed, then stop; a later run resumes from the checkpoint."""
        reader = self.spark.readStream.schema(MINUTE_BARS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.parquet(self.landing_dir)
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Reading the few columns needed from the landed files again costs less than
        # caching every raw row; only the merged bars are kept.
        if batch.isEmpty():
            return
        updates = merge_history(batch).persist()
        try:
            touched = self.history.ensure().upsert(updates, unique=True)
            if "late_bars" in self.views:
                self._late_bars(batch, batch_id)
            if touched:
                self._refresh(updates, touched)
        finally:
            updates.unpersist()

    # -- reading -----------------------------------------------------------------
    def view(self, name: str) -> PartTable:
        path, schema = f"{self.state_dir}/{name}", VIEW_SCHEMAS[name]
        if name in DAILY_KEYS:
            return KeyedTable(self.spark, path, schema, DAILY_KEYS[name], [], month_part())
        return PartTable(self.spark, path, schema)

    def read(self, name: str) -> DataFrame:
        """The current state of ``history`` or of one maintained result."""
        if name == "history":
            return self.history.read()
        if name == "late_bars":
            return late_bars_totals(self.view("late_bars").read())
        if name == "moving_avg_close":
            return running.means_across_days(self.view("day_closes").read(), self.view("day_sums").read())
        return self.view(name).read().select(*RESULT_COLUMNS[name])

    # -- maintenance ---------------------------------------------------------------
    def _refresh(self, updates: DataFrame, touched: list[str]) -> None:
        bars = self.history.read(touched)
        for name, compute in DAILY_VIEWS.items():
            if name in self.views:
                self.view(name).put(compute(bars))
        if "moving_avg_close" in self.views:
            # Sums inside each day; reading adds the days before.  So a late bar rewrites its own day only.
            self.view("day_closes").replace(running.day_closes(bars), self.history.part)
            self.view("day_sums").put(running.day_sums(bars))
        if "activity_sessions" in self.views:
            self._refresh_sessions(updates)

    def _refresh_sessions(self, updates: DataFrame) -> None:
        """Recompute sessions only where the new bars can change them.

        Per touched symbol the range to recompute runs from its earliest to its
        latest new minute, widened to every stored session that starts or ends
        within one gap of it.  Bars outside that range were more than a gap away
        from it before and still are, so their sessions stay as stored.  The
        new sessions replace the overlapping ones; the others of the touched symbol
        buckets are written again as they are.
        """
        gap = F.expr(f"INTERVAL {self.session_gap_minutes} MINUTES")
        view = self.view("activity_sessions")
        bucket = symbol_bucket()
        touched = updates.groupBy("stock_symbol").agg(F.min("timestamp").alias("lo"),
                                                      F.max("timestamp").alias("hi")).cache()
        stored = view.read(r[0] for r in touched.select(bucket).distinct().collect())
        near = (stored.join(touched, "stock_symbol")
                .where((F.col("session_end") >= F.col("lo") - gap) & (F.col("session_start") <= F.col("hi") + gap))
                .groupBy("stock_symbol").agg(F.min("session_start").alias("s0"), F.max("session_end").alias("e0")))
        ranges = (touched.join(near, "stock_symbol", "left")
                  .select("stock_symbol", F.least("lo", "s0").alias("r_lo"), F.greatest("hi", "e0").alias("r_hi"))
                  .cache())
        bounds = ranges.agg(F.min("r_lo"), F.max("r_hi")).first()
        first, last = str(bounds[0])[:10], str(bounds[1])[:10]
        near_bars = self.history.read(n for n in self.history.parts() if first <= n.split(".")[0] <= last)
        bars = (near_bars.join(ranges, "stock_symbol")
                .where(F.col("timestamp").between(F.col("r_lo"), F.col("r_hi")))
                .select(*HISTORY.fieldNames()))
        fresh = running.activity_sessions(bars, self.session_gap_minutes)
        kept = (stored.join(ranges, "stock_symbol", "left")
                .where(F.col("r_lo").isNull() | (F.col("session_end") < F.col("r_lo")) | (F.col("session_start") > F.col("r_hi")))
                .select(*view.schema.fieldNames()))
        view.replace(fresh.select(*view.schema.fieldNames()).unionByName(kept), bucket)
        ranges.unpersist()
        touched.unpersist()

    def _late_bars(self, batch: DataFrame, batch_id: int) -> None:
        """Per download in this batch: rows on time or behind the watermark.

        A download's watermark is the latest minute of all earlier downloads
        minus one hour.  Each batch stores its own counts and its latest
        minute under its batch id, so a replayed batch overwrites itself.
        """
        view = self.view("late_bars")
        rows = batch.select(strip_spaces("stock_symbol").alias("stock_symbol"),
                            parse_minute("timestamp").alias("minute"), "fetched_at")
        earlier = view.read(n for n in view.parts() if int(n) < batch_id)
        prior_max = earlier.agg(F.max("batch_max_minute")).first()[0]
        per_download = rows.groupBy("fetched_at").agg(F.max("minute").alias("m"))
        before = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_download.withColumn("prev_max", F.max("m").over(before))
        if prior_max is not None:
            marks = marks.withColumn("prev_max", F.greatest("prev_max", F.lit(prior_max)))
        # Kept, so that their size is known: few enough are sent to the rows, which then stay where they are.
        marks = marks.withColumn("watermark", F.col("prev_max") - F.expr(
            f"INTERVAL {LATE_WATERMARK_MINUTES} MINUTES")).persist()
        batch_max = marks.agg(F.max("m")).first()[0]
        tagged = rows.join(marks.select("fetched_at", "watermark"), "fetched_at")
        valid = F.col("minute").isNotNull()
        late = F.col("watermark").isNotNull() & (F.col("minute") < F.col("watermark"))
        lateness = F.floor((F.unix_seconds("watermark") - F.unix_seconds("minute")) / 60)
        counts = tagged.groupBy("stock_symbol").agg(
            F.count(F.when(valid & ~late, 1)).alias("on_time_rows"),
            F.count(F.when(valid & late, 1)).alias("late_rows"),
            F.max(F.when(valid & late, lateness)).alias("max_lateness_minutes")).where("on_time_rows + late_rows > 0")
        out = counts.withColumns({"max_lateness_minutes": F.col("max_lateness_minutes").cast("bigint"),
                                  "batch_max_minute": F.lit(batch_max).cast("timestamp"),
                                  "batch_id": F.lit(batch_id).cast("bigint")})
        view.replace(out, F.col("batch_id"), [str(batch_id)])
        marks.unpersist()


def late_bars_totals(partials: DataFrame) -> DataFrame:
    """Sum the per-batch late-row counts into one row per symbol."""
    return partials.groupBy("stock_symbol").agg(
        F.sum("on_time_rows").cast("bigint").alias("on_time_rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.coalesce(F.max("max_lateness_minutes"), F.lit(0)).cast("bigint").alias("max_lateness_minutes"))


RESULT_COLUMNS = {
    "daily_avg": ["stock_symbol", "date", "avg_open", "avg_high", "avg_low", "avg_close", "total_volume"],
    "hourly_max": ["stock_symbol", "date", "hour", "max_high"],
    "daily_volume": ["stock_symbol", "date", "total_volume"],
    "activity_sessions": ["stock_symbol", "session_start", "session_end", "bars", "volume"],
}

LATE_PARTIALS = ("stock_symbol string, on_time_rows bigint, late_rows bigint, max_lateness_minutes bigint, "
                 "batch_max_minute timestamp, batch_id bigint")

DAILY_VIEWS = {"daily_avg": rollups.daily_avg, "hourly_max": rollups.hourly_max, "daily_volume": rollups.daily_volume}

# Results with few rows a day: one part a month, updated by key.
DAILY_KEYS = {"daily_avg": ["stock_symbol", "date"], "hourly_max": ["stock_symbol", "date", "hour"],
              "daily_volume": ["stock_symbol", "date"], "day_sums": ["stock_symbol", "date"]}

# Stored schemas of the maintained results.
VIEW_SCHEMAS = {
    "daily_avg": DAILY_AVG,
    "hourly_max": HOURLY_MAX,
    "daily_volume": DAILY_VOLUME,
    "day_closes": "stock_symbol string, date date, timestamp timestamp, close double, day_sum double, day_n bigint",
    "day_sums": "stock_symbol string, date date, s double, n bigint",
    "late_bars": LATE_PARTIALS,
    "activity_sessions": T.StructType([
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("bars", T.LongType()),
        T.StructField("volume", T.LongType()),
    ]),
}
