"""JSON export, feed and file differences, and late bars against plain computations."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from minutebars.operators.history import clean_bars
from minutebars.plans import bars, batch, feed
from minutebars.plans.common import history, table
from minutebars.streaming.bars import BarStream
from tests.compare import assert_same


def test_exported_records_read_back_as_the_results(spark, odd):
    got = defaultdict(list)
    for row in batch.results_json_export(spark, odd).collect():
        got[row.result].append(json.loads(row.record))
    jobs = {"daily_avg": bars.daily_avg, "hourly_max": bars.hourly_max, "daily_volume": bars.daily_volume,
            "moving_avg_close": bars.moving_avg_close}
    assert got.keys() == jobs.keys()
    for name, job in jobs.items():
        want = job(spark, odd)
        assert all(list(record) == want.columns for record in got[name])
        times = {f: "%Y-%m-%d" if t == "date" else "%Y-%m-%d %H:%M:%S" for f, t in want.dtypes if t in ("date", "timestamp")}
        want = want.toPandas()
        for column, layout in times.items():
            want[column] = pd.to_datetime(want[column]).dt.strftime(layout)
        assert_same(pd.DataFrame(got[name], columns=want.columns), want)


def test_reconciled_bars_are_those_that_differ(spark, odd):
    values = ["open", "high", "low", "close", "volume"]
    side = lambda df: {(r.stock_symbol, r.timestamp): [r[v] for v in values] for r in df.collect()}
    files, replies = side(history(spark, odd)), side(feed.feed_ingest(spark, odd))
    want = []
    for key in files.keys() & replies.keys():
        names = [v for v, a, b in zip(values, files[key], replies[key]) if a != b]
        if names:
            want.append((*key, ",".join(names), replies[key][3], files[key][3], replies[key][4], files[key][4]))
    got = feed.feed_vs_files_reconcile(spark, odd)
    assert want
    assert_same(got.toPandas(), pd.DataFrame(want, columns=got.columns, dtype=object))


def test_late_bars_match_a_walk_over_the_downloads(spark, odd):
    raw = table(spark, odd, "minute_bars")
    root = tempfile.mkdtemp(prefix="minutebars-io-")
    stream = BarStream(spark, f"{root}/landing", f"{root}/state", views=["late_bars"])
    middle = raw.selectExpr("percentile_approx(unix_seconds(fetched_at), 0.5)").first()[0]
    for half in (f"unix_seconds(fetched_at) <= {middle}", f"unix_seconds(fetched_at) > {middle}"):
        raw.where(half).write.mode("append").parquet(f"{root}/landing")
        stream.run(f"{root}/checkpoint")

    counts, newest = defaultdict(lambda: [0, 0, 0]), None
    rows = clean_bars(raw).where("timestamp is not null").select("stock_symbol", "timestamp", "fetched_at").toPandas()
    for _, download in rows.groupby("fetched_at", sort=True):
        limit = None if newest is None else newest - pd.Timedelta(minutes=60)
        for symbol, minute in zip(download.stock_symbol, download.timestamp):
            late = limit is not None and minute < limit
            counts[symbol][late] += 1
            if late:
                counts[symbol][2] = max(counts[symbol][2], int((limit - minute).total_seconds() // 60))
        newest = download.timestamp.max() if newest is None else max(newest, download.timestamp.max())
    got = stream.read("late_bars").toPandas()
    columns = ["stock_symbol", "on_time_rows", "late_rows", "max_lateness_minutes"]
    assert_same(got, pd.DataFrame([(s, *c) for s, c in counts.items()], columns=columns))


@pytest.mark.parametrize("view", ["late_bars", "moving_avg_close"])
def test_raw_rows_of_a_batch_are_not_cached(spark, monkeypatch, view):
    rows = [("ABC ", "2024-03-04 12:00:00", 1), ("ABC", "2024-03-04 09:30:00", 2), ("ABC", "2024-03-04 11:30:00", 2), ("XYZ", "n/a", 3)]
    batch = spark.createDataFrame(rows, "stock_symbol string, timestamp string, n int").select(
        "stock_symbol", "timestamp", *[F.col("n").cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("long").alias("volume"), F.timestamp_seconds("n").alias("fetched_at"))
    monkeypatch.setattr(batch, "persist", lambda *a: pytest.fail("every raw row was cached"))
    stream = BarStream(spark, "unused", tempfile.mkdtemp(prefix="minutebars-io-"), [view])
    stream.process(batch, 0)
    found = {tuple(r) for r in stream.read(view).collect()}
    if view == "late_bars":
        assert found == {("ABC", 2, 1, 90)}
    else:
        assert sorted(r[3] for r in found) == [5 / 3, 2, 2]
