"""Archiving downloads that the history no longer needs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from minutebars.operators.history import download_retention, merge_history
from minutebars.plans.bars import archive_replaced, download_store
from minutebars.plans.common import table


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_archiving_keeps_the_history_and_every_row(spark, odd):
    raw = table(spark, odd, "minute_bars").cache()
    root = tempfile.mkdtemp(prefix="minutebars-io-")
    store, archive = download_store(spark, f"{root}/current"), download_store(spark, f"{root}/archive")
    part = F.date_format("fetched_at", "yyyy-MM-dd")
    store.replace(raw, part)
    before = store.parts()

    report = archive_replaced(store, archive).toPandas()
    gone = report[report.live_bars == 0]
    assert 0 < len(gone) < len(report)
    assert archive.read().count() == gone.rows.sum()
    assert same_rows(archive.read().unionByName(store.read()), raw)
    assert same_rows(merge_history(store.read()), merge_history(raw))
    days = set(gone.fetched_at.dt.strftime("%Y-%m-%d"))
    assert {n for n, folder in before.items() if store.parts().get(n) != folder} == days

    # A run that stopped after writing the archive left its rows in both stores.
    store.replace(raw, part)
    archive_replaced(store, archive)
    assert same_rows(archive.read().unionByName(store.read()), raw)

    now = store.parts()
    assert (archive_replaced(store, archive).toPandas().live_bars > 0).all()
    assert store.parts() == now


def test_downloads_without_a_valid_minute_and_an_empty_store(spark):
    root = tempfile.mkdtemp(prefix="minutebars-io-")
    store, archive = download_store(spark, os.path.join(root, "a")), download_store(spark, os.path.join(root, "b"))
    assert archive_replaced(store, archive).isEmpty()
    rows = [("ABC ", "2024-03-04 09:30:00", 1), ("ABC", None, 1), ("ABC", "2024-03-04 09:30:00", 2), ("ABC", "n/a", 3)]
    raw = spark.createDataFrame(rows, "stock_symbol string, timestamp string, n int").select(
        "stock_symbol", "timestamp", *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("long").alias("volume"), F.timestamp_seconds("n").alias("fetched_at"))
    store.replace(raw, F.lit("1970-01-01"))
    got = {r.fetched_at.second: (r.rows, r.minutes, r.live_bars, r.redundant_since and r.redundant_since.second)
           for r in archive_replaced(store, archive).collect()}
    assert got == {1: (2, 1, 0, 2), 2: (1, 1, 1, None), 3: (1, 0, 0, 3)}
    assert store.read().count() == 1


def test_stored_rows_are_not_shuffled_again(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="minutebars-io-")
    store, archive = download_store(spark, f"{root}/current"), download_store(spark, f"{root}/archive")
    store.replace(table(spark, odd, "minute_bars"), F.date_format("fetched_at", "yyyy-MM-dd"))
    monkeypatch.setattr(type(store.read()), "repartitionByRange", lambda *a: pytest.fail("rows were arranged twice"))
    report = archive_replaced(store, archive)
    assert archive.read().count() == report.where("live_bars = 0").agg(F.sum("rows")).first()[0]


def test_downloads_are_shuffled_once_by_minute(spark, odd):
    plan = download_retention(table(spark, odd, "minute_bars"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by minute, then by download


def test_report_on_repeats_and_missing_values(spark):
    # Made-up downloads with repeated rows, unusable times and missing values.
    rows = [("A", "2024-03-04 09:30", 1)] * 3 + [("A", "n/a", 1), (" A", None, 2), ("A", "", 2), ("A", "2024-03-04 09:30:00", 4),
            (None, "2024-03-04 09:30", 1), (None, "2024-03-04 09:30", 2), ("B", "2024-03-04 09:30", None), ("B", None, None)]
    raw = spark.createDataFrame(rows, "stock_symbol string, timestamp string, n int").select(
        "stock_symbol", "timestamp", *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("long").alias("volume"), F.timestamp_seconds("n").alias("fetched_at"))
    second = F.unix_seconds("redundant_since")
    got = download_retention(raw).select("stock_symbol", F.unix_seconds("fetched_at"), "rows", "minutes", "live_bars", second)
    assert set(map(tuple, got.collect())) == {("A", 1, 4, 1, 0, 4), ("A", 2, 2, 0, 0, 2), ("A", 4, 1, 1, 1, None),
                                              (None, 1, 1, 1, 0, 2), (None, 2, 1, 1, 1, None), ("B", None, 2, 1, 1, None)}
