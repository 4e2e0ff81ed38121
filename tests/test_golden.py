"""Seven hand-computed bars: newest-first input, a padded symbol, hour and day
boundaries, a null close, a volume sum beyond 32 bits, and two symbols."""

from __future__ import annotations

import datetime as dt

import pytest

from minutebars.operators import compare, rollups, running
from minutebars.operators.history import merge_history

T = dt.datetime
D = dt.date
FETCHED = T(2024, 1, 5, 12, 0)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        ("AAA", "2024-01-03 09:30:00", 16.0, 19.0, 15.0, 18.0, 400),
        ("AAA", "2024-01-02 10:00:00", 12.0, 15.0, 11.0, 14.0, 300),
        ("AAA ", "2024-01-02 09:59:00", 10.0, 13.0, 9.0, 12.0, 200),
        ("AAA", "2024-01-02 09:30:00", 8.0, 11.0, 7.0, 10.0, 100),
        ("BBB", "2024-01-04 00:00:00", 104.0, 107.0, 103.0, 106.0, 50),
        ("BBB", "2024-01-03 23:59:00", 100.0, 103.0, 99.0, None, 2000000000),
        ("BBB", "2024-01-03 23:58:00", 98.0, 101.0, 97.0, 100.0, 2000000000),
    ]
    raw = spark.createDataFrame(
        [(*r, FETCHED) for r in rows],
        "stock_symbol string, timestamp string, open double, high double, low double, close double, "
        "volume bigint, fetched_at timestamp")
    return merge_history(raw).cache()


def sorted_rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_daily_avg(history):
    assert sorted_rows(rollups.daily_avg(history), "stock_symbol", "date") == [
        ("AAA", D(2024, 1, 2), 10.0, 13.0, 9.0, 12.0, 600),
        ("AAA", D(2024, 1, 3), 16.0, 19.0, 15.0, 18.0, 400),
        ("BBB", D(2024, 1, 3), 99.0, 102.0, 98.0, 100.0, 4000000000),
        ("BBB", D(2024, 1, 4), 104.0, 107.0, 103.0, 106.0, 50),
    ]


def test_hourly_max(history):
    assert sorted_rows(rollups.hourly_max(history), "stock_symbol", "hour") == [
        ("AAA", D(2024, 1, 2), T(2024, 1, 2, 9), 13.0),
        ("AAA", D(2024, 1, 2), T(2024, 1, 2, 10), 15.0),
        ("AAA", D(2024, 1, 3), T(2024, 1, 3, 9), 19.0),
        ("BBB", D(2024, 1, 3), T(2024, 1, 3, 23), 103.0),
        ("BBB", D(2024, 1, 4), T(2024, 1, 4, 0), 107.0),
    ]


def test_daily_volume_equals_daily_avg_volume(history):
    vol = sorted_rows(rollups.daily_volume(history), "stock_symbol", "date")
    avg = sorted_rows(rollups.daily_avg(history).select("stock_symbol", "date", "total_volume"),
                      "stock_symbol", "date")
    assert vol == avg


def test_moving_avg_close_carries_across_days_and_nulls(history):
    got = sorted_rows(running.moving_avg_close(history), "stock_symbol", "timestamp")
    assert got == [
        (T(2024, 1, 2, 9, 30), "AAA", 10.0, 10.0),
        (T(2024, 1, 2, 9, 59), "AAA", 12.0, 11.0),
        (T(2024, 1, 2, 10, 0), "AAA", 14.0, 12.0),
        (T(2024, 1, 3, 9, 30), "AAA", 18.0, 13.5),
        (T(2024, 1, 3, 23, 58), "BBB", 100.0, 100.0),
        (T(2024, 1, 3, 23, 59), "BBB", None, 100.0),
        (T(2024, 1, 4, 0, 0), "BBB", 106.0, 103.0),
    ]


def test_compare_by_position_pairs_shifted_days(history):
    daily = rollups.daily_avg(history)
    got = sorted_rows(compare.compare_by_position(daily, "date", "avg_close", "AAA", "BBB"), "position")
    assert got == [(1, T(2024, 1, 2), 12.0, 100.0), (2, T(2024, 1, 3), 18.0, 106.0)]


def test_compare_by_time_leaves_gaps_null(history):
    daily = rollups.daily_avg(history)
    got = sorted_rows(compare.compare_by_time(daily, "date", "avg_close", "AAA", "BBB"), "label")
    assert got == [
        (T(2024, 1, 2), "AAA", "BBB", 12.0, None),
        (T(2024, 1, 3), "AAA", "BBB", 18.0, 100.0),
        (T(2024, 1, 4), "AAA", "BBB", None, 106.0),
    ]


def test_series_arrays_keep_nulls_in_place(history):
    series = compare.series_arrays(running.moving_avg_close(history).withColumn(
        "moving_avg_close", running.moving_avg_close(history)["close"]), "moving_avg_close", ["BBB"])
    row = series.collect()[0]
    assert row["labels"] == [T(2024, 1, 3, 23, 58), T(2024, 1, 3, 23, 59), T(2024, 1, 4, 0, 0)]
    assert row["values"] == [100.0, None, 106.0]
