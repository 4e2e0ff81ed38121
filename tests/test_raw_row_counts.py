"""Counts over raw bar rows: repeats, disagreeing downloads and different rows."""

from __future__ import annotations

import datetime as dt

import pytest

from minutebars.operators.history import TASK_ROWS, deal, dedup_exact, merge_history
from minutebars.schemas import MINUTE_BARS


@pytest.fixture(scope="module")
def raw(spark):
    at = [dt.datetime(2024, 3, 5, h, tzinfo=dt.timezone.utc) for h in range(4)]
    first = ("AB", "2024-03-04 09:30:00", 1.0, 2.0, 1.0, None, 5, at[0])
    rows = [first, first, ("AB ", "2024-03-04T09:30", 1.0, 2.0, 1.0, None, 5, at[1]), ("AB", "2024-03-04 09:30", 1.0, 2.0, 1.0, 1.5, 0, at[1]),
            ("AB", "n/a", 1.0, 1.0, 1.0, 1.0, None, at[1]), ("AB", "n/a", 1.0, 1.0, 1.0, 1.0, None, at[1]), ("AB", None, 1.0, 1.0, 1.0, 1.0, 0, at[2]),
            ("CD", "2024-03-04 09:31:00", 1.0, 1.0, 1.0, 1.0, 7, at[2]), ("CD", "2024-03-04 09:31:00", 1.0, 1.0, 1.0, 1.0, 7, at[3])]
    return spark.createDataFrame(rows, MINUTE_BARS)


def test_exact_repeats(raw):
    assert dedup_exact(raw).count() == 7


@pytest.mark.parametrize("count", [ dedup_exact])
def test_rows_are_neither_multiplied_nor_grouped_before_the_shuffle(raw, count):
    plan = count(raw)._jdf.queryExecution().optimizedPlan().toString()
    above, _, _ = plan.partition("RepartitionByExpression")
    assert above != plan and "Expand" not in above


def test_tasks_follow_the_number_of_rows(raw):
    assert deal(raw, 100 * TASK_ROWS, "stock_symbol").rdd.getNumPartitions() == 100


def test_merge_parses_time_text_once_and_keeps_the_first_minute_of_1970(spark, raw):
    late = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    rows = [("AB", "1970-01-01 00:00:00", 1.0, 3.0, 1.0, 2.0, 1, late - dt.timedelta(days=3)), ("AB", None, 9.0, 9.0, 9.0, 9.0, 9, late)]
    merged = merge_history(raw.unionByName(spark.createDataFrame(rows, MINUTE_BARS)))
    got = {(r.stock_symbol, str(r.minute)): r.high for r in merged.selectExpr("stock_symbol", "cast(timestamp as string) minute", "high").collect()}
    assert got == {("AB", "1970-01-01 00:00:00"): 3.0, ("AB", "2024-03-04 09:30:00"): 2.0, ("CD", "2024-03-04 09:31:00"): 1.0}
    assert str(merge_history(raw)._jdf.queryExecution().optimizedPlan()).count("RLIKE") == 1
