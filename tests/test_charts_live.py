"""Live chart points against the history as it stood, and what an outline keeps."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from minutebars.operators import compare, returns
from minutebars.operators.history import history_as_of, merge_history
from minutebars.plans.batch import compute_results, stack_results
from minutebars.schemas import HISTORY, MINUTE_BARS
from minutebars.streaming.charts import new_versions, read_chart_updates, run_chart_updates

RESULTS = ("daily_avg", "daily_volume", "hourly_max")


def made_up_fetches() -> list[list[tuple]]:
    """Overlapping downloads with revisions, repeats, nulls and ties."""
    rng = np.random.default_rng(9)
    value = lambda: None if rng.random() < 0.1 else float(rng.integers(1, 6))
    fetches = []
    for n in range(8):
        at = dt.datetime(2024, 3, 10, n)
        rows = [(s, f"2024-03-0{d} 1{h}:0{m}:00", value(), value(), value(), value(), int(rng.integers(3)), at)
                for s in ("A", " B ") for d in (4, 5) for h in (0, 1) for m in rng.integers(0, 5, 3)]
        fetches.append(rows + rows[:2] + [("A", "n/a", 1.0, 1.0, 1.0, 1.0, 1, at)])
    return fetches


def points(spark, raw) -> dict:
    results = compute_results(merge_history(raw))
    return {(r.result, r.stock_symbol, r.label): r.value for r in stack_results({n: results[n] for n in RESULTS}).collect()}


def test_updates_follow_every_fetch(spark, tmp_path):
    fetches = made_up_fetches()
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "updates", "checkpoint"))
    for part in (fetches[:3], fetches[3:4], fetches[4:]):  # the stream stops and goes on
        spark.createDataFrame([r for rows in part for r in rows], MINUTE_BARS).write.mode("append").parquet(landing)
        run_chart_updates(spark, landing, out, checkpoint)
    got = read_chart_updates(spark, out).collect()
    raw = spark.createDataFrame([r for rows in fetches for r in rows], MINUTE_BARS).cache()
    before: dict = {}
    keys = set()
    for rows in fetches:
        at = rows[0][-1]
        now = points(spark, history_as_of(raw, at).withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")))
        step = {(r.result, r.stock_symbol, r.label): r for r in got if r.updated_at == at}
        for key, value in now.items():
            if key in step:
                assert step[key].value == pytest.approx(value) and step[key].old_value == pytest.approx(before.get(key))
            else:
                assert value == pytest.approx(before[key])
        keys |= {(*k, at) for k in step}
        before = now
    assert len(got) == len(keys)


def history(spark, rows):
    return spark.createDataFrame([(s, t, c, c, c, c, 1, t) for s, t, c in rows], HISTORY)


def test_an_outline_is_small_complete_and_stable(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2024, 3, 4)
    minute = lambda m: start + dt.timedelta(minutes=int(m))
    rows = [("A", minute(m), float(rng.integers(50))) for m in range(3000)] + [("B", minute(5), 1.0), ("C", minute(1), None), ("D", minute(1), 2.0), ("D", minute(2), 2.0)]
    bars = history(spark, rows)
    outline = compare.chart_outline(bars, 20)
    got = outline.collect()
    a = [r for r in got if r.stock_symbol == "A"]
    closes = [c for s, _, c in rows if s == "A"]
    assert len(a) <= 80 and {min(closes), max(closes)} <= {r.close for r in a}
    assert {rows[0][1], rows[2999][1]} <= {r.timestamp for r in a}
    for column in range(20):
        inside = [(t, c) for s, t, c in rows if s == "A" and min(19, 20 * int((t - start).total_seconds()) // (2999 * 60)) == column]
        want = {inside[0], inside[-1], min(inside, key=lambda x: (x[1], x[0])), min(inside, key=lambda x: (-x[1], x[0]))}
        assert {(r.timestamp, r.close) for r in a if r.chart_column == column} == want
    assert sorted((r.stock_symbol, r.chart_column) for r in got if r.stock_symbol != "A") == [("B", 0), ("D", 0), ("D", 19)]
    again = compare.chart_outline(history(spark, [(r.stock_symbol, r.timestamp, r.close) for r in got]), 20)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_unaligned_correlation_by_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for symbol, share in (("A", 0.7), ("B", 0.3), ("C", 0.02), ("flat", 0.2)):
        for day in (4, 5):
            for m in np.flatnonzero(rng.random(600) < share):
                rows.append((symbol, dt.datetime(2024, 3, day, 9) + dt.timedelta(minutes=int(m)), 1.0 if symbol == "flat" else float(rng.uniform(1, 2))))
    moves: dict = {}
    for symbol, day in {(s, t.date()) for s, t, _ in rows}:
        own = sorted((t, c) for s, t, c in rows if s == symbol and t.date() == day)
        moves[symbol, day] = [(a[0], b[0], b[1] / a[1] - 1) for a, b in zip(own, own[1:])]
    want = {}
    for (symbol, day), own in moves.items():
        anchor = moves["A", day]
        if symbol != "A" and own:
            pairs = [r * s for t0, t1, r in own for u0, u1, s in anchor if max(t0, u0) < min(t1, u1)]
            scale = (sum(r * r for *_, r in own) * sum(s * s for *_, s in anchor)) ** 0.5
            want[day, symbol] = (len(pairs), sum(pairs) / scale if scale else None)
    got = {(r.date, r.stock_symbol): (r.overlaps, r.correlation) for r in returns.unaligned_correlation(history(spark, rows), "A").collect()}
    assert got.keys() == want.keys()
    for key, (overlaps, correlation) in want.items():
        assert got[key] == (overlaps, pytest.approx(correlation))


def test_repeated_values_are_left_out_before_fetches_are_compared():
    rows = [("09:30:00", fetched, 5, close) for fetched, close in ((1, 1.0), (2, 1.0), (3, 1.0), (4, 2.0), (5, 2.0), (6, 2.0))]
    new = pd.DataFrame(rows + [("09:30:00", 4, None, 9.0)], columns=["minute", "fetched", "volume", "close"])
    new = new.assign(open=1.0, high=1.0, low=None).astype({"low": float})
    version = lambda fetched, close: (fetched, "09:30:00", [fetched, 5, close, 1.0, 1.0, None])
    assert new_versions(new, {}) == [version(1, 1.0), version(4, 2.0), version(6, 2.0)]
    # A bar stored by fetch 2 may win over fetches 1 and 2, so the third has to be compared too.
    stored = {"09:30:00": [2, 5, 7.0, 1.0, 1.0, None]}
    assert [v[0] for v in new_versions(new, stored)] == [1, 2, 3, 4, 6]
