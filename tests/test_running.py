"""Cross-day running values against sequential computations in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from minutebars.operators import running
from minutebars.plans.common import history


@pytest.fixture(scope="module")
def hist(spark, odd):
    h = history(spark, odd).cache()
    pdf = h.toPandas().sort_values(["stock_symbol", "timestamp"]).reset_index(drop=True)
    return h, pdf


def per_symbol(pdf, fn):
    parts = []
    for sym, g in pdf.groupby("stock_symbol", sort=False):
        out = fn(g.reset_index(drop=True))
        out.insert(0, "stock_symbol", sym)
        out.insert(1, "timestamp", g["timestamp"].values)
        parts.append(out)
    return pd.concat(parts, ignore_index=True)


def merged(got, want, col):
    x = got.merge(want, on=["stock_symbol", "timestamp"], suffixes=("", "_want"))
    assert len(x) == len(want) == len(got)
    a, b = x[col].to_numpy(dtype=float), x[f"{col}_want"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b))
    ok = ~np.isnan(a)
    assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-12)


def test_ema_matches_recursion(hist):
    h, pdf = hist
    alpha = 2 / 21

    def ema(g):
        out, state = [], None
        for c in g["close"]:
            if not pd.isna(c):
                state = c if state is None else alpha * c + (1 - alpha) * state
            out.append(np.nan if state is None else state)
        return pd.DataFrame({"ema": out})

    merged(running.ema_close(h).toPandas(), per_symbol(pdf, ema), "ema")


def test_rolling_mean_matches_last_twenty_bars(hist):
    h, pdf = hist

    def roll(g):
        return pd.DataFrame({"mean_close": g["close"].rolling(20, min_periods=1).mean(),
                             "window_bars": np.minimum(np.arange(len(g)) + 1, 20)})

    got = running.rolling_mean_close(h).toPandas()
    want = per_symbol(pdf, roll)
    merged(got, want, "mean_close")
    merged(got, want, "window_bars")


def test_moving_avg_matches_cumulative_mean(hist):
    h, pdf = hist

    def cum(g):
        c = g["close"]
        return pd.DataFrame({"moving_avg_close": c.fillna(0).cumsum() / c.notna().cumsum().replace(0, np.nan)})

    merged(running.moving_avg_close(h).toPandas(), per_symbol(pdf, cum), "moving_avg_close")


def test_cumulative_daily_volume_resets_each_day(hist):
    h, pdf = hist
    pdf = pdf.assign(date=pdf["timestamp"].dt.date)
    want = pdf.assign(cum_volume=pdf.groupby(["stock_symbol", "date"])["volume"].cumsum().fillna(0))
    x = running.cumulative_daily_volume(h).toPandas().merge(
        want[["stock_symbol", "timestamp", "cum_volume"]], on=["stock_symbol", "timestamp"])
    # pandas' cumsum skips nulls but leaves the null row null; the running sum carries through it.
    filled = want.groupby(["stock_symbol", "date"])["volume"].transform(lambda s: s.fillna(0).cumsum())
    assert len(x) == len(want)
    assert (x.sort_values(["stock_symbol", "timestamp"])["cum_volume_x"].to_numpy()
            == filled.loc[want.sort_values(["stock_symbol", "timestamp"]).index].to_numpy()).all()


def test_max_drawdown_matches_scan(hist):
    h, pdf = hist
    rows = []
    for sym, g in pdf[pdf["close"] > 0].groupby("stock_symbol"):
        c, ts = g["close"].to_numpy(), g["timestamp"].to_numpy()
        peak = np.maximum.accumulate(c)
        dd = c / peak - 1
        i = int(np.argmin(dd))
        j = int(np.flatnonzero(c == peak[i])[0])
        rows.append((sym, dd[i], pd.Timestamp(ts[j]), pd.Timestamp(ts[i])))
    want = pd.DataFrame(rows, columns=["stock_symbol", "max_drawdown", "peak_timestamp", "trough_timestamp"])
    got = running.max_drawdown(h).toPandas().sort_values("stock_symbol").reset_index(drop=True)
    want = want.sort_values("stock_symbol").reset_index(drop=True)
    assert list(got["stock_symbol"]) == list(want["stock_symbol"])
    assert np.allclose(got["max_drawdown"], want["max_drawdown"])
    assert (got["peak_timestamp"] == want["peak_timestamp"]).all()
    assert (got["trough_timestamp"] == want["trough_timestamp"]).all()


def test_activity_sessions_match_gap_split(hist):
    h, pdf = hist
    rows = []
    for sym, g in pdf.groupby("stock_symbol"):
        ts, vol = g["timestamp"].to_numpy(), g["volume"].to_numpy(dtype=float)
        start = 0
        for i in range(1, len(ts) + 1):
            if i == len(ts) or ts[i] - ts[i - 1] > np.timedelta64(30, "m"):
                rows.append((sym, pd.Timestamp(ts[start]), pd.Timestamp(ts[i - 1]), i - start,
                             int(np.nansum(vol[start:i]))))
                start = i
    want = pd.DataFrame(rows, columns=["stock_symbol", "session_start", "session_end", "bars", "volume"])
    got = running.activity_sessions(h).toPandas()
    key = ["stock_symbol", "session_start"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True),
                                  want.sort_values(key).reset_index(drop=True), check_dtype=False)


def test_sessions_can_span_midnight(spark):
    import datetime as dt

    T = dt.datetime
    rows = [T(2024, 1, 1, 23, 40), T(2024, 1, 1, 23, 59), T(2024, 1, 2, 0, 20), T(2024, 1, 2, 0, 40),
            T(2024, 1, 2, 23, 50), T(2024, 1, 3, 0, 5), T(2024, 1, 3, 0, 50)]
    df = spark.createDataFrame([("X", t, 1.0, 1) for t in rows],
                               "stock_symbol string, timestamp timestamp, close double, volume bigint")
    got = [tuple(r) for r in running.activity_sessions(df).orderBy("session_start").collect()]
    assert got == [("X", rows[0], rows[3], 4, 4), ("X", rows[4], rows[5], 2, 2), ("X", rows[6], rows[6], 1, 1)]


def test_sessions_read_the_bars_once_and_skip_missing_keys(spark):
    import datetime as dt

    at = lambda day, minute: dt.datetime(2024, 1, day, 10, minute)
    # Repeated minutes count; bars without a symbol or a minute are in no session.
    rows = [("X", at(1, 0), 1), ("X", at(1, 0), None), ("X", at(1, 30), 2), ("X", None, 5), (None, at(1, 0), 5), ("Y", at(2, 0), None)]
    df = spark.createDataFrame(rows, "stock_symbol string, timestamp timestamp, volume bigint")
    found = running.activity_sessions(df)
    assert set(map(tuple, found.collect())) == {("X", at(1, 0), at(1, 30), 3, 3), ("Y", at(2, 0), at(2, 0), 1, 0)}
    assert running.activity_sessions(df.limit(0)).isEmpty()
    plan = running.activity_sessions(df)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Scan") == 1
