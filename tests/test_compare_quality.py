"""Comparisons, fills, data-quality checks and approximate answers against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from minutebars.operators import compare, fill, history as hist
from minutebars.plans.common import history, table


@pytest.fixture(scope="module")
def hist_pdf(spark, odd):
    h = history(spark, odd).cache()
    return h, h.toPandas().sort_values(["stock_symbol", "timestamp"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def clean_pdf(spark, odd):
    clean = hist.clean_bars(table(spark, odd, "minute_bars")).where("timestamp is not null")
    return clean.toPandas()


def test_asof_compare_finds_latest_bar_at_or_before(hist_pdf):
    h, pdf = hist_pdf
    left, right = compare.most_active_symbols(h, 2)
    got = compare.asof_compare(h, left, right).toPandas().sort_values("timestamp").reset_index(drop=True)
    a = pdf[pdf.stock_symbol == left].copy()
    b = pdf[pdf.stock_symbol == right][["timestamp", "close"]].rename(columns={"timestamp": "b_ts", "close": "b_close"})
    a["date"] = a.timestamp.dt.date
    b["date"] = b.b_ts.dt.date
    want = pd.merge_asof(a.sort_values("timestamp"), b.sort_values("b_ts"), left_on="timestamp", right_on="b_ts",
                         by="date", direction="backward")
    assert len(got) == len(want)
    assert (got["b_timestamp"].fillna(pd.Timestamp(0)).to_numpy()
            == want["b_ts"].fillna(pd.Timestamp(0)).to_numpy()).all()


def test_replace_window_history_matches_replay(spark, odd, clean_pdf):
    got = hist.replace_window_history(table(spark, odd, "minute_bars")).toPandas()
    state = {}
    order = ["fetched_at", "volume", "close", "open", "high", "low"]
    for (sym, fetched), rows in sorted(clean_pdf.groupby(["stock_symbol", "fetched_at"]), key=lambda kv: kv[0][1]):
        lo, hi = rows.timestamp.min(), rows.timestamp.max()
        bars = state.setdefault(sym, {})
        for m in [m for m in bars if lo <= m <= hi]:
            del bars[m]
        ranked = rows.sort_values(order, ascending=False, na_position="last")
        for _, r in ranked.drop_duplicates("timestamp", keep="first").iterrows():
            bars[r.timestamp] = r
    want = sorted((s, m) for s, bars in state.items() for m in bars)
    assert sorted(zip(got.stock_symbol, got.timestamp)) == want


def test_fill_forward_grid(hist_pdf):
    h, pdf = hist_pdf
    got = fill.fill_forward_minutes(h).toPandas()
    pdf = pdf.assign(date=pdf.timestamp.dt.normalize())
    mod = pdf.timestamp.dt.hour * 60 + pdf.timestamp.dt.minute
    days = pdf[(mod >= 570) & (mod < 960)][["stock_symbol", "date"]].drop_duplicates()
    assert len(got) == 390 * len(days)
    sample = days.sample(min(len(days), 25), random_state=1)
    for _, d in sample.iterrows():
        bars = pdf[(pdf.stock_symbol == d.stock_symbol) & (pdf.date == d.date)].set_index("timestamp")
        grid = pd.date_range(d.date + pd.Timedelta(minutes=570), periods=390, freq="min")
        closes = bars["close"].dropna()
        g = got[(got.stock_symbol == d.stock_symbol) & (got.timestamp.isin(grid))].set_index("timestamp").sort_index()
        for ts in grid:
            prior = closes[closes.index <= ts]
            want_close = prior.iloc[-1] if len(prior) else None
            row = g.loc[ts]
            assert bool(row.filled) == (ts not in bars.index)
            assert (pd.isna(row.close) and want_close is None) or row.close == want_close


def test_intraday_volume_curve_matches_daily_curves(hist_pdf):
    from minutebars.operators.rollups import intraday_volume_curve

    h, pdf = hist_pdf
    got = intraday_volume_curve(h).toPandas().set_index(["stock_symbol", "minute_of_day"])
    pdf = pdf.assign(date=pdf.timestamp.dt.date, m=pdf.timestamp.dt.hour * 60 + pdf.timestamp.dt.minute)
    reg = pdf[(pdf.m >= 570) & (pdf.m < 960)]
    for sym, g in reg.groupby("stock_symbol"):
        curves = []
        for _, d in g.groupby("date"):
            total = d.volume.sum()
            if not total > 0:
                continue
            per_minute = d.groupby("m").volume.sum().reindex(range(570, 960), fill_value=0).fillna(0)
            curves.append(per_minute.cumsum() / total)
        if not curves:
            assert sym not in got.index.get_level_values(0)
            continue
        want = pd.concat(curves, axis=1).mean(axis=1)
        mine = got.loc[sym]["cum_volume_share"]
        assert np.allclose(mine.loc[570:959].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-12)
        assert (got.loc[sym]["days"] == len(curves)).all()


def test_normalize_is_idempotent(spark, odd):
    from pyspark.sql import functions as F

    once = hist.normalize_bars(table(spark, odd, "minute_bars"))
    as_text = once.drop("date", "hour").withColumn(
        "timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"))
    twice = hist.normalize_bars(as_text)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_history_as_of_after_every_download_is_the_merge(spark, odd):
    raw = table(spark, odd, "minute_bars")
    late = hist.history_as_of(raw, "2100-01-01 00:00:00")
    full = hist.merge_history(raw)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0
    early = hist.history_as_of(raw, "2024-04-01 00:00:00")
    assert early.where("fetched_at > timestamp'2024-04-01 00:00:00'").count() == 0
