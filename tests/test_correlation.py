"""Correlation of every pair of symbols against a plain computation."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from minutebars.operators.correlation import return_correlation_pairs


def test_pairs_equal_a_plain_computation_and_constant_returns_have_none(spark):
    rng = np.random.default_rng(3)
    returns = {f"S{i}": {int(d): float(rng.normal()) for d in rng.choice(12, 9, replace=False)} for i in range(9)}
    returns |= {"FLAT": dict.fromkeys(range(12), 0.1), "SHORT": {0: 0.5, 1: 0.25}, "é": {d: d / 7 for d in range(12)}, "NONE": {40: 1.0}}
    rows = [(s, dt.date(2024, 3, 4) + dt.timedelta(d), r) for s, days in returns.items() for d, r in days.items()]
    frame = spark.createDataFrame([*rows, ("FLAT", dt.date(2024, 5, 1), None)], "stock_symbol string, date date, ret double")
    want = {}
    for a, b in combinations(sorted(returns), 2):
        days = sorted(returns[a].keys() & returns[b].keys())
        x, y = ([returns[s][d] for d in days] for s in (a, b))
        if days:
            moved = len(days) >= 3 and len(set(x)) > 1 and len(set(y)) > 1
            want[a, b] = (len(days), round(float(np.corrcoef(x, y)[0, 1]), 9) if moved else None)
    for blocks in (1, 3, 16):
        got = return_correlation_pairs(frame, blocks=blocks).collect()
        assert len(got) == len(want)
        assert {(r.symbol_a, r.symbol_b): (r.common_days, r.correlation if r.correlation is None else round(r.correlation, 9)) for r in got} == want
