"""Fetch plan, breakout trades, compaction and the whole feed run on small and odd tables."""

from __future__ import annotations

import os
import tempfile

from minutebars.operators import rollups, trades
from minutebars.plans import bars
from minutebars.plans.common import history
from tests.compare import assert_same


def test_breakout_trades_match_a_walk_over_each_symbol(spark, odd):
    h = history(spark, odd).cache()
    for n in (3, 20):
        want = []
        rows = h.where("close > 0").toPandas().sort_values(["stock_symbol", "timestamp"])
        for symbol, g in rows.groupby("stock_symbol"):
            close, time, entry = g.close.tolist(), g.timestamp.tolist(), None
            for i in range(n, len(close)):
                if entry is None and close[i] > max(close[i - n:i]):
                    entry = i
                elif entry is not None and close[i] < min(close[i - n:i]):
                    want.append((symbol, time[entry], close[entry], time[i], close[i], i - entry, close[i] / close[entry] - 1))
                    entry = None
            if entry is not None:
                want.append((symbol, time[entry], close[entry], None, None, len(close) - 1 - entry, close[-1] / close[entry] - 1))
        got = trades.breakout_trades(h, n)
        assert want
        import pandas as pd

        assert_same(got.toPandas(), pd.DataFrame(want, columns=got.columns, dtype=object))


def test_compaction_joins_small_files_and_keeps_rows(spark, odd):
    store = bars.history_table(spark, os.path.join(tempfile.mkdtemp(prefix="minutebars-io-"), "history"))
    h = history(spark, odd).cache()
    marked = h.withColumn("table_part", store.part).repartition(7)  # spread over tasks, so parts get many files
    store._write(marked)
    opened = store.read()
    assert max(map(len, store.files().values())) > 1
    report = store.compact()
    assert report and all(before > after == 1 for before, after in report.values())
    assert {len(sizes) for sizes in store.files().values()} == {1}
    folders = store.parts()
    assert store.compact() == {} and store.parts() == folders
    for rows in (opened, store.read()):
        assert_same(rows.toPandas(), h.toPandas())
    store.upsert(h)
    assert_same(store.read().toPandas(), h.toPandas())


def test_refreshed_days_give_the_new_daily_results(spark, odd):
    changes = bars.daily_results_refresh(spark, odd).select("stock_symbol", "date", "avg_close", "total_volume")
    whole = rollups.daily_avg(history(spark, odd)).select(changes.columns)
    both = changes.join(whole.withColumnRenamed("avg_close", "c").withColumnRenamed("total_volume", "v"), ["stock_symbol", "date"]).toPandas()
    assert len(both) == changes.count() > 0
    assert ((both.avg_close - both.c).abs().fillna(0) < 1e-9).all() and (both.total_volume.fillna(-1) == both.v.fillna(-1)).all()
    assert bars.daily_results_refresh(spark, odd, "2100-01-01 00:00:00").count() == 0
