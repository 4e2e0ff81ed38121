"""Versions and clean-up of stored tables, joined result files, and live sums by day."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from minutebars.operators import running
from minutebars.operators.history import merge_history
from minutebars.plans.bars import history_table, update_and_clean
from minutebars.schemas import HOURLY_MAX, MINUTE_BARS
from minutebars.sources import results
from minutebars.sources.keyed import WRITERS, KeyedTable
from minutebars.streaming.bars import BarStream


def numbers(spark, rows):
    return spark.createDataFrame(rows, "part string, id long, v long")


def table(spark, path) -> KeyedTable:
    return KeyedTable(spark, str(path), numbers(spark, []).schema, ["part", "id"], ["v"], F.col("part"))


def test_clean_up_keeps_whatever_a_kept_version_reads(spark, tmp_path):
    store = table(spark, tmp_path / "t").ensure()
    store.upsert(numbers(spark, [("old", 1, 1), ("new", 1, 1)]))
    for v in range(2, 6):
        store.upsert(numbers(spark, [("new", 1, v), ("new", v, v)]))
    kept = {v: sorted(map(tuple, store.read(version=v).collect())) for v in store.versions()[-2:]}
    current = set(store.parts().values())
    removed = store.clean(keep=2)
    assert sum(size > 0 for size in removed.values()) == 3
    assert not current & set(removed)
    assert store.versions() == sorted(kept)
    for v, rows in kept.items():
        assert sorted(map(tuple, store.read(version=v).collect())) == rows
    assert ("old", 1, 1) in kept[max(kept)]  # never updated, read from the first folder
    assert store.clean(keep=2) == {}


def test_clean_up_leaves_other_runs_folders_and_survives_a_stop(spark, tmp_path, monkeypatch):
    first = table(spark, tmp_path / "t").ensure()
    first.upsert(numbers(spark, [("a", 1, 1), ("b", 1, 1)]))
    second = table(spark, tmp_path / "t")
    for v in (2, 3, 4):
        second.upsert(numbers(spark, [("a", 1, v), ("b", 1, v)]))
    want = sorted(map(tuple, second.read().collect()))
    at, calls = second._at, []

    def stops(*names):
        calls.append(names)
        if len(calls) > 12:
            raise KeyboardInterrupt
        return at(*names)

    monkeypatch.setattr(second, "_at", stops)
    try:
        second.clean()
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(second, "_at", at)
    assert sorted(map(tuple, second.read().collect())) == want
    second.clean()
    left = second.unused()
    assert len(left) == 1 and next(iter(left)) in first._made  # listed for its owner, not removed
    assert sorted(map(tuple, table(spark, tmp_path / "t").read().collect())) == want


def test_one_sorted_file_from_many_tasks(spark, tmp_path):
    # Made-up symbols that CSV has to quote.
    symbols = [None, "", "A", "a", "A\tB", "A,B", 'A"B', "A\\", "A\nB", "A\r\nB", " A ", "ß", "漢"]
    hours = [dt.datetime(2024, 3, 4, h) for h in range(24)]
    rows = [(s, h.date(), h, float(i) if i % 5 else None) for s in symbols for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, HOURLY_MAX).repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):  # a second run replaces the file
            out = results.publish_csv(spark, {"hourly_max": df}, str(tmp_path / "out"), str(tmp_path / "stage"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    runs = os.listdir(tmp_path / "stage")
    assert all(len([f for f in os.listdir(tmp_path / "stage" / r / "hourly_max/parts") if f.endswith(".csv")]) > 1 for r in runs)
    assert [f for f in os.listdir(tmp_path / "out") if not f.startswith(".")] == ["hourly_max.csv"]
    with open(out["hourly_max"].removeprefix("file:"), newline="") as file:
        found = list(csv.reader(file))
    assert found[0] == HOURLY_MAX.fieldNames() and len(found) == len(rows) + 1
    got = [tuple(r) for r in results.read_positions(spark, str(tmp_path / "out"), "hourly_max").orderBy("position").collect()]
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[2]))
    assert got == [(*r, i) for i, r in enumerate(order, 1)]


def test_a_late_bar_rewrites_its_own_day_only(spark, tmp_path):
    def land(rows):
        frame = spark.createDataFrame([(s, t, c, c, c, c, 1, f) for s, t, c, f in rows], MINUTE_BARS)
        frame.write.mode("append").parquet(str(tmp_path / "landing"))
        return frame

    stream = BarStream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), ["moving_avg_close"])
    at = lambda h: dt.datetime(2024, 3, 10, h, tzinfo=dt.timezone.utc)
    all_rows = land([(s, f"2024-03-0{d} 10:0{m}:00", d + m / 10, at(1)) for s in "AB" for d in (4, 5, 6) for m in range(3)])
    stream.run(str(tmp_path / "checkpoint"))
    before = stream.view("day_closes").parts()
    all_rows = all_rows.union(land([("A", "2024-03-04 09:00:00", 100.0, at(2))]))
    stream.run(str(tmp_path / "checkpoint"))
    after = stream.view("day_closes").parts()
    assert [day for day in after if after[day] != before[day]] == ["2024-03-04"]
    got = stream.read("moving_avg_close").toPandas()
    want = running.moving_avg_close(merge_history(all_rows)).toPandas()
    order = ["stock_symbol", "timestamp"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), want.sort_values(order, ignore_index=True))


def test_arranged_rows_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    store, write, used = table(spark, tmp_path / "t"), KeyedTable._write, []
    monkeypatch.setattr(KeyedTable, "_write", lambda *a: used.append(int(spark.conf.get(WRITERS))) or write(*a))
    before = int(spark.conf.get(WRITERS))
    rows = numbers(spark, [(f"p{i % 40}", i, i) for i in range(400)] + [(None, 400, 1)]).coalesce(1)
    store.replace(rows, F.col("part"), arranged=True)  # more parts than one task writes side by side
    assert used[0] > 0 and int(spark.conf.get(WRITERS)) == before
    assert len(store.parts()) == 41
    assert sorted(r.id for r in store.read().collect()) == list(range(401))


def test_each_update_is_read_and_merged_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def update(*rows):
        bars = [(s, t, 1.0, 1.0, 1.0, 1.0, v, dt.datetime(2024, 3, 10, v, tzinfo=dt.timezone.utc)) for s, t, v in rows]
        return spark.createDataFrame(bars, MINUTE_BARS).coalesce(1).mapInArrow(counted, MINUTE_BARS)

    updates = [("first", update(("A", "2024-03-04 10:00", 1), ("B", "2024-03-05 10:00", 1), ("B", "n/a", 1))), ("none", update()),
               ("second", update(("A", "2024-03-04 10:00", 2), ("A", "2024-03-04 10:00", 2), ("C", "2024-03-06 10:00", 3)))]
    got = update_and_clean(history_table(spark, str(tmp_path / "t")).ensure(), updates)
    assert {tuple(r)[:4] for r in got.collect()} == {("first", 2, 2, 2), ("none", 2, 2, 2), ("second", 3, 3, 6)}
    assert seen.value == 6
