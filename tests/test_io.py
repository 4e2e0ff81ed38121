"""Publishing, CSV scans, the per-symbol bar store and the keyed table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from minutebars.operators.history import merge_history
from minutebars.plans.batch import RESULT_NAMES, compute_results, run_bar_analytics
from minutebars.schemas import HISTORY
from minutebars.sources import results as io
from minutebars.sources.bar_store import read_by_symbol, write_by_symbol
from minutebars.sources.keyed import KeyedTable, bar_part
from tests.compare import assert_same

T = dt.datetime
HEADER = "stock_symbol,timestamp,open,high,low,close,volume,fetched_at\n"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="minutebars-io-")


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_batch_job_publishes_one_file_per_result_with_every_row(spark, odd):
    out = os.path.join(scratch(), "published")
    published = run_bar_analytics(spark, [f"{odd}/minute_bars.parquet"], out)
    visible = sorted(f for f in os.listdir(out) if not f.startswith("."))
    assert visible == sorted(f"{n}.csv" for n in RESULT_NAMES)
    assert set(published) == set(RESULT_NAMES)
    from minutebars.plans.common import history

    expected = compute_results(history(spark, odd))
    for name in RESULT_NAMES:
        back = io.read_result(spark, out, name)
        assert_same(back.toPandas(), expected[name].toPandas())
    lines = open(os.path.join(out, "moving_avg_close.csv"), encoding="utf-8").read().splitlines()
    assert lines[0] == "timestamp,stock_symbol,close,moving_avg_close"
    body = lines[1:]
    keys = [(ln.split(",")[1], ln.split(",")[0]) for ln in body]
    assert keys == sorted(keys)


def test_csv_scan_declares_schema_and_rejects_reordered_header(spark):
    folder = scratch()
    good = write_text(os.path.join(folder, "good.csv"),
                      HEADER + "0391,2024-03-05 09:31:00,1.0,2.0,0.5,1.5,10,2024-03-05 10:00:00\n")
    df = io.read_bar_files(spark, [good], fmt="csv")
    row = df.collect()[0]
    assert row["stock_symbol"] == "0391" and row["volume"] == 10
    swapped = write_text(os.path.join(folder, "swapped.csv"),
                         HEADER.replace("open,high", "high,open")
                         + "AAA,2024-03-05 09:31:00,2.0,1.0,0.5,1.5,10,2024-03-05 10:00:00\n")
    with pytest.raises(Exception):
        io.read_bar_files(spark, [swapped], fmt="csv").collect()


def test_csv_round_trip_keeps_symbol_text(spark):
    df = spark.createDataFrame([("AAA\t", dt.date(2024, 1, 2), 600), (" 0391 ", dt.date(2024, 1, 2), 5)],
                               "stock_symbol string, date date, total_volume bigint")
    out = scratch()
    io.publish_csv(spark, {"daily_volume": df}, out, os.path.join(out, "_staging"))
    back = sorted(tuple(r) for r in io.read_result(spark, out, "daily_volume").collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_json_records_write_nulls_and_plain_times(spark):
    df = spark.createDataFrame([(T(2024, 1, 2, 9, 30), "AAA", None, 10.5)],
                               "timestamp timestamp, stock_symbol string, close double, moving_avg_close double")
    rec = io.json_records(df).collect()[0]["record"]
    assert rec == '{"timestamp":"2024-01-02 09:30:00","stock_symbol":"AAA","close":null,"moving_avg_close":10.5}'


def test_bars_by_symbol_rewrite_replaces_only_carried_symbols(spark, odd):
    from minutebars.plans.common import history

    h = history(spark, odd)
    path = os.path.join(scratch(), "bars")
    write_by_symbol(h, path)
    symbols = sorted(r[0] for r in h.select("stock_symbol").distinct().collect())
    target = symbols[0]
    changed = h.where(F.col("stock_symbol") == target).withColumn("volume", F.col("volume") * 2)
    write_by_symbol(changed.checkpoint(), path)
    back = read_by_symbol(spark, path, HISTORY)
    want = h.withColumn("volume", F.when(F.col("stock_symbol") == target, F.col("volume") * 2)
                        .otherwise(F.col("volume")))
    assert_same(back.toPandas(), want.toPandas())


def test_keyed_table_is_idempotent_and_order_free(spark, odd):
    raw = spark.read.parquet(f"{odd}/minute_bars.parquet")
    early, late = raw.where(F.col("fetched_at") < "2024-04-01"), raw.where(F.col("fetched_at") >= "2024-04-01")

    def table(path):
        return KeyedTable(spark, path, HISTORY, ["stock_symbol", "timestamp"],
                          ["fetched_at", "volume", "close", "open", "high", "low"],
                          part=bar_part())

    a = table(os.path.join(scratch(), "a")).ensure()
    for part in (early, late, late):
        a.upsert(merge_history(part))
    b = table(os.path.join(scratch(), "b")).ensure()
    b.upsert(merge_history(late))
    b.upsert(merge_history(early))
    want = merge_history(raw).toPandas()
    assert_same(a.read().toPandas(), want)
    assert_same(b.read().toPandas(), want)
    before = a.read().count()
    a.ensure()
    assert a.read().count() == before


def test_upsert_survives_a_stop_at_any_step(spark, monkeypatch):
    day = lambda n, v: spark.createDataFrame([(f"S{i}", T(2024, 3, 4 + n, 10), v) for i in range(20)],
                                             "stock_symbol string, timestamp timestamp, volume long")
    table = KeyedTable(spark, os.path.join(scratch(), "t"), day(0, 1).schema, ["stock_symbol", "timestamp"], ["volume"], bar_part())
    table.upsert(day(0, 1))
    opened = table.read()
    for step in ("replace", "_switch", "_last_list"):
        with monkeypatch.context() as m:
            def stop(*args):
                raise KeyboardInterrupt
            m.setattr(KeyedTable, step, stop)
            with pytest.raises(KeyboardInterrupt):
                table.upsert(day(0, 2).union(day(1, 2)))
        assert sorted(r.volume for r in table.read().collect()) == [1] * 20
    table.upsert(day(0, 2).union(day(1, 2)))
    assert sorted(r.volume for r in table.read().collect()) == [2] * 40
    assert sorted(r.volume for r in opened.collect()) == [1] * 20
    before = table.parts()
    table.upsert(day(0, 3).where("stock_symbol = 'S1'"))
    assert sum(before[n] != f for n, f in table.parts().items()) == 1


def test_keyed_lookup_marks_misses(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    probes = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "id int, k string")
    from minutebars.sources.keyed import lookup

    got = sorted(tuple(r) for r in lookup(probes, table, ["k"]).collect())
    assert got == [(1, "a", 1, True), (2, "z", None, False), (3, None, None, False)]


def test_union_bars_keeps_repeats(spark, odd):
    from minutebars.operators.history import union_bars

    raw = spark.read.parquet(f"{odd}/minute_bars.parquet")
    assert union_bars(raw, raw.select(*reversed(raw.columns))).count() == 2 * raw.count()


def test_split_result_is_sorted_part_files(spark, odd):
    out = os.path.join(scratch(), "published")
    run_bar_analytics(spark, [f"{odd}/minute_bars.parquet"], out, split_results=["moving_avg_close"])
    from minutebars.plans.common import history

    want = compute_results(history(spark, odd))["moving_avg_close"].toPandas()
    back = io.read_result(spark, out, "moving_avg_close").toPandas()
    assert_same(back, want)


def test_reply_without_series_keeps_stored_bars(spark):
    import json

    from minutebars.plans.feed import FEED_BARS, ingest_replies

    entry = {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}
    schema = ("reply_id long, stock_symbol string, requested_at timestamp, outputsize string, "
              "http_status int, payload string")
    first = spark.createDataFrame([
        (1, "AAA", T(2024, 3, 5, 10), "compact", 200, json.dumps({"Time Series (1min)": {"2024-03-05 09:31:00": entry}})),
        (2, "BBB", T(2024, 3, 5, 10), "compact", 200, json.dumps({"Time Series (1min)": {"2024-03-05 09:31:00": entry}})),
    ], schema)
    # Made-up quota note standing in for a failed request.
    second = spark.createDataFrame([
        (3, "AAA", T(2024, 3, 6, 10), "compact", 200, json.dumps({"Note": "quota used up"})),
        (4, "BBB", T(2024, 3, 6, 10), "compact", 200, json.dumps({"Time Series (1min)": {"2024-03-06 09:31:00": entry}})),
    ], schema)
    root = scratch()
    ingest_replies(spark, first, f"{root}/bars", f"{root}/q1")
    ingest_replies(spark, second, f"{root}/bars", f"{root}/q2")
    got = sorted((r["stock_symbol"], r["reply_id"]) for r in read_by_symbol(spark, f"{root}/bars", FEED_BARS).collect())
    assert got == [("AAA", 1), ("BBB", 4)]


def test_files_without_fetch_time_and_strict_times(spark):
    folder = scratch()
    head = "stock_symbol,timestamp,open,high,low,close,volume\n"
    write_text(os.path.join(folder, "a.csv"), head + "0391,2024-03-05 09:31:00,1.0,2.0,0.5,1.5,10\n0391,2024-03-05 09:31:00,1.0,2.0,0.5,1.5,12\n")
    write_text(os.path.join(folder, "b.csv"), head + "BBB,2024-03-05 09:31,1.0,2.0,0.5,1.5,7\n")
    for moment in ("2024-03-06 00:00:00", "file"):
        out = os.path.join(scratch(), "published")
        for split in (["daily_volume"], []):  # each kind of publishing replaces the other
            run_bar_analytics(spark, [folder], out, fmt="csv", fetched_at=moment, split_results=split)
            got = {r.stock_symbol: r.total_volume for r in io.read_result(spark, out, "daily_volume").collect()}
            assert got == {"0391": 12, "BBB": 7}
    from minutebars.operators.history import normalize_bars

    bad = io.read_bar_files(spark, [folder], "csv", "file").withColumn("timestamp", F.lit("2024-03-05 09:31:00\n"))
    assert normalize_bars(bad).where("date is not null").count() == 0
    with pytest.raises(Exception, match="unusable time text: 2024-03-05"):
        normalize_bars(bad, strict=True).collect()


def test_bars_by_symbol_bound_files_and_keep_blank_symbols(spark):
    symbols = ["", " ", "0391", *[f"S{i}" for i in range(30)]]
    bars = spark.createDataFrame([(s, T(2024, 3, 5, 10, m)) for s in symbols for m in range(20)],
                                 "stock_symbol string, timestamp timestamp").repartition(16)
    path = os.path.join(scratch(), "bars")
    write_by_symbol(bars, path)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) <= len(symbols) + 8
    assert sorted(r[0] for r in read_by_symbol(spark, path, bars.schema).select("stock_symbol").distinct().collect()) == sorted(symbols)
