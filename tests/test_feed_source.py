"""The feed as a data source: replies, errors, and streams that stop and go on."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.error
import urllib.request

import pytest

from minutebars.operators.history import merge_history
from minutebars.plans.bars import history_table
from minutebars.plans.download import Download
from minutebars.schemas import HISTORY, MINUTE_BARS, SYMBOL_LIST
from minutebars.sources.feed import FeedReader, read_feed, request, stream_feed


class Stub(urllib.request.BaseHandler):
    """Answers ``stub:`` addresses without a network."""

    def stub_open(self, asked):
        status = asked.full_url.rpartition("/")[2]
        if status == "timeout":
            raise TimeoutError
        if status == "broken":
            body = io.BytesIO()
            body.read = lambda *_: (_ for _ in ()).throw(ConnectionResetError())
            return body
        if status != "200":
            raise urllib.error.HTTPError(asked.full_url, int(status), "no", {}, io.BytesIO(b"<html>sorry</html>"))
        return io.BytesIO("{\"ok\": \"é\"}".encode())


@pytest.fixture
def stub():
    urllib.request.install_opener(urllib.request.build_opener(Stub))
    yield
    urllib.request.install_opener(None)


def test_status_codes_and_missing_replies(stub):
    assert request("stub://feed/200", 1) == (200, '{"ok": "é"}')
    assert request("stub://feed/502", 1) == (502, "<html>sorry</html>")
    assert request("stub://feed/404", 1) == (404, "<html>sorry</html>")
    for lost in ("stub://feed/timeout", "stub://feed/broken", "nothing://x", "no address", "file:///no/such/file"):
        assert request(lost, 1) == (None, None)


def test_the_key_is_read_by_the_task(stub, monkeypatch):
    monkeypatch.setenv("FEED_KEY", "502")  # made up: the stub answers with the address's last part
    reader = FeedReader({"url": "stub://feed/{symbol}/{apikey}", "symbols": '["A/B"]', "keyvariable": "FEED_KEY"})
    assert "502" not in json.dumps(reader.__dict__)
    (part,) = reader.partitions()
    assert [(r[0], r[3]) for r in reader.read(part)] == [("A/B", 502)]


def write(folder, **bodies):
    folder.mkdir(parents=True, exist_ok=True)
    for symbol, body in bodies.items():
        (folder / f"{symbol}.json").write_text(body)


def test_one_partition_per_symbol(spark, tmp_path):
    write(tmp_path, A="a", B="b")
    replies = read_feed(spark, ["A", "B", "C"], f"file://{tmp_path}/{{symbol}}.json")
    assert replies.rdd.getNumPartitions() == 3
    assert sorted((r.stock_symbol, r.http_status, r.payload) for r in replies.collect()) == [("A", 200, "a"), ("B", 200, "b"), ("C", None, None)]
    assert read_feed(spark, [], f"file://{tmp_path}/{{symbol}}.json").count() == 0


def test_a_restarted_stream_neither_repeats_nor_skips_a_reply(spark, tmp_path):
    def run():
        replies = stream_feed(spark, ["A", "B"], f"file://{tmp_path}/polls/{{poll}}/{{symbol}}.json")
        query = (replies.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted((r.stock_symbol, r.payload or "") for r in spark.read.parquet(str(tmp_path / "out")).collect())

    write(tmp_path / "polls/1", A="a1", B="b1")
    first = [("A", "a1"), ("B", "b1")]
    assert run() == first
    assert run() == first
    write(tmp_path / "polls/2", A="a2")
    write(tmp_path / "polls/3", A="a3", B="b3")
    assert run() == sorted([*first, ("A", "a2"), ("B", ""), ("A", "a3"), ("B", "b3")])


def body(**minutes) -> str:
    fields = lambda close, volume: {"1. open": "1.0", "2. high": "3.0", "3. low": "0.5", "4. close": close, "5. volume": volume}
    return json.dumps({"Time Series (1min)": {f"2024-03-04 {k[1:3]}:{k[3:]}:00": fields(*v) for k, v in minutes.items()}})


def test_a_round_repeats_failed_requests_and_merges_the_answers(spark, tmp_path):
    # Made-up answers: A good at once, B at the third request, C never, D none, E inactive.
    for attempt, answers in {1: {"A": body(t1000=("2.0", "5"), t1001=("2.1", "1.5")), "B": '{"Note": "slow down"}', "C": "<html>", "E": body(t1000=("9", "9"))},
                             2: {"A": body(t1100=("7.0", "7")), "B": '{"Time', "C": '{"Time Series (1min)": {}}'},
                             3: {"B": body(t1000=("4.0", "6"), t1002=("4.1", "6")), "C": "{}"}, 4: {"C": body(t1000=("1", "1"))}}.items():
        write(tmp_path / str(attempt), **answers)
    symbols = spark.createDataFrame([(s, None, None, None, 2, s != "E", None) for s in "ABCDE"], SYMBOL_LIST)
    old = dt.datetime(2024, 3, 4, 12)
    stored = spark.createDataFrame([("B", "2024-03-04 10:00:00", 1.0, 1.0, 1.0, 1.0, 1, old), ("C", "2024-03-04 10:00:00", 1.0, 1.0, 1.0, 1.0, 1, old)], MINUTE_BARS)
    history = history_table(spark, str(tmp_path / "history")).ensure()
    history.upsert(merge_history(stored), unique=True)
    url, at = f"file://{tmp_path}/{{attempt}}/{{symbol}}.json", dt.datetime(2024, 3, 4, 13)

    want = [("A", 1, "ok", 1, 1), ("B", 3, "ok", 2, 1), ("C", 3, "no_series", 0, 0), ("D", 3, "no_body", 0, 0)]
    for _ in range(2):  # a repeated run goes on from the stored answers and reports the same
        download = Download(spark, str(tmp_path / "download"), history)
        report = download.run(symbols, url, at)
        assert sorted((r.stock_symbol, r.requests, r.outcome, r.bars, r.added_bars) for r in report.collect()) == want
        assert download.answers.read().count() == 4 + 3 + 3
    bars = {(r.stock_symbol, r.timestamp.strftime("%H:%M")): (r.close, r.fetched_at) for r in history.read().collect()}
    assert bars == {("A", "10:00"): (2.0, at), ("B", "10:00"): (4.0, at), ("B", "10:02"): (4.1, at), ("C", "10:00"): (1.0, old)}
    assert history.read().schema.fieldNames() == HISTORY.fieldNames()
