"""Requesting the intraday minute series of many symbols from a remote feed.

:class:`FeedSource` is a Spark data source, in batch and as a stream.  Every reply
becomes one raw row, status and body untouched, to be stored before anything parses
it.  Symbols are cut into partitions; each task requests its own one after another,
so the number of partitions bounds the request rate.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# The source's code travels to the executors, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_REPLY = "stock_symbol string, requested_at timestamp, attempt int, http_status int, payload string"


def request(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Status and body of one request; both null if no reply came.

    An error status still has a body.  A body that breaks off counts as no reply.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return getattr(reply, "status", None) or 200, reply.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        try:
            return error.code, error.read().decode("utf-8", "replace")
        except Exception:
            return error.code, None
    except Exception:  # whatever keeps one reply away must not cost the other symbols theirs
        return None, None


@dataclass
class Symbols(InputPartition):
    names: list[str]
    poll: int = 0


class Requests:
    """What both readers share: options, partitions and the requests themselves."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.symbols = json.loads(options["symbols"])
        self.size = options.get("outputsize", "full")
        self.attempt = int(options.get("attempt", 1))
        self.timeout = float(options.get("timeout", 30))
        self.key_name = options.get("keyvariable")
        self.tasks = int(options.get("partitions", 0)) or len(self.symbols)
        self.interval = float(options.get("interval", 60))
        self.stored = "{poll}" in self.url

    def _share(self, poll: int) -> list[Symbols]:
        return [Symbols(self.symbols[i::self.tasks], poll) for i in range(min(self.tasks, len(self.symbols)))]

    def read(self, partition: Symbols) -> Iterator[tuple]:
        # The key comes from the task's environment, so it is in no plan or log.
        key = os.environ.get(self.key_name, "") if self.key_name else ""
        quote = lambda text: urllib.parse.quote(str(text), safe="")
        for symbol in partition.names:
            asked = dt.datetime.now(dt.timezone.utc)
            url = self.url.format(symbol=quote(symbol), outputsize=self.size, apikey=quote(key), attempt=self.attempt, poll=partition.poll)
            yield (symbol, asked, self.attempt, *request(url, self.timeout))


class FeedReader(Requests, DataSourceReader):
    """Requests every symbol once."""

    def partitions(self) -> Sequence[Symbols]:
        return self._share(0) or [Symbols([])]


class FeedStreamReader(Requests, DataSourceStreamReader):
    """Requests every symbol once per poll.

    If the address names the ``{poll}``, the stream reads stored replies: all polls
    from where it stopped, each once.  Otherwise it asks a live feed every ``interval``
    seconds; after a pause it asks once, since each reply reaches back for days.
    """

    def partitions(self, start: dict, end: dict) -> Sequence[Symbols]:
        polls = range(start["poll"] + 1, end["poll"] + 1) if self.stored else [end["poll"]]
        return [part for poll in polls for part in self._share(poll)]

    def initialOffset(self) -> dict:
        return {"poll": 0 if self.stored else int(time.time() // self.interval) - 1}

    def latestOffset(self) -> dict:
        if not self.stored:
            return {"poll": int(time.time() // self.interval)}
        folder = urllib.request.url2pathname(urllib.parse.urlparse(self.url.partition("{poll}")[0]).path)
        polls = {int(n) for n in os.listdir(folder) if n.isdigit()} if os.path.isdir(folder) else set()
        last = 0
        while last + 1 in polls:
            last += 1
        return {"poll": last}


class FeedSource(DataSource):
    """``spark.read.format("minute_feed")`` and ``spark.readStream`` alike.

    Options: ``url`` with ``{symbol}`` and, where wanted, ``{outputsize}``,
    ``{apikey}``, ``{attempt}`` and ``{poll}``; ``symbols``, a JSON list;
    ``partitions`` (one per symbol unless given), ``outputsize``, ``attempt``,
    ``timeout`` and ``interval`` in seconds, and ``keyvariable``, the environment
    variable that holds the key.  ``file://`` addresses replay stored replies.
    """

    @classmethod
    def name(cls) -> str:
        return "minute_feed"

    def schema(self) -> str:
        return RAW_REPLY

    def reader(self, schema) -> FeedReader:
        return FeedReader(dict(self.options))

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(dict(self.options))


def feed_options(symbols: Sequence[str], url: str, **options) -> dict[str, str]:
    return {"url": url, "symbols": json.dumps(list(symbols))} | {k: str(v) for k, v in options.items()}


def read_feed(spark: SparkSession, symbols: Sequence[str], url: str, **options) -> DataFrame:
    """One raw reply per symbol.  Store the result first: each evaluation asks again."""
    spark.dataSource.register(FeedSource)
    replies = spark.read.format("minute_feed").options(**feed_options(symbols, url, **options)).load()
    return with_reply_id(replies, options.get("outputsize", "full"))


def stream_feed(spark: SparkSession, symbols: Sequence[str], url: str, **options) -> DataFrame:
    """Raw replies as a stream; its checkpoint remembers which polls were read."""
    spark.dataSource.register(FeedSource)
    replies = spark.readStream.format("minute_feed").options(**feed_options(symbols, url, **options)).load()
    return with_reply_id(replies, options.get("outputsize", "full"))


def with_reply_id(replies: DataFrame, outputsize: str) -> DataFrame:
    return replies.select(F.xxhash64("stock_symbol", "requested_at", "attempt", "payload").alias("reply_id"), "stock_symbol", "requested_at",
                          F.lit(outputsize).alias("outputsize"), "http_status", "payload", "attempt")
