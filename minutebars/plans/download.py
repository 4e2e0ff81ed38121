"""The unattended download: from a list of symbols to an up-to-date bar history."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.operators import feed
from minutebars.plans.feed import quarantine
from minutebars.schemas import FEED_REPLIES
from minutebars.sources.feed import read_feed
from minutebars.sources.keyed import KeyedTable, PartTable

REPORT = "round_at timestamp, stock_symbol string, requests int, outcome string, bars long, added_bars long"


class Download:
    """Scheduled rounds of requests and what they brought, below ``root``.

    Every answer is stored raw before it is read, failed ones too, each attempt in
    one step.  A round that stopped half-way goes on from the answers it has: it
    neither repeats nor skips a stored one.
    """

    def __init__(self, spark: SparkSession, root: str, history: KeyedTable, attempts: int = 3, partitions: int = 64):
        self.spark, self.root, self.history, self.attempts, self.partitions = spark, root, history, attempts, partitions
        self.answers = PartTable(spark, f"{root}/answers", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_REPLIES) + ", attempt int")
        self.reports = PartTable(spark, f"{root}/reports", REPORT)

    def _ask(self, name: str, symbols: list[str], url: str) -> list[str]:
        """Request symbols until an answer is good; the parts that hold the answers."""
        parts = []
        for attempt in range(1, self.attempts + 1):
            if not symbols:
                break
            parts.append(f"{name}.{attempt}")
            if parts[-1] not in self.answers.parts():
                self.answers.replace(read_feed(self.spark, symbols, url, attempt=attempt, partitions=self.partitions), F.lit(parts[-1]))
            good = feed.parse_replies(self.answers.read(parts[-1:])).where("status = 'ok'").select("stock_symbol")
            symbols = sorted(set(symbols) - {r[0] for r in good.collect()})  # as many as were asked for at most
        return parts

    def run(self, symbols: DataFrame, url: str, round_at: dt.datetime) -> DataFrame:
        """One round: request every active symbol of the list and merge what is new.

        Unusable answers and entries go to quarantine with a reason.  The report has a
        row per symbol: requests made, the last answer's status, the minutes a good
        answer brought, and how many of them the history lacked.  Symbols without a
        good answer keep their bars.
        """
        moment = F.lit(round_at)
        name = round_at.strftime("%Y-%m-%dT%H-%M-%S")
        active = sorted({r[0] for r in symbols.where("active").select("stock_symbol").collect()})
        parts = self._ask(name, active, url)
        parsed = feed.parse_replies(self.answers.read(parts)).drop("payload").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bars = feed.ingest_bars(parsed.where("status = 'ok'"), "requested_at").drop("requested_at").withColumn("fetched_at", moment)
            if name not in self.reports.parts():  # the history may have this round's bars already
                self.reports.replace(self._report(parsed, bars, moment), F.lit(name))
                quarantine(parsed, f"{self.root}/quarantine", int(round_at.timestamp()))
            self.history.upsert(bars, unique=True)
        finally:
            parsed.unpersist()
        return self.reports.read([name])

    def _report(self, parsed: DataFrame, bars: DataFrame, moment) -> DataFrame:
        days = [r[0] for r in bars.select(self.history.part).distinct().collect()]
        known = self.history.read(days).select("stock_symbol", "timestamp", F.lit(True).alias("known"))
        brought = bars.join(known, ["stock_symbol", "timestamp"], "left").groupBy("stock_symbol").agg(
            F.count("*").alias("bars"), F.count_if(F.col("known").isNull()).alias("added_bars"))
        asked = parsed.groupBy("stock_symbol").agg(F.max("attempt").alias("requests"), F.max_by("status", "attempt").alias("outcome"))
        none = F.lit(0).cast("long")
        return asked.join(brought, "stock_symbol", "left").select(
            moment.alias("round_at"), "stock_symbol", "requests", "outcome", F.coalesce("bars", none).alias("bars"), F.coalesce("added_bars", none).alias("added_bars"))
