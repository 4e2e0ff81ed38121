"""Chart points as a stream: what each download changes, with old and new value.

The state of a symbol's day is its bars.  A download that revises a bar takes the old
version out of the day's results and puts the new one in, without reading the stored
history.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from minutebars.operators.history import clean_bars
from minutebars.schemas import MINUTE_BARS
from minutebars.session import use_wall_clock

# The state's code travels to the executors, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPDATES = "result string, stock_symbol string, label timestamp, updated_at timestamp, old_value double, value double"
VALUES = ("volume", "close", "open", "high", "low")
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def later(a: list, b: list) -> bool:
    """Whether version ``a`` of a bar (fetch time, then ``VALUES``) wins over ``b``."""
    return [(x is not None, x or 0) for x in a] > [(x is not None, x or 0) for x in b]


def day_points(bars: dict[str, list], hours: set[str]) -> dict[tuple[str, str], float | None]:
    """A day's chart points from its bars by minute (``HH:MM:SS``), for these hours."""
    if not bars:
        return {}
    closes, volumes = ([b[i] for b in bars.values() if b[i] is not None] for i in (2, 1))
    found = {("daily_avg", "00"): math.fsum(closes) / len(closes) if closes else None,
             ("daily_volume", "00"): float(sum(volumes)) if volumes else None}
    for hour in hours:
        inside = [b for m, b in bars.items() if m[:2] == hour]
        if inside:
            found["hourly_max", hour] = max((b[4] for b in inside if b[4] is not None), default=None)
    return found


def new_versions(new: pd.DataFrame, bars: dict[str, list]) -> list[tuple[int, str, list]]:
    """Fetch time, minute and version of the bars in ``new``, in the order of fetches.

    Each fetch counts with its greatest version of a minute.  Left out are versions that
    only repeat the values of the fetch before, except for each minute's last one; most
    rows of overlapping downloads are such.
    """
    minute, names = pd.factorize(new["minute"].to_numpy())
    fetched = new["fetched"].to_numpy()
    values = []
    for name in VALUES:
        x = new[name].to_numpy()
        known = ~pd.isna(x)
        values.append((np.where(known, x, 0), known))
    order = np.lexsort([*(part for pair in reversed(values) for part in pair), fetched, minute])
    m, f = minute[order], fetched[order]
    greatest = np.r_[(m[1:] != m[:-1]) | (f[1:] != f[:-1]), True]
    at, m, f = order[greatest], m[greatest], f[greatest]
    # The version before must have won over the stored bar, or this one may be the first to do so.
    stored = np.array([bars[n][0] if n in bars else np.iinfo(np.int64).min for n in names])
    repeats = (m[1:] == m[:-1]) & (f[:-1] > stored[m[:-1]])
    for part in (part for pair in values for part in pair):
        repeats &= part[at[1:]] == part[at[:-1]]
    chosen = ~np.r_[False, repeats] | np.r_[m[1:] != m[:-1], True]
    at = at[chosen]
    at = at[np.argsort(fetched[at], kind="stable")]
    columns = [[v if k else None for v, k in zip(x[at].tolist(), known[at].tolist())] for x, known in values]
    columns[0] = [v if v is None else int(v) for v in columns[0]]
    return [(t, names[i], [t, *version]) for t, i, *version in zip(fetched[at].tolist(), minute[at].tolist(), *columns)]


class ChartPoints(StatefulProcessor):
    """Keeps the bars of one symbol and date, and tells what each fetch changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bars = handle.getValueState("bars", "bars string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        symbol, date = key
        bars = json.loads(self.bars.get()[0]) if self.bars.exists() else {}
        out, now, known = [], {}, set()
        for fetched, step in groupby(new_versions(pd.concat(list(rows)), bars), itemgetter(0)):
            won = {m: v for _, m, v in step if m not in bars or later(v, bars[m])}
            touched = {m for m, v in won.items() if m not in bars or v[1:] != bars[m][1:]}
            hours = {m[:2] for m in touched}
            if hours - known:
                now |= day_points(bars, hours - known)
                known |= hours
            bars |= won
            if touched:
                at = pd.Timestamp(fetched, unit="us")
                after = day_points(bars, hours)
                for (result, hour), value in after.items():
                    label = pd.Timestamp(dt.datetime.combine(date, dt.time(int(hour))))
                    out.append((result, symbol, label, at, now.get((result, hour)), value))
                now |= after
        self.bars.update((json.dumps(bars),))
        yield pd.DataFrame(out, columns=["result", "stock_symbol", "label", "updated_at", "old_value", "value"])

    def close(self) -> None:
        pass


def chart_updates(raw: DataFrame) -> DataFrame:
    """Every change of a daily average, daily volume or hourly high in a stream of raw bars.

    All bars of one fetch have to arrive together, and fetches in order.  Repeated
    rows, and later fetches that bring the same values, change nothing.
    """
    bars = clean_bars(raw).where(F.col("timestamp").isNotNull()).select(
        "stock_symbol", F.to_date("timestamp").alias("date"), F.date_format("timestamp", "HH:mm:ss").alias("minute"),
        F.unix_micros("fetched_at").alias("fetched"), *VALUES)
    return bars.groupBy("stock_symbol", "date").transformWithStateInPandas(ChartPoints(), UPDATES, "Append", "None")


def run_chart_updates(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> None:
    """Add the updates of all bars that have landed to ``output_dir``, then stop.

    A later run goes on from the checkpoint, so no update is lost or repeated.
    """
    use_wall_clock(spark)
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        raw = spark.readStream.schema(MINUTE_BARS).parquet(landing_dir)
        query = (chart_updates(raw).writeStream.format("parquet").option("path", output_dir)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STORE, before)


def read_chart_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(UPDATES).parquet(output_dir)
