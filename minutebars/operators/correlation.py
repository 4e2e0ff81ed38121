"""The correlation of every pair of symbols."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The comparing code travels to the executors, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS = "symbol_a string, symbol_b string, common_days bigint, correlation double"
BATCH_ROWS = 100_000


def correlate(x: np.ndarray, has_x: np.ndarray, others: np.ndarray, has: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Days that ``x`` shares with each column of ``others``, their correlation on these
    days, and whether it has one: enough days, and neither side the same on all."""
    both = has_x[:, None] & has
    days = both.sum(0)
    moved, centred = days >= min_days, []
    with np.errstate(all="ignore"):
        for side in (np.broadcast_to(x[:, None], both.shape), others):
            moved &= np.where(both, side, -np.inf).max(0) != np.where(both, side, np.inf).min(0)
            centred.append(np.where(both, side - np.where(both, side, 0).sum(0) / days, 0))
        a, b = centred
        found = (a * b).sum(0) / np.sqrt((a * a).sum(0) * (b * b).sum(0))
    return days, found, moved


def correlate_blocks(batches: Iterator[pa.RecordBatch], min_days: int) -> Iterator[pa.RecordBatch]:
    """Every pair with one symbol from each of two blocks, or both from the only one."""
    rows = pa.Table.from_batches(batches)
    code = lambda name: rows[name].combine_chunks().dictionary_encode()
    symbol, date, block = code("stock_symbol"), code("date"), rows["block"].to_numpy()
    low, high = sorted((block[0], rows["other"][0].as_py()))
    order = pc.sort_indices(symbol.dictionary)
    names, rank = symbol.dictionary.take(order), np.argsort(order.to_numpy())
    column, day = rank[symbol.indices.to_numpy()], date.indices.to_numpy()
    ret, has = np.zeros((len(date.dictionary), len(names))), np.zeros((len(date.dictionary), len(names)), bool)
    ret[day, column], has[day, column] = rows["ret"].to_numpy(), True
    block_of = np.zeros(len(names), int)
    block_of[column] = block
    left, right = np.flatnonzero(block_of == low), np.flatnonzero(block_of == high)
    others, has_others = ret[:, right], has[:, right]

    waiting, size = [], 0
    for i in left:
        some = slice(np.searchsorted(right, i, "right"), None) if low == high else slice(None)
        days, found, moved = correlate(ret[:, i], has[:, i], others[:, some], has_others[:, some], min_days)
        at = np.flatnonzero(days)
        waiting.append((np.minimum(i, right[some][at]), np.maximum(i, right[some][at]), days[at], found[at], moved[at]))
        size += len(at)
        if size >= BATCH_ROWS or i == left[-1]:
            a, b, days, found, moved = map(np.concatenate, zip(*waiting))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(days, pa.int64()),
                                              pa.array(found, pa.float64(), mask=~moved, from_pandas=False)],
                                             ["symbol_a", "symbol_b", "common_days", "correlation"])
            waiting, size = [], 0


def return_correlation_pairs(daily_ret: DataFrame, min_days: int = 3, blocks: int = 16) -> DataFrame:
    """Pearson correlation of daily returns for every pair of symbols.

    The result has one row per pair, so its size is quadratic in the number of
    symbols by definition.  Symbols are dealt into ``blocks``, and every two blocks
    meet in one group that finishes its pairs.  So only the returns are shuffled,
    once for each block, and never one row per pair and date.
    """
    block = F.pmod(F.xxhash64("stock_symbol"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    spread = (daily_ret.where("ret is not null and stock_symbol is not null and date is not null")
              .select("stock_symbol", "date", "ret", block.alias("block"), every.alias("other")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return correlate_blocks(batches, min_days)

    run.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return spread.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(run, PAIRS)
