"""What each of several text filters does, in every order they could run in."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.common import stored
from minutebars.llm.statistics import add_columns, byte_kinds

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(texts: list[bytes]) -> dict[str, np.ndarray]:
    """A bit for each filter on the text alone that a text fails: under 200
    words, under half of them distinct, over 3 % capitals, a symbol."""
    kinds = byte_kinds(texts)
    capitals, chars = kinds[:, 0], kinds[:, 6]
    words = [t.split() for t in texts]
    n = np.fromiter(map(len, words), np.int64, len(texts))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(texts))
    symbols = np.fromiter((any(t.find(s) >= 0 for s in SYMBOLS) for t in texts), bool, len(texts))
    return {"failed": (n < 200) | (100 * distinct < 50 * n) * 2 | (100 * capitals > 3 * chars) * 4 | symbols * 8}


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``failed`` of every row, with a bit for each of five filters.

    The fifth removes texts that another row with a smaller id has too.  The row
    with the smallest id is looked up by text and id together, so copies of one text
    spread over all tasks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), *[c for c in docs.columns if c not in (id_col, text_col)],
                       F.md5(text.cast("binary")).alias("text key"), text.alias("whole text"))
    rows = stored(add_columns(rows, "whole text", "failed long", text_failures, rows.columns[:-1]), "text-failures")
    first = rows.groupBy("text key").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    return rows.join(first, ["text key", "id"], "left").withColumn("failed", F.col("failed") + F.when(copy, 16).otherwise(0)).drop("first", "text key")


def potentials(removed: Sequence[int]) -> list[int]:
    """The Hart-Mas-Colell potential of every coalition, times ``n!``.

    A coalition is a set of filters (a bit each) and is worth what it removes.  Its
    potential is its worth plus the potentials of the coalitions with one filter
    less, divided by its size.
    """
    filters = (len(removed) - 1).bit_length()
    scale = int(np.prod(range(1, filters + 1)))
    found = [0] * len(removed)
    for s in range(1, len(removed)):
        smaller = sum(found[s ^ 1 << i] for i in range(filters) if s >> i & 1)
        found[s] = (scale * removed[s] + smaller) // s.bit_count()  # no remainder: the scale holds every divisor
    return found


def steps(total: int, removed: Sequence[int], good: Sequence[int], toxic: Sequence[int], names: str) -> Iterator[tuple]:
    """One row per order of the filters and step: differences of coalitions."""
    whole = len(removed) - 1
    potential = potentials(removed)
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield ("".join(names[j] for j in order), step, total - removed[after], here, removed[1 << i] - here, removed[whole] - removed[whole ^ 1 << i],
                   good[after] - good[before], toxic[after] - toxic[before], potential[whole] - potential[whole ^ 1 << i])
            before = after


def audit_filters(failed: DataFrame, part_col: str, names: str = FILTERS) -> DataFrame:
    """Effects of filters in every order, per value of ``part_col``.

    ``failed`` has one row per document: ``failed`` with a bit for each filter it
    fails, ``good`` and ``toxic``.  Documents are only counted by what each set of
    filters removes; all else follows from these counts.  A null part counts as
    an empty string.

    Returns ``part``, ``filter_order``, ``step`` and, for the filter of that step:
    ``kept`` (left after it), ``removed``, ``redundant`` (fail it but were gone),
    ``unique_fails`` (fail nothing else), ``good_lost``, ``toxic_lost``, and
    ``shapley``: what it removes, summed over all orders.
    """
    sets = range(1 << len(names))
    hit = lambda s: F.col("failed").bitwiseAND(F.lit(s)) != 0
    counts = failed.groupBy(F.coalesce(part_col, F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    games = counts.groupBy("part").agg(F.sum("n").alias("total"), *[
        F.array(*[F.coalesce(F.sum(F.when(hit(s), F.col(c))), F.lit(0)) for s in sets]).alias(f"{c}_removed") for c in ("n", "good", "toxic")])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for r in part.itertuples(index=False):
                games = [[int(x) for x in g] for g in r[2:]]
                found = pd.DataFrame(steps(int(r.total), *games, names), columns=["filter_order", "step", *COLUMNS])
                found.insert(0, "part", r.part)
                yield found

    return games.mapInPandas(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COLUMNS))


def audit_documents(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """The effects of five common filters on documents with quality labels.

    A: under 200 words; B: under half of the words distinct; C: over 3 % capitals;
    D: holds one of ``# $ % & * |``; E: the text of a smaller id.  Null texts are
    empty.  Documents without labels are neither good nor toxic.  With repeated
    labels one that says so is enough.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.bool_or(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = failures(docs.select("doc_id", "text", F.col(part_col).cast("string").alias("part")))
    return audit_filters(rows.join(known, "id", "left"), "part")
