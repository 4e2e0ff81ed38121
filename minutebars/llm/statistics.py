"""Counts of bytes and words that describe a text, for models of its quality."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.common import spread_sample

KINDS = ("upper", "lower", "digit", "stop", "symbol", "line", "start")


def kind_table() -> np.ndarray:
    """256 x kinds: which byte counts towards which kind."""
    table = np.zeros((256, len(KINDS)))
    for b in range(128):
        c = chr(b)
        table[b] = (c.isupper(), c.islower(), c.isdigit(), c in ".,", not c.isalnum() and c.isprintable() and c not in " .,", c == "\n", 1)
    table[0xC0:, 6] = 1  # the first byte of a longer character
    return table


TABLE = kind_table()


def byte_kinds(texts: list[bytes]) -> np.ndarray:
    """Texts x kinds: how many bytes of each kind a text has."""
    if not texts:
        return np.zeros((0, len(KINDS)))
    return np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]) @ TABLE


def word_shape(words: list[bytes]) -> tuple[int, int, int]:
    """Words, distinct words, and words equal to the one before."""
    return len(words), len(set(words)), sum(map(eq, words, islice(words, 1, None)))


def add_columns(docs: DataFrame, text_col: str, schema: str, compute: Callable[[list[bytes]], dict[str, np.ndarray]],
                keep: list[str], where: str | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` and what ``compute`` finds in the texts.

    ``compute`` gets some hundred texts at a time (null texts as empty).
    ``where`` names a boolean result: only rows with it go on, without it.
    """
    # Positions, not names, tie the columns together, so clashing names are fine.
    rows = docs.select(*[F.col(c) for c in keep], F.col(text_col).cast("binary").alias("text for counting"))
    added = docs.sparkSession.createDataFrame([], schema).schema
    out = rows.drop("text for counting").schema
    names = [] if where else added.names
    result = type(out)([*out.fields, *[added[n] for n in names]])

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(result)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(0, part.num_rows, 500):
                some = part.slice(i, 500)
                found = compute([t or b"" for t in some.column(some.num_columns - 1).to_pylist()])
                kept = [some.column(c) for c in range(some.num_columns - 1)]
                if where:
                    some = pa.RecordBatch.from_arrays(kept, schema=arrow)
                    yield some.filter(pa.array(found[where], pa.bool_()))
                else:
                    kept += [pa.array(found[n], arrow.field(n).type) for n in names]
                    yield pa.RecordBatch.from_arrays(kept, schema=arrow)

    return rows.mapInArrow(run, result)


def known_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """``id`` and ``label`` (0 or 1) of all rows that have both."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    return known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int | None = None) -> DataFrame:
    """``id``, ``label`` and ``text`` of all labelled documents, or of at most ``rows``."""
    known = known_labels(labels, id_col, label_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    some = known if rows is None else F.broadcast(spread_sample(known, "id", rows))
    return texts.join(some, "id").select("id", "label", "text")
