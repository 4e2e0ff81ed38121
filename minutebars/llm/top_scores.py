"""Exact top-k search by inner product, with uniform thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 512
EXACT = 2.0**53


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` for each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of whole numbers, cut or filled with zeros to ``width``.  They are
    floats, for fast products, if no sum of products can lose a digit."""
    rows = vectors.to_pylist()
    width = max(map(len, rows), default=0) if width is None else width
    return np.array([(r + [0] * width)[:width] for r in rows], np.int64).reshape(len(rows), width)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    most = np.abs(queries).max(initial=0) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
    return (queries.astype(float) @ rows.T.astype(float)) if most < EXACT else queries @ rows.T


def best(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (query, vector id, score) the ``k`` best of each query."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


def scan(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, lists: int, cutoff: np.ndarray | None) -> DataFrame:
    """Each task's best ``k`` scores of each query, found through score lists.

    A score is the sum over ``lists`` equal parts of the components.  Without a
    cutoff the heads of the parts' lists are looked at.  With one, every vector
    that reaches its share of the cutoff in some part is; no other can reach the
    whole.  Either way the scores of those looked at are then summed exactly.
    """
    cuts = np.linspace(0, queries.shape[1], lists + 1).astype(int)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), np.int64)
        for part in parts:
            for at in range(0, part.num_rows, 4096):
                some = part.slice(at, 4096)
                vec_ids, vectors = some.column(0).to_numpy(zero_copy_only=False), matrix(some.column(1), queries.shape[1])
                for q in range(0, len(queries), QUERIES_AT_ONCE):
                    block = queries[q:q + QUERIES_AT_ONCE]
                    shares = [products(block[:, a:b], vectors[:, a:b]) for a, b in zip(cuts, cuts[1:])]
                    other = ids[q:q + QUERIES_AT_ONCE, None] != vec_ids[None, :]
                    look = np.zeros(other.shape, bool)
                    for share in shares:
                        if cutoff is None:
                            n = min(k + 1, len(vec_ids))
                            np.put_along_axis(look, np.argpartition(-share, n - 1, axis=1)[:, :n], True, axis=1)
                        else:
                            look |= share * lists >= cutoff[q:q + QUERIES_AT_ONCE, None]
                    i, j = np.nonzero(look & other)
                    score = sum(share[i, j].astype(np.int64) for share in shares)
                    if cutoff is not None:
                        enough = score >= cutoff[q + i]
                        i, j, score = i[enough], j[enough], score[enough]
                    kept = best(np.concatenate([kept, np.stack([q + i, vec_ids[j], score], 1)]), k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept.T], ["query", "vec_id", "score"])

    return rows.mapInArrow(run, "query long, vec_id long, score long")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
               scale: int = 1024, lists: int = 2) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query.

    Components are first made whole: ``floor(scale * x)``.  Three phases: tasks
    report the heads of their score lists; the k-th best exact score of these is
    a safe cutoff, which goes back to all tasks; they collect every vector that
    can still reach it and score those exactly.  Ties go to the smaller id.  A
    query is not its own candidate; with fewer than ``k`` others all are
    returned.  Vectors that are null or hold null or non-finite components take
    no part; a shorter vector counts as ending in zeros.  Ids are whole numbers;
    rows with a null id take no part either.

    Queries are taken in blocks of about 4,096, which bounds what is sent to the
    tasks; each block is scored against all rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        ok = F.col(id_col).isNotNull() & usable(F.col(vector_col))
        return df.where(ok).select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"))

    rows, asked = clean(vectors), clean(queries)
    blocks = asked.count() // QUERY_BLOCK + 1
    results = []
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).dropDuplicates(["id"]).orderBy("id").toArrow()
        ids, q = block.column("id").to_numpy(), matrix(block.column("v"))
        if not len(ids):
            continue
        heads = scan(rows, ids, q, k, lists, None)
        scores = F.sort_array(F.collect_list("score"), asc=False)
        cutoff = np.full(len(ids), np.iinfo(np.int64).min // 4)
        for r in heads.groupBy("query").agg(F.try_element_at(scores, F.lit(k)).alias("cutoff")).where("cutoff is not null").toLocalIterator():
            cutoff[r["query"]] = r["cutoff"]
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        named = docs_by_position(vectors, ids)
        results.append(scan(rows, ids, q, k, lists, cutoff).withColumn("rank", rank).where(F.col("rank") <= k)
                       .join(named, "query").select("query_id", "rank", "vec_id", "score"))
    empty = "query_id long, rank int, vec_id long, score long"
    return reduce(DataFrame.union, results) if results else vectors.sparkSession.createDataFrame([], empty)


def docs_by_position(like: DataFrame, ids: np.ndarray) -> DataFrame:
    return F.broadcast(like.sparkSession.createDataFrame([(i, int(x)) for i, x in enumerate(ids)], "query long, query_id long"))
