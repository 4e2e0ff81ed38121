"""Near-duplicate vectors by cosine, with cross-polytope hashing.

Vectors are rotated at random (sign flips and fast Hadamard transforms); the
nearest axis and its sign are the hash.  Vectors at a small angle often share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.common import join_each, stored
from minutebars.llm.components import connected_components
from minutebars.llm.top_scores import usable

AXES_TRIED = 4  # nearest axes of one rotation that further probes may use
SLACK = 1e-6  # radians; pairs this close to the limit are decided by their product
BLOCK = 256
CHUNK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, in n log n steps."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def axis_codes(x: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """Rows x probes: bucket codes in one table, the row's own bucket first.

    ``hashes`` rotations give one code.  Further probes put the next nearest axes
    in place of the nearest, those first that lose the least length.
    """
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    tried = min(AXES_TRIED, width)
    axes, losses = [], []
    for h in range(hashes):
        signs = np.random.default_rng([table, h]).choice([-1.0, 1.0], (3, width))
        turned = x
        for s in signs:
            turned = hadamard(turned * s)
        length = np.abs(turned)
        order = np.argsort(-length, 1, kind="stable")[:, :tried]
        length = np.take_along_axis(length, order, 1)
        axes.append(2 * order + (np.take_along_axis(turned, order, 1) > 0))
        losses.append((length[:, :1] - length) ** 2)
    choices = list(product(range(tried), repeat=hashes))
    loss = np.stack([sum(losses[h][:, c] for h, c in enumerate(choice)) for choice in choices], 1)
    best = np.argsort(loss, 1, kind="stable")[:, :probes]
    codes = np.stack([sum(axes[h][:, c] * (2 * width) ** h for h, c in enumerate(choice)) for choice in choices], 1)
    return np.take_along_axis(codes, best, 1)


def units(column: pa.Array) -> np.ndarray:
    """Binary vectors as rows of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def with_units(vectors: DataFrame, id_col: str, vector_col: str, hashes: int) -> DataFrame:
    """``row`` (a number of its own), ``id``, ``unit`` (the vector at length one)
    and ``home``, its bucket in the first table, of every vector that can be
    compared."""
    ok = usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(ok).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                    F.col(vector_col).cast("array<double>").alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, CHUNK):
                some = part.slice(at, CHUNK)
                x = np.array([(v + [0.0] * width)[:width] for v in some.column(2).to_pylist()])
                x /= np.abs(x).max(1, keepdims=True)  # first, so that no square is too large or small
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array([v.tobytes() for v in x.astype("<f8")], pa.binary()), pa.array(x.tolist()),
                     pa.array(axis_codes(x, 0, hashes, 1)[:, 0])], ["row", "id", "unit", "v", "home"])

    schema = rows.select("row", "id", F.lit(b"").alias("unit"), "v", F.lit(0).cast("long").alias("home")).schema
    return rows.mapInArrow(run, schema)


def with_classes(rows: DataFrame, limit: float) -> tuple[DataFrame, DataFrame]:
    """Vectors with their class, and the classes.

    Vectors of one bucket no further than half the limit from its mean are all
    linked to each other, so they form a class and need no comparison.  Any other
    vector is in a class with its exact copies.  A class has a ``centre``, the
    largest angle to it (``radius``), the number of its vectors and the smallest id.
    """
    mean = vector_to_array(Summarizer.mean(array_to_vector("v")))
    means = stored(rows.groupBy("home").agg(F.count("*").alias("n"), mean.alias("mean")), "bucket-means")
    near = join_each(rows.drop("v"), means, "home")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, CHUNK):
                some = part.slice(at, CHUNK)
                x, m = units(some.column("unit")), np.array(some.column("mean").to_pylist())
                length = np.linalg.norm(m, axis=1, keepdims=True)
                m = m / np.maximum(length, 1e-300)
                away = angles((x * m).sum(1))
                inside = (away <= limit / 2 - SLACK) & (length[:, 0] > 0)
                centre = np.where(inside[:, None], m, x).astype("<f8")
                yield pa.RecordBatch.from_arrays(
                    [some.column("row"), some.column("id"), some.column("unit"), some.column("home"), pa.array(inside),
                     pa.array(np.where(inside, away, 0.0)), pa.array([c.tobytes() for c in centre], pa.binary())],
                    ["row", "id", "unit", "home", "inside", "away", "centre"])

    schema = near.select("row", "id", "unit", "home", F.lit(True).alias("inside"), F.lit(0.0).alias("away"), F.col("unit").alias("centre")).schema
    placed = stored(near.select("row", "id", "unit", "home", "mean").mapInArrow(run, schema), "placed-vectors")
    single = placed.where("not inside").drop("home", "inside")
    copies = stored(single.groupBy("centre").agg(F.count("*").alias("n"), F.min("row").alias("first_row")), "copies")
    # Buckets name their class; copies theirs by a row number, below zero.
    members = stored(placed.where("inside").select("row", "id", "unit", "away", "centre", F.col("home").alias("class")).union(
        join_each(single, copies, "centre").select("row", "id", "unit", "away", "centre", (-1 - F.col("first_row")).alias("class"))), "vectors")
    classes = members.groupBy("class").agg(
        F.count("*").alias("n"), F.max("away").alias("radius"), F.min("id").alias("first_id"), F.min("centre").alias("centre"))
    return members, stored(classes, "classes")


def class_pairs(members: DataFrame, tables: int, hashes: int, probes: int) -> DataFrame:
    """Pairs of classes (``a`` < ``b``) of which some vectors share a bucket: one
    vector's own bucket, and one that the other probes."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, CHUNK):
                some = part.slice(at, CHUNK)
                x, classes = units(some.column(1)), some.column(0).to_numpy(zero_copy_only=False)
                for t in range(tables):
                    codes = axis_codes(x, t, hashes, probes)
                    own = np.zeros(codes.shape, bool)
                    own[:, 0] = True
                    yield pa.RecordBatch.from_arrays([pa.array(codes.ravel() * tables + t), pa.array(own.ravel()),
                                                      pa.array(np.repeat(classes, codes.shape[1]))], ["bucket", "own", "class"])

    entries = members.select("class", "unit").mapInArrow(run, "bucket long, own boolean, class long")
    entries = stored(entries.groupBy("bucket", "class").agg(F.max("own").alias("own")), "buckets")
    homes = entries.where("own").select("bucket", F.col("class").alias("other"))
    return entries.join(homes, "bucket").where("class <> other").select(
        F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def judged(pairs: DataFrame, classes: DataFrame, limit: float) -> DataFrame:
    """The pairs that can hold links, and whether ``all`` their vectors are linked.

    The angle between the centres and both radii bound all angles between the
    members, so most pairs of classes need no comparison of vectors.
    """
    of = lambda side: classes.select(F.col("class").alias(side), F.col("centre").alias(f"{side}_centre"), F.col("radius").alias(f"{side}_radius"))
    known = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_centre", "b_centre", (F.col("a_radius") + F.col("b_radius")).alias("radii"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                apart = angles((units(part.column(2)) * units(part.column(3))).sum(1))
                radii = part.column(4).to_numpy(zero_copy_only=False)
                can = pa.array(apart - radii <= limit + SLACK)
                whole = pa.array(apart + radii <= limit - SLACK)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), whole], ["a", "b", "all"]).filter(can)

    return known.mapInArrow(run, "a long, b long, all boolean")


def compared(pairs: DataFrame, members: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Links between the vectors of class pairs, vector by vector.

    Classes are cut into blocks of about 256 vectors, and a task compares two
    blocks at a time.  One row per vector with links in the other block: ``row``,
    their number ``links``, and the pair (``a``, ``b``).
    """
    sizes = classes.select("class", F.col("n"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(sizes, "class")
    cut = join_each(members.select("class", "row", "unit"), wanted, "class").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    vectors = F.collect_list(F.struct("row", "unit"))
    blocks = stored(cut.groupBy("class", "block").agg(vectors.alias("v")), "vector-blocks")
    side = lambda s: blocks.select(F.col("class").alias(s), F.col("block").alias(f"{s}_block"), F.col("v").alias(f"{s}_v"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_v", "b_v")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                a, b = part.column(0)[i].as_py(), part.column(1)[i].as_py()
                (rows, x), (others, y) = [
                    (v.field("row").to_numpy(), units(v.field("unit"))) for v in (part.column(2)[i].values, part.column(3)[i].values)]
                near = x @ y.T >= least
                rows, links = np.r_[rows, others], np.r_[near.sum(1), near.sum(0)]
                rows, links = rows[links > 0], links[links > 0]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(links), pa.array([a] * len(rows), pa.int64()),
                                                  pa.array([b] * len(rows), pa.int64())], ["row", "links", "a", "b"])

    return both.mapInArrow(run, "row long, links long, a long, b long")


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9,
                      tables: int = 8, hashes: int = 3, probes: int = 8) -> DataFrame:
    """How many near copies every vector has, and its group.

    Returns the id column, ``n_links`` (other vectors found with a cosine of
    ``least`` or more), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (whether that is its own).

    Every link is checked in double precision, or follows from the angles to the
    means of two classes.  Of pairs right at 0.9 about 99 % are found with these
    tables, of closer ones more.  Vectors that are null, zero or hold null or
    non-finite components link with nothing; a shorter vector counts as ending in
    zeros.  Repeated rows are vectors of their own and link with each other.  A row
    without an id counts as a link; its group is null if nothing in it has an id.
    """
    limit = float(np.arccos(least))
    rows = stored(with_units(vectors, id_col, vector_col, hashes), "unit-vectors")
    members, classes = with_classes(rows, limit)
    pairs = stored(judged(class_pairs(members, tables, hashes, probes), classes, limit), "class-pairs")
    single = stored(compared(pairs.where("not all").select("a", "b"), members, classes, least), "links")

    whole = pairs.where("all").select("a", "b")
    counts = classes.select("class", "n")
    others = whole.union(whole.select("b", "a")).join(counts.withColumnRenamed("class", "b"), "b").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("more"))
    groups = connected_components(whole.union(single.select("a", "b").distinct()))
    named = classes.join(groups, classes["class"] == groups["node"], "left").withColumn("group", F.coalesce("component", "class"))
    first = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = stored(named.join(first, "group").join(others, "class", "left").select(
        "class", "n", "component_id", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("shared")), "class-results")

    own = single.groupBy("row").agg(F.sum("links").alias("own"))
    linked = join_each(members.select("row", "id", "class"), found, "class").join(own, "row", "left").select(
        F.col("id").alias(id_col), (F.col("shared") + F.coalesce("own", F.lit(0))).alias("n_links"), "component_id")
    ok = usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    alone = vectors.where(~F.coalesce(ok, F.lit(False))).select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
