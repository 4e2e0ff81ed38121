"""Near-duplicate groups from SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.common import join_each, stored
from minutebars.llm.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    import xxhash

    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = [fingerprint(t or b"", shingle) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    schema = rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(run, schema)


def segment_plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment of a 64-bit fingerprint.

    Two fingerprints at most ``distance`` bits apart differ by at most
    ``radius`` bits in at least one segment: the radii plus one add up to
    ``distance + 1``, so exceeding all of them needs more differing bits.
    """
    radii = [(distance + 1 - i + segments - 1) // segments - 1 for i in range(segments)]
    widths = [64 // segments + (i < 64 % segments) for i in range(segments)]
    return [(sum(widths[:i]), w, r) for i, (w, r) in enumerate(zip(widths, radii)) if r >= 0]


def ball(width: int, radius: int) -> list[int]:
    """The bit masks of at most ``radius`` set bits, the empty one first."""
    masks = last = [0]
    for _ in range(radius):
        last = sorted({m | 1 << b for m in last for b in range(width)} - set(masks))
        masks = masks + last
    return masks


def bucket_links(prints: np.ndarray, stored_here: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what one bucket can connect, one per joined row.

    ``prints`` are a bucket's fingerprints; those in ``stored_here`` have the
    bucket's exact value, the others lie in its Hamming ball.  A search from
    each stored fingerprint compares it with what has not been reached yet, so
    a bucket full of near copies costs little more than one pass and gives as
    many links as rows, not as many as pairs.
    """
    links: list[tuple[int, int]] = []
    left = prints
    for seed in prints[stored_here]:
        if not len(left):
            break
        todo = [seed]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(left ^ at) <= distance
            reached, left = left[near], left[~near]
            links += [(seed, x) for x in reached if x != seed]
            todo += list(reached[reached != at])
    return links


def near_links(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect every
    pair at most ``distance`` bits apart, directly or through others.

    Each segment of a fingerprint is a hash table.  A fingerprint is stored
    under its own segment values and looks up every value of the Hamming ball
    around them; matches are verified on all 64 bits.
    """
    probes = F.array(*[
        F.struct((F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
                  .bitwiseXOR(F.lit(mask)) * F.lit(4 * segments) + F.lit(4 * i)).alias("bucket"),
                 F.lit(mask == 0).alias("home"))
        for i, (shift, width, radius) in enumerate(segment_plan(distance, segments)) for mask in ball(width, radius)])
    rows = prints.select("fingerprint", F.explode(probes).alias("p")).select("p.bucket", "p.home", "fingerprint")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = np.empty(0, np.int64)
        home, fp = np.empty(0, bool), np.empty(0, np.uint64)

        def links(bucket, home, fp):
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(bucket)]
            stored_rows = np.add.reduceat(home.astype(np.int64), starts)
            found = []
            pairs = (ends - starts == 2) & (stored_rows > 0)
            a, b = fp[starts[pairs]], fp[starts[pairs] + 1]
            near = np.bitwise_count(a ^ b) <= distance
            found.append(np.stack([a[near], b[near]], 1))
            for s, e in zip(starts[(ends - starts > 2) & (stored_rows > 0)], ends[(ends - starts > 2) & (stored_rows > 0)]):
                if got := bucket_links(fp[s:e], home[s:e], distance):
                    found.append(np.array(got, np.uint64))
            out = np.concatenate(found).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(out.min(1)), pa.array(out.max(1))], ["a", "b"])

        for part in parts:
            bucket = np.r_[bucket, part.column(0).to_numpy(zero_copy_only=False)]
            home = np.r_[home, part.column(1).to_numpy(zero_copy_only=False)]
            fp = np.r_[fp, part.column(2).to_numpy(zero_copy_only=False).view(np.uint64)]
            whole = np.searchsorted(bucket, bucket[-1]) if len(bucket) else 0  # the last bucket may go on
            if whole:
                yield links(bucket[:whole], home[:whole], fp[:whole])
                bucket, home, fp = bucket[whole:], home[whole:], fp[whole:]
        if len(bucket):
            yield links(bucket, home, fp)

    return rows.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4, segments: int = 3) -> DataFrame:
    """The near-duplicate group of every row.

    Returns the id column, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id that can be reached over links between
    fingerprints at most ``distance`` bits apart.  Equal fingerprints are one
    node, so a group of exact copies of any size adds no links.  Null, empty and
    blank texts have fingerprint zero and are linked like any other.  Rows with
    a null id are kept; their component is null if nothing in it has an id.
    """
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.select("fingerprint"), distance, segments))
    linked = stored(nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "n", "first_id", F.coalesce("component", "fingerprint").alias("component")), "components")
    smallest = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")), "smallest-ids")
    named = stored(join_each(linked, smallest, "component", "members").select("fingerprint", "n", "component_id"), "named-fingerprints")
    return join_each(rows, named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
