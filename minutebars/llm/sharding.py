"""Cutting a corpus into shards of near-equal size."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.llm.common import stored

BUNDLES = 4096
ROWS_NUMBERED = 250_000


def longest_first(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Longest-processing-time scheduling: by falling size, each unit goes to
    the shard with the least load so far; ties go to the lower shard."""
    loads = [(0, s) for s in range(shards)]
    place = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        place[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return place


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard and a gapless position (``slot``) in it.

    A row's size is the UTF-8 bytes of its text plus one; null texts have none.
    Rows with equal texts stay together (all null texts are one group).  Groups
    of at least a 4,096th of the corpus are scheduled one by one, so there are
    at most 4,096 of them; the others are first hashed into 4,096 bundles.  The
    heap thus sees a bounded number of units however large the corpus is.  A
    group larger than a fair share fills its shard beyond the others.

    Returns the id column, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """
    text = F.col(text_col).cast("string")
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.md5(text.cast("binary")), F.lit("null")).alias("text_key")), "sizes")
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("size")), "text-groups")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("text_key"), F.lit(BUNDLES)))
    large = F.col("size") * BUNDLES >= (total or 0)
    units = groups.groupBy(F.when(large, F.col("text_key")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    place = longest_first([(r["unit"], r["size"]) for r in units.collect()], shards)

    spark = docs.sparkSession
    places = F.broadcast(spark.createDataFrame(list(place.items()), "unit string, shard int"))
    own = places.select(F.col("unit").alias("text_key"), F.col("shard").alias("own_shard"))
    shared = places.select("unit", F.col("shard").alias("bundle_shard"))
    placed = rows.join(own, "text_key", "left").withColumn("unit", bundle).join(shared, "unit", "left").select(
        "id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"),
        F.pmod(F.xxhash64("id", "text_crc32"), F.lit(count // ROWS_NUMBERED + 1)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    return placed.withColumn("n", within).join(offsets, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("n") - 1).alias("slot"))
