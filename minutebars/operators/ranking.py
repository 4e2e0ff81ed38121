"""Global positions in a sorted result without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.session import checkpoint_root


def with_position(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based) in ascending order of ``keys``, nulls first.

    The rows are range-partitioned and sorted, each partition is numbered on
    its own, and a running count of the partitions' sizes (one row per
    partition) offsets the numbers.  The partitioned frame is checkpointed so
    that counting and numbering see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(k).asc_nulls_first() for k in keys]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    sizes = parted.groupBy("_part").count()
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = parted.withColumn("_local", F.row_number().over(local))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_offset", "_local"))
