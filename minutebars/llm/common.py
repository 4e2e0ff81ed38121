"""Reading tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs a re-read and never a
    recomputation of what came before.
    """
    spark = df.sparkSession
    path = work_dir(spark, name) + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, the same ones on every run.

    The order is a hash of ``key``, so the rows are spread over the table and
    do not depend on how it is stored.
    """
    return df.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(rows)


def join_each(rows: DataFrame, lookup: DataFrame, key: str, count: str = "n", hot: int = 1000) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per key and says in
    ``count`` how many of ``rows`` hold it.

    Keys with more than one in ``hot`` of these rows are looked up in a broadcast
    table, which therefore has fewer than ``hot`` entries; so no task gets all rows
    of such a key.  Both tables are read more than once and should be stored.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * hot > total
    often = F.broadcast(lookup.where(frequent))
    seldom = rows.join(often.select(key), key, "left_anti").join(lookup.where(~frequent), key)
    return rows.join(often, key).unionByName(seldom)
