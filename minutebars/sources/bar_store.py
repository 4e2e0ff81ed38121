"""Bars stored as one folder per symbol.

A write replaces the folders of the symbols it carries and leaves every other
symbol alone, so a symbol whose latest reply held no bars keeps what it had.  The
files hold the symbol too and reads declare the schema, so symbols stay text
exactly (``'0391'`` is no number, a blank one no null).  Rows are ranged by symbol
and time first, so the number of files is at most that of tasks and symbols
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.sources.keyed import PartTable


def write_by_symbol(df: DataFrame, path: str) -> None:
    PartTable(df.sparkSession, path, df.schema).replace(df, F.col("stock_symbol"))


def read_by_symbol(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return PartTable(spark, path, schema).read()
