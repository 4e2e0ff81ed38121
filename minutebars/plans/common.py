"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators.history import merge_history
from minutebars.session import use_wall_clock
from minutebars.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bar history of the stored downloads in ``data_dir``."""
    use_wall_clock(spark)
    return merge_history(read_table(spark, data_dir, "minute_bars"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_wall_clock(spark)
    return read_table(spark, data_dir, name)
