"""Typed reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
