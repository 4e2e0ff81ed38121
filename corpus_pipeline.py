"""Preparing a text corpus: filter, deduplicate, remove secrets, pack.

Each stage takes what the one before kept.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebars.llm.common import stored, table
from minutebars.llm.stages import drop_failing, drop_low_quality, drop_near_copies, pack, remove_secrets

STAGES = [
    ("quality rules", drop_failing),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each one's result is kept as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
