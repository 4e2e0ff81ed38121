"""Stages of the corpus pipeline: (spark, documents, data folder) -> documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.llm.common import table
from minutebars.llm.discriminant import fit_discriminant, keep_good
from minutebars.llm.packing import pack_documents
from minutebars.llm.rules import fit_forest, keep_passing
from minutebars.llm.secret_scan import redacted, scan_versions
from minutebars.llm.simhash import near_duplicates


def drop_failing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_passing(docs, fit_forest(docs, table(spark, data_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    It learns from the stored documents: ``docs`` may come from a filter that
    left hardly any bad ones.
    """
    model = fit_discriminant(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return keep_good(docs, model)


def row_key() -> Column:
    """Tells rows apart even where ids are null or repeat; equal only for rows
    that agree in id and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    keyed = docs.withColumn("row key", row_key())
    groups = near_duplicates(keyed, "row key")
    first = groups.where(F.col("row key") == F.col("component_id")).select("row key").distinct()
    kept = keyed.join(first.hint("shuffle_hash"), "row key", "left_semi")
    return kept.dropDuplicates(["row key"]).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str, ledger: str | None = None) -> DataFrame:
    """All documents, with a mark in place of every secret.

    A column ``n_chars``, if there is one, follows the text.  ``ledger`` names a
    folder that spares later runs the texts scanned by this one.
    """
    keyed = docs.withColumn("row key", row_key())
    found = scan_versions(keyed, ledger, path_col="row key").where(F.size("findings") > 0).select("row key", F.col("findings").alias("row findings"))
    marked = keyed.join(found.dropDuplicates(["row key"]).hint("shuffle_hash"), "row key", "left")
    clean = redacted(marked.drop("row key"), "text", "row findings")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("row findings").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack_documents(docs)
