"""Jobs over stored text tables: each reads ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.llm.common import table
from minutebars.llm.discriminant import fit_discriminant, score_quality
from minutebars.llm.filter_audit import audit_documents
from minutebars.llm.html_text import extract_text, learn_tag_costs
from minutebars.llm.packing import pack_documents
from minutebars.llm.phrases import collocations
from minutebars.llm.rules import COUNTS, apply_rules, fit_forest
from minutebars.llm.secret_scan import scan_versions
from minutebars.llm.sentence_pieces import encode_texts
from minutebars.llm.sharding import assign_shards
from minutebars.llm.simhash import near_duplicates
from minutebars.llm.top_scores import top_scores
from minutebars.llm.vector_duplicates import vector_duplicates

FOLDS, HELD_OUT = 3, 1
BASE_KINDS = ("assign", "access", "hex")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in 2,048-token sequences."""
    pieces = pack_documents(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT
    model = fit_discriminant(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    return extract_text(pages, learn_tag_costs(pages), ["page_id", "url"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they give its text back."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs.select(F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")).alias("doc"), "text"), id_col="doc")
    same = F.xxhash64("decoded") == F.col("doc.text_hash")
    return coded.select("doc.doc_id", "n_ids", F.crc32("ids").alias("ids_crc32"), "ids", same.alias("round_trip"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-rule counts of every document and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    forest = fit_forest(docs, table(spark, data_dir, "labels"))
    return apply_rules(docs, forest, ["doc_id"]).select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes; equal texts share a shard."""
    return assign_shards(table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans.

    With a ``ledger`` folder, a later run scans only texts and rules new to it.
    """
    found = scan_versions(table(spark, data_dir, "documents"), ledger)
    label = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    of = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.array_join(F.transform(of(*BASE_KINDS), label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("findings", label), ",").alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every stored vector."""
    return vector_duplicates(table(spark, data_dir, "embeddings"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, per language."""
    return audit_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(table(spark, data_dir, "documents"))
