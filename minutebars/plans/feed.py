"""Jobs over the stored feed replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.operators import feed
from minutebars.plans.common import history, table
from minutebars.session import work_dir
from minutebars.sources.bar_store import read_by_symbol, write_by_symbol
from minutebars.sources.keyed import PartTable

FEED_BARS = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("reply_id", T.LongType()),
])


REPLY_STORE = """reply_id long, stock_symbol string, requested_at timestamp, outputsize string,
    http_status int, status string, body variant"""
ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def store_replies(store: PartTable, replies: DataFrame) -> None:
    """Parse replies once and store them by the date of their request.

    ``replies`` holds whole dates, which replace what is stored for them.  Of a key
    repeated in one object, the last value counts.
    """
    conf, before = store.spark.conf, store.spark.conf.get(ALLOW_REPEATED_KEYS)
    conf.set(ALLOW_REPEATED_KEYS, "true")
    try:
        store.replace(feed.storable_replies(replies), F.date_format("requested_at", "yyyy-MM-dd"))
    finally:
        conf.set(ALLOW_REPEATED_KEYS, before)


def stored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All replies, put into a fresh store and read from it."""
    replies = table(spark, data_dir, "feed_replies")
    store = PartTable(spark, work_dir(spark, "replies"), REPLY_STORE)
    store_replies(store, replies)
    return store.read()


def stored_payload_flatten(spark, data_dir):
    """Every entry of every series, read from replies that were parsed when stored."""
    return feed.flatten_payloads(feed.parse_stored(stored_replies(spark, data_dir)))


def feed_refusals(spark, data_dir):
    """The feed's messages about quotas and unknown symbols, by date."""
    return feed.refusals(stored_replies(spark, data_dir))


def parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_replies(table(spark, data_dir, "feed_replies"))


def payload_flatten(spark, data_dir):
    return feed.flatten_payloads(parsed_replies(spark, data_dir))


def feed_reply_status(spark, data_dir):
    return feed.reply_status(parsed_replies(spark, data_dir))


def quarantine(parsed: DataFrame, path: str, run: int = 0) -> None:
    """Store unusable replies and entries with their reasons; a repeated run replaces its own."""
    for name, rows in (("replies", feed.rejected_replies(parsed)), ("entries", feed.rejected_entries(parsed))):
        PartTable(parsed.sparkSession, f"{path}/{name}", rows.schema).replace(rows, F.lit(run), [str(run)])


def ingest_replies(spark: SparkSession, replies: DataFrame, bars_path: str, quarantine_path: str) -> None:
    """Validate replies, quarantine the unusable, and store bars by symbol.

    Only symbols that received valid bars are replaced in the bar store.  The
    job is idempotent: rerunning it on the same replies stores the same bars.
    """
    parsed = feed.parse_replies(replies).drop("payload").persist()
    try:
        quarantine(parsed, quarantine_path)
        write_by_symbol(feed.ingest_bars(parsed), bars_path)
    finally:
        parsed.unpersist()


def feed_ingest(spark, data_dir):
    """Ingest every stored reply into a fresh bar store and read the bars back."""
    root = work_dir(spark, "feed-ingest")
    ingest_replies(spark, table(spark, data_dir, "feed_replies"), f"{root}/bars", f"{root}/quarantine")
    return read_by_symbol(spark, f"{root}/bars", FEED_BARS)


def feed_latest_good_reply(spark, data_dir):
    return feed.latest_good_reply(parsed_replies(spark, data_dir))


def feed_retry_duplicates(spark, data_dir):
    return feed.retry_duplicates(parsed_replies(spark, data_dir))


def feed_vs_files_reconcile(spark, data_dir):
    return feed.reconcile(feed.ingest_bars(parsed_replies(spark, data_dir)), history(spark, data_dir))
