"""Jobs over the login store's puts and the login attempts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from minutebars.operators import accounts
from minutebars.plans.common import table
from minutebars.schemas import ACCOUNT_PUTS
from minutebars.session import work_dir
from minutebars.sources.keyed import KeyedTable


def account_store(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed login table: one item per exact username."""
    return KeyedTable(spark, path, ACCOUNT_PUTS, keys=accounts.ACCOUNT_KEY, order=accounts.ACCOUNT_ORDER)


def account_table_load(spark, data_dir):
    """Create the login table if absent, apply every put, and read it back."""
    store = account_store(spark, work_dir(spark, "accounts")).ensure()
    store.upsert(table(spark, data_dir, "account_puts"))
    return store.read().select("username", "password_hash", "salt", "put_at")


def account_item_lookup(spark, data_dir):
    """The stored login item of every name typed at login, by exact key."""
    store = account_store(spark, work_dir(spark, "accounts")).ensure()
    store.upsert(table(spark, data_dir, "account_puts"))
    names = table(spark, data_dir, "login_attempts").groupBy("username").agg(F.count(F.lit(1)).alias("attempts"))
    return store.lookup(names).select("username", "attempts", "found", "password_hash", "salt", "put_at")


def account_salt_check(spark, data_dir):
    return accounts.salt_problems(table(spark, data_dir, "account_puts"))


def account_key_collisions(spark, data_dir):
    return accounts.key_collisions(table(spark, data_dir, "account_puts"))


def login_lookup(spark, data_dir):
    return accounts.login_lookup(table(spark, data_dir, "login_attempts"), table(spark, data_dir, "account_puts"))


def login_daily_counts(spark, data_dir):
    return accounts.login_daily_counts(login_lookup(spark, data_dir))
