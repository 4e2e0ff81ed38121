"""The keyed login table: loading puts, checking them, and looking names up.

Passwords are never verified here; the lookup only finds the stored item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions import fold_name, strip_white_space
from minutebars.sources.keyed import latest_per_key

ACCOUNT_KEY = ["username"]
# A put replaces the item of its key; the greatest of these wins, nulls lowest.
ACCOUNT_ORDER = ["put_at", "password_hash", "salt"]
# '$', a scheme, '$', rounds, '$', salt, '$', checksum; no part empty or holding '$'.
HASH_FORMAT = r"^\$[^$]+\$[0-9]+\$[^$]+\$[^$]+$"


def account_table(puts: DataFrame) -> DataFrame:
    """Each username's item from its latest put (exact key: case and spaces matter)."""
    return latest_per_key(puts.select("username", "password_hash", "salt", "put_at"),
                          ACCOUNT_KEY, ACCOUNT_ORDER)


def salt_problems(puts: DataFrame) -> DataFrame:
    """Distinct puts failing a check, with the first failed check."""
    salt_field = F.split(F.col("password_hash"), r"\$").getItem(3)
    problem = (F.when(F.col("password_hash").isNull(), "null_hash")
               .when(F.col("salt").isNull(), "null_salt")
               .when(~F.col("password_hash").rlike(HASH_FORMAT), "bad_format")
               .when(F.col("salt") != salt_field, "salt_mismatch"))
    return (puts.distinct().withColumn("problem", problem)
            .where(F.col("problem").isNotNull()).select("username", "put_at", "problem"))


def key_collisions(puts: DataFrame) -> DataFrame:
    """Keys that differ only by case or outer white space."""
    keys = puts.select("username").distinct().withColumn("folded", fold_name("username"))
    out = keys.groupBy("folded").agg(F.array_sort(F.collect_list("username")).alias("usernames"),
                                     F.count(F.lit(1)).alias("keys"))
    return out.where(F.col("keys") >= 2)


def login_lookup(attempts: DataFrame, puts: DataFrame) -> DataFrame:
    """Each attempt with the item its exact username held at that moment.

    An as-of join done as a windowed scan: puts and attempts of a name are
    interleaved by time inside (name, hour) partitions, a put at the same
    instant counting as before the attempt; the best put of earlier hours
    comes from one summary row per (name, hour), so a name that is tried
    very often is still spread over many tasks.
    """
    put_item = F.struct("put_at", "password_hash", "salt")
    p = puts.select("username", F.col("put_at").alias("t"), F.lit(0).alias("kind"),
                    put_item.alias("put"), F.lit(None).cast("bigint").alias("attempt_id"))
    a = attempts.where(F.col("username").isNotNull()).select(
        "username", F.col("attempted_at").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast(p.schema["put"].dataType).alias("put"), "attempt_id")
    events = p.unionByName(a).withColumn("day", F.date_trunc("hour", "t"))
    in_day = events.withColumn("day_best", F.max("put").over(
        Window.partitionBy("username", "day").orderBy("t", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = (events.groupBy("username", "day").agg(F.max("put").alias("m"))
               .select("username", "day", F.max("m").over(
                   Window.partitionBy("username").orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, -1)).alias("prior_best")))
    found = (in_day.where(F.col("kind") == 1).join(earlier, ["username", "day"])
             .select("attempt_id", "username", F.col("t").alias("attempted_at"),
                     F.greatest("day_best", "prior_best").alias("best")))
    nameless = attempts.where(F.col("username").isNull()).select(
        "attempt_id", "username", "attempted_at", F.lit(None).cast(p.schema["put"].dataType).alias("best"))
    return found.unionByName(nameless).select(
        "attempt_id", "username", "attempted_at",
        F.col("best").isNotNull().alias("found"),
        F.col("best.password_hash").alias("password_hash"),
        F.col("best.salt").alias("salt"))


def login_daily_counts(lookup: DataFrame) -> DataFrame:
    """Per date of the attempt: attempts, found, not found, and blank names."""
    blank = ~F.col("found") & (F.col("username").isNull() | (strip_white_space("username") == ""))
    return (lookup.withColumn("date", F.to_date("attempted_at")).groupBy("date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("found"), 1)).alias("found"),
        F.count(F.when(~F.col("found") & ~blank, 1)).alias("not_found"),
        F.count(F.when(blank, 1)).alias("blank")))
