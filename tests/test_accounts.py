"""The login table: loading puts, checks, collisions and as-of lookups."""

from __future__ import annotations

import datetime as dt

from minutebars.operators import accounts
from minutebars.plans import accounts as account_jobs
from minutebars.plans.common import table

T = dt.datetime
PUTS = "username string, password_hash string, salt string, put_at timestamp"
ATTEMPTS = "attempt_id long, username string, attempted_at timestamp"


def test_lookup_as_of_each_attempt(spark):
    # Made-up credentials for the test.
    puts = spark.createDataFrame([
        ("ann", "$pbkdf2-sha256$29000$s1$c1", "s1", T(2024, 1, 1)),
        ("ann", "$pbkdf2-sha256$29000$s2$c2", "s2", T(2024, 1, 3)),
        ("ann", "$pbkdf2-sha256$29000$s3$c3", "s3", T(2024, 1, 3)),
        ("Ann", "$pbkdf2-sha256$29000$s4$c4", "s4", T(2023, 12, 1)),
    ], PUTS)
    attempts = spark.createDataFrame([
        (1, "ann", T(2023, 12, 31)), (2, "ann", T(2024, 1, 2)), (3, "ann", T(2024, 1, 3)),
        (4, "ann ", T(2024, 2, 1)), (5, None, T(2024, 2, 1)), (6, "' OR 1=1 --", T(2024, 2, 1)),
        (7, "Ann", T(2024, 2, 1)),
    ], ATTEMPTS)
    got = {r["attempt_id"]: (r["found"], r["salt"]) for r in accounts.login_lookup(attempts, puts).collect()}
    assert got == {1: (False, None), 2: (True, "s1"), 3: (True, "s3"), 4: (False, None),
                   5: (False, None), 6: (False, None), 7: (True, "s4")}
    counts = accounts.login_daily_counts(accounts.login_lookup(attempts, puts)).orderBy("date").collect()
    assert [(r["attempts"], r["found"], r["not_found"], r["blank"]) for r in counts][-1] == (4, 1, 2, 1)


def test_key_collisions_fold_case_and_outer_space(spark, odd):
    puts = table(spark, odd, "account_puts")
    names = {r[0] for r in puts.select("username").distinct().collect()}
    groups = {}
    for n in names:
        groups.setdefault(n.strip().lower(), set()).add(n)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r["folded"]: list(r["usernames"]) for r in accounts.key_collisions(puts).collect()}
    assert got == want


def test_table_load_is_idempotent(spark, odd):
    first = sorted(tuple(r) for r in account_jobs.account_table_load(spark, odd).collect())
    puts = table(spark, odd, "account_puts")
    assert len(first) == puts.select("username").distinct().count()
    again = sorted(tuple(r) for r in accounts.account_table(puts.unionByName(puts)).collect())
    assert first == again
