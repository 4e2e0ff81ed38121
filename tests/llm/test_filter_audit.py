"""Filter effects, compared with applying the filters one by one."""

from __future__ import annotations

from itertools import permutations
from pathlib import Path

import duckdb
import numpy as np

from minutebars.llm import queries
from minutebars.llm.filter_audit import audit_documents, potentials

REFERENCE = (Path(queries.__file__).parent / "sql/filter_effects.sql").read_text()


def test_potential_differences_are_sums_over_orders():
    fails = np.random.default_rng(5).integers(0, 16, 300)
    removed = [int(((fails & s) > 0).sum()) for s in range(16)]
    found = potentials(removed)
    for i in range(4):
        plain = 0
        for order in permutations(range(4)):
            before = sum(1 << j for j in order[:order.index(i)])
            plain += removed[before | 1 << i] - removed[before]
        assert found[15] - found[15 ^ 1 << i] == plain


def test_effects_against_reference_sql(spark):
    rng = np.random.default_rng(8)
    long = lambda words: " ".join(f"word{i}" for i in range(words))
    texts = [None, "", " \t\n", "short", long(200), long(199), long(300).upper(), "a b " * 200, long(250) + " $", long(250), long(250), "É" * 40 + " " + long(220)]
    rows = [(i, texts[rng.integers(len(texts))], [None, "", "en", "de"][rng.integers(4)], 1) for i in range(300)]
    rows += [(7, long(250), "en", 1), (7, long(250), "en", 1), (-1, "a b " * 50_000, "fr", 1)]  # repeated ids, a very long text
    labels = [(i, int(rng.integers(2)) if i % 5 else None, int(rng.integers(2))) for i in range(0, 300, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = sorted(tuple(r) for r in audit_documents(docs, known).collect())

    con = duckdb.connect()
    for name, frame in (("documents", docs), ("labels", known)):
        con.register(name, frame.toArrow())
    assert got == sorted(con.execute(REFERENCE).fetchall())
    assert len(got) == 4 * 120 * 5  # null counts as an empty part


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_documents(docs, labels).collect() == []
