"""Secret spans and redaction, compared with Python's regular expressions."""

from __future__ import annotations

import re
import time

from minutebars.llm import queries, secret_scan

BASE = [r for r in secret_scan.RULES if r.kind in queries.BASE_KINDS]


def spans_by_re(text: str) -> list[tuple]:
    found = [(m.start(), i, m.end(), r.kind) for i, r in enumerate(BASE) for m in re.finditer(r.pattern, text) if len(m[r.group]) >= r.least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def redacted_by_hand(text: str, spans: list[tuple]) -> str:
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def test_spans_and_redaction_against_re(spark, sf001):
    # Made-up secrets around the edges of the pieces that redaction works on.
    edge = secret_scan.PIECE
    made = ["é" * (edge - 5) + " token=abcdef123456 end", "x" * (edge - 8) + "secret: " + "0a" * edge + " done", "AKIA" + "A" * 16, "漢" * edge + "password=aaaaaaaa",
            "secret=" + "ab12" * 10 + "api_key: " + "cd34" * 10, "token = short", "", None]
    docs = queries.table(spark, sf001, "documents").select("doc_id", "text").union(
        spark.createDataFrame([(-1 - i, t) for i, t in enumerate(made)], "doc_id long, text string"))
    found = secret_scan.scan_versions(docs, rules=tuple(BASE)).join(docs, "doc_id")
    clean = {r.doc_id: r.text for r in secret_scan.redacted(found, "text", "findings").collect()}
    rows = found.collect()
    assert len(rows) == len(clean) == docs.count()
    for r in rows:
        want = spans_by_re(r.text or "")
        assert [tuple(f) for f in r.findings] == want
        assert clean[r.doc_id] == (r.text and redacted_by_hand(r.text, want))


def test_a_text_with_very_many_matches(spark):
    # A made-up lock file: 200,000 checksums.
    text = "\n".join(f"{i:032x}" for i in range(200_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.time()
    found = secret_scan.scan_versions(df).join(df, "doc_id")
    clean = secret_scan.redacted(found, "text", "findings").first()
    assert len(clean.findings) == 200_000
    assert clean.text == "\n".join(["[SECRET]"] * 200_000)
    assert time.time() - start < 60
