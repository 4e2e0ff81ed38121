"""Collocations, compared with counting every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from minutebars.llm import phrases


def counted_plainly(rows: list[tuple], least: int, top: int = 2000) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(6)
    words = ["the", "The", "of", "new", "york", "Ünï", "漢字", "x.", "a,b", "é\tz", "end\n", "c\r\nd"] + [f"w{i}" for i in range(40)]
    weights = np.r_[[0.3], np.full(len(words) - 1, 0.7 / (len(words) - 1))]
    rows = [(lang, " ".join(rng.choice(words, rng.integers(0, 60), p=weights))) for lang in ("en", None, "fr") for _ in range(150)]
    rows += [("en", "new york city hall") for _ in range(40)]
    rows += [("de", "la " * 5000), ("de", None), ("de", ""), (None, " \t "), ("und", "the of the of " * 20), ("xx", "...")]
    return rows


def test_collocations_against_plain_counts(spark, monkeypatch):
    # Small limits, so that these few words take every path.
    for name, value in (("TEXT_HELD", 2000), ("WORDS_HELD", 3000), ("ROUTE_WORDS", 1000), ("SMALL", 50), ("HOT", 20)):
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_texts()
    frame = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, f int, phrase string")
    for least in (30, 5):
        got = sorted(tuple(r) for r in phrases.collocations(frame.repartition(7), least=least).collect())
        want = [r for r in counted_plainly(rows, least)]
        assert got == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(empty).collect() == []
