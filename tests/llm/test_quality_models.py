"""The quality models with few labels, and rule counts against plain ones."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from minutebars.llm import discriminant, queries, rules


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n, r = len(words), len(repeated)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), r, n < 10 or 100 * r > 20 * n


def test_rule_verdicts_against_plain_counts(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, sf001, "documents").select("doc_id", "text").collect()}
    labels = {r.doc_id: r.quality for r in queries.table(spark, sf001, "labels").collect()}
    kept = {0: [], 1: []}
    for r in queries.rule_verdicts(spark, sf001).collect():
        assert (*[r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], r.base_failed) == plain_counts(texts[r.doc_id])
        assert not (r.kept and r.base_failed)
        if labels.get(r.doc_id) is not None and not r.base_failed:
            kept[labels[r.doc_id]].append(r.kept)
    assert np.mean(kept[1]) > 0.97 and np.mean(kept[0]) < 0.05


@pytest.mark.parametrize("share", range(len(rules.SHARES)))
def test_every_statistic_can_make_a_document_stand_out(share):
    rng = np.random.default_rng(share)
    x = np.abs(rng.normal(0.1, 0.02, (2000, len(rules.SHARES))))
    odd = x[:20].copy()
    odd[:, share] += 0.5
    forest = rules.Forest.grow(np.r_[x, odd], x, 100, 256, 7)
    assert forest.anomaly(odd).min() > np.quantile(forest.anomaly(x), 0.98)


@pytest.mark.parametrize("rows", [1, 2, 3, 5])
def test_few_labels_still_give_a_discriminant(rows):
    rng = np.random.default_rng(rows)
    x = np.r_[rng.normal(0, 1, (rows, 4)), rng.normal(6, 1, (rows, 4))]
    y = np.repeat([0, 1], rows)
    model = discriminant.fit_rows(x, y)
    assert isinstance(model, discriminant.Discriminant)
    assert (model.score(np.array([[0.0] * 4, [6.0] * 4])).round() == [0, 1]).all()


def test_one_class_gives_its_share():
    assert discriminant.fit_rows(np.ones((3, 2)), np.ones(3, int)).score(np.zeros((2, 2))).tolist() == [1, 1]


def test_density_difference_against_the_formula():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(400, 3)), np.repeat([0, 1], 200)
    x[y == 1] = x[y == 1] * [1, 2, 0.5] + 1
    model = discriminant.Discriminant.fit(x, y, 0.1)
    z = (x - x.mean(0)) / (x.std(0) + 1e-6)
    log = []
    for label in (0, 1):
        own = z[y == label]
        cov = np.cov(own, rowvar=False, bias=True)
        cov = 0.9 * cov + (0.1 * np.trace(cov) / 3 + 1e-3) * np.eye(3)
        d = z - own.mean(0)
        log.append(-np.linalg.slogdet(cov)[1] / 2 - np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d) / 2)
    assert np.allclose(model.margin(x), log[1] - log[0])


def test_scores_hold_on_documents_never_learned_from(spark, sf001):
    labels = {r.doc_id: r.quality for r in queries.table(spark, sf001, "labels").collect()}
    rows = [r for r in queries.quality_scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert len(rows) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


def test_every_labelled_document_reaches_a_tree(spark):
    n = 40_000
    docs = spark.range(n).selectExpr("id as doc_id", "concat(repeat('some plain words ', 4), if(id % 8 = 0, repeat('#', 1 + id % 5), ''), id) as text")
    labels = spark.range(n).selectExpr("id as doc_id", "int(id % 8 > 0) as quality")
    forest = rules.fit_forest(docs, labels)
    assert forest.scale == rules.mean_path(n / 100)  # a hundred trees share them all


def test_labels_meet_counts_not_texts(spark):
    docs = spark.createDataFrame([(1, "a # b"), (2, None), (3, "c"), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1)], "doc_id long, quality int")
    shares = rules.labelled_shares(docs, labels, "doc_id", "text", "quality")
    assert sorted((r.id, r.label, r.x[0], r.base_failed) for r in shares.collect()) == [(1, 1, 1 / 3, True), (2, 0, 0, True)]
    node = shares._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    sides = [node.children().apply(i).output().mkString(",") for i in range(2)]
    assert not any("text" in side for side in sides)
