"""Stages of the corpus pipeline on odd rows, and the quality models on stored ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from minutebars.llm import queries, stages


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A few made-up documents and their labels."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    documents(spark).write.parquet(f"{path}/documents.parquet")
    return path


def documents(spark):
    # Made up: good prose, shouting, nulls, exact and near copies, a fake credential.
    prose = "the river ran past {} old mills and under a stone bridge where children used to fish on long summer evenings"
    rows = [(i, prose.format(f"{i} very") if i % 2 else "### !! " * 20, "en", "src", 10) for i in range(1, 40)]
    rows += [(50, None, None, None, None), (None, prose.format("some"), "en", None, 3), (51, "", "en", "s", 0), (1, prose.format("1 very"), "en", "src", 10)]
    rows += [(60, prose.format("many") + " password = hunter2hunter2", "en", "s", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("findings", F.lit(1))


@pytest.mark.parametrize("stage", [stages.drop_failing, stages.drop_low_quality, stages.drop_near_copies, stages.remove_secrets])
def test_stages_keep_the_columns(spark, folder, stage):
    docs = documents(spark)
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    assert 0 < got.count() <= docs.count()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_classifier_knows_bad_documents_that_are_gone(spark, folder):
    docs = documents(spark)
    left = docs.where("doc_id < 40 and (doc_id % 2 = 1 or doc_id = 2)")  # one bad document among good ones
    got = {r.doc_id for r in stages.drop_low_quality(spark, left, folder).collect()}
    assert got == set(range(1, 40, 2))


def test_one_of_each_group_stays(spark, folder):
    docs = spark.createDataFrame([(3, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (9, "other words entirely, nothing shared here"),
                                  (None, None), (None, None)], "doc_id long, text string")
    got = stages.drop_near_copies(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 2, 9]


def test_secrets_are_marked(spark, folder):
    got = stages.remove_secrets(spark, documents(spark), folder).where("doc_id = 60").first()
    assert got.text.endswith(" [SECRET]") and got.n_chars == len(got.text)


def test_held_out_labels_are_predicted(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    data = os.path.join(root, "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scored = queries.quality_scores(spark, data).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    kept = queries.rule_verdicts(spark, data).join(labels, "doc_id").toPandas()
    assert kept[kept.quality == 1].kept.mean() > 0.94
    assert kept[kept.quality == 0].kept.mean() < 0.05
