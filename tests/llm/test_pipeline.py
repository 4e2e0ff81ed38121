"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import json
import os
from array import array

import numpy as np

import corpus_pipeline


def test_each_stage_does_its_part(spark, tmp_path):
    # Made up: good prose, junk, near copies and a credential.
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(3, 9))) for _ in range(800)]
    prose = lambda: " ".join(" ".join(rng.choice(words, 12)).capitalize() + "." for _ in range(20))
    good = {i: prose() for i in range(200)}
    junk = {i: " ".join("#$%" + "".join(rng.choice(list("ABC123"), 4)) for _ in range(150)) for i in range(200, 260)}
    copies = {300 + i: good[i] + " Extra." for i in range(5)} | {310 + i: good[i] for i in range(5)}
    secret = {400: prose() + " password=abcdef123456 " + prose()}
    texts = good | junk | copies | secret | {500: None, 501: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    labels = [(i, int(i < 200), 0) for i in texts if i < 260 and i % 2]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(pieces.doc_id)
    assert not kept & (junk.keys() | copies.keys() | {500, 501})
    assert len(kept & good.keys()) >= 0.95 * len(good) and 400 in kept

    from tokenizers import Tokenizer
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [x for part in own.ids for x in array("I", part)]
        want = texts[i].replace("password=abcdef123456", "[SECRET]")
        assert tokens.decode(ids[:-1]) == want, json.dumps(i)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= 2048 and window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]]
