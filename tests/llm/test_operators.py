"""Corpus operators on small rows, compared with plain computations."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutebars.llm import chat, discriminant, html_text, packing, rules, secret_scan, sentence_pieces, sharding, simhash, top_scores

# Made up: the ids repeat, texts are missing, empty, blank, tied or very long, and
# the extra columns bear names that the operators use themselves.
LONG = "lorem ipsum dolor sit amet " * 4000
ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "one two three four five six"), (5, "one two three four five six"),
       (5, "one two three four five six"), (6, LONG), (None, "no id here but many words all the same"), (7, "a  b <|endoftext|>\n\n c "),
       (8, "ünï 漢字 😀 x" * 3)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1.5, True) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double, kept boolean")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_gives_back_every_document(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = sorted((i or 0, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in ODD)
    pieces = packing.pack_documents(docs, window=64, open_windows=2, slack=4).toPandas()
    got: dict = {}
    for p in pieces.sort_values("start").itertuples():
        got.setdefault(p.doc_id if p.doc_id == p.doc_id else 0, []).extend(array("I", p.ids))
    assert sum(len(v) for v in got.values()) == sum(len(v) for _, v in want)
    assert all(got[i] == ids for i, ids in want if i != 5)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
        assert s.length.sum() <= 64


def test_added_tokens_keep_their_id():
    from tokenizers import Tokenizer

    file = tokenizer("byte_bpe_50k.json")
    library, encode = Tokenizer.from_file(file), packing.byte_level_encoder(file)
    for text in ("<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|><|endoftext|>b  ", "<|endoftext|", "x <|endoftext|>\n y z"):
        ids = list(array("I", encode(text)))
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert ids.count(50256) == text.count("<|endoftext|>")


def test_sentence_pieces_match_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for row in sentence_pieces.encode_texts(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect():
        text = dict(ODD)[row.doc_id] or ""
        assert list(array("I", row.ids)) == model.encode(text)
        assert row.decoded == text


def test_long_words_have_the_library_s_pieces():
    import sentencepiece

    file = tokenizer("piece_bpe_32k.model")
    model, library = sentence_pieces.Pieces(file), sentencepiece.SentencePieceProcessor(model_file=file)
    rng = np.random.default_rng(5)
    words = ["a" * 5000, "=-" * 901, "x" + "ha" * 900, "漢字é😀" * 200]
    words += ["".join(rng.choice(list(letters), n)) for letters in ("ab", "etaoinshr", "é日a_") for n in (32, 33, 63, 64, 65, 700, 9000)]
    for text in [*words, " ".join(words)]:
        parts = model.split(text)
        ids = model.encode_words(list(set(parts)))
        assert list(array("I", b"".join(map(ids.__getitem__, parts)))) == library.encode(text)


def test_near_duplicates_against_all_pairs(spark, docs):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, t) for i, t in ODD if i is not None]
    for i in range(10, 150, 10):
        base = list(rng.choice(words, 200))
        for j in range(10):  # near copies: one or two words changed
            copy = list(base)
            for _ in range(j % 3):
                copy[rng.integers(200)] = "changed"
            rows.append((i + j, " ".join(copy)))
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert len(got) == len(rows)
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in rows}
    lowest = {i: i for i in prints}
    for _ in prints:
        before = dict(lowest)
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4:
                    lowest[a] = min(lowest[a], lowest[b])
        if lowest == before:
            break
    assert {r.doc_id: r.component_id for r in got.itertuples()} == lowest
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] & (2**64 - 1) for r in got.itertuples())


@pytest.mark.parametrize("distance,segments", [(4, 3), (4, 2), (3, 4), (7, 5)])
def test_segment_radii_leave_no_gap(distance, segments):
    plan = simhash.segment_plan(distance, segments)
    assert sum(r + 1 for _, _, r in plan) == distance + 1


def test_rule_counts():
    text = b"one two three four five six\none two three four five six\n\n## x"
    found = {k: v[0] for k, v in rules.rule_counts([text]).items()}
    assert [found[c] for c in rules.COUNTS] == [14, 47, 2, 1, 12]
    assert found["base_failed"]
    empty = {k: v[0] for k, v in rules.rule_counts([b""]).items()}
    assert [empty[c] for c in rules.COUNTS] == [0] * 5 and empty["base_failed"]


def test_forest_sets_odd_rows_apart():
    rng = np.random.default_rng(1)
    x = np.r_[rng.normal(0, 0.1, (500, 3)), rng.normal(3, 1, (20, 3))]
    forest = rules.Forest.grow(x, x[:500], 50, 128, 0)
    a = forest.anomaly(x)
    assert a[500:].min() > np.quantile(a[:500], 0.9)
    limit = rules.best_limit(a, np.arange(len(x)) < 500)
    assert (a[500:] > limit).all() and (a[:500] <= limit).mean() > 0.95


def test_quality_models_without_rows_or_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert discriminant.score_quality(docs, discriminant.fit_discriminant(docs, none), ["doc_id"]).count() == len(ODD)
    assert rules.apply_rules(docs, rules.fit_forest(docs, none), ["doc_id"]).count() == len(ODD)
    assert rules.fit_forest(docs.limit(0), none) is None


def test_discriminant_parts_curved_classes():
    rng = np.random.default_rng(5)
    x = np.r_[rng.normal(0, 0.3, (400, 4)), rng.normal(0, 3, (400, 4))]  # same centre, another spread
    y = np.arange(800) < 400
    score = discriminant.fit_rows(x[::2], y[::2].astype(int)).score(x[1::2])
    assert ((score >= 0.5) == y[1::2]).mean() > 0.95


def test_top_scores_against_sorting(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(v) for v in rng.normal(size=6)]) for i in range(400)]
    vectors += [(i, vectors[0][1]) for i in range(400, 430)]  # ties
    broken = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    df = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<float>").repartition(7)
    got = top_scores.top_scores(df, df.where("vec_id % 50 = 0"), 5).toPandas().sort_values(["query_id", "rank"])
    v = np.floor(np.array([x for _, x in vectors], np.float32).astype(float) * 1024).astype(int)
    for q in range(0, 430, 50):
        scores = v @ v[q]
        order = [j for j in np.lexsort((np.arange(430), -scores)) if j != q][:5]
        mine = got[got.query_id == q]
        assert mine.vec_id.tolist() == order and mine.score.tolist() == scores[order].tolist()
    few = df.where("vec_id < 3")
    assert top_scores.top_scores(few, few, 5).count() == 6
    assert top_scores.top_scores(few.limit(0), few.limit(0), 5).count() == 0


def test_shards_keep_equal_texts_together(docs):
    got = sharding.assign_shards(docs, 3).toPandas()
    assert len(got) == len(ODD)
    assert got[got.doc_id.isin([4, 5])].shard.nunique() == 1
    for _, s in got.groupby("shard"):
        assert sorted(s.slot) == list(range(len(s)))
    place = sharding.longest_first([("a", 7), ("b", 6), ("c", 5), ("d", 4), ("e", 3)], 2)
    assert place == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_secrets_are_found_once_and_joined_to_all_paths(spark, tmp_path):
    # Made-up credentials.
    token = "é token = \"abc123def456abc123def456abc1\" end"
    rows = [("a", token), ("b", token), ("b", token), ("c", None), ("d", "AKIA" + "Q7" * 8 + " password:short password:longer1"), (None, token)]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    ledger = str(tmp_path / "ledger")
    got = secret_scan.scan_versions(df, ledger).toPandas()
    assert len(got) == len(rows)
    by = {r.doc_id: [tuple(f) for f in r.findings] for r in got.itertuples()}
    assert by["a"] == by["b"] == by[None] == [("assign", 2, 39), ("hex", 11, 39)]
    assert by["c"] == [] and by["d"] == [("access", 0, 20), ("assign", 36, 52)]
    scanned = lambda: spark.read.parquet(ledger).count()
    before = scanned()
    secret_scan.scan_versions(df, ledger).collect()
    assert scanned() == before == 3
    newer = (secret_scan.RULES[0], secret_scan.Rule("hex", "[0-9a-f]{30,}", version=2))
    again = secret_scan.scan_versions(df.where("doc_id = 'a'"), ledger, newer).first()
    assert [f.kind for f in again.findings] == ["assign"]
    assert spark.read.parquet(ledger).where("scanned = array('hex@2')").count() == 1
    clean = secret_scan.scan_versions(df, ledger).join(df.dropDuplicates(), "doc_id").where("doc_id = 'a'")
    assert secret_scan.redacted(clean, "text", "findings").first()["text"] == "é [SECRET]\" end"


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys: random letters, no real key material.
    rng = np.random.default_rng(4)
    lines = ["".join(rng.choice(list("ABCDEFabcdef0123456789+/"), 64)) for _ in range(400)] + ["Qm9keQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    cases = {
        "\n".join(["a", begin, *lines, end, "b c"]): "a\n[SECRET]\nb c",
        "\r\n".join(["a", begin, *lines[-3:], end, "b c"]): "a\r\n[SECRET]\r\nb c",
        "\\n".join(['{"key": "' + begin, *lines[-3:], end, '"}']): '{"key": "[SECRET]\\n"}',
        " ".join(["a", begin, *lines[-3:], end, "b c"]): "a [SECRET] b c",
        f"a\n{begin}\n{fields}" + "\n".join([*lines[-3:], end, "b"]): "a\n[SECRET]\nb",
        "\n".join(["a", begin, *lines, "", "Then more text."]): "a\n[SECRET]\n\nThen more text.",
        f"a\n{begin}\n{fields}" + "\n".join([*lines[-3:], "Then more text."]): "a\n[SECRET]\nThen more text.",
        "\n".join(["a", begin, "Comment: this is an old key", *lines[-3:], "Then more text."]): "a\n[SECRET]\nThen more text.",
        "\n".join(["a", begin, lines[0][:15]]): "a\n[SECRET]",
        "\n".join([begin, *lines[-3:], begin, *lines[:2], end, "b"]): "[SECRET]\n[SECRET]\nb",
        f"The line {begin} opens a key file and {end} closes it.": f"The line [SECRET] opens a key file and {end} closes it.",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = secret_scan.scan_versions(df).join(df, "doc_id")
    got = [r["text"] for r in secret_scan.redacted(found, "text", "findings").orderBy("doc_id").collect()]
    assert got == list(cases.values())


def test_chats_read_back_exactly(spark):
    # Made-up turns: other templates' control strings, this one's own, and escapes.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_sep|> \\ <\\\\/s>", None, "", "line\nline $1 \\1", "[", "<<SYS>> x"]
    rows = [(1, n, "user" if n % 3 else "assistant", t) for n, t in enumerate(texts)] + [(2, None, None, None), (2, 1, "a b\nc", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_chats(df).select(
        "conv_id", "formatted", "segments", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t in rows[:8]]
    assert [(t.role, t.text) for t in got[2].turns] == [("", ""), ("a b\nc", "x")]
    assert "</s>" not in got[1].formatted and got[1].formatted.count("<|im_start|>") == 6
    digest = chat.chat_digests(chat.format_chats(df)).where("conv_id = 1").first()
    assert digest.n_turns == 8 and digest.loss_chars == len(texts[0] + (texts[3] or "") + texts[6])


def test_main_text_of_pages(spark):
    body = " ".join(["word"] * 40)
    page = (f"<title>T</title><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>OK?</div><main><h1>The  title</h1>"
            f"<p>{body} <a href=x>link</a> &amp; more<br>text</p><div class=ad>Buy</div><script>if (a<b) {{}}</script><p>Short&nbsp;end."
            f"</p></main><section id='comments'><p>{body}</p></section><form><p>{body}</p></form><footer>&copy; us</footer>")
    assert html_text.main_text(page, html_text.TagCosts()) == f"The title\n\n{body} link & more text\n\nShort end."
    menu = "<div>" + "<div><a>Menu item</a></div>" * 30 + f"</div><div><h1>Title</h1><div>{body}</div></div>"
    assert html_text.main_text(menu, html_text.TagCosts()) == f"Title\n\n{body}"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "&lt;p&gt; plain")], "page_id long, html string")
    got = {r.page_id: r for r in html_text.extract_text(rows, html_text.learn_tag_costs(rows), ["page_id"]).collect()}
    assert [got[i].text for i in (2, 3, 4, 5)] == ["", "", "", "<p> plain"]
    assert got[1].n_chars == len(got[1].text)


def test_only_whole_names_mark_asides_inside_articles():
    body = " ".join(["word"] * 40)
    kept = ['section id="related-work"', 'h2 id="search-methods"', 'div class="social-policy"', 'h2 id="search"', 'section id="notice-periods"']
    gone = ['div class="related-posts"', 'div class="ad"', 'div id="ad-slot-2"', 'section id="comments"', 'div class="post-share wide"', 'div class=cookieNotice']
    for tag in kept + gone:
        page = f"<article><p>{body}</p><{tag}>Inside</{tag.split()[0]}><p>{body}</p></article>"
        want = [body, "Inside", body] if tag in kept else [body, body]
        assert html_text.main_text(page, html_text.TagCosts()).split("\n\n") == want, tag


def test_end_tags_may_be_left_out():
    body = " ".join(["word"] * 40)
    pages = [
        f"<article><p>{body}<p class=notice>Gone<p>{body}<h2>Next</h2><p>{body}</article>",
        f"<article><p>{body}<ul><li class=ad>Gone<ul><li>Gone</ul><li>{body}</ul><h2>Next</h2>{body}</article>",
        f"<article><p>{body}<dl><dt class=ad>Gone<dd>{body}</dl><h2>Next</h2>{body}</article>",
        f"<article><p>{body}<table><tr class=ad><td>Gone<td>Gone<tr><td class=ad>Gone<td>{body}</table><h2>Next</h2>{body}</article>",
    ]
    for page in pages:
        assert html_text.main_text(page, html_text.TagCosts()).split("\n\n") == [body, body, "Next", body], page
