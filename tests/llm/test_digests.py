"""Shards and chat checksums against plain computations."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from minutebars.llm import chat, sharding


def test_shards_match_a_plain_schedule(spark):
    rng = random.Random(2)
    texts = [None, "", *("wörd " * rng.randrange(1, 60) + str(i) for i in range(80))]
    rows = [(i, texts[i] if i < len(texts) else rng.choice(texts)) for i in range(200)]
    size = lambda t: len((t or "").encode()) + 1
    groups = defaultdict(int)
    for _, t in rows:
        groups["null" if t is None else hashlib.md5(t.encode()).hexdigest()] += size(t)
    loads, shard = [0] * 5, {}
    for key in sorted(groups, key=lambda k: (-groups[k], k)):
        shard[key] = loads.index(min(loads))
        loads[shard[key]] += groups[key]

    got = {r.doc_id: r for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        key = "null" if t is None else hashlib.md5(t.encode()).hexdigest()
        assert (got[i]["size"], got[i].text_crc32, got[i].shard) == (size(t), zlib.crc32((t or "").encode()), shard[key])
    for s in range(5):
        assert sorted(r.slot for r in got.values() if r.shard == s) == list(range(sum(r.shard == s for r in got.values())))


def test_chat_checksums_match_the_turns(spark):
    # Made-up turns, with control strings of this and other templates.
    rng = random.Random(4)
    bits = ["</s>", "[INST]", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "\\", "\n", "é😀", "<", "|", "ok ", "$1"]
    rows = [(c, n, rng.choice(["user", "assistant", "system"]), rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(9)))]))
            for c in range(60) for n in range(rng.randrange(1, 9))]
    turns = defaultdict(list)
    for c, _, role, text in rows:
        turns[c].append((role, text or ""))
    rng.shuffle(rows)
    got = chat.chat_digests(chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert {r.conv_id for r in got} == turns.keys()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in got:
        learnt = "".join(t for role, t in turns[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns[r.conv_id]), digest("".join(f"{role}\n{t}\n" for role, t in turns[r.conv_id])), len(learnt), digest(learnt))
