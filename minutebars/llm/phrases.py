"""Collocations: phrases that occur far more often than their parts apart.

Every word starts a suffix, read up to a maximum depth.  Suffixes go to tasks by
their leading words, and a three-way quicksort over one word at a time counts them:
the part equal to the pivot is one phrase, and its size is the count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.llm.common import stored

DEPTH = 4
STOPS = b".,;:!?\n\x0b\x0c\r"
TO_STOP = bytes.maketrans(STOPS + b"\t", b"." * len(STOPS) + b" ")
HOT = 2000  # a word with more than one in so many occurrences does not route a suffix alone
TEXT_HELD = 4 << 20  # bytes of text split at a time
WORDS_HELD = 3_000_000  # words whose suffixes are merged before they are sent
ROUTE_WORDS = 1_000_000  # suffixes that one group gets on average
SMALL = 4096  # partitions that a plain sort finishes


def lines_of_words(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The texts' words in small letters; a full stop ends each piece."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= TEXT_HELD:
            yield b".".join([*held, b""]).lower().translate(TO_STOP).replace(b".", b" . ").split()
            held, size = [], 0
    yield b".".join([*held, b""]).lower().translate(TO_STOP).replace(b".", b" . ").split()


def by_language(part: pa.RecordBatch) -> dict[str, list[bytes]]:
    found = defaultdict(list)
    for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
        if text:
            found[lang].append(text)
    return found


def word_totals(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word occurrences per language, and the hot words of each.

    A batch reports only words that are hot in it.  What it leaves out adds up to
    less than one in ``2 * HOT`` of all words, so every hot word is found, and there
    are at most ``2 * HOT`` of them.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for lang, found in by_language(part).items():
                for words in lines_of_words(found):
                    counts = Counter(words)
                    del counts[b"."]
                    total = counts.total()
                    rows.append((lang, None, total))
                    rows += [(lang, w.decode(), n) for w, n in counts.items() if n * 2 * HOT > total]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ([], [], []), (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    sums = stored(texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "frequent-words")
    totals = sums.where("word is null").select("lang", "n")
    words = totals.agg(F.sum("n")).first()[0] or 0
    return totals, sums.where(F.col("word").isNotNull() & (F.col("n") * 2 * HOT > words))


def mixed(h: np.ndarray, more: np.ndarray) -> np.ndarray:
    h = (h ^ more) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def suffix_blocks(tokens: np.ndarray, words: list[bytes], hot: set[bytes], seed: int, routes: int) -> Iterator[tuple[int, bytes, bytes, bytes, int]]:
    """Suffixes in blocks by route: route, its words, their numbers, copies, and the number of suffixes.

    A route is a hash of the leading words up to the first that is not hot.  So all
    suffixes with such a start meet in one group, and no start shared by many
    different suffixes fills a group.
    """
    import xxhash

    a = np.r_[tokens, np.zeros(DEPTH, np.int32)]
    at = np.flatnonzero(tokens)
    rows = np.stack([a[at + d] for d in range(DEPTH)])
    for d in range(1, DEPTH):
        rows[d] *= rows[d - 1] > 0
    digest = np.array([0, *(xxhash.xxh64_intdigest(w, seed) for w in words[1:])], np.uint64)
    is_hot = np.array([w in hot for w in words], bool)
    route, going = digest[rows[0]], is_hot[rows[0]]
    for d in range(1, DEPTH):
        route = np.where(going, mixed(route, digest[rows[d]]), route)
        going &= is_hot[rows[d]]
    route = (mixed(route, np.uint64(0)) % np.uint64(routes)).astype(np.int64)

    front, back = (rows[i].astype(np.int64) << 32 | rows[i + 1] for i in (0, 2))
    order = np.lexsort((back, front, route))
    rows, route, front, back = rows[:, order], route[order], front[order], back[order]
    new = np.flatnonzero(np.r_[True, (np.diff(front) != 0) | (np.diff(back) != 0) | (np.diff(route) != 0)]) if len(order) else order
    copies = np.diff(np.r_[new, len(order)])
    rows, route = rows[:, new], route[new]
    cuts = np.r_[0, np.flatnonzero(np.diff(route)) + 1, len(route)] if len(route) else [0]
    for s, e in zip(cuts, cuts[1:]):
        used, numbers = np.unique(rows[:, s:e], return_inverse=True)
        if used[0]:
            used, numbers = np.r_[0, used], numbers + 1
        kind = np.uint16 if len(used) < 65_536 else np.uint32
        yield int(route[s]), b" ".join(words[i] for i in used[1:]), numbers.astype(kind).tobytes(), copies[s:e].astype(np.uint32).tobytes(), int(e - s)


def routed(texts: DataFrame, hot: dict[str, list[str]], routes: int) -> DataFrame:
    """All suffixes of all texts, in blocks; equal ones of a task are merged."""
    names = ["route", "lang", "words", "numbers", "copies", "n"]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        held: dict[str, list[np.ndarray]] = defaultdict(list)
        ids: dict[str, defaultdict] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, tokens in held.items():
                often = {w.encode() for w in hot.get(lang, ())}
                for r, *block in suffix_blocks(np.concatenate(tokens), list(ids[lang]), often, xxhash.xxh32_intdigest(lang), routes):
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (r, lang, *block)], names)
            held.clear()
            ids.clear()

        waiting = 0
        for part in parts:
            for lang, found in by_language(part).items():
                for words in lines_of_words(found):
                    if lang not in ids:
                        ids[lang] = defaultdict(None, {b".": 0})
                        ids[lang].default_factory = ids[lang].__len__
                    held[lang].append(np.fromiter(map(ids[lang].__getitem__, words), np.int32, len(words)))
                    waiting += len(words)
                    if waiting >= WORDS_HELD:
                        yield from flush()
                        waiting = 0
        yield from flush()

    return texts.mapInArrow(run, "route long, lang string, words binary, numbers binary, copies binary, n long")


def repeated_phrases(rows: np.ndarray, copies: np.ndarray, is_hot: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Phrases (word numbers) that occur ``least`` times or more, with their counts.

    ``rows`` holds one suffix per column, ended by zeros.  Of phrases made of hot
    words alone other groups may hold more, so these are reported at any count.
    """
    todo = [(np.arange(rows.shape[1]), 0, (), True)]
    while todo:
        at, depth, start, hot_start = todo.pop()
        keys = rows[depth, at]
        if len(at) > SMALL:
            pivot = np.median(keys[::len(keys) // 64 + 1]).astype(keys.dtype)
            pivot = pivot if (keys == pivot).any() else keys[len(keys) // 2]
            parts = [(at[keys == pivot], pivot)]
            todo += [(side, depth, start, hot_start) for side in (at[keys < pivot], at[keys > pivot]) if len(side)]
        else:
            order = np.argsort(keys, kind="stable")
            at, keys = at[order], keys[order]
            cuts = np.flatnonzero(np.r_[True, np.diff(keys) != 0]) if len(keys) else order
            counts = np.add.reduceat(copies[at], cuts) if len(keys) else cuts
            go_on = np.flatnonzero((counts >= least) | (hot_start & is_hot[keys[cuts]]))
            ends = np.r_[cuts, len(keys)]
            parts = [(at[ends[i]:ends[i + 1]], keys[cuts[i]]) for i in go_on]
        for equal, word in parts:
            count, hot = int(copies[equal].sum()), hot_start and bool(is_hot[word])
            if word and (hot or count >= least):
                yield (*start, int(word)), count
                if depth + 1 < len(rows):
                    todo.append((equal, depth + 1, (*start, int(word)), hot))


def counted(blocks: DataFrame, hot: dict[str, list[str]], least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``f`` of all phrases that occur
    ``least`` times or more."""
    def run(group: pa.Table) -> pa.Table:
        found = []
        langs = group.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            ids: defaultdict = defaultdict(None, {b"": 0})
            ids.default_factory = ids.__len__
            rows, copies = [], []
            for i in (i for i, x in enumerate(langs) if x == lang):
                words, numbers, times = (group.column(c)[i].as_py() for c in ("words", "numbers", "copies"))
                local = np.fromiter(map(ids.__getitem__, [b"", *words.split(b" ")]), np.int32)
                times = np.frombuffer(times, np.uint32)
                kind = np.uint16 if len(numbers) == 2 * DEPTH * len(times) else np.uint32
                rows.append(local[np.frombuffer(numbers, kind).reshape(DEPTH, -1)])
                copies.append(times)
            words, often = list(ids), {w.encode() for w in hot.get(lang, ())}
            is_hot = np.array([w in often for w in words])
            found += [(lang, b" ".join(words[w] for w in phrase).decode(), len(phrase), n) for phrase, n in
                      repeated_phrases(np.concatenate(rows, 1), np.concatenate(copies).astype(np.int64), is_hot, least)]
        columns = zip(*found) if found else ([], [], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))], ["lang", "phrase", "size", "f"])

    parts = blocks.groupBy("route").applyInArrow(run, "lang string, phrase string, size int, f long")
    return parts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def words_from(phrase: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000,
                 inside: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and ``r``
    times in all.  Its score is ``2,000,000 * a / (l + r)``, rounded down, for the cut
    that gives the least.  It has to occur ``least`` times, and goes if a longer such
    phrase that holds it occurs at least ``inside`` percent as often.

    A to Z count as small letters.  Phrases do not cross ``. , ; : ! ?`` or line ends.
    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  Ties go to the larger ``a``, then to
    the phrase that is smaller byte by byte.  Null and empty texts hold no words;
    repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    totals, hot_words = word_totals(texts)
    hot = defaultdict(list)
    for r in hot_words.collect():  # at most 2 * HOT
        hot[r["lang"]].append(r["word"])
    words = totals.agg(F.sum("n")).first()[0] or 0
    phrases = stored(counted(routed(texts, dict(hot), words // ROUTE_WORDS + 1), dict(hot), least), "phrases")

    count = F.col("size") - F.col("cut")
    cuts = phrases.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "size", "cut",
        words_from(F.col("phrase"), F.lit(1), F.col("cut")).alias("left"), words_from(F.col("phrase"), F.col("cut") + 1, count).alias("right"))
    part = lambda side, f: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (l + r)")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    longer = phrases.where("size > 2").select("lang", "phrase", "f", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("of"))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("of") + 1)))
    around = longer.groupBy("lang", words_from(F.col("phrase"), F.col("first"), F.col("of")).alias("phrase")).agg(F.max("f").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * inside, F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    first = kept.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return first.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
