"""Quality rules: per-document counts, fixed limits and an isolation forest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.llm.statistics import add_columns, byte_kinds, known_labels, word_shape

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
SHARES = ("symbols", "capitals", "stutter", "repeated lines", "repeated words", "word length")
LIMIT_STEPS = 10_000  # the forest's limit is found to one of so many parts
USUAL = 0.5  # percent of good documents on either side of a usual range
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ h[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = np.diff(mixed[order]) == 0
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    at = order[np.r_[same, False] | np.r_[False, same]]
    edge[at] += 1
    edge[at + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and those of them that equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]  # bytes: strips ASCII white space only
    return len(lines), len(lines) - len(set(lines))


def rule_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS``, and ``x``: the shares the forest sees."""
    upper, lower, _, _, symbol, _, chars = byte_kinds(texts).T
    found = []
    for text in texts:
        words = text.split()
        blank = sum(map(text.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
        symbols = sum(text.count(SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS)))
        found.append((blank, symbols, *repeated_lines(text), repeated_words(words), *word_shape(words)))
    blank, symbols, all_lines, lines, repeats, words, _, stutter = np.array(found, np.int64).reshape(-1, 8).T
    word_chars = chars.astype(np.int64) - blank
    some = np.maximum(words, 1)
    x = np.column_stack([symbol / some, upper / (upper + lower + 1), stutter / some, lines / np.maximum(all_lines, 1),
                         repeats / some, word_chars / some])
    return {"n_words": words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": lines,
            "n_repeat_words": repeats, "x": x, "base_failed": (words < 10) | (100 * repeats > 20 * words)}


def mean_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary tree over ``n`` rows ends a search."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


def widened(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Usual ranges with their own width added on either side, as other good documents
    go a little further."""
    return 2 * low - high, 2 * high - low


def grow_tree(x: np.ndarray, levels: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Feature, cut, child and depth of each node of a random tree over rows ``x``."""
    nodes: list[list] = [[]]
    todo = [(0, x, 0)]
    while todo:
        at, part, level = todo.pop()
        least, most = (part.min(0), part.max(0)) if len(part) else (np.zeros(x.shape[1]),) * 2
        open_ = np.flatnonzero(most > least)
        if level == levels or not len(open_):
            nodes[at] = [0, np.inf, at, level + float(mean_path(len(part)))]
            continue
        f = rng.choice(open_)
        cut = rng.uniform(least[f], most[f])
        nodes[at] = [f, cut, len(nodes), 0.0]
        below = part[:, f] < cut
        todo += [(len(nodes), part[below], level + 1), (len(nodes) + 1, part[~below], level + 1)]
        nodes += [[], []]
    return tuple(map(np.array, zip(*nodes)))


@dataclass
class Forest:
    """Random isolation trees over rule shares, all in one set of arrays.

    What counts of a share is how far it lies outside the usual range of good
    documents, ``low`` to ``high``; so a stray symbol in a short text is not odd.
    Node ``i`` sends a row to ``child[i]`` if its share ``feature[i]`` is below
    ``cut[i]``, else to ``child[i] + 1``; a leaf points to itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    levels: int
    scale: float
    low: np.ndarray
    high: np.ndarray
    limit: float = np.inf

    @classmethod
    def grow(cls, x: np.ndarray, usual: np.ndarray, trees: int, rows: int, seed: int) -> Forest:
        """Trees over rows ``x``.  The rows ``usual`` give the usual ranges."""
        low, high = widened(*np.percentile(usual, [USUAL, 100 - USUAL], axis=0))
        x = x - np.clip(x, low, high)
        rng = np.random.default_rng(seed)
        rows = min(rows, len(x))
        levels = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        grown = [grow_tree(x[rng.choice(len(x), rows, replace=False)], levels, rng) for _ in range(trees)]
        return cls.join(grown, levels, rows, low, high)

    @classmethod
    def join(cls, trees: list[tuple[np.ndarray, ...]], levels: int, rows: float, low: np.ndarray, high: np.ndarray) -> Forest:
        """One forest of trees over about ``rows`` rows each."""
        roots = np.cumsum([0, *(len(t[0]) for t in trees)])[:-1]
        feature, cut, child, depth = map(np.concatenate, zip(*trees))
        child = child + np.repeat(roots, [len(t[0]) for t in trees])
        return cls(roots, feature, cut, child, depth, levels, float(max(mean_path(rows), 1.0)), low, high)

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; rows that few splits set apart score higher."""
        x = x - np.clip(x, self.low, self.high)
        at = np.repeat(self.roots[None, :], len(x), 0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.levels):
            at = self.child[at] + ((x[rows, self.feature[at]] >= self.cut[at]) & (self.child[at] != at))
        return 2.0 ** (-self.depth[at].mean(1) / self.scale)


def best_limit(anomaly: np.ndarray, good: np.ndarray, count: np.ndarray | int = 1) -> float:
    """The limit that best parts labelled rows, each standing for ``count``: the share of
    bad rows above it less the share of good rows above it is largest."""
    if good.all() or not good.any():
        return np.inf
    order = np.argsort(-anomaly, kind="stable")
    a, g, n = anomaly[order], good[order], np.broadcast_to(count, len(good))[order]
    gain = np.cumsum(n * ~g) / (n * ~g).sum() - np.cumsum(n * g) / (n * g).sum()
    gain[:-1][a[:-1] == a[1:]] = -np.inf
    i = int(np.argmax(gain))
    return float((a[i] + a[i + 1]) / 2) if i + 1 < len(a) else float(a[i])


def grow_forest(rows: DataFrame, total: int, low: np.ndarray, high: np.ndarray, trees: int, tree_rows: int, seed: int) -> Forest:
    """A forest whose trees grow side by side, each from its share of ``rows``.

    Every row goes to at least one tree, and to several where a share would have
    fewer than ``tree_rows`` rows.  More rows make no tree deeper.
    """
    copies = min(trees, -(-trees * tree_rows // total))
    each = total * copies / trees
    levels = max(1, int(np.ceil(np.log2(max(min(tree_rows, each), 2)))))
    first = F.pmod("spread", F.lit(trees))
    tree = F.explode(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: F.pmod(first + i, F.lit(trees))))

    def grow(part: pa.Table) -> pa.Table:
        x = part["x"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
        x = x[np.lexsort(x.T)]  # the order of rows must not change the tree
        number = part["tree"][0].as_py()
        nodes = grow_tree(x - np.clip(x, low, high), levels, np.random.default_rng([seed, number]))
        return pa.table({"tree": [number]} | {n: [v.tolist()] for n, v in zip(("feature", "cut", "child", "depth"), nodes)})

    grown = rows.select("x", tree.alias("tree")).groupBy("tree").applyInArrow(
        grow, "tree long, feature array<long>, cut array<double>, child array<long>, depth array<double>").collect()
    return Forest.join([tuple(map(np.array, t[1:])) for t in sorted(grown)], levels, each, low, high)


def labelled_shares(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``id``, ``label``, ``x`` and ``base_failed`` of all labelled documents.

    Texts are counted where they are read, labelled or not, so a join that has to
    shuffle moves a few numbers a document and no text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shares = add_columns(texts, "text", "x array<double>, base_failed boolean",
                         lambda t: (r := rule_counts(t)) | {"x": list(r["x"])}, ["id"])
    return shares.join(known_labels(labels, id_col, label_col), "id")


def fit_forest(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
               trees: int = 100, tree_rows: int = 256, seed: int = 7) -> Forest | None:
    """Grow the forest and set its limit, both from all labelled documents.

    They are dealt to the trees, at least ``tree_rows`` to each.  Those that pass the
    base rules set the limit, and the good ones among them the usual ranges.  None if
    no document has a label.
    """
    rows = labelled_shares(docs, labels, id_col, text_col, label_col)
    rows = rows.select("x", (F.col("label") == 1).alias("good"), (~F.col("base_failed")).alias("judged"),
                       F.xxhash64(F.lit(seed), "id").alias("spread")).persist()
    try:
        usual, judged, total = rows.agg(F.count_if(F.expr("good and judged")), F.count_if("judged"), F.count("*")).first()
        if not total:
            return None
        some = rows.where("good and judged" if usual else "judged" if judged else "true")
        ends = some.agg(*[F.percentile_approx(F.col("x")[i], [USUAL / 100, 1 - USUAL / 100], 100_000) for i in range(len(SHARES))]).first()
        forest = grow_forest(rows, total, *widened(*np.array(ends).T), trees, tree_rows, seed)
        if judged:
            forest.limit = fitted_limit(rows.where("judged"), forest)
        return forest
    finally:
        rows.unpersist()


def fitted_limit(rows: DataFrame, forest: Forest) -> float:
    """The best limit for all ``rows``, from their numbers at each step of the anomaly."""
    def steps(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = part["x"].flatten().to_numpy().reshape(part.num_rows, -1)
            step = [forest.anomaly(x[i:i + 500]) * LIMIT_STEPS for i in range(0, len(x), 500)]
            yield pa.RecordBatch.from_arrays([part["good"], pa.array(np.rint(np.concatenate(step or [[]])).astype(np.int64))], ["good", "step"])

    found = rows.select("x", "good").mapInArrow(steps, "good boolean, step long").groupBy("good", "step").count().collect()
    good, step, count = map(np.array, zip(*found))
    return best_limit(step / LIMIT_STEPS, good, count)


def verdicts(texts: list[bytes], forest: Forest | None) -> dict[str, np.ndarray]:
    found = rule_counts(texts)
    found["anomaly"] = forest.anomaly(found["x"]) if forest else np.zeros(len(texts))
    found["kept"] = ~found["base_failed"] & (found["anomaly"] <= (forest.limit if forest else np.inf))
    return found


def apply_rules(docs: DataFrame, forest: Forest | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, the rule counts, ``anomaly``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ten words, or with over a
    fifth of its words in repeated five-word windows; so null and empty texts
    fail.  Of the others the forest rejects those beyond its limit.
    """
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", anomaly double, base_failed boolean, kept boolean"
    return add_columns(docs, text_col, schema, lambda t: verdicts(t, forest), keep)


def keep_passing(docs: DataFrame, forest: Forest | None, text_col: str = "text") -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    return add_columns(docs, text_col, "kept boolean", lambda t: verdicts(t, forest), docs.columns, "kept")
