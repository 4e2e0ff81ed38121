"""A quality classifier: regularised quadratic discriminant analysis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from minutebars.llm.statistics import add_columns, byte_kinds, labelled_texts, word_shape

SHRINKAGES = (0.02, 0.1, 0.3)


def measures(texts: list[bytes]) -> np.ndarray:
    """Texts x measures: counts turned into logarithms of shares, which are
    closer to normal than the shares themselves."""
    upper, lower, digit, stop, symbol, line, chars = byte_kinds(texts).T
    words, distinct, repeats = np.array([word_shape(t.split()) for t in texts], float).reshape(-1, 3).T
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1))
    return np.column_stack([
        np.log1p(words), np.log1p(chars) - np.log1p(words), share(upper, upper + lower), share(digit, chars),
        share(stop, words), share(symbol, words), share(line, words), share(distinct, words), share(repeats, words)])


@dataclass
class Discriminant:
    """One normal distribution for each class, with its Cholesky factor kept."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]  # inverses of the lower Cholesky factors
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float) -> Discriminant:
        centre, scale = x.mean(0), x.std(0) + 1e-6
        z, means, factors = (x - centre) / scale, [], []
        for label in (0, 1):
            own = z[y == label]
            cov = np.cov(own, rowvar=False, bias=True)
            spread = np.trace(cov) / len(cov)
            cov = (1 - shrinkage) * cov + (shrinkage * spread + 1e-3) * np.eye(len(cov))
            lower = np.linalg.cholesky(cov)
            means.append(own.mean(0))
            factors.append(np.linalg.inv(lower))
        return cls(centre, scale, means, factors)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0."""
        z = (x - self.centre) / self.scale
        log = [np.log(np.diag(f)).sum() - (((z - m) @ f.T) ** 2).sum(1) / 2 for m, f in zip(self.means, self.factors)]
        return log[1] - log[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        m = self.margin(x)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.sign(m) * np.log1p(np.abs(m)) + self.offset, -500, 500)))


def calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope and offset that turn margins into probabilities, and their loss.

    Logistic regression on one variable by Newton's method.  The targets stay
    short of 0 and 1 by what the number of rows leaves open, so that well parted
    classes do not make the slope infinite.
    """
    squeezed = np.sign(margin) * np.log1p(np.abs(margin))
    ones, zeros = y.sum(), (1 - y).sum()
    goal = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    a = np.column_stack([squeezed, np.ones(len(y))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), a.T @ (goal - p) - 1e-3 * w)
        w = w.clip(-50, 50)
    p = (1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))).clip(1e-9, 1 - 1e-9)
    return float(w[0]), float(w[1]), float(-(goal * np.log(p) + (1 - goal) * np.log(1 - p)).mean())


@dataclass
class Constant:
    """Where a class has no labelled document: the share of class 1."""

    share: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.share)


def fit_discriminant(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", max_rows: int = 20_000) -> Discriminant | Constant:
    """Fit on at most ``max_rows`` labelled documents, spread by a hash of their ids.

    Each half of these rows is judged by a model of the other half.  That picks
    the shrinkage of the class covariances and turns density differences into
    probabilities.
    """
    known = labelled_texts(docs, labels, id_col, text_col, label_col, max_rows)
    names = [f"m{i}" for i in range(measures([]).shape[1])]
    rows = add_columns(known, "text", ", ".join(f"{n} double" for n in names),
                       lambda t: dict(zip(names, measures(t).T)), ["label"]).toPandas()
    rows = rows.sort_values(["label", *names])  # halves alternate, so both hold both labels
    return fit_rows(rows[names].to_numpy(float), rows["label"].to_numpy(int))


def fit_rows(x: np.ndarray, y: np.ndarray) -> Discriminant | Constant:
    fewest = min((y == 0).sum(), (y == 1).sum())
    if not fewest:
        return Constant(float(y.mean()) if len(y) else 0.5)
    half = np.arange(len(y)) % 2 == 0  # rows are sorted by label

    def judged(shrinkage: float) -> tuple[float, float, float]:
        margin = np.empty(len(y))
        for part in (half, ~half):
            # A class of one row can't be halved: then the model of all rows judges them.
            learned = part if fewest > 1 else np.ones(len(y), bool)
            margin[~part] = Discriminant.fit(x[learned], y[learned], shrinkage).margin(x[~part])
        return calibrate(margin, y)

    found = {s: judged(s) for s in SHRINKAGES}
    best = min(SHRINKAGES, key=lambda s: found[s][2])
    model = Discriminant.fit(x, y, best)
    model.slope, model.offset, _ = found[best]
    return model


def score_quality(docs: DataFrame, model: Discriminant | Constant, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1) of every document's whole text.

    Null and empty texts are scored like any other, as texts without words.
    """
    return add_columns(docs, text_col, "score double", lambda t: {"score": model.score(measures(t))}, keep)


def keep_good(docs: DataFrame, model: Discriminant | Constant, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return add_columns(docs, text_col, "good boolean", lambda t: {"good": model.score(measures(t)) >= least}, docs.columns, "good")
