"""Near-duplicate vectors, compared with all pairs."""

from __future__ import annotations

import numpy as np

from minutebars.llm.vector_duplicates import axis_codes, hadamard, vector_duplicates


def all_pairs(rows: list[tuple], least: float = 0.9) -> dict:
    """Number of links and smallest reachable id per row, by comparing everything."""
    width = max(len(v or []) for _, v in rows)
    x = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        if v and all(c is not None and np.isfinite(c) for c in v):
            x[i, :len(v)] = v
    for length in (lambda: np.abs(x).max(1, keepdims=True), lambda: np.linalg.norm(x, axis=1, keepdims=True)):
        x = x / np.where(length() > 0, length(), 1)
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    group = [i for i, _ in rows]
    while True:
        new = [min([group[i], *(group[j] for j in np.flatnonzero(near[i]))]) for i in range(len(rows))]
        if new == group:
            return {(i, int(near[n].sum()), group[n]) for n, (i, _) in enumerate(rows)}
        group = new


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    x = np.random.default_rng(1).normal(size=(5, 32))
    assert np.allclose(hadamard(hadamard(x)), x)
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))


def test_a_row_probes_its_own_bucket_first():
    x = np.random.default_rng(2).normal(size=(50, 20))
    codes = axis_codes(x, 3, 2, 6)
    assert (codes[:, 0] == axis_codes(x, 3, 2, 1)[:, 0]).all()
    assert all(len(set(row)) == 6 for row in codes.tolist())


def test_links_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(1, None), (2, [0.0] * 24), (3, [1.0, None] + [0.0] * 22), (4, [float("nan")] * 24), (5, [float("inf")] + [1.0] * 23), (6, []),
            (7, [1e300] * 24), (8, [1e-300] * 24), (9, [1.0] * 12)]
    at = 10
    for size, noise in ((120, 0.03), (40, 0.05), (1, 0), (30, 0.07), (25, 0.0)):  # the last are exact copies
        centre = rng.normal(size=24)
        for _ in range(size):
            rows.append((at, (centre + noise * rng.normal(size=24) * np.linalg.norm(centre) / 2).tolist()))
            at += 1
    rows += [(at + i, rng.normal(size=24).tolist()) for i in range(200)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int")
    got = {(r.vec_id, r.n_links, r.component_id) for r in vector_duplicates(frame).collect()}
    want = all_pairs(rows)
    pairs = lambda found: sum(n for _, n, _ in found)
    assert len(got) == len(rows)
    assert 0.98 * pairs(want) <= pairs(got) <= pairs(want)
    assert len(got & want) >= 0.95 * len(want)
    assert {r for r in got if r[0] < 10} == {r for r in want if r[0] < 10}


def test_repeated_ids_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [1.0, 2.0]), (9, [2.0, -1.0])]
    got = sorted(vector_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in got] == [
        (5, 2, 5, True), (5, 2, 5, True), (9, 0, 9, True), (None, 2, 5, False)]
