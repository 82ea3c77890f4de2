"""Near vectors against all pairs."""

import math

import numpy as np
import pytest

from scenery.llm import vectors
from test_similar import closure


def brute(rows):
    fit = [(i, np.array(v, float), k) for i, v, k in rows
           if k is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    unit = [(i, v / np.linalg.norm(v), k) for i, v, k in fit]
    return [(a, b) for a, x, k in unit for b, y, m in unit if a < b and k == m and len(x) == len(y) and x @ y >= 0.93]


@pytest.mark.parametrize("block", [1000, 7])
def test_recall_and_precision(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(60):
        base = rng.standard_normal(24)
        for _ in range(rng.integers(1, 40)):
            rows.append((len(rows), (base + rng.standard_normal(24) * rng.choice([0.02, 0.25])).tolist(), int(rng.integers(0, 3))))
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [], 1), (n + 2, [0.0] * 24, 1), (n + 3, [None] * 24, 1), (n + 4, [float("nan")] * 24, 1),
             (n + 5, [float("inf")] * 24, 1), (n + 6, rows[0][1], None), (n + 7, [1.0], 1), (n + 8, [2.0], 1)]
    links = brute(rows)
    got = vectors.near_vectors(spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    want = np.bincount(np.array(links).ravel(), minlength=len(rows))
    have = np.array([r.n_links for r in sorted(got)])
    assert (have <= want).all() and have.sum() >= 0.97 * want.sum()
    low = closure(range(len(rows)), links)
    assert np.mean([r.component_id == low[r.vec_id] for r in got]) >= 0.97


def test_empty(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
