"""Whitening against the covariance's own eigenvectors."""

import numpy as np
import pytest

from scenery.llm import whitening


def brute(rows, components=16):
    """From the whole covariance: id, component, n, deviation, size of the projection."""
    fit = [(i, [int(np.floor(np.float64(c) * 64)) + 1_000_000 for c in v]) for i, v in rows
           if v and None not in v and np.isfinite(np.array(v, float)).all()]
    x = np.array(sorted({tuple(v) for _, v in fit}), float)
    n, total = len(x), [sum(int(r[k]) for r in x) for k in range(x.shape[1])]
    centred = x - np.array(total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    out = {}
    for i, v in fit:
        deviation = sum((n * a - s) ** 2 for a, s in zip(v, total))
        for k in range(1, 1 + min(components, int((values > 1e-9 * values.max()).sum()))):
            on = (np.array(v) - np.array(total) / n) @ vectors[:, -k] / np.sqrt(values[-k])
            out.setdefault((i, k), []).append((n, deviation, abs(on), values[-k] / values.sum()))
    return out


@pytest.mark.parametrize("dimensions,kind", [(40, "plain"), (40, "flat"), (5, "plain"), (24, "scales"), (120, "steep")])
def test_equals_eigenvectors(spark, dimensions, kind):
    rng = np.random.default_rng(dimensions)
    size = {"plain": np.linspace(3, 1, dimensions), "flat": np.r_[2, 1, np.zeros(dimensions - 2)],
            "scales": np.geomspace(1e3, 0.1, dimensions), "steep": np.geomspace(3e2, 1e-2, dimensions)}[kind]
    rows = [(i, (rng.standard_normal(dimensions) * size).astype(np.float32).tolist()) for i in range(700)]
    odd = lambda x: [x, *rows[0][1][1:]]
    rows += [(5, rows[5][1]), (900, rows[6][1]), (901, None), (902, []), (903, odd(None)), (904, odd(float("nan"))), (905, odd(float("-inf"))), (None, rows[7][1])]
    got = whitening.whiten_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, x string")).collect()
    want = brute(rows)
    assert len(got) == sum(map(len, want.values()))
    for r in got:
        n, deviation, on, explained = want[r.vec_id, r.component][0]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(on, abs=1e-7) and r.explained == pytest.approx(explained, rel=1e-7)


def test_odd_tables(spark):
    whiten = lambda rows: whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert whiten([]) == whiten([(1, None)]) == whiten([(1, [1.0, 2.0])]) == whiten([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    two = whiten([(1, [1.0]), (2, [3.0]), (3, [1.0, 2.0]), (4, [1.0, 3.0]), (5, [2.0**57])])
    assert sorted((r.vec_id, r.component, r.n, r.deviation, abs(round(r.whitened, 9))) for r in two) == [
        (1, 1, 2, 128**2, 1.0), (2, 1, 2, 128**2, 1.0), (3, 1, 2, 64**2, 1.0), (4, 1, 2, 64**2, 1.0)]
    large = whiten([(1, [2.0**50, 0.0]), (2, [0.0, 1.0])])
    assert {r.deviation for r in large} == {None} and {abs(round(r.whitened, 9)) for r in large} == {1.0}
