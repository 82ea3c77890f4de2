"""Mixing against step-by-step sharing of the budget."""

import random
from collections import defaultdict

import pytest

from scenery.llm.mixing import cycled_weights, mix_sources


def targets(sizes, weights, share, repeats):
    """Share by weight, stop at the limits, share what is above again."""
    fixed, free = {}, set(sizes)
    left = share * sum(sizes.values())
    while free:
        whole = sum(weights[s] for s in free)
        above = {s for s in free if left * weights[s] / whole > repeats * sizes[s]}
        if not above:
            return fixed | {s: left * weights[s] / whole for s in free}
        for s in above:
            fixed[s] = repeats * sizes[s]
        left -= sum(fixed[s] for s in above)
        free -= above
    return fixed


@pytest.mark.parametrize("seed", range(3))
def test_budgets(spark, seed):
    rng = random.Random(seed)
    sources = [None, "", "b", "B", "é", "web", "a"]
    rows = [(i, " ".join("x" * rng.choice([0, 1, 5, 300])) if rng.random() < 0.9 else None,
             rng.choice(sources + ["web"] * 9), "own") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs, cycled_weights(docs)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert {r.doc_id: r.size for r in got} == {i: len((t or "").split()) for i, t, _, _ in rows}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = targets(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2.0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 0.5 + 1e-6
    again = mix_sources(docs.repartition(3), cycled_weights(docs)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def test_empty_and_blank_tables(spark):
    schema = "doc_id long, text string, source string"
    none = spark.createDataFrame([], schema)
    assert mix_sources(none, cycled_weights(none)).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None), (2, " ", None), (None, "", "a")], schema)
    got = mix_sources(blank, cycled_weights(blank)).collect()
    assert [(r.size, r.target, r.taken) for r in got] == [(0, 0.0, 0)] * 4
