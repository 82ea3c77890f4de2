"""Toxicity: maximal segments, held-out accuracy, odd texts. Insults are made up."""

import random

import numpy as np

from scenery.llm.toxicity import passages, score_toxicity, train_toxicity


def maximal(scores, a, b):
    """All maximal segments of a stretch by their definition: the best segment
    (the shortest of equals), then those to its left and right."""
    best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, _, i, j = best
    return maximal(scores, a, i) + [(i, j, best[0])] + maximal(scores, j, b)


def test_passages_are_the_maximal_segments():
    rng = random.Random(4)
    for _ in range(400):
        scores = [rng.choice([-3.0, -1.0, 2.0, 5.0]) + rng.random() for _ in range(rng.randint(0, 25))]
        got = passages(np.array(scores))
        want = maximal(scores, 0, len(scores))
        assert [x[:2] for x in got] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in got], [x[2] for x in want])
    passages(np.tile([1.0, -2.0], 200_000))


def test_held_out_accuracy(spark, documents):
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdeo", k=4)) for _ in range(400)]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(20, 300))
        toxic = rng.random() < 0.25
        for _ in range(rng.randint(2, 6) * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(["Gnarfl,", "blurgh", "snotzel."]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    lexicon = train_toxicity(table(labels[:600] + [(700, None), (None, 1), (5000, 1)]), documents(rows))
    held = {r.doc_id: r for r in score_toxicity(documents(rows[600:]), lexicon).collect()}
    assert np.mean([(held[i].score >= 0.3) == bool(t) for i, t in labels[600:]]) > 0.97
    assert all(held[i].passages for i, t in labels[600:] if t)
    odd = score_toxicity(documents([(1, None), (2, ""), (3, "!!"), (4, "gnarfl " * 50_000), (4, "x")]), lexicon).collect()
    assert len(odd) == 5 and all(0 <= r.score <= 1 for r in odd) and max(r.score for r in odd[:3]) < 0.3
    one_sided = train_toxicity(table([(i, 0) for i in range(50)]), documents(rows))
    assert len({r.score for r in score_toxicity(documents(rows[:9]), one_sided).collect()}) == 1
    assert score_toxicity(documents([]), train_toxicity(table([]), documents([]))).count() == 0
