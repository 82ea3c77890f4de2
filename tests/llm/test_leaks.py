"""Benchmark passages against a comparison at every position."""

import random
from collections import Counter

import numpy as np
import pytest

from scenery.llm import leaks


def shingles(words):
    n = min(5, len(words))
    return Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def brute(text, item):
    """The best similarity of any stretch as long as the item."""
    words, item = text.lower().split(), item.lower().split()
    there, best = shingles(item), 0
    for s in range(max(1, len(words) - len(item) + 1)):
        here = shingles(words[s:s + len(item)])
        both = sum((here & there).values())
        best = max(best, both / max(1, sum((here | there).values())))
    return best


def test_equals_every_position(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_ITEMS", 17)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.choice([2, 5, 7])))
    items = [" ".join(word() for _ in range(rng.randint(6, 70))) for _ in range(40)]
    docs = []
    for i in range(300):
        words = [word() for _ in range(rng.choice([0, 3, 200]))]
        if i % 2:
            passage = rng.choice(items).upper().split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                passage[rng.choice([0, 1, -1, rng.randrange(len(passage))])] = word()
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append((i, " \n".join(words), "mine"))
    table = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(items)] + [(7, None), (8, " ")], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, matches string"), table, ["doc_id"]).collect()
    assert len(found) == len(docs)
    got = {(r.doc_id, m.item_id) for r in found for m in r.matches}
    want = {(i, 1000 + k): s for i, t, _ in docs for k, item in enumerate(items) if (s := brute(t, item)) >= 0.8}
    assert got <= set(want)
    assert {k for k, s in want.items() if s == 1} <= got and len(got) >= 0.97 * len(want)


def test_fingerprints_are_majorities():
    hashes = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    sums = leaks._sums(hashes)
    for size in (1, 2, 7, 239):
        for s in (0, 13, 200):
            bits = (hashes[s:s + size, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
            want = sum(1 << b for b in range(64) if 2 * int(bits[:, b].sum()) > size)
            assert int(leaks._simhash(sums, np.array([s]), size)[0]) == want


@pytest.mark.parametrize("rows", [[], [(1, None), (1, ""), (None, "one two three four five six")]])
def test_odd_tables(spark, documents, rows):
    some = spark.createDataFrame([(3, "One two  three four five six")], "item_id long, text string")
    got = leaks.find_leaks(documents(rows), some).collect()
    assert [len(r.matches) for r in got] == [0, 0, 1][:len(rows)]
    assert all(r.token == "x" for r in got)
    assert [len(r.matches) for r in leaks.find_leaks(documents(rows), some.limit(0)).collect()] == [0] * len(rows)
