"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest

from scenery.llm import similar
from scenery.llm.graph import components
from scenery.llm.similar import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def closure(ids, links):
    """Smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = closure(sets, links)
    return {(i, len(s), low[i]) for i, s in sets.items()}


def corpus(seed):
    """Invented texts: chains of ever more altered copies, exact copies, shared
    passages, short, blank, null and very long texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A b  c\td", "a b c", "x " * 3000, "x " * 2000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(base))
            if rng.random() < 0.7:
                base = list(base)
                base[rng.randrange(len(base))] = word()
        texts.append(" ".join(base[:30] + passage))
        texts.append(" ".join(passage + base[:rng.randint(1, 12)]))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("seed", range(4))
def test_equals_all_pairs(documents, seed):
    rows = corpus(seed)
    got = similar_documents(documents(rows)).collect()
    assert {tuple(r) for r in got} == brute(rows) and len(got) == len(rows)


def test_empty_table_and_repeated_rows(documents):
    assert similar_documents(documents([])).count() == 0
    got = similar_documents(documents([(2, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f")])).collect()
    assert {tuple(r) for r in got} == {(2, 2, 2), (5, 2, 2)} and len(got) == 2


def test_ids_with_several_texts_and_rows_without_id(documents):
    long = lambda c, n=40: " ".join(f"{c}{i}" for i in range(n))
    rows = [(3, long("a")), (7, long("a")), (7, long("b")), (9, long("b") + " end"), (4, None), (4, long("c")), (5, long("c")),
            (None, long("b")), (None, long("b")), (None, long("d")), (None, long("d") + " end"), (None, None), (11, long("e"))]
    got = sorted(map(tuple, similar_documents(documents(rows)).collect()), key=str)
    assert got == sorted([(3, 36, 3), (7, 36, 3), (9, 37, 3), (4, 36, 4), (5, 36, 4), (11, 36, 11),
                          (None, 36, 3), (None, 36, None), (None, 37, None), (None, 0, None)], key=str)


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5, i) for i in range(6, 60)] + [(7, 7), (70, 71), (71, 70), (70, 71)]
    got = components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    ids = {i for a, b in links for i in (a, b)}
    low = closure(ids, links)
    assert {tuple(r) for r in got} == {(i, low[i]) for i in ids} and len(got) == len(ids)


def test_texts_that_no_pair_names_are_left_out_early(spark):
    texts = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    pairs = spark.createDataFrame([(3, 5), (3, 1999)], "a long, b long")
    left = {r.doc_id for r in similar._named(texts, pairs).collect()}
    assert {3, 5, 1999} <= left and len(left) < 20


def test_large_texts_are_moved_only_for_similar_pairs(spark):
    words = lambda c, n: [f"{c}{i}" for i in range(n)]
    base, passage = words("a", 6000), words("p", 300)
    texts = spark.createDataFrame([(1, " ".join(base + passage)), (2, " ".join(base[400:] + passage)), (2, " ".join(base[400:] + passage)),
                                   (3, " ".join(words("b", 6000) + passage)), (4, " ".join(words("c", 7000) + passage))], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (3, 4)], "a long, b long")
    assert [tuple(r) for r in similar._possible(pairs, texts, similar.SHINGLE_WORDS, similar.PERCENT).collect()] == [(1, 2)]
