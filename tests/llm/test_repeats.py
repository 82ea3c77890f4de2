"""Removal of repeated passages and lines against a dictionary of all windows."""

import random
import re
from collections import defaultdict

import pytest

from scenery.llm.repeats import remove_repeated_lines, remove_repeated_passages


def brute(rows, pattern, size, joint, keep_first):
    units = [re.findall(pattern, t or "") for _, t in rows]
    places = defaultdict(list)
    for (i, _), u in sorted(zip(rows, units), key=lambda x: x[0][0]):
        for s in range(len(u) - size + 1):
            places[tuple(u[s:s + size])].append((i, s))
    out = []
    for (i, t), u in zip(rows, units):
        gone = set()
        for s in range(len(u) - size + 1):
            p = places[tuple(u[s:s + size])]
            if (p[0] != (i, s)) if keep_first else len(p) > 1:
                gone |= set(range(s, s + size))
        kept = joint.join(x for k, x in enumerate(u) if k not in gone)
        out.append((i, len(u), len(gone), (t or "") if keep_first and not gone else kept))
    return sorted(out)


def corpus(seed, gap):
    """Invented texts that share passages of many lengths."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abé", k=2))
    shared = [[word() for _ in range(rng.randint(2, 60))] for _ in range(5)]
    texts = [None, "", " \n\t ", "\n", "a", gap.join("x" * 50), gap.join(["ab", "cd", "é"] * 30), "a  b\r\nc"]
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += [word() for _ in range(rng.randint(0, 20))]
            parts += rng.choice(shared)[rng.randint(0, 3):]
        texts.append(gap.join(parts) + rng.choice(["", gap, gap * 2]))
    texts += texts[10:13]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed", range(3))
def test_passages(documents, seed):
    rows = corpus(seed, " ")
    for size in (35, 6, 1):
        got = remove_repeated_passages(documents(rows), size).collect()
        assert sorted(map(tuple, got)) == brute(rows, r"[^\x20\x09-\x0D]+", size, " ", False)


@pytest.mark.parametrize("seed", range(3))
def test_lines(documents, seed):
    rows = corpus(seed, "\n")
    for size in (3, 1, 8):
        got = remove_repeated_lines(documents(rows), size).collect()
        assert sorted(map(tuple, got)) == brute(rows, r"[^\n]+", size, "\n", True)


def test_periodic_text_at_every_offset(documents):
    """Overlapping equal windows are found wherever the text lies among others."""
    for n, period in ((36, ["x"]), (40, ["x"]), (59, ["x"]), (60, ["x"]), (41, ["x", "y", "z"])):
        rows = []
        for i in range(64):
            rows += [(2 * i, " ".join(f"{n}w{i}w{k}" for k in range(1 + (i - n) % 64))),
                     (2 * i + 1, " ".join(f"{i}{period[k % len(period)]}" for k in range(n)))]
        got = remove_repeated_passages(documents(rows).coalesce(1)).collect()
        assert {r.doc_id: r.n_removed for r in got} == {i: n * (i % 2) for i, _ in rows}


def test_few_lines_with_many_words(documents):
    line = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    long, half, rest, short = line("a", 35), line("b", 20), line("c", 15), line("d", 34)
    rows = {1: f"{long}\n{short}\nx", 2: f"y\n\n{long}\nz", 3: f"{half}\n{rest}", 4: f"{half}\n{rest}",
            5: f"{rest}\n{half}", 6: short, 7: long, 8: f"{long}\n{long}", 9: f"{short}\nw"}
    got = {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_lines(documents(rows.items())).collect()}
    assert got == {i: (0, t) for i, t in rows.items()} | {2: (1, "y\nz"), 4: (2, ""), 7: (1, ""), 8: (2, "")}
    fewer = {r.doc_id: r.n_removed for r in remove_repeated_lines(documents(rows.items()), run_words=34).collect()}
    assert fewer[6] == fewer[9] == 1


def test_empty_table_and_repeated_rows(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    assert remove_repeated_lines(documents([])).count() == 0
    text = "\n".join("abcdefgh")
    twice = documents([(1, text), (1, text), (None, text)])
    assert [r.n_removed for r in remove_repeated_passages(twice, 4).collect()] == [8, 8, 8]
    assert sorted(r.n_removed for r in remove_repeated_lines(twice, 4).collect()) == [0, 8, 8]


def test_very_long_text(documents):
    """One text larger than what is handled at once, next to a short copy of its end."""
    long = " ".join(map(str, range(500_000)))
    got = {r.doc_id: r for r in remove_repeated_passages(documents([(1, long), (2, long[-700:]), (3, "a b")])).collect()}
    assert got[1].n_words == 500_000 and 90 < got[1].n_removed < 110 and got[2].n_words - got[2].n_removed <= 1
    assert got[3].text == "a b"
