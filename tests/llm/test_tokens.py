"""Token attribution against the tokens' own bytes."""

import os
import random

import numpy as np
import pytest

from scenery.llm.tokens import attribute, count_tokens


def test_attribution_equals_counting_bytes():
    rng = random.Random(0)
    for _ in range(2000):
        n = rng.randint(1, 30)
        cut = lambda: np.array(sorted(rng.sample(range(1, n), rng.randint(0, min(n - 1, 8)))) + [n])
        ends, borders = cut(), cut()
        of = np.repeat(np.arange(len(borders)), np.diff([0, *borders]))
        want = [np.bincount(of[a:b]).argmax() for a, b in zip([0, *ends[:-1]], ends)]
        assert attribute(ends, borders).tolist() == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_table(documents):
    texts = [None, "", "\n", "a", "one two\nthree\n\n\n  four é€", "x\n" * 50, "<|endoftext|>", "word " * 40_000]
    got = {r.doc_id: r for r in count_tokens(documents(list(enumerate(texts)))).collect()}
    for i, t in enumerate(texts):
        assert len(got[i].section_tokens) == len((t or "").splitlines())
        assert sum(got[i].section_tokens) == got[i].n_tokens
    assert got[3].n_tokens == 1 and got[0].n_tokens == 0 and got[7].n_tokens >= 40_000
    assert count_tokens(documents([])).count() == 0
