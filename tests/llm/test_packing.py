"""Packing against filling sequences one at a time, and a round trip of all pieces."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from scenery.llm import packing


def one_at_a_time(counts, size):
    """Longest first; then the shortest gives way to the best two."""
    left, out = Counter({i: int(n) for i, n in enumerate(counts) if n}), []
    while +left:
        filled, gap = [], size
        while fits := [x for x in +left if x <= gap]:
            filled.append(max(fits))
            left[filled[-1]] -= 1
            gap -= filled[-1]
        if gap and len(filled) > 1:
            gap += filled[-1]
            some = +left
            pairs = [(a + b, a, b) for a in some for b in some if a >= b and a + b <= gap and (a > b or some[a] > 1)]
            if pairs and max(pairs)[0] > filled[-1]:
                left[filled.pop()] += 1
                filled += max(pairs)[1:]
                left.subtract(max(pairs)[1:])
        out.append(Counter(filled))
    return out


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_filling_one_at_a_time(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(5, 60))
    counts = np.bincount(rng.integers(1, size + 1, 300) if seed % 2 else rng.choice(rng.integers(1, size + 1, 4), 300), minlength=size + 1)
    plan = [lengths for times, lengths in packing.plan_sequences(counts, size) for _ in range(times)]
    assert plan == one_at_a_time(counts, size)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("slice_rows", [1_000_000, 5])
def test_every_token_has_one_place(spark, documents, monkeypatch, slice_rows):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(3)
    # Made-up texts, some of them empty, repeated, very long or holding the special token.
    texts = [None, "", "\n", "a <|endoftext|> b", "word " * 5000, "x" * 20_000] + [" ".join(map(str, rng.integers(0, 999, rng.integers(1, 400)))) for _ in range(150)]
    rows = [*enumerate(texts), (7, texts[7]), (7, "other"), (None, "no id"), (None, "no id")]
    size = 256
    got = packing.pack_documents(documents(rows), size).toPandas()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    want = Counter()
    for i, text in rows:
        ids, start, piece = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0, 0
        while start < len(ids):
            end = start + ((len(ids) - start - 1) % size + 1 if piece == 0 else size)
            want[i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
            start, piece = end, piece + 1
    ids = [None if i != i else int(i) for i in got.doc_id]
    assert Counter(zip(ids, got.piece, got.start, got.length, got.ids_crc32)) == want
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= size
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / size + 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_table(documents):
    assert packing.pack_documents(documents([])).count() == 0
