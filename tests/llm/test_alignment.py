"""Token alignment against byte positions listed one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from scenery.llm import alignment

needs_files = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_common_ends(size):
    rng = np.random.default_rng(size)
    for _ in range(100):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        left, right = alignment.common_ends(a, b, size)
        assert a[left].tolist() == b[right].tolist() == sorted({*a.tolist()} & {*b.tolist()})
        steps = np.arange(len(a) + len(b) + 1)
        merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        assert alignment.diagonal_splits(a, b, steps).tolist() == [sum(side == 0 for _, side in merged[:n]) for n in steps]


def brute(texts):
    """Walk along both tokenizers' tokens of each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    docs, count = [], Counter()
    for text in texts:
        a = [(i, len(bytes(byte[c] for c in one.id_to_token(i)))) for i in one.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, 1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode())) for i in two.encode(text)] if text else []
        groups, links, i, j, at, to = [([], [])], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= to and i < len(a) and not (at == to and groups[-1][0]):
                groups[-1][0].append(a[i][0])
                at, i = at + a[i][1], i + 1
            else:
                groups[-1][1].append(b[j][0])
                to, j = to + b[j][1], j + 1
            if at == to:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append(([], []))
        docs.append((len(a), len(b), groups[:-1], links))
        count.update(links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    join = lambda ids: ",".join(map(str, ids))
    digest = lambda groups: hashlib.sha256(";".join(f"{join(a)}|{join(b)}" for a, b in groups).encode()).hexdigest() if groups else ""
    return [(a, b, len(g), len(k), sum(count[x] == most[x[1]] for x in k), sum(count[x] for x in k), digest(g)) for a, b, g, k in docs]


@needs_files
@pytest.mark.parametrize("frequent", [1 << 18, 3])
def test_whole_result(documents, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "PIECE_STEPS", 50)
    # Made-up texts in several scripts, with odd white space and special tokens as plain text.
    texts = [None, "", " ", "a", "Straße, naïve café; 12345!", "日本語のテキスト と 한국어", "<|endoftext|> <s> </s> <unk> <0x0A>", "\n\n  a\tb\r\n",
             "👩‍👩‍👧 é  　x", "the cat sat on the mat. " * 40, "unbelievable " * 3000, "x" * 3000]
    rows = [*enumerate(texts), (None, "the cat"), (9, texts[9])]
    got = alignment.align_tokens(documents(rows))[0].collect()
    want = [(i, *values) for (i, _), values in zip(rows, brute([t for _, t in rows]))]
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


@needs_files
def test_empty_table(documents):
    aligned, pairs = alignment.align_tokens(documents([]))
    assert aligned.count() == pairs.count() == 0
