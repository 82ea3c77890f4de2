"""Token counts of documents and their sections.

A whole document is encoded once. Byte-level tokens spell out the text, so their
lengths give each token's place, and an interval join of tokens and sections
tells which section a token belongs to. A token that crosses a border goes to the
section that holds most of its bytes, the earlier one on a tie; counts of sections
therefore add up to the document's.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.llm.words import chunks

#: How texts are split before byte pairs are merged; belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


@lru_cache(1)
def _encoding(ranks: bytes):
    """The tokenizer and each token's length in bytes, once per worker process."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def attribute(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The section of each token. Tokens and sections both follow each other
    without gaps from 0; ``ends`` and ``borders`` are where they end."""
    starts = np.concatenate([[0], ends[:-1]])
    section = np.searchsorted(borders, starts, "right")
    for i in np.flatnonzero(np.searchsorted(borders, ends - 1, "right") > section):
        cuts = borders[(borders > starts[i]) & (borders < ends[i])]
        section[i] += np.diff([starts[i], *cuts, ends[i]]).argmax()
    return section


def _count(shared):
    def run(batches):
        encoding, lengths = _encoding(shared.value)
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                totals, counts = [], []
                for text in texts.to_pylist():
                    tokens = np.array(encoding.encode_ordinary(text), np.int64)
                    raw = np.frombuffer(text.encode(), np.uint8)
                    borders = np.flatnonzero(raw == 0x0A) + 1
                    if len(raw) and (not len(borders) or borders[-1] < len(raw)):
                        borders = np.append(borders, len(raw))
                    totals.append(len(tokens))
                    counts.append(np.bincount(attribute(np.cumsum(lengths[tokens]), borders), minlength=len(borders)) if len(tokens) else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64()))],
                    ["doc_id", "n_tokens", "section_tokens"])
    return run


def count_tokens(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Count the tokens of each text and of each of its lines.

    A line includes its line end. ``rank_file`` is a local file of base64 tokens
    and ranks (default: ``RANK_FILE`` in the folder named by ``TOKENIZER_DIR``),
    read here and sent to the tasks. Returns one row per row of ``docs``
    (``doc_id``, ``text``; others ignored): ``doc_id``, ``n_tokens`` and
    ``section_tokens``, one count per line. Null and empty texts have no lines.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    shared = docs.sparkSession.sparkContext.broadcast(Path(path).read_bytes())
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _count(shared), "doc_id long, n_tokens long, section_tokens array<long>")
