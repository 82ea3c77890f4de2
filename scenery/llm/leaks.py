"""Finding benchmark items in documents.

A window of nearly an item's length slides over each document and gets a
64-bit SimHash of its words. It is compared with the SimHashes of all such
windows of the items. Cut into one block more than the allowed number of
differing bits, two fingerprints within this radius agree in at least one
block, so a table for each block finds them all. For each hit the document's
words where the item would lie are compared with the item: the weighted Jaccard
similarity of their five-word shingles, repeats counted, must reach 0.8.

An item is a fixed question set against all documents: it is sent to the tasks in
blocks of ``BLOCK_ITEMS``, and documents are scanned once for each block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenery.llm.words import chunks, gram_hashes, split_words, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_ITEMS = 2_000
#: Bits of the blocks; two fingerprints may differ in one bit less than blocks.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Part of an item that a window covers, and the longest window.
COVER, LONGEST = 0.88, 240
MATCHES = "array<struct<item_id:long,start:int,end:int,similarity:double>>"

_LANES = np.array([sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)], np.uint64)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits over words: eight 8-bit counters in each of
    eight numbers. Counters overflow, but differences over up to 255 words hold."""
    out = np.zeros((8, len(hashes) + 1), np.uint64)
    for part in range(8):
        np.cumsum(_LANES[(hashes >> np.uint64(8 * part)) & np.uint64(255)], out=out[part, 1:])
    return out


def _simhash(sums: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Of each window's words, the bits that more than half of them have set."""
    out = np.zeros(len(start), np.uint64)
    above = np.uint64((127 - size // 2) * 0x0101010101010101)
    for part in range(8):
        counts = sums[part, start + size] - sums[part, start] + above
        bits = ((counts >> np.uint64(7)) & np.uint64(0x0101010101010101)) * np.uint64(0x0102040810204080)
        out |= (bits >> np.uint64(56)) << np.uint64(8 * part)
    return out


def _ladder(length: int) -> int:
    """Window size for items of a length: steps of about a seventh, so that items
    of similar lengths share their windows."""
    size, most = 1, max(1, min(LONGEST, int(COVER * length)))
    while size + max(1, size // 7) <= most:
        size += max(1, size // 7)
    return size


class Windows(NamedTuple):
    """Windows of one size over the items: their fingerprints, items and offsets,
    and the order of fingerprints by each block with the starts of equal ones."""

    size: int
    stride: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    tables: list[tuple[int, int, np.ndarray, np.ndarray]]


class Items(NamedTuple):
    ids: list[int]
    lengths: np.ndarray
    shingles: list[dict[int, int]]
    windows: list[Windows]


def _shingles(hashes: np.ndarray) -> dict[int, int]:
    """Shingles with their counts; fewer than five words are one shingle."""
    size = min(SHINGLE_WORDS, len(hashes))
    grams, n = np.unique(gram_hashes(hashes, np.array([0, len(hashes)]), size)[0], return_counts=True)
    return dict(zip(grams.tolist(), n.tolist()))


def index_items(ids: list[int], texts: list[str]) -> Items:
    """Fingerprint all windows of each item; items without words are left out."""
    words = split_words(pa.array(texts, pa.large_string()))
    hashes, first, lengths = word_hashes(words, lower=True), words.first, np.diff(words.first)
    sums, sizes = _sums(hashes), np.array([_ladder(n) if n else 0 for n in lengths])
    windows = []
    for size in sorted(set(sizes[sizes > 0].tolist())):
        own = np.flatnonzero(sizes == size)
        counts = lengths[own] - size + 1
        item = np.repeat(own, counts)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        prints, tables, low = _simhash(sums, first[item] + offset, size), [], 0
        for bits in BLOCKS:
            block = (prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)
            order = np.argsort(block, kind="stable")
            tables.append((low, bits, order, np.searchsorted(block[order], np.arange((1 << bits) + 1, dtype=np.uint64))))
            low += bits
        # Any occurrence of an item holds at least two windows of this stride.
        windows.append(Windows(size, max(1, int(counts.min()) // 2), prints, item, offset, tables))
    return Items(ids, lengths, [_shingles(hashes[a:b]) if b > a else {} for a, b in zip(first, first[1:])], windows)


def _hits(index: Windows, sums: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``(item, document, start)`` where an item may begin, by fingerprints."""
    counts = np.maximum(np.diff(first) - index.size + index.stride, 0) // index.stride
    doc = np.repeat(np.arange(len(counts)), counts)
    start = first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * index.stride
    prints, found = _simhash(sums, start, index.size), []
    for low, bits, order, begins in index.tables:
        block = ((prints >> np.uint64(low)) & np.uint64((1 << bits) - 1)).astype(np.int64)
        n = begins[block + 1] - begins[block]
        some = np.flatnonzero(n)
        n = n[some]
        at = np.repeat(some, n)
        other = order[np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[block[some]], n)]
        near = np.bitwise_count(prints[at] ^ index.prints[other]) < len(BLOCKS)
        at, other = at[near], other[near]
        found.append(np.stack([index.item[other], doc[at], start[at] - index.offset[other]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _search(shared, carry: list[str]):
    def run(batches):
        items = shared.value
        for batch in batches:
            matches = []
            for _, texts in chunks(batch.column("text")):
                words = split_words(texts)
                hashes, first = word_hashes(words, lower=True), words.first
                sums, best = _sums(hashes), [{} for _ in range(len(texts))]
                for index in items.windows:
                    for item, doc, start in _hits(index, sums, first).tolist():
                        a, b = max(start, first[doc]), min(start + items.lengths[item], first[doc + 1])
                        here, there = _shingles(hashes[a:b]), items.shingles[item]
                        both = sum(min(n, there.get(g, 0)) for g, n in here.items())
                        like = both / (sum(here.values()) + sum(there.values()) - both)
                        if like >= SIMILARITY and like > best[doc].get(item, (0,))[0]:
                            best[doc][item] = like, int(a - first[doc]), int(b - first[doc])
                matches += [[{"item_id": items.ids[i], "start": a, "end": b, "similarity": s} for i, (s, a, b) in sorted(x.items())] for x in best]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.select(carry).columns, pa.array(matches, kind)], [*carry, "matches"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Benchmark items that documents contain, at a similarity of 0.8 or more.

    ``docs`` needs ``text``, ``benchmark`` ``item_id`` and ``text``. Returns the
    ``carry`` columns of ``docs`` (default: all) for every row, and ``matches``:
    each contained item once, with its most similar place in words (end
    exclusive). A column of ``docs`` named ``matches`` is replaced. Null and blank
    texts and items match nothing.
    """
    sc = docs.sparkSession.sparkContext
    carry = [c for c in carry or docs.columns if c != "matches"]
    out = docs.select(*docs.columns).drop("matches").withColumn("matches", F.array().cast(MATCHES))

    def add(found: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
        names = list(dict.fromkeys([*carry, "text", "matches"]))
        before = found.select(*names).withColumnRenamed("matches", "earlier")
        kept = [c if c != "matches" else "earlier" for c in names]
        schema = StructType([before.schema[c] for c in kept]).add("matches", found.schema["matches"].dataType)
        return (before.mapInArrow(_search(sc.broadcast(index_items(ids, texts)), kept), schema)
                .withColumn("matches", F.concat("earlier", "matches")).drop("earlier"))

    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").orderBy("item_id", "text")
    ids, texts = [], []
    for item, text in rows.toLocalIterator():
        ids.append(item), texts.append(text)
        if len(ids) == BLOCK_ITEMS:
            out = add(out, ids, texts)
            ids, texts = [], []
    if ids:
        out = add(out, ids, texts)
    return out.select(*carry, "matches")
