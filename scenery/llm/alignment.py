"""Which tokens of two tokenizers belong together.

Both tokenizers cut a text into tokens that follow each other without gaps. Where
tokens of both end at one byte, a group of tokens is complete: its two sides spell
the same bytes. The two tokens that end there are linked, and how often the corpus
links a pair of ids tells how well they stand for each other.

The ends of both sides are two sorted lists, merged along the merge path: a binary
search on every few thousandth diagonal tells how far each list has come after so
many steps. That divides the merging into pieces of equal work, whatever the lengths
of the texts. Each piece finds the ends that both lists hold in it; a pair of equal
ends on two sides of a border is found when the pieces are put together.

How often a pair occurs is summed over the corpus. The ``FREQUENT`` most frequent
pairs go to every task as a table of fixed size. All other pairs are joined: each of
them has at most one in ``FREQUENT`` of all links, so none of them fills a task.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.llm.encoders import PIECE_FILE, RANK_FILE, byte_encoder, piece_encoder, tokenizer_file
from scenery.llm.words import chunks
from scenery.session import run_dir

#: Merge steps in one piece.
PIECE_STEPS = 1 << 16
#: Pairs of ids whose counts every task holds (16 bytes each).
FREQUENT = 1 << 18
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 20


def diagonal_splits(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many values of ``a`` are among the first ``steps`` of both sorted lists
    merged, equal values of ``a`` first. One binary search per diagonal, all at once."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # a[middle] is among them if it comes no later than the b it would displace.
        there = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)])
        low = np.where(there, middle + 1, low)
        high = np.where(open_ & ~there, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the values that they share; each list rises."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    in_a = diagonal_splits(a, b, steps)
    in_b = steps - in_a
    left, right = [], []
    for i, i_end, j, j_end in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if i and j < len(b) and a[i - 1] == b[j]:  # the border lies between two equal ends
            left.append([i - 1])
            right.append([j])
        if i < i_end and j < j_end:
            at = j + np.searchsorted(b[j:j_end], a[i:i_end])
            same = np.flatnonzero(b[np.minimum(at, j_end - 1)] == a[i:i_end])
            left.append(i + same)
            right.append(at[same])
    return np.concatenate([*left, []]).astype(np.int64), np.concatenate([*right, []]).astype(np.int64)


class Side(NamedTuple):
    """Tokens of one tokenizer for a run of texts: ids, and tokens before each text."""

    ids: np.ndarray
    first: np.ndarray


@lru_cache(1)
def _names(n_a: int, n_b: int) -> np.ndarray:
    """Every id of both sides as text, followed by each sign that may come after it."""
    signs = [(n_a, b","), (n_a, b"|"), (n_b, b","), (n_b, b";")]
    out = np.empty(2 * (n_a + n_b), object)
    out[:] = [b"%d%s" % (i, sign) for n, sign in signs for i in range(n)]
    return out


def _digests(a: Side, b: Side, left: np.ndarray, right: np.ndarray, n_a: int, n_b: int) -> list[str]:
    """The digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    last_a[left], last_b[right] = True, True
    # A token stands after all tokens of earlier groups and its own group's a side.
    before = np.concatenate([[0], right + 1])
    line = np.empty(len(a.ids) + len(b.ids), np.int64)
    line[np.arange(len(a.ids)) + before[np.cumsum(last_a) - last_a]] = a.ids + n_a * last_a
    line[np.arange(len(b.ids)) + (left + 1)[np.cumsum(last_b) - last_b]] = b.ids + 2 * n_a + n_b * last_b
    words, cuts = _names(n_a, n_b)[line], a.first + b.first
    return [hashlib.sha256(b"".join(words[i:j].tolist())[:-1]).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])]


def _encode(texts: list[str], ranks: bytes, model: bytes) -> tuple[Side, Side, int, int]:
    """Tokens of both sides; none for a text that either side does not spell out."""
    (one, spelled_a), (two, spelled_b) = byte_encoder(ranks), piece_encoder(model)
    a, b = [], []
    for text in texts:
        raw = b" " + text.encode()
        ids_a, ids_b = (one.encode_ordinary(" " + text), two.encode(text)) if text else ([], [])
        same = b"".join(map(spelled_a.__getitem__, ids_a)) == raw == b"".join(map(spelled_b.__getitem__, ids_b))
        a.append(np.array(ids_a if same else [], np.int64))
        b.append(np.array(ids_b if same else [], np.int64))
    side = lambda lists: Side(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
    return side(a), side(b), len(spelled_a), len(spelled_b)


@lru_cache(2)
def _lengths(encoder, source: bytes) -> np.ndarray:
    return np.array([len(token) for token in encoder(source)[1]], np.int64)


def _align(shared):
    """Encode texts, find their groups and count the pairs of ids linked in each."""
    def run(batches):
        ranks, model = shared.value
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                a, b, n_a, n_b = _encode(texts.to_pylist(), ranks, model)
                left, right = common_ends(np.cumsum(_lengths(byte_encoder, ranks)[a.ids]), np.cumsum(_lengths(piece_encoder, model)[b.ids]))
                groups = np.searchsorted(left, a.first)
                of = np.repeat(np.arange(len(texts)), np.diff(groups))
                pair = a.ids[left] * PAIR + b.ids[right]
                order = np.lexsort((pair, of))
                pair, of = pair[order], of[order]
                new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (of[1:] != of[:-1])])) if len(pair) else np.zeros(0, np.int64)
                lists = np.searchsorted(of[new], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, len(texts)), batch.column("doc_id").slice(row, len(texts)),
                     *(pa.array(np.diff(x)) for x in (a.first, b.first, groups)),
                     pa.array(_digests(a, b, left, right, n_a, n_b), pa.string()),
                     pa.ListArray.from_arrays(lists, pair[new]), pa.ListArray.from_arrays(lists, np.diff(np.append(new, len(pair))))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])
    return run


def _weigh(shared):
    """Sum what is known of each text's pairs; name the pairs that are not known."""
    def run(batches):
        known, count, best = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            cuts = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
            pairs = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            found = known[at] == pairs
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[cuts])
            rest = np.concatenate([[0], np.cumsum(~found)])[cuts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")),
                 pa.array(total(times * found * best[at])), pa.array(total(times * found * count[at])),
                 pa.ListArray.from_arrays(rest, pairs[~found]), pa.ListArray.from_arrays(rest, times[~found])],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum", "pairs", "times"])
    return run


def align_tokens(docs: DataFrame, rank_file: str | None = None, piece_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (A) with a sentence-piece one (B) over a corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text is
    encoded after one space, without special tokens. The files default to
    ``RANK_FILE`` and ``PIECE_FILE`` in the folder that ``TOKENIZER_DIR`` names.

    Returns two tables. The first has one row per row of ``docs``: ``doc_id``; ``n_a``
    and ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, links to the id that the
    corpus links most often with their B id, ties included; ``count_sum``, the pairs'
    corpus counts summed over the links; and ``groups_sha256``, the digest of all groups.
    Null and empty texts, and texts that the tokens of either side do not spell out,
    have no tokens: zeros and an empty digest. The second has one row per linked pair
    of ids: ``a``, ``b``, ``count`` and ``best``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer_file(RANK_FILE, rank_file), tokenizer_file(PIECE_FILE, piece_file)))
    out = run_dir(spark, "alignment")
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
     .mapInArrow(_align(shared), f"{columns}, pairs array<long>, times array<long>").write.parquet(f"{out}/texts"))
    texts = spark.read.parquet(f"{out}/texts")

    counts = texts.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    counts.write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts").withColumn("b", F.col("pair") % PAIR)
    counts = counts.join(counts.groupBy("b").agg(F.max("count").alias("most")), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    top = counts.orderBy(F.desc("count"), "pair").limit(FREQUENT).toPandas().sort_values("pair")
    # A pair below all others, so that the table is never empty.
    known = spark.sparkContext.broadcast(tuple(np.append(first, top[c].to_numpy(np.int64)) for c, first in (("pair", -1), ("count", 0), ("best", 0))))

    weighed = texts.mapInArrow(_weigh(known), f"{columns}, n_best long, count_sum long, pairs array<long>, times array<long>")
    rest = (weighed.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts.withColumnRenamed("pair", "pairs"), "pairs")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_sum")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    aligned = weighed.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")
    return aligned, counts.select(F.floor(F.col("pair") / PAIR).cast("int").alias("a"), (F.col("pair") % PAIR).cast("int").alias("b"), "count", "best")
