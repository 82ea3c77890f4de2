"""Packing documents into training sequences of a fixed length, best two fit.

Sequences are filled one at a time with the longest documents that still fit. Then
the shortest document of the sequence gives way to two others, if a pair that is
still unpacked fills the larger gap better.

Which documents go together depends on their lengths only, so sequences are planned
on the number of documents of each length: at most one count per possible length,
whatever the corpus holds. A filling is repeated for as long as the counts allow it,
which gives exactly the sequences that filling them one by one would. Documents then
take their places by their number among those of equal length. These numbers are
counted in slices of bounded size, so a length that most documents share is no
burden on one task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenery.llm.encoders import RANK_FILE, byte_encoder, tokenizer_file
from scenery.llm.graph import stored
from scenery.llm.words import chunks

SEQUENCE_TOKENS = 1024
#: The token that ends each document.
END = 2
#: Documents of one length that are numbered together.
SLICE_ROWS = 1_000_000


def _cut(shared, size: int):
    """Encode each text and describe its pieces."""
    def run(batches):
        encoder, _ = byte_encoder(shared.value, special=True)
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                rows = []
                for i, text in enumerate(texts.to_pylist(), row):
                    ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), END).astype("<u4")
                    ends = np.arange((len(ids) - 1) % size + 1, len(ids) + 1, size).tolist()
                    rows += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip([0, *ends], ends))]
                of, *columns = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), columns[0].cast(pa.int32()), *columns[1:]],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _longest(left: np.ndarray, gap: int) -> int:
    """The greatest length up to ``gap`` of which any is left, or 0."""
    some = np.flatnonzero(left[:gap + 1])
    return int(some[-1]) if len(some) else 0


def _best_two(left: np.ndarray, gap: int) -> tuple[int, int]:
    """The two lengths, longest first, that fill ``gap`` best; (0, 0) without any.
    Of equal sums, the one with the longest document."""
    some = np.flatnonzero(left[:gap])
    if not len(some):
        return 0, 0
    # Partner of each length: the greatest that fits beside it, itself only if two are left.
    at = np.searchsorted(some, np.minimum(gap - some, some), "right") - 1
    at -= (at >= 0) & (some[at] == some) & (left[some] < 2)
    total = np.where(at >= 0, some + some[at], 0)
    best = len(total) - 1 - int(total[::-1].argmax())
    return (int(some[best]), int(some[at[best]])) if total[best] else (0, 0)


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, Counter]]:
    """Fill sequences from ``counts[length]`` documents of each length.

    Yields how many sequences in a row hold the same lengths, and how often each.
    """
    left = counts.astype(np.int64).copy()
    while left.any():
        before, filled, gap = left.copy(), [], size
        while length := _longest(left, gap):
            times = min(gap // length, int(left[length]))
            filled += [length] * times
            left[length] -= times
            gap -= length * times
        need = before - left
        if gap and len(filled) > 1:
            pair = _best_two(left, gap + filled[-1])
            if sum(pair) > filled[-1]:
                left[filled.pop()] += 1
                for length in pair:
                    filled.append(length)
                    left[length] -= 1
                need = np.maximum(need, before - left)
        used = before - left
        # The same choice is made again while all that it looked at is there.
        some = used > 0
        again = int(((before[some] - need[some]) // used[some]).min())
        left -= again * used
        yield again + 1, Counter(filled)


def _places(counts: np.ndarray, size: int) -> pd.DataFrame:
    """Where the documents of each length go: from number ``first`` on, ``each``
    of them per sequence, starting with ``sequence`` at ``offset``."""
    rows, taken, sequence = [], np.zeros(size + 1, np.int64), 0
    for repeats, lengths in plan_sequences(counts, size):
        offset = 0
        for length, each in lengths.items():
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += repeats * each
            offset += length * each
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def _place(places: pd.DataFrame):
    """Give numbered pieces their sequence and offset."""
    starts = places.groupby("length").indices

    def run(batches):
        for rows in batches:
            at = np.zeros(len(rows), np.int64)
            for length, own in rows.groupby("length").indices.items():
                runs = starts[length]
                at[own] = runs[np.searchsorted(places["first"].to_numpy()[runs], rows["number"].to_numpy()[own], "right") - 1]
            to = places.iloc[at].reset_index(drop=True)
            nth = rows.pop("number").to_numpy() - to["first"]
            yield rows.assign(sequence_id=(to["sequence"] + nth // to["each"]).to_numpy(),
                              offset=(to["offset"] + nth % to["each"] * to["length"]).to_numpy())
    return run


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, rank_file: str | None = None) -> DataFrame:
    """Pack all documents into few sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is
    the tokens of its text and one end token, so null and empty texts have one.
    Only documents above ``size`` are cut, into whole sequences and a first piece with
    the rest. ``rank_file`` is the tokenizer's file (default: ``RANK_FILE`` in the
    folder that ``TOKENIZER_DIR`` names).

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``, its place there. Repeated rows and
    repeated or null ids are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file(RANK_FILE, rank_file))
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _cut(shared, size), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"))
    counts = np.zeros(size + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    slices = int(counts.max()) // SLICE_ROWS + 1
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (sliced.groupBy("length", "slice").count()
              .select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = sliced.withColumn("number", F.row_number().over(order) - 1).join(shifts, ["length", "slice"]).select(
        *pieces.columns, (F.col("number") + F.col("shift")).alias("number"))
    return numbered.mapInPandas(_place(_places(counts, size)),
                                pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)
