"""Removal of passages and lines that occur more than once in a corpus.

Both operators cut texts into units (words or lines) and look at every window of
a fixed number of consecutive units. A window's Rabin-Karp hash tells whether
the same units stand elsewhere. Most windows are unique, so they are sorted out
first, without loss: of all shorter runs of units inside a window, the one with
the smallest hash is its fingerprint (winnowing). Equal windows have equal
fingerprints, and neighbouring windows mostly share theirs, so a few percent of
the rows suffice to find the fingerprints that occur more than once. Only around
these are whole windows compared, across all documents.

A document is a row, known by ``doc_id`` and its text. Null and blank texts have
no units and come back as empty texts; texts shorter than a window lose nothing,
but for runs of few lines with many words, which are compared as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from scenery.llm.words import LINE_END, SPACE, Words, chunks, gram_hashes, split_words, word_hashes

#: Words of a repeated passage.
PASSAGE_WORDS = 35
#: Lines of a repeated run, unless it has as many words as a passage.
RUN_LINES = 3
KEYS = ["doc_id", "version"]
KEY_TYPES = "doc_id long, version long"


def _windows(words: Words, size: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the windows of ``size`` units, where these stand, hashes of
    the windows, and their bounds by document. Of equal runs in a window the
    leftmost counts, so equal windows that overlap have theirs at different places."""
    hashes = word_hashes(words)
    grams, _ = gram_hashes(hashes, np.array([0, len(hashes)]), part)
    whole, bounds = gram_hashes(hashes, words.first, size)
    low = np.arange(len(grams))
    reach, width = 1, size - part + 1
    while reach < width:  # the minimum of ever wider stretches
        step = min(reach, width - reach)
        left, right = low[:-step], low[step:]
        low = np.where(grams[right] < grams[left], right, left)
        reach += step
    counts = np.diff(bounds)
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], counts)
    return grams[low[at]].astype(np.int64), low[at], whole, bounds


def _wordy(texts: pa.Array, lines: Words, size: int, enough: int):
    """Runs of fewer than ``size`` lines with at least ``enough`` words. Yields for
    each length the runs' hashes, documents and first lines."""
    hashes = word_hashes(lines)
    before = np.searchsorted(split_words(texts).start, np.append(lines.start, len(lines.data)))
    for length in range(1, size):
        whole, bounds = gram_hashes(hashes, lines.first, length)
        of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        start = np.arange(bounds[-1]) - bounds[of]
        at = start + lines.first[of]
        long = np.flatnonzero(before[at + length] - before[at] >= enough)
        yield length, whole[long].astype(np.int64), of[long], start[long]


def _fingerprints(between: np.ndarray, size: int, part: int, enough: int | None):
    """One row for each run of units that is the fingerprint of some window. Where
    neighbouring ones are equal, two rows tell that they repeat. Shorter runs with
    ``enough`` words are their own fingerprints, told apart by inverted bits."""
    def run(batches):
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                units = split_words(texts, between)
                prints, place, _, bounds = _windows(units, size, part)
                new = np.ones(len(place), bool)
                new[1:] = place[1:] != place[:-1]
                new[bounds[:-1][np.diff(bounds) > 0]] = True
                at = np.flatnonzero(new)
                of = np.searchsorted(bounds, at, "right") - 1 + row
                more = np.zeros(len(at), bool)
                more[2:] = (prints[at[2:]] == prints[at[1:-1]]) & (prints[at[2:]] == prints[at[:-2]]) & (of[2:] == of[:-2])
                prints, of = prints[at[~more]], of[~more]
                if enough is not None:
                    short = list(_wordy(texts, units, size, enough))
                    prints = np.concatenate([prints, *(~whole for _, whole, _, _ in short)])
                    of = np.concatenate([of, *(docs + row for _, _, docs, _ in short)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints), *batch.select(KEYS).take(pa.array(of)).columns],
                    ["print", *KEYS])
    return run


def _candidates(between: np.ndarray, size: int, part: int, enough: int | None):
    """The windows whose fingerprint occurs more than once. ``start`` is the first
    unit times ``size``, plus the number of units that a shorter run lacks."""
    def run(batches):
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                units = split_words(texts, between)
                prints, _, whole, bounds = _windows(units, size, part)
                known = np.unique(batch.column("prints").slice(row, len(texts)).flatten().to_numpy())
                repeated = lambda x: np.flatnonzero(known[np.minimum(np.searchsorted(known, x), len(known) - 1)] == x)
                at = repeated(prints)
                of = np.searchsorted(bounds, at, "right") - 1
                found = [(whole[at].astype(np.int64), of, (at - bounds[of]) * size)]
                if enough is not None:
                    for length, short, docs, start in _wordy(texts, units, size, enough):
                        at = repeated(~short)
                        found.append((short[at], docs[at], start[at] * size + size - length))
                window, of, start = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window), *batch.select(KEYS).take(pa.array(of + row)).columns, pa.array(start)], ["window", *KEYS, "start"])
    return run


def _without(between: np.ndarray, size: int, joint: int, keep_whole: bool, unit: str):
    """Texts without the units that the given windows cover."""
    def run(batches):
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                words = split_words(texts, between)
                starts = batch.column("starts").slice(row, len(texts))
                lengths = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                first, lacking = np.divmod(starts.flatten().to_numpy(), size)
                at = first + np.repeat(words.first[:-1], lengths)
                edge = np.bincount(at, minlength=len(words.start) + 1) - np.bincount(at + size - lacking, minlength=len(words.start) + 1)
                kept = np.cumsum(edge[:-1]) == 0
                total = np.concatenate([[0], np.cumsum(kept)])[words.first]
                n, left = np.diff(words.first), np.diff(total)
                # A kept unit takes the byte behind it along as a joint, but for a text's last.
                start, end = words.start[kept], words.end[kept]
                joined = np.ones(len(end), bool)
                joined[total[1:][left > 0] - 1] = False
                data = words.data.copy()
                data[end[joined]] = joint
                end = end + joined
                step = np.zeros(len(data) + 1, np.int8)
                step[start] = 1
                step[end] -= 1
                inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)
                sizes = np.zeros(len(start) + 1, np.int64)
                np.cumsum(end - start, out=sizes[1:])
                text = pa.LargeStringArray.from_buffers(
                    len(texts), pa.py_buffer(sizes[total].astype(np.int64)), pa.py_buffer(data[inside]))
                if keep_whole:
                    text = pc.if_else(pa.array(n == left), texts, text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, len(texts)), pa.array(n), pa.array(n - left), text.cast(pa.string())],
                    ["row", unit, "n_removed", "text"])
    return run


def _remove(docs: DataFrame, carry: Sequence[str], unit: str, between: np.ndarray, size: int, part: int, joint: int, keep_first: bool, enough: int | None = None) -> DataFrame:
    kept = [c for c in carry if c not in (unit, "n_removed", "text")]
    more = [c for c in kept if c != "doc_id"]
    # Without further columns, both joins below need the same ones of ``docs``, and
    # Spark shuffles the texts once.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *([F.struct(*more).alias("more")] if more else []))
    docs = docs.withColumn("version", F.xxhash64("doc_id", "text"))
    texts = docs.drop("more")
    row = F.struct(*[F.col("doc_id") if c == "doc_id" else F.col("more")[c].alias(c) for c in kept]).alias("row")
    repeated = (texts.mapInArrow(_fingerprints(between, size, part, enough), f"print long, {KEY_TYPES}")
                .withColumn("n", F.count("*").over(Window.partitionBy("print"))).where("n > 1")
                .groupBy(*KEYS).agg(F.collect_set("print").alias("prints")))
    windows = (texts.join(repeated, [texts[k].eqNullSafe(repeated[k]) for k in KEYS]).select(texts["*"], "prints")
               .mapInArrow(_candidates(between, size, part, enough), f"window long, {KEY_TYPES}, start long"))
    alike = Window.partitionBy("window")
    place = F.struct(*KEYS, "start")
    found = (windows.withColumn("first", F.min(place).over(alike)).where(place != F.col("first")) if keep_first
             else windows.withColumn("n", F.count("*").over(alike)).where("n > 1"))
    cut = found.groupBy(*KEYS).agg(F.collect_list("start").alias("starts"))
    schema = StructType([docs.select(row).schema["row"]]).add(unit, LongType()).add("n_removed", LongType()).add("text", StringType())
    return (docs.join(cut, [docs[k].eqNullSafe(cut[k]) for k in KEYS], "left").select(docs["*"], "starts").select(row, "text", "starts")
            .mapInArrow(_without(between, size, joint, keep_first, unit), schema).select("row.*", unit, "n_removed", "text"))


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Remove every word covered by a window of ``passage_words`` words that also
    starts anywhere else, in the same document or another.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per row: the ``carry``
    columns, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one
    space; these names replace carried columns. No copy is spared, so a repeated row loses what it shares
    with its twin.
    """
    return _remove(docs, carry, "n_words", SPACE, passage_words, max(1, passage_words // 3), 0x20, False)


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, carry: Sequence[str] = ("doc_id",), run_words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove runs of lines that stood in the corpus before and have at least
    ``run_lines`` lines or ``run_words`` words. Shorter ones, such as a common
    heading, stay.

    The order is that of ``doc_id`` and position; the first occurrence stays.
    Empty lines are passed over when runs are compared. Returns one row per row of
    ``docs`` (``doc_id``, ``text``): the ``carry`` columns, ``n_lines``,
    ``n_removed`` and ``text``, unchanged if nothing was removed, else the kept
    lines; these names replace carried columns. Repeated rows with equal ``doc_id``
    and text are one document: they get the same result. In a run that overlaps
    its own copy, as one line repeated many times, the lines behind the first stay
    only if no later copy covers them.
    """
    return _remove(docs, carry, "n_lines", LINE_END, run_lines, max(1, run_lines - 1), 0x0A, True, run_words)
