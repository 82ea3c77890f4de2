"""Scoring texts for toxicity by their highest-scoring passages.

Each word has a log-odds of toxic against other texts, smoothed by a Dirichlet
prior in proportion to how often the corpus has the word, and lowered by its
uncertainty. Words without evidence score slightly below zero, so passages that
add up to much are toxic ones; a linear-time scan finds all of them. How high the
best passage of a harmless text gets follows an extreme-value law that depends on
the text's length. This calibrates passages: one counts if harmless texts of this
length rarely hold its like. A logistic curve turns the result into a probability.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.llm.words import chunks, split_words, word_hashes

#: Labelled texts to learn from, chosen by a hash of ``doc_id``. This bounds the
#: word table and what the driver fits; word frequencies are of the whole corpus.
TRAINING_TEXTS = 20_000
#: Labelled texts that a word must be in to get a score of its own.
LEAST_COUNT = 3
#: Texts' worth of the prior, and the score of words without evidence.
PRIOR_TEXTS, NEUTRAL = 100.0, -0.25
#: A passage counts if at most so many harmless texts would hold its like.
SIGNIFICANT = 0.05
PASSAGES = "array<struct<start:int,end:int,score:double>>"

#: Words end at white space, control characters and ASCII punctuation.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Lexicon(NamedTuple):
    """Scores by word hash; scale and size of the extreme-value law; weights of
    the logistic curve."""

    words: np.ndarray
    scores: np.ndarray
    scale: float
    size: float
    curve: np.ndarray


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` of a sequence, after
    Ruzzo and Tompa, in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, last one that began lower
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, start = sums[i], sums[i + 1], i
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][0] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][1] >= high:
                kept.append((low, high, start, i + 1, j))
                break
            low, start = kept[j][0], kept[j][2]
            del kept[j:]
    return [(start, end, float(high - low)) for low, high, start, end, _ in kept]


def _lookup(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, hashes), max(len(table) - 1, 0))
    return at, table[at] == hashes if len(table) else np.zeros(len(hashes), bool)


def _count_labelled(batches):
    """Per word: in how many toxic and in how many other texts it is. A word that
    one text repeats counts once."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for row, texts in chunks(batch.column("text")):
            words = split_words(texts, BETWEEN)
            hashes = word_hashes(words, lower=True)
            own = [np.unique(hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
            bad = np.repeat(toxic[row:row + len(texts)], [len(x) for x in own])
            found, at = np.unique(np.concatenate(own), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), pa.array(np.bincount(at, bad, len(found)).astype(np.int64)),
                 pa.array(np.bincount(at, ~bad, len(found)).astype(np.int64))], ["word", "bad", "good"])


def _count_known(shared):
    """How often the corpus has each known word, and all words (as word null)."""
    def run(batches):
        table = shared.value
        counts, total = np.zeros(len(table), np.int64), 0
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                hashes = word_hashes(split_words(texts, BETWEEN), lower=True)
                at, known = _lookup(table, hashes)
                counts += np.bincount(at[known], minlength=len(table))
                total += len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array([*table.astype(np.int64).tolist(), None], pa.int64()), pa.array([*counts.tolist(), total], pa.int64())], ["word", "n"])
    return run


def _score(shared):
    def run(batches):
        lexicon = shared.value
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                words = split_words(texts, BETWEEN)
                hashes = word_hashes(words, lower=True)
                at, known = _lookup(lexicon.words, hashes)
                known[1:] &= hashes[1:] != hashes[:-1]  # a word said again and again counts once
                each = np.where(known, lexicon.scores[at] if len(lexicon.words) else 0.0, NEUTRAL)
                found, best, sizes, evidence = [], [], np.diff(words.first), []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    segments = passages(each[a:b])
                    rate = lexicon.size * max(1, b - a)
                    best.append(max((s for _, _, s in segments), default=0.0))
                    found.append([{"start": x, "end": y, "score": s} for x, y, s in segments if rate * np.exp(-lexicon.scale * s) <= SIGNIFICANT])
                    evidence.append(_evidence(lexicon, [s for _, _, s in segments], int(b - a)))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(_curve(lexicon.curve, np.array(evidence))), pa.array(evidence, pa.float64()),
                     pa.array(best, pa.float64()), pa.array(sizes.astype(np.int64)), pa.array(found, kind)],
                    ["doc_id", "score", "evidence", "best", "n_words", "passages"])
    return run


def _evidence(lexicon: Lexicon, scores: list[float], n: int) -> float:
    """How far passages stand out from what a harmless text of ``n`` words holds:
    the sum over those that do, or else the (negative) distance of the best."""
    above = [lexicon.scale * s - math.log1p(lexicon.size * n) for s in scores] or [-math.log1p(lexicon.size * n)]
    return sum(x for x in above if x > 0) or max(above)


def _curve(weights, x):
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * np.clip(x, -20, 20), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, slightly drawn to zero."""
    w, design = np.zeros(2), np.stack([np.ones(len(x)), np.clip(x, -20, 20)], axis=1)
    for _ in range(50):
        p = _curve(w, x)
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), design.T @ (y - p) - 1e-2 * w)
        w = w + np.clip(step, -5, 5)
    return w


def _scale(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive x for which the mean of exp(x * score) is 1."""
    low, high = 0.0, 1.0
    mean = lambda x: (shares * np.exp(np.minimum(x * scores, 700))).sum()
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if mean(mid) < 1 else (low, mid)
    return high


def train_toxicity(labelled: DataFrame, corpus: DataFrame, training_texts: int = TRAINING_TEXTS) -> Lexicon:
    """Learn word scores and calibration.

    ``labelled`` has ``(doc_id, toxic)``; null labels are left out. ``corpus`` has
    ``(doc_id, text)``: the texts of these labels and all others, whose word
    frequencies form the prior. Without toxic or without other texts every text
    gets the same score.
    """
    sc = corpus.sparkSession.sparkContext
    corpus = corpus.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = (labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_texts))
    # Bounded by training_texts. Of equal texts one is enough: a text that was
    # copied often would make its own words look telling.
    texts = corpus.join(F.broadcast(sample), "doc_id").dropDuplicates(["text", "toxic"])
    counts = (texts.select("text", "toxic").mapInArrow(_count_labelled, "word long, bad long, good long")
              .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    rows = counts.where(F.col("bad") + F.col("good") >= LEAST_COUNT).toArrow()
    word = rows["word"].to_numpy().astype(np.uint64)
    order = np.argsort(word)
    word, bad, good = word[order], rows["bad"].to_numpy()[order].astype(float), rows["good"].to_numpy()[order].astype(float)
    n = dict(texts.groupBy((F.col("toxic") != 0).alias("bad")).count().collect())
    n_bad, n_good = float(n.get(True, 0)), float(n.get(False, 0))
    seen = corpus.select("text").mapInArrow(_count_known(sc.broadcast(word)), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    of = dict(zip(seen["word"].to_pylist(), seen["n"].to_pylist()))
    total = max(1, of.pop(None, 0) or 0)
    share = np.array([of.get(int(w), 0) for w in word.astype(np.int64)], float) / total
    prior = np.minimum(PRIOR_TEXTS * share, PRIOR_TEXTS / 2) + 1.0
    odds = lambda k, m: np.log(k + prior) - np.log(m - k + PRIOR_TEXTS - prior)
    delta = odds(bad, n_bad) - odds(good, n_good)
    error = np.sqrt(1 / (bad + prior) + 1 / (good + prior))
    sure = np.sign(delta) * np.maximum(0, np.abs(delta) - 2 * error)
    scores = np.where(sure > 0.5, sure, np.minimum(sure, 0) + NEUTRAL)
    shares = np.append(share, max(0.0, 1 - share.sum()))
    lexicon = Lexicon(word, scores, _scale(np.append(scores, NEUTRAL), shares), 1.0, np.array([0.0, 0.0]))
    def measured(lexicon: Lexicon) -> dict[str, np.ndarray]:
        scored = score_toxicity(texts, lexicon).join(F.broadcast(sample), "doc_id").select("toxic", "best", "n_words", "evidence").toArrow()
        return {c: scored[c].to_numpy().astype(float) for c in scored.column_names}

    if not n_bad or not n_good:
        return lexicon
    first = measured(lexicon)
    harmless = first["toxic"] == 0
    law = (np.maximum(1, first["n_words"]) * np.exp(-lexicon.scale * first["best"]))[harmless].sum()
    lexicon = lexicon._replace(size=float(harmless.sum() / law))
    second = measured(lexicon)
    return lexicon._replace(curve=_logistic(second["evidence"], second["toxic"] != 0))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every text (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row: ``doc_id``, ``score`` (0 to 1, the probability of
    being toxic), the ``evidence`` it rests on, ``best`` passage's score, ``n_words`` and the significant
    ``passages`` in words, end exclusive. Null and empty texts hold no passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _score(shared), f"doc_id long, score double, evidence double, best double, n_words long, passages {PASSAGES}")
