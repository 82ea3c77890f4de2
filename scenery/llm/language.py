"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of four-letter sequences,
counted over all labelled texts. A text has the language whose model needs the
fewest nats per character. Texts are lower-cased; whatever stands between
letters counts as one gap. Letter sequences are packed into integers, 16 bits a
letter, so that a model is a few sorted arrays, searched by bisection.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from scenery.llm.graph import stored
from scenery.llm.words import BASE, chunks

ORDER = 4
BITS = 16
#: Ranks of quantiles are right to one in so many texts.
ACCURACY = 100_000
#: Letters from which on a text's cost is as steady as it gets.
FULL_LENGTH = 400
UNKNOWN = "und"
RESULTS = {"lang_pred": StringType(), "score": DoubleType(), "nats": DoubleType(), "n_letters": LongType(), "rejected": BooleanType()}
_TABLE_BITS = 19


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point, the 16-bit code of its lower-case letter, or 0. The rare
    letters beyond 16 bits share the 6,400 codes that stand for no character."""
    out = np.zeros(sys.maxunicode + 1, np.uint16)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            low = ord(c.lower()[0])
            out[i] = low if low < 1 << 16 else 0xE000 + low % 6400
    return out


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed letter sequences that end at each letter or gap of each text, and
    the bounds by text. The newest letter is in the low bits."""
    texts = texts.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    after = np.zeros(len(letter) + 1, bool)
    after[1:] = letter > 0
    after[offsets] = False
    keep = np.flatnonzero((letter > 0) | after[:-1])
    bounds = np.searchsorted(keep, offsets)
    at = np.arange(len(keep)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(bounds)) * (ORDER - 1)
    line = np.zeros(len(keep) + (ORDER - 1) * (len(texts) + 1), np.uint64)
    line[at] = letter[keep]
    packed = line[at]
    for back in range(1, ORDER):
        packed |= line[at - back] << np.uint64(BITS * back)
    return packed, bounds


def _count(batches):
    """Counts of sequences by language, summed within the task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows(lang):
        codes, counts = totals.pop(lang)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "code", "n"])

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for row, texts in chunks(batch.column("text")):
            packed, bounds = sequences(texts)
            names = langs[row:row + len(texts)]
            for lang in set(names):
                own = np.repeat([x == lang for x in names], np.diff(bounds))
                codes, counts = np.unique(packed[own], return_counts=True)
                if lang in totals:
                    old, n = totals[lang]
                    codes, at = np.unique(np.concatenate([old, codes]), return_inverse=True)
                    counts = np.bincount(at, np.concatenate([n, counts]), len(codes)).astype(np.int64)
                totals[lang] = codes, counts
                if len(codes) > 1_000_000:
                    yield rows(lang)
    for lang in list(totals):
        yield rows(lang)


class Level(NamedTuple):
    """One order of a model: sequences with their discounted probabilities, and
    contexts with the weight that goes to the next lower order."""

    codes: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted sequences, each once, with their counts."""
    codes, at = np.unique(codes.astype(np.uint64), return_inverse=True)
    return codes, np.bincount(at, counts, len(codes))


def _levels(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Kneser-Ney levels, highest order first. Lower orders count in how many
    different contexts a sequence was seen, not how often."""
    out = []
    for order in range(ORDER, 0, -1):
        contexts, first, kinds = np.unique(codes >> np.uint64(BITS), return_index=True, return_counts=True)
        total = np.add.reduceat(counts, first) if len(first) else counts
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        out.append(Level(codes, (counts - discount) / np.repeat(total, kinds), contexts, discount * kinds / total))
        codes, counts = np.unique(codes & np.uint64((1 << BITS * (order - 1)) - 1), return_counts=True)
    return out


def _found(sorted_values: np.ndarray, wanted: np.ndarray, results: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(sorted_values):
        return np.full(len(wanted), otherwise)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, results[at], otherwise)


class Models(NamedTuple):
    """Language models, and the calibration of rejection by language: usual nats
    per character, and the largest excess that a text of the language has."""

    langs: list[str]
    levels: list[list[Level]]
    usual: np.ndarray
    excess: np.ndarray

    def nats(self, codes: np.ndarray) -> np.ndarray:
        """Cost of each sequence's last letter in every language."""
        out = np.empty((len(codes), len(self.langs)), np.float32)
        for k, levels in enumerate(self.levels):
            p = np.full(len(codes), 2.0 ** -BITS)
            for order, level in enumerate(reversed(levels), 1):
                part = codes & np.uint64((1 << BITS * order) - 1)
                p = _found(level.codes, part, level.share, 0.0) + p * _found(level.contexts, part >> np.uint64(BITS), level.rest, 1.0)
            out[:, k] = -np.log(p)
        return out


def _excess(cost, length, usual):
    """How far a text's cost lies above the usual, in units that short texts
    exceed as rarely as long ones."""
    return (cost - usual) * np.sqrt(np.minimum(length, FULL_LENGTH))


def _identify(shared):
    """Score texts; costs of sequences that come up again are remembered."""
    def run(batches):
        models = shared.value
        known = np.full(1 << _TABLE_BITS, np.uint64(1 << 63), np.uint64)
        costs = np.zeros((1 << _TABLE_BITS, len(models.langs)), np.float32)
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                packed, bounds = sequences(texts)
                slot = (packed * np.uint64(BASE)) >> np.uint64(64 - _TABLE_BITS)
                new = np.flatnonzero(known[slot] != packed)
                each = costs[slot]
                if len(new):
                    codes, at = np.unique(packed[new], return_inverse=True)
                    nats = models.nats(codes)
                    each[new] = nats[at]
                    slot = (codes * np.uint64(BASE)) >> np.uint64(64 - _TABLE_BITS)
                    slot, kept = np.unique(slot, return_index=True)
                    known[slot], costs[slot] = codes[kept], nats[kept]
                langs, scores, rejected, lengths, nats_out = [], [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    lengths.append(int(b - a))
                    if a == b or not models.langs:
                        langs.append(UNKNOWN), scores.append(0.0), rejected.append(bool(a == b)), nats_out.append(None)
                        continue
                    cost = each[a:b].sum(axis=0, dtype=np.float64) / (b - a)
                    best = int(cost.argmin())
                    langs.append(models.langs[best])
                    scores.append(float(1 / np.exp((cost[best] - cost) * min(b - a, 50)).sum()))
                    nats_out.append(float(cost[best]))
                    rejected.append(bool(_excess(cost[best], b - a, models.usual[best]) > models.excess[best]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, len(texts)), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(nats_out, pa.float64()), pa.array(lengths, pa.int64()), pa.array(rejected, pa.bool_())],
                    ["row", "lang_pred", "score", "nats", "n_letters", "rejected"])
    return run


def train_languages(labelled: DataFrame) -> Models:
    """Fit a model to each ``lang`` of ``labelled`` (``text``, ``lang``); rows with
    a null are left out. All texts and all their sequences count, so a model grows
    with the number of different sequences in the language.

    Rejection is calibrated on all texts as well, by models that have not seen them: the
    texts are halved by a hash, and each half is scored with what the other one teaches.
    A language that shows no unseen text of its own this way rejects nothing.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("string")
    labelled = (labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
                .where("text is not null and lang is not null").withColumn("half", half))
    counts = stored(labelled.select("text", F.concat("half", "lang").alias("lang")).mapInArrow(_count, "lang string, code long, n long")
                    .groupBy(F.substring("lang", 1, 1).alias("half"), F.expr("substring(lang, 2)").alias("lang"), "code").agg(F.sum("n").alias("n")))
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    models = {which: Models(langs, [], np.zeros(len(langs)), np.full(len(langs), np.inf)) for which in ("0", "1", "")}
    for lang in langs:
        every = counts.where(F.col("lang") == lang).select("half", "code", "n").toArrow()
        halves, codes, n = (every[c].to_numpy() for c in every.column_names)
        for which, model in models.items():
            own = halves == which if which else np.ones(len(codes), bool)
            model.levels.append(_levels(*_summed(codes[own], n[own])))
    if langs:
        # Dealt out anew, so that storing the scores does not repeat the scoring.
        unseen = reduce(DataFrame.unionByName, (identify_languages(labelled.where(F.col("half") == which), models[other], ["lang"])
                                                for which, other in ("01", "10")))
        scored = stored(unseen.where("n_letters > 0 and lang = lang_pred").select("lang", "nats", "n_letters").repartition("nats", "n_letters"))
        usual = scored.groupBy("lang").agg(F.percentile_approx("nats", 0.5, ACCURACY).alias("usual"))
        excess = (F.col("nats") - F.col("usual")) * F.sqrt(F.least("n_letters", F.lit(FULL_LENGTH)))
        limits = (scored.join(F.broadcast(usual), "lang").groupBy("lang")
                  .agg(F.first("usual").alias("usual"), F.percentile_approx(excess, 0.999, ACCURACY).alias("excess")))
        for limit in limits.collect():
            k = langs.index(limit.lang)
            models[""].usual[k], models[""].excess[k] = limit.usual, 1.5 * max(1.0, limit.excess)
    return models[""]


def identify_languages(docs: DataFrame, models: Models, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Find the language of each ``text`` of ``docs``.

    Returns one row per row: the ``carry`` columns, ``lang_pred``, ``score`` (0 to
    1, how clearly this language is ahead), ``nats`` per character, ``n_letters``
    (letters and gaps) and ``rejected``: the text is less like the language than
    its texts ever are. These names replace carried columns. Texts that are null or
    without letters are ``und`` with score 0, rejected. Without any model, all texts
    are ``und`` with score 0, but only those two kinds are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = F.struct(*[c for c in carry if c not in RESULTS]).alias("row")
    rows = docs.select(kept, F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"]])
    for name, kind in RESULTS.items():
        schema.add(name, kind)
    return rows.mapInArrow(_identify(shared), schema).select("row.*", *RESULTS)
