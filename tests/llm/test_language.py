"""Language models: probabilities, held-out accuracy, odd texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scenery.llm.language import BITS, Models, _levels, identify_languages, sequences, train_languages

#: Invented languages: syllables that texts are made of.
SYLLABLES = {"aa": "ka to mi re su no ha".split(), "bb": "ber sch eng ung lich auf".split(), "cc": "éau que tion ment leç".split()}


def text(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randint(3, 80)), lang, 1.5) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    odd = [(1000, None), (1001, ""), (1002, "12 34 !?"), (1003, "zxqj wvkx jjqz " * 40), (1004, "KATOMI, Resuno-haka! " * 3000)]
    models = train_languages(docs.where("doc_id < 400"))
    held = identify_languages(docs.where("doc_id >= 400"), models, ["doc_id", "lang", "score"]).collect()
    assert len(held) == 200 and np.mean([r.lang == r.lang_pred for r in held]) > 0.98
    assert sum(r.rejected for r in held) <= 2 and all(0 <= r.score <= 1 for r in held)
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), models).collect()}
    assert [(got[i].lang_pred, got[i].rejected) for i in (1000, 1001, 1002)] == [("und", True)] * 3
    assert got[1003].rejected and got[1004].lang_pred == "aa" and not got[1004].rejected


def test_models_hold_every_sequence(spark):
    """A varied language: its rare sequences keep their part in the model."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöüß", k=40_000)) for _ in range(8)]
    models = train_languages(spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    found, counts = np.unique(sequences(pa.array(texts, pa.large_string()))[0], return_counts=True)
    assert len(found) > 250_000
    for got, expected in zip(models.levels[0], _levels(found, counts.astype(float)), strict=True):
        assert all(np.array_equal(a, b) for a, b in zip(got, expected, strict=True))


@pytest.mark.parametrize("known", [1, 3, 10])
def test_clean_texts_of_a_rare_language_stay(spark, known):
    """Limits come from texts that the models have not seen, however few there are."""
    rng = random.Random(known)
    rows = [(text(rng, "aa"), "aa") for _ in range(400)] + [(text(rng, "cc"), "cc") for _ in range(known)]
    models = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    clean = spark.createDataFrame([(i, text(rng, "cc")) for i in range(200)], "doc_id long, text string")
    got = identify_languages(clean, models).collect()
    assert all(r.lang_pred == "cc" for r in got) and sum(r.rejected for r in got) <= 2


def test_every_letter_counts(spark):
    """Letters of large scripts are told apart, those beyond 16 bits included."""
    rng = random.Random(5)
    scripts = {"zh": range(0x4E00, 0x4E40), "ja": range(0x4E40, 0x4E80), "ko": range(0xAC00, 0xAC40), "old": range(0x20000, 0x20040)}
    make = lambda lang: "".join(chr(rng.choice(scripts[lang])) for _ in range(60))
    rows = [(make(lang), lang) for lang in scripts for _ in range(40)]
    models = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = [(i, make(lang)) for i, lang in enumerate([*scripts] * 10)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new, "doc_id long, text string"), models).collect()}
    assert [got[i].lang_pred for i, _ in new] == [*scripts] * 10
    codes = sequences(pa.array([chr(c) for s in scripts.values() for c in s], pa.large_string()))[0]
    assert len(np.unique(codes)) == 4 * 64


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([(1, None, "en"), (2, "abc", None)], "doc_id long, text string, lang string")
    got = identify_languages(documents([(1, "abc"), (1, "abc")]), train_languages(none)).collect()
    assert [r.lang_pred for r in got] == ["und", "und"]
    got = identify_languages(documents([(1, "abc"), (2, None), (3, "1 2")]), train_languages(none)).collect()
    assert {r.doc_id: r.rejected for r in got} == {1: False, 2: True, 3: True}
    assert identify_languages(documents([]), train_languages(none)).count() == 0


def test_probabilities_sum_to_one():
    codes, bounds = sequences(pa.array(["abracadabra, abba cab", "", "a"], pa.large_string()))
    assert bounds.tolist() == [0, 20, 20, 21]
    found, counts = np.unique(codes, return_counts=True)
    models = Models(["x"], [_levels(found, counts.astype(float))], np.zeros(1), np.zeros(1))
    for context in (codes[5] >> np.uint64(BITS), np.uint64(12345)):
        every = (context << np.uint64(BITS)) | np.arange(1 << BITS, dtype=np.uint64)
        assert abs(np.exp(-models.nats(every).astype(float)).sum() - 1) < 1e-3
