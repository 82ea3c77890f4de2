"""The corpus pipeline on a small invented corpus."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, scratch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["ka", "to", "mi", "re", "su"], k=rng.randint(1, 4)))
    text = lambda lines=4: "\n".join(" ".join(word() for _ in range(15)) for _ in range(lines))
    item = " ".join(word() for _ in range(30))
    rows = {i: text() for i in range(200)}
    rows[300] = rows[7]                                   # a copy: its lines stood before
    rows[301] = rows[8].replace("\n", " ")                # a near-duplicate without its lines
    rows[302] = f"{text(1)} {item} {text(1)}"             # holds a benchmark item
    rows[303], rows[304] = None, "1 2 3"                  # no language
    docs = spark.createDataFrame([(i, t, "aa", f"s{i % 3}", len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r.doc_id for r in docs.collect()} == set(range(200))
    mix = corpus_pipeline.run(spark, scratch).collect()
    assert 0 < len(mix) <= 200 and all(r.taken > 0 for r in mix)


def test_rows_without_id_and_repeated_ids(spark, scratch):
    text = lambda name: " ".join(f"{name}{k}" for k in range(20))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (1, text("d")), (2, text("e"))]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.mixed(spark, corpus_pipeline.one_of_each(spark, docs, scratch), scratch).collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})


def test_near_copies_go_by_row_and_other_columns_stay(spark, scratch):
    """A reused ``doc_id``, and columns named like those that the operators add."""
    rng = random.Random(7)
    line = lambda: " ".join("".join(rng.choices(["ka", "to", "mi", "re", "su"], k=rng.randint(1, 4))) for _ in range(20))
    rows = {i: line() for i in range(40)}
    extra = ["score", "nats", "n_letters", "rejected", "lang_pred", "n_lines", "n_removed", "matches", "version", "document", "size"]
    rows = [*rows.items(), (7, rows[3]), (90, rows[5])]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t), *[f"{c}{i}" for c in extra]) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    spark.createDataFrame([(1, line())], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    one = corpus_pipeline.one_of_each(spark, docs, scratch).collect()
    assert sorted(r.text for r in one) == sorted({t for _, t in rows})
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        got = docs.collect()
        assert docs.columns[:5 + len(extra)] == ["doc_id", "text", "lang", "source", "n_chars", *extra] and got, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in got for c in extra), name


def test_documents_without_copies_are_not_moved(spark):
    words = "concat_ws(' ', transform(sequence(1, 30), i -> concat('w', (id % 59) * 100 + i))) as text"
    docs = spark.range(0, 60, numPartitions=6).selectExpr("id as doc_id", words)     # 0 and 59 are copies
    place = lambda rows: {r.doc_id: r.place for r in rows.select("doc_id", F.spark_partition_id().alias("place")).collect()}
    before, after = place(docs), place(corpus_pipeline.one_of_each(spark, docs, ""))
    assert len(after) == 59 and all(after[i] == before[i] for i in range(1, 59))


def test_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
