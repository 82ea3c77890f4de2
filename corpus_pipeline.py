"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenery.llm.graph import stored
from scenery.llm.language import identify_languages, train_languages
from scenery.llm.leaks import find_leaks
from scenery.llm.mixing import cycled_weights, mix_sources
from scenery.llm.repeats import remove_repeated_lines
from scenery.llm.similar import similar_documents, split_by_ids
from scenery.session import run_dir
from scenery.sources.tables import read_table


# Operators name columns of their own. A stage therefore hands them a document's other
# columns in one column, ``document``, and they come back unchanged.

def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages; name missing languages."""
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = identify_languages(rows, train_languages(docs), ["document"]).where(~F.col("rejected"))
    named = F.col("document").withField("lang", F.coalesce("document.lang", "lang_pred"))
    return found.select(named.alias("document")).select("document.*")


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that stood in the corpus before, and documents of which
    nothing is left."""
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    kept = remove_repeated_lines(rows, carry=["document"]).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and of equal rows one. Texts that
    share a ``doc_id`` are documents of their own."""
    version = F.xxhash64("doc_id", "text")
    copies = stored(similar_documents(docs.select(version.alias("doc_id"), "text", F.col("doc_id").alias("original")), original="original")
                    .where("doc_id <> component_id").select(F.col("doc_id").alias("copy")))
    repeated = docs.groupBy(version.alias("copy")).agg(F.count("*").alias("n")).where("n > 1").select("copy")
    # Most documents are neither, and pass without being moved.
    some, others = split_by_ids(docs, version, stored(copies.unionByName(repeated)))
    some = some.join(copies, version == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])
    return others.unionByName(some)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    clean = find_leaks(rows, read_table(spark, folder, "benchmark")).where(F.size("matches") == 0)
    return clean.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, and how many words of each (``taken``)."""
    docs = docs.drop("taken")
    version = F.xxhash64("doc_id", "text").alias("version")
    taken = (mix_sources(docs.select("doc_id", "text", "source", version), cycled_weights(docs), carry=["version"])
             .where("taken > 0").select(F.col("doc_id").alias("of"), "version", "taken"))
    rows = docs.select(version, F.struct(*docs.columns).alias("document"))
    return (rows.join(taken, (rows["version"] == taken["version"]) & F.col("document.doc_id").eqNullSafe(F.col("of")))
            .select("document.*", "taken"))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near-duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
