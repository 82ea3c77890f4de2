"""Jobs over the stored text tables: each reads whole tables from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenery.llm.alignment import align_tokens
from scenery.llm.language import identify_languages, train_languages
from scenery.llm.leaks import find_leaks
from scenery.llm.mixing import cycled_weights, mix_sources
from scenery.llm.packing import pack_documents
from scenery.llm.personal import BASE_KINDS, find_personal_data
from scenery.llm.repeats import remove_repeated_lines, remove_repeated_passages
from scenery.llm.similar import similar_documents
from scenery.llm.tokens import count_tokens
from scenery.llm.toxicity import score_toxicity, train_toxicity
from scenery.llm.vectors import near_vectors
from scenery.llm.whitening import whiten_vectors
from scenery.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that the
    corpus holds more than once, and the digest of the text without them."""
    return (remove_repeated_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that stood in the corpus before."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return similar_documents(read_table(spark, folder, "documents"))


def held_out(doc_id) -> Column:
    """Whether a document is kept out of training, to measure what was learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    models = train_languages(docs.where(~held_out("doc_id")))
    return identify_languages(docs, models).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "nats", "rejected")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes when sources weigh 3, 1 and 2 in turn."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, cycled_weights(docs))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in each document, all spans as text, and a digest
    of those that need no context."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.concat_ws(",", F.transform(of_kinds(*BASE_KINDS), text)).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", text)).alias("spans"), F.col("spans").alias("scored"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, train_toxicity(labels, docs))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.inline("matches"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return count_tokens(read_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up."""
    return align_tokens(read_table(spark, folder, "documents"))[0]


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' main components, each with a variance of 1."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
