"""Similarity join of documents on word shingles by a token-group matrix.

Two documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles is at least 0.8. All links count, but the result names only
what they connect, so a group of n copies never makes n * n pairs:

1. Documents are partitioned into groups of similar ones: equal sets first,
   then documents that share min-hashes with the first document of a bucket and
   are really similar to it.
2. The matrix holds, for each group, the union of its members' rarest shingles.
   Of two sets with a Jaccard similarity of t, one of the rarest
   ``n - ceil(t * n) + 1`` shingles of each is also among those of the other.
   A document's overlap with a group without any of its own rarest shingles is
   therefore too small, whoever the members are.
3. Only groups that pass this bound are opened: the document is compared with
   the members that share such a shingle, have a fitting size and do not differ
   too much in the parities of their shingles' bits, which never overstate how
   many shingles two sets do not share. Large sets fill these few bits, so their
   pairs are tested on more bits before any text is moved.

Null, empty and blank texts have an empty set and are linked with nothing.
Texts of fewer than five words count as one shingle. A ``doc_id`` with several
texts is one document with the links of all of them. Rows without ``doc_id`` are
documents too, one for each different text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenery.llm.graph import components, stored
from scenery.llm.words import chunks, gram_hashes, mix, split_words, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: Min-hashes of a document, taken in pairs as keys of buckets.
MINHASHES = 8
#: Counters (a power of two) that estimate in how many documents a shingle is.
COUNTER_BITS = 20
#: Words of 64 bits that hold a set's parities, a lower bound of how two sets differ.
PARITY_WORDS = 16
#: Hot groups are spread over so many tasks when something is joined to them.
SALTS = 32


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    words = split_words(column)
    hashes = word_hashes(words, lower=True)
    grams, bounds = gram_hashes(hashes, words.first, size)
    for i in range(len(column)):
        a, b = words.first[i], words.first[i + 1]
        if b - a >= size:
            yield np.unique(grams[bounds[i]:bounds[i + 1]])
        elif b > a:
            short = hashes[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)
            yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _describe(size: int):
    """Per document: set size, a hash of the set, min-hash bucket keys, and for each
    of some bits whether an odd number of shingles falls on it."""
    factors = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            n, whole, keys, odd = [], [], [], []
            for _, texts in chunks(batch.column("text")):
                for s in shingle_sets(texts, size):
                    n.append(len(s))
                    whole.append(int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
                    falls = np.bincount((s & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
                    odd.append(np.packbits(falls.astype(np.uint8) & 1).view(np.int64))
                    if len(s):
                        low = np.array([(s * f).min() for f in factors])
                        keys.append(mix(low[::2] * np.uint64(3) + low[1::2]).astype(np.int64))
                    else:
                        keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("name"), batch.column("rank"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(whole, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
                ["name", "rank", "doc_id", "n", "whole", "keys", "odd"])
    return run


def _count(size: int):
    """Per task: how many documents have a shingle that falls on each counter."""
    def run(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                sets = list(shingle_sets(texts, size))
                total += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                     minlength=len(total))
        for i, part in enumerate(np.split(total, 256)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.astype(np.int32)], pa.list_(pa.int32()))],
                                             ["part", "counts"])
    return run


def _sum_counts(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            counts = counts.values.to_numpy().astype(np.int64)
            total[i] = total.get(i, 0) + counts
    for i, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([counts], pa.list_(pa.int64()))],
                                         ["part", "counts"])


def _rarest(size: int, percent: int, ranks):
    """Rows of each document's rarest shingles, enough to meet any similar one."""
    def run(batches):
        rank = ranks.value
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                tokens, counts = [], []
                for s in shingle_sets(texts, size):
                    keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    order = (rank[s >> np.uint64(64 - COUNTER_BITS)] << np.uint64(40)) | (s & np.uint64((1 << 40) - 1))
                    tokens.append(s[np.argpartition(order, keep - 1)[:keep]] if keep < len(s) else s)
                    counts.append(len(tokens[-1]))
                of = np.repeat(np.arange(row, row + len(texts)), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).astype(np.int64)), batch.column("doc_id").take(pa.array(of))], ["token", "doc_id"])
    return run


def _parities(size: int):
    """Like ``odd`` of :func:`_describe`, but on more bits than a set has shingles (a
    power of two), so that large sets fill them no more than small ones."""
    def run(batches):
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                n, odd = [], []
                for s in shingle_sets(texts, size):
                    bits = max(64 * PARITY_WORDS, 1 << len(s).bit_length())
                    falls = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
                    n.append(len(s))
                    odd.append(np.packbits(falls.astype(np.uint8) & 1).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(n, pa.int64()), pa.array(odd, pa.binary())], ["doc_id", "n", "odd"])
    return run


def _not_too_different(percent: int):
    """Keep the pairs whose parities allow the threshold."""
    def run(batches):
        for batch in batches:
            keep = []
            for n, *odd in zip(*(batch.column(c).to_pylist() for c in ("n", "odd_a", "odd_b"))):
                one, other = sorted((np.frombuffer(o, np.uint8) for o in odd), key=len)
                while len(other) > len(one):  # parities on half as many bits
                    other = np.bitwise_xor(*np.split(other, 2))
                keep.append(int(np.unpackbits(one ^ other).sum()) * (100 + percent) <= (100 - percent) * n)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _similar(size: int, percent: int):
    """Keep the pairs whose exact Jaccard similarity reaches the threshold."""
    def run(batches):
        for batch in batches:
            keep, last, other = [], None, None
            for row, texts in chunks(batch.column("text_a")):
                others = batch.column("text_b").slice(row, len(texts))
                for i, one in enumerate(shingle_sets(texts, size)):
                    if (now := others[i].as_py()) != last or other is None:
                        last, other = now, next(shingle_sets(next(chunks(others.slice(i, 1)))[1], size))
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def split_by_ids(rows: DataFrame, key: Column, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` is in the only column of ``ids``, with a few others, and the
    remaining rows. Every task gets the numbers that the ids fall on, of which there are
    ``1 << COUNTER_BITS`` at most, so that no row is moved to be sorted out."""
    number = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << COUNTER_BITS)).cast("int")
    numbers = F.broadcast(ids.toDF("id").select(number("id").alias("number")).distinct())
    found = number(key) == numbers["number"]
    return rows.join(numbers, found, "left_semi"), rows.join(numbers, found, "left_anti")


def _named(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Texts of the documents in ``pairs``, and a few others."""
    return split_by_ids(texts, F.col("doc_id"), pairs.select(F.explode(F.array("a", "b"))))[0]


def _possible(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` without those that differ too much in the parities of
    their shingles. These take a fiftieth of the texts' space, so that whole texts are
    moved for pairs that are similar or nearly so."""
    pairs = stored(pairs)
    odd = stored(_named(texts, pairs).select("doc_id", "text").mapInArrow(_parities(size), "doc_id long, n long, odd binary").dropDuplicates(["doc_id"]))
    a = odd.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("odd").alias("odd_a"))
    b = odd.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("odd").alias("odd_b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "odd_a", "odd_b")
    return both.mapInArrow(_not_too_different(percent), "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` that are linked, by their whole texts."""
    pairs = stored(pairs)
    texts = _named(texts, pairs)
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(_similar(size, percent), "a long, b long")


def _with_first(rows: DataFrame, keys: list[str], first: Column) -> DataFrame:
    """Add the aggregate ``first`` of the rows with the same keys, for keys that
    several documents have; rows of other keys drop out. A hot key's rows are spread
    over many tasks."""
    groups = (rows.groupBy(*keys).agg(first.alias("first"), F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
              .where("lo < hi").drop("lo", "hi")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(groups, [*keys, "salt"]).drop("salt")


def _shared(rows: DataFrame, by: str) -> DataFrame:
    """Rows of shingles that are in several documents or groups."""
    alike = Window.partitionBy("token")
    return rows.withColumns({"lo": F.min(by).over(alike), "hi": F.max(by).over(alike)}).where("lo < hi").drop("lo", "hi")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                      original: str = "doc_id") -> DataFrame:
    """Group documents by links of at least ``percent`` Jaccard similarity.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per ``doc_id``: ``n_shingles``, the size of its shingle set (the
    largest, if it has several texts), and ``component_id``, the smallest ``doc_id``
    that links reach from it. Rows without ``doc_id`` give one row per different
    text; their ``component_id`` is null if links reach no ``doc_id``.

    Of documents that look alike, the one with the smallest ``original`` (long) is
    compared with the others first. Altered copies resemble their original more than
    each other, so fewer pairs are opened if it comes first; the result is the same.
    """
    spark = docs.sparkSession
    # Within this function, ``doc_id`` tells texts apart, and ``name`` is the given id.
    docs = docs.select(F.col("doc_id").cast("long").alias("name"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col(original).cast("long"), F.lit((1 << 63) - 1)).alias("rank"))
    docs = docs.withColumn("doc_id", F.xxhash64("name", "text"))
    about = stored(docs.mapInArrow(_describe(shingle_words), "name long, rank long, doc_id long, n long, whole long, keys array<long>, odd array<long>"))

    # 1. Groups: equal sets, then documents similar to the first of a bucket.
    full = about.where("n > 0")
    leader = F.min_by("doc_id", "rank")
    copies = stored(_with_first(full.select("doc_id", "rank", "n", "whole"), ["n", "whole"], leader).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b"))
    single = full.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    near = (_with_first(single.select("doc_id", "rank", F.posexplode("keys").alias("band", "key")), ["band", "key"], leader)
            .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b").distinct())
    near = stored(_verified(near, docs, shingle_words, percent))
    groups = components(near)

    # 2. The matrix of groups and their members' rarest shingles.
    parts = (docs.mapInArrow(_count(shingle_words), "part int, counts array<int>").repartition("part")
             .mapInArrow(_sum_counts, "part int, counts array<long>").collect())
    counts = np.zeros((256, (1 << COUNTER_BITS) // 256), np.uint64)
    for part in parts:
        counts[part["part"]] += np.array(part["counts"], np.uint64)
    ranks = spark.sparkContext.broadcast(np.minimum(counts.reshape(-1), np.uint64((1 << 24) - 1)))
    member = (single.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("doc_id", F.coalesce("component", "doc_id").alias("grp")))
    matrix = docs.mapInArrow(_rarest(shingle_words, percent, ranks), "token long, doc_id long")
    entries = stored(_shared(_shared(matrix, "doc_id").join(member, "doc_id"), "grp").join(single.select("doc_id", "n", "odd"), "doc_id"))

    # 3. Open the groups that a document's rarest shingles lead to.
    one, other = entries.alias("one"), entries.alias("other")
    differ = " + ".join(f"bit_count(one.odd[{i}] ^ other.odd[{i}])" for i in range(PARITY_WORDS))
    opened = (one.join(other, F.expr(f"one.token = other.token and one.grp < other.grp and 100 * one.n >= {percent} * other.n "
                                     f"and 100 * other.n >= {percent} * one.n "
                                     f"and ({differ}) * {100 + percent} <= {100 - percent} * (one.n + other.n)"))
              .select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct())
    across = _verified(_possible(opened, docs, shingle_words, percent), docs, shingle_words, percent)
    texts = about.select("name", "doc_id", "n").distinct()
    renamed = _with_first(texts.where("name is not null"), ["name"], F.min("doc_id")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    joined = stored(components(copies.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b")))
                               .unionByName(across).unionByName(renamed)))
    linked = texts.join(joined.withColumnRenamed("id", "doc_id"), "doc_id")
    linked = _with_first(linked, ["component"], F.min("name")).select("name", "doc_id", "n", F.col("first").alias("component_id"))
    alone = texts.join(joined.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").withColumn("component_id", F.col("name"))
    return (linked.unionByName(alone).groupBy("name", F.when(F.col("name").isNull(), F.col("doc_id")).alias("unnamed"))
            .agg(F.max("n").alias("n_shingles"), F.min("component_id").alias("component_id"))
            .select(F.col("name").alias("doc_id"), "n_shingles", "component_id"))
