"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector belongs to it if it points far enough its
way. Similar vectors share filters. Directions are pairs of short random codes, one
for each half of the (randomly rotated) vector: two small products and a sorted
search list all filters of a vector without trying every direction. Vectors that
share a filter are compared exactly, in double precision, block by block.

How far is enough is found by trial on random pairs that are just similar enough:
``RECALL`` of them must share a filter. Closer pairs are missed less often. The
number of directions grows with the number of vectors, so filters stay small; one
that a group of copies fills is compared in blocks of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.llm.graph import components, stored

COSINE = 0.93
RECALL = 0.995
#: Vectors that a filter is meant to hold, and that one block of it may hold.
FILTER_ROWS, BLOCK_ROWS = 256, 1000
SEED = 20


class Filters(NamedTuple):
    """A rotation, the codes of both halves, and the least product of members."""

    turn: np.ndarray
    first: np.ndarray
    second: np.ndarray
    least: float

    def products(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned, half = unit @ self.turn, len(self.turn) // 2
        return turned[:, :half] @ self.first.T, turned[:, half:] @ self.second.T

    def members(self, unit: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the filters that each vector belongs to."""
        out = []
        for one, two in zip(*self.products(unit)):
            order = np.argsort(-two)
            counts = np.searchsorted(-two[order], one - self.least, "right")
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            out.append(np.sort(np.repeat(np.arange(len(one)), counts) * len(two) + order[at]))
        return out


def make_filters(dimensions: int, codes: int, cosine: float = COSINE, recall: float = RECALL) -> Filters:
    """``codes * codes`` random directions, with the bound that gives the recall."""
    rng = np.random.default_rng(SEED)
    unit = lambda *shape: (x := rng.standard_normal(shape)) / np.linalg.norm(x, axis=1, keepdims=True)
    half = dimensions // 2
    filters = Filters(np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0],
                      unit(codes, half) if half else np.zeros((codes, 0)), unit(codes, dimensions - half), 0.0)
    one = unit(1000, dimensions)
    side = rng.standard_normal(one.shape)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    two = cosine * one + np.sqrt(1 - cosine**2) * side / np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    shared = [np.minimum(a[:, None] + b, c[:, None] + d).max() for a, b, c, d in zip(*filters.products(one), *filters.products(two))]
    return filters._replace(least=float(np.quantile(shared, 1 - recall)))


def _assign(shared: dict[int, Filters]):
    """The filters of each vector."""
    def run(batches):
        for rows in batches:
            for size, own in rows.groupby(rows["vector"].map(len)):
                unit = np.stack(own["vector"].to_numpy()).astype(np.float64)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pd.DataFrame({"vec_id": own["vec_id"], "grp": own["grp"], "filters": shared[size].members(unit)})
    return run


def _compare(cosine: float):
    """Links within one block of a filter: how many of each vector are not counted
    in an earlier filter, and the smallest id that links in the block reach."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        part, left, right = rows["part"].to_numpy(), key[2], key[3]
        linked = unit @ unit.T >= cosine
        if left != right:
            linked &= part[:, None] != part
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        linked, rows = linked[some][:, some], rows[some]
        ids, lists = rows["vec_id"].to_numpy(), rows["filters"].to_list()
        earlier = [x[x < key[1]] for x in lists]
        known, at = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]), return_inverse=True)
        has = np.zeros((len(ids), len(known)), np.float32)
        has[np.repeat(np.arange(len(ids)), [len(x) for x in earlier]), at] = 1
        count = (linked & (has @ has.T == 0)).sum(axis=1)
        low, before = ids.copy(), None
        while before is None or (low != before).any():
            before = low
            low = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        return pd.DataFrame({"vec_id": ids, "n": count, "low": low})
    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine reaches the threshold.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    ``vec_id``: ``n_links``, ``component_id`` (the smallest id that links reach) and
    ``kept``, whether that is the vector itself. Without links are: null labels;
    null, empty and zero vectors; vectors with null or non-finite parts; vectors of
    different lengths. Repeated rows count once; of different rows with one id, the
    smallest counts.
    """
    one = vectors.groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("vector"))).alias("v")).select("vec_id", "v.*")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = stored(one.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad)
                           & F.exists("vector", lambda x: x != 0))
                 .select("vec_id", F.xxhash64("label", F.size("vector")).alias("grp"), "vector"))
    sizes = fit.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.approx_count_distinct("grp").alias("groups")).collect()
    # A vector is in about ten filters, so this many directions fill them as meant.
    shared = {r.d: make_filters(r.d, max(4, int(np.ceil(np.sqrt(10 * r.n / r.groups / FILTER_ROWS)))), cosine) for r in sizes}
    member = stored(fit.mapInPandas(_assign(shared), "vec_id long, grp long, filters array<long>"))
    each = member.select("vec_id", "grp", F.explode("filters").alias("filter"))
    full = (each.groupBy("grp", "filter").count().where("count > 1")
            .select("grp", "filter", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts")))
    places = (each.join(full, ["grp", "filter"]).groupBy("vec_id").agg(F.collect_list(F.struct("filter", "parts")).alias("places")))
    part = F.pmod(F.xxhash64("vec_id", "filter"), F.col("parts")).cast("int")
    blocks = (fit.join(member.select("vec_id", "filters"), "vec_id").join(places, "vec_id")
              .select("vec_id", "grp", "vector", "filters", F.inline("places")).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("*", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")))
    links = stored(blocks.groupBy("grp", "filter", "left", "right").applyInPandas(_compare(cosine), "vec_id long, n long, low long"))
    reach = components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    return (one.select("vec_id").join(links.groupBy("vec_id").agg(F.sum("n").alias("n_links")), "vec_id", "left")
            .join(reach.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
