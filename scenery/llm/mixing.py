"""Mixing the sources of a corpus to target weights.

Every document gets a random but fixed place in its source's order, by a hash of
its id. A running sum of sizes along this order tells where the source's budget
ends: documents before the cut are taken whole, the one on it in part. A budget
above the source's size starts the order over. The running sum is taken within
slices of the hash range, then shifted by the sizes of the slices before, so no
task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenery.llm.graph import stored

#: Slices of each source's order; each is sorted and summed on its own.
SLICES = 1024


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources of ``docs``, in code point order with null last, the
    weights in turn. Returns ``(source, weight)``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place - 1, F.lit(len(weights))) + 1).cast("double").alias("weight"))


def _targets(sizes: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add each source's ``target``: its weight's part of ``share`` times all
    sizes, at most ``repeats`` times its own; what is above goes to the others.

    Sources reach their limit in the order of limit over weight, so the level
    at which the rest shares out what is left shows in that order.
    """
    limit = F.col("source_size") * repeats
    order = Window.orderBy(F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(float("inf")), "key")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = sizes.withColumns({
        "total": F.sum("source_size").over(everything) * share,
        "full": F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "weights": F.sum("weight").over(rest)})
    level = level.withColumn("level", F.when(F.col("weights") > 0, (F.col("total") - F.col("full")) / F.col("weights")))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.struct("full", "level"))
    return (level.withColumn("found", F.min(fits).over(everything)["level"])
            .withColumn("target", F.least(limit, F.coalesce(F.greatest("found", F.lit(0.0)) * F.col("weight"), limit)))
            .select("key", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: float = 2.0, seed: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """Choose how many words of each document a mix of sources takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` holds one
    ``(source, weight)`` per source, null included; sources without one weigh
    nothing. The mix has ``share`` times the words of ``docs``, and no source is
    taken more than ``repeats`` times. Returns one row per row of ``docs``:
    ``doc_id``, ``source``, ``size`` in words (0 for null and blank texts),
    ``source_size``, ``target`` of the source, ``taken``, with repeats, and the
    ``carry`` columns. The
    sum of ``taken`` over a source is its target, rounded. Equal ``seed`` and
    rows give equal results; repeated rows stand next to each other in the order,
    and texts that share a ``doc_id`` are ordered by a hash.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    place = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = stored(docs.select("doc_id", "source", key.alias("key"), place.alias("place"), F.xxhash64("text").alias("tie"),
                               F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"), *carry)
                   .withColumn("slice", F.pmod("place", F.lit(SLICES))))
    slices = sized.groupBy("key", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (slices.groupBy("key").agg(F.sum("slice_size").alias("source_size"))
             .join(weights.select(key.alias("key"), "weight"), "key", "left").fillna(0.0, ["weight"]))
    shifts = (slices.select("key", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("shift"))
              .join(_targets(sizes, share, repeats), "key"))
    order = Window.partitionBy("key", "slice").orderBy("place", "doc_id", "size", "tie").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - rounds * F.col("source_size") - (F.col("shift") + F.col("upto") - F.col("size"))
    return (sized.withColumn("upto", F.sum("size").over(order)).join(shifts, ["key", "slice"])
            .select("doc_id", "source", "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).alias("taken"), *carry))
