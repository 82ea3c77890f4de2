"""Keyed merges into Parquet tables without a table format.

Rows are spread over hash buckets of their key (optionally under further
partition columns). A merge reads only the buckets its new rows fall in,
keeps one row per key by an ordering, and rewrites just those buckets with
dynamic partition overwrite. Merges are idempotent: replaying the same rows
(a retried micro-batch) leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16


def is_missing_table(e: Exception) -> bool:
    """True for the errors Spark raises when a table folder is absent or empty."""
    s = str(e)
    return "PATH_NOT_FOUND" in s or "UNABLE_TO_INFER_SCHEMA" in s


def bucket_of(keys, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_merged(spark, store: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(store)


def upsert(updates: DataFrame, store: str, keys, order: Column, pick: str = "max",
           partition_cols=(), buckets: int | None = BUCKETS, schema=None) -> None:
    """Merge ``updates`` into the table at ``store``.

    Per key the row whose ``order`` is greatest (``pick='max'``) or smallest
    (``pick='min'``) wins, whether it is new or stored. The folder layout is
    ``partition_cols`` then, unless ``buckets`` is None, a ``_bucket`` hash of
    the key. ``schema`` (data columns, then the partition columns) is used to
    read the store.
    """
    spark = updates.sparkSession
    parts = list(partition_cols)
    u = updates
    if buckets:
        parts.append("_bucket")
        u = u.withColumn("_bucket", bucket_of(keys, buckets))
    cols = u.columns
    try:
        old = read_merged(spark, store, schema).select(*cols)
        touched = u.select(*parts).distinct()
        merged = old.join(touched, parts, "left_semi").unionByName(u)
    except Exception as e:  # nothing stored yet
        if not is_missing_table(e):
            raise
        merged = u
    agg = F.max_by if pick == "max" else F.min_by
    best = (merged.withColumn("_order", order).groupBy(*keys)
            .agg(agg(F.struct(*[F.col(c) for c in cols]), F.col("_order")).alias("_r"))
            .select("_r.*"))
    # The merge reads files it is about to replace: materialise it first.
    best = best.checkpoint()
    (best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(store))
