"""Loading raw scene blocks into the clean block store.

Bad rows (no payload, or a payload whose length disagrees with the declared
shape) are quarantined with a reason and never stored. Good rows are merged
by ``(scene_id, block_index)``: the latest ``ingested_at`` wins, ties going
to the smallest payload, so a late re-delivery replaces an older block
whatever order loads arrive in. The store is partitioned by scene and by a
range of block indices, so a merge into a large scene rewrites only the
ranges it touches (a few tens of megabytes each), however long the scene.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.operators.rasters import BLOCK_COLS, declared_size, is_good
from scenery.session import run_dir
from scenery.sources import upsert as U
from scenery.sources.tables import read_table

KEYS = ["scene_id", "block_index"]
# Blocks per stored range of a scene (about 50 MB of 64x64 RGB blocks).
RANGE = 4096

STORE_SCHEMA = T.StructType([
    T.StructField("block_index", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("scene_id", T.StringType()),
    T.StructField("block_range", T.IntegerType()),
])


def block_order():
    """Smallest wins: latest ``ingested_at`` first, then smallest payload."""
    return F.struct((-F.unix_micros("ingested_at")).alias("t"), F.col("data").alias("d"))


def quarantine_reason():
    expected = declared_size()
    return (F.when(F.col("data").isNull(), "null data")
            .when(expected.isNull() | (F.length("data") != expected),
                  F.concat(F.lit("payload of "), F.length("data").cast("string"), F.lit(" bytes, expected "),
                           F.coalesce(expected.cast("string"), F.lit("more than can be stored")))))


def load_blocks(raw: DataFrame, store: str, batch_id: int | None = None) -> None:
    """Quarantine bad rows and merge good ones into the store at ``store``."""
    raw = raw.select(*BLOCK_COLS)
    bad = raw.where(~F.coalesce(is_good(), F.lit(False))).withColumn("reason", quarantine_reason())
    if batch_id is not None:
        bad = bad.withColumn("batch_id", F.lit(batch_id).cast("long"))
    bad.write.mode("append").parquet(f"{store}/quarantine")
    # Exact repeats need no separate pass: the keyed merge keeps one row per key.
    good = raw.where(is_good()).withColumn("block_range", (F.col("block_index") / RANGE).cast("int"))
    U.upsert(good, f"{store}/blocks", KEYS, block_order(), pick="min",
             partition_cols=("scene_id", "block_range"), buckets=None, schema=STORE_SCHEMA)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return U.read_merged(spark, f"{store}/blocks", STORE_SCHEMA).select(*BLOCK_COLS)


def ingest_scene_blocks(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the raw blocks into a clean store (merging into what it holds)
    and read the store back."""
    store = store or run_dir(spark, "block-store")
    load_blocks(read_table(spark, folder, "scene_blocks"), store)
    return read_store(spark, store)
