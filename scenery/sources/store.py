"""The result store: scene blocks by date, scene and kind, plus run records.

Scenes are written as packed blocks partitioned by ``date``, ``scene_id`` and
``kind`` with dynamic partition overwrite: rewriting a scene on the same date
replaces only that scene's partition, and a rerun after a failure is
idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.sources.upsert import is_missing_table

STORED_BLOCK_SCHEMA = T.StructType([
    T.StructField("block_index", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("date", T.DateType()),
    T.StructField("scene_id", T.StringType()),
    T.StructField("kind", T.StringType()),
])


# Blocks of a scene that one task writes to one file.
RANGE = 4096

# Characters Spark escapes as %XX in partition folder names.
_ESCAPED = set(chr(c) for c in range(1, 32)) | set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def scene_path_col(store: str, date, scene_id, kind: str):
    """Column with the folder of one stored scene, escaped as Spark escapes it."""
    esc = F.replace(scene_id, F.lit("%"), F.lit("%25"))
    for ch in sorted(_ESCAPED - {"%"}, key=ord):
        esc = F.replace(esc, F.lit(ch), F.lit(f"%{ord(ch):02X}"))
    return F.concat(F.lit(f"{store}/scenes/date={date}/scene_id="), esc, F.lit(f"/kind={kind}"))


def write_scene_blocks(blocks: DataFrame, store: str, kind: str, date: dt.date, gathered: bool = False) -> None:
    """Write blocks (``scene_id, block_index, x, y, width, height, bands, data``).
    ``gathered``: the blocks of a scene are in few partitions already."""
    out = blocks.select("block_index", "x", "y", "width", "height", "bands", "data",
                        F.lit(date).alias("date"), "scene_id", F.lit(kind).alias("kind"))
    if not gathered:
        # A scene goes to one task per range of blocks: few files, and a large scene is
        # still written by many tasks.
        out = out.repartition("scene_id", F.expr(f"block_index div {RANGE}"))
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "scene_id", "kind").parquet(f"{store}/scenes"))


def read_scene_blocks(spark: SparkSession, store: str, dates: Iterable[dt.date]) -> DataFrame:
    """The blocks stored on the given dates. Folders of other dates are not even
    listed; a date without a folder has no rows."""
    days = ",".join(sorted({str(d) for d in dates}))
    try:
        if days:
            return (spark.read.schema(STORED_BLOCK_SCHEMA).option("basePath", f"{store}/scenes")
                    .parquet(f"{store}/scenes/date={{{days}}}"))
    except Exception as e:  # none of the dates has a folder
        if not is_missing_table(e):
            raise
    return spark.createDataFrame([], STORED_BLOCK_SCHEMA)


RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("original_path", T.StringType()),
    T.StructField("enhanced_path", T.StringType()),
    T.StructField("metadata_path", T.StringType()),
    T.StructField("original_shape", T.ArrayType(T.IntegerType())),
    T.StructField("enhanced_shape", T.ArrayType(T.IntegerType())),
    T.StructField("tile_size", T.IntegerType()),
    T.StructField("overlap", T.IntegerType()),
    T.StructField("num_tiles", T.IntegerType()),
    T.StructField("inference_time_sec", T.DoubleType()),
    T.StructField("total_time_sec", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("use_mock", T.BooleanType()),
    T.StructField("metrics", T.StructType([
        T.StructField("psnr_db", T.DoubleType()), T.StructField("ssim", T.DoubleType())])),
    T.StructField("processed_at_utc", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("local_fallback", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_tiles", T.ArrayType(T.IntegerType())),
])

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def records_path(store: str, date: dt.date) -> str:
    """The folder that holds the run records of one date."""
    return f"{store}/records/date={date}"


def write_run_records(records: DataFrame, store: str, date: dt.date) -> None:
    """Append run records as JSON Lines, null fields kept (every key present)."""
    (records.select(*[f.name for f in RUN_RECORD_SCHEMA.fields]).write.mode("append")
     .option("ignoreNullFields", "false").option("timestampFormat", TS_FORMAT)
     .json(records_path(store, date)))


def read_run_records(spark: SparkSession, store: str) -> DataFrame:
    """The current run record of every image: that of its last run.

    Records are read with their explicit schema (infinity reads back as infinity).
    """
    every = (spark.read.schema(RUN_RECORD_SCHEMA).option("timestampFormat", TS_FORMAT)
             .option("allowNonNumericNumbers", "true").json(f"{store}/records"))
    record = F.struct(*[f.name for f in RUN_RECORD_SCHEMA.fields])
    return every.groupBy("image_id").agg(F.max_by(record, F.coalesce(
        F.unix_micros("processed_at_utc"), F.lit(0))).alias("r")).select("r.*")
