"""Reading the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenery.session import prepare

TABLES = (
    "scene_blocks", "image_files", "jobs", "job_events", "product_manifests",
    "product_objects", "amplitudes", "aois", "io_log",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

