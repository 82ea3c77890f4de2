"""Block-level operators: checks, inventory, conversions that need no shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.functions import kernels as K
from scenery.operators.rasters import BLOCK, grid_cells, in_slices, is_good, padded

#: Blocks that a worker converts before it hands them on.
SLICE = 256


def check_blocks(blocks: DataFrame) -> DataFrame:
    """Flag each stored row whose payload disagrees with its declared shape."""
    expected = F.col("width").cast("long") * F.col("height") * F.col("bands")
    actual = F.length("data").cast("long")
    ok = (F.col("data").isNotNull() & (actual == expected) & (F.col("width") > 0)
          & (F.col("height") > 0) & F.col("bands").isin(1, 3, 4))
    return blocks.select("scene_id", "block_index", "ingested_at",
                         expected.alias("expected_length"), actual.alias("actual_length"),
                         F.coalesce(ok, F.lit(False)).alias("ok"))


def inventory(blocks: DataFrame) -> DataFrame:
    """Per scene: extent and bands of good rows, expected and present blocks,
    bad, repeated and re-delivered rows.

    Two aggregation levels (per block, then per scene), both with partial
    aggregation, so a hot scene is reduced map-side.
    """
    good = is_good()
    # Rows are compared through an MD5 of the payload plus the other columns,
    # so counting distinct rows never shuffles payloads.
    whole_row = F.struct(*[F.md5(F.col(c)) if c == "data" else F.col(c) for c in blocks.columns])
    per_block = blocks.groupBy("scene_id", "block_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.sum(F.when(good, 0).otherwise(1)).alias("bad"),
        F.max(F.when(good, F.col("x") + F.col("width"))).alias("xe"),
        F.max(F.when(good, F.col("y") + F.col("height"))).alias("ye"),
        F.min(F.when(good, F.col("bands"))).alias("bmin"),
        F.max(F.when(good, F.col("bands"))).alias("bmax"),
        F.count_distinct(F.when(good, F.col("ingested_at"))).alias("n_times"),
    )
    per_scene = per_block.groupBy("scene_id").agg(
        F.max("xe").alias("width"), F.max("ye").alias("height"),
        F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"),
        F.sum(F.when(F.col("xe").isNotNull(), 1).otherwise(0)).alias("present_blocks"),
        F.sum("bad").alias("bad_rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.sum(F.when(F.col("n_times") > 1, 1).otherwise(0)).alias("redelivered_blocks"))
    grid = F.expr(f"cast(ceil(width / {BLOCK}) * ceil(height / {BLOCK}) as bigint)")
    return per_scene.select(
        "scene_id", F.col("width").cast("int"), F.col("height").cast("int"),
        F.when(F.col("bmin") == F.col("bmax"), F.col("bmin")).cast("int").alias("bands"),
        grid.alias("grid_blocks"), F.col("present_blocks").cast("long"),
        F.col("bad_rows").cast("long"), F.col("repeated_rows").cast("long"),
        F.col("redelivered_blocks").cast("long"))


def fill_missing(blocks: DataFrame, ext: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Chosen blocks plus zero blocks for grid cells that no block covers.

    Only block origins are shuffled to find the gaps; ``origins``
    (``scene_id, x, y``), when given, supplies them without touching the
    payloads. The zero payload is made by ``unhex(repeat('00', n))`` with the
    scene's stored band count.
    """
    src = origins if origins is not None else blocks
    have = src.select("scene_id", (F.col("y") / BLOCK).cast("int").alias("brow"),
                      (F.col("x") / BLOCK).cast("int").alias("bcol")).distinct()
    cells = grid_cells(ext).join(have, ["scene_id", "brow", "bcol"], "left_anti")
    zeros = cells.select(
        "scene_id", (F.col("brow") * F.expr(f"(W - 1) div {BLOCK} + 1") + F.col("bcol"))
        .cast("int").alias("block_index"),
        F.col("x").cast("int"), F.col("y").cast("int"), F.col("width").cast("int"),
        F.col("height").cast("int"), F.col("B").cast("int").alias("bands"),
        F.expr("unhex(repeat('00', width * height * B))").alias("data"),
        F.lit(None).cast("timestamp").alias("ingested_at"), "W", "H")
    return blocks.select(*zeros.columns).unionByName(zeros)


TENSOR_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("block_index", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("tensor", T.ArrayType(T.FloatType())),
    T.StructField("back", T.BinaryType()),
])


def to_tensor(a: np.ndarray) -> np.ndarray:
    """Interleaved uint8 ``(h, w, c)`` to band-major float32 ``(c, h, w)`` in [0, 1]."""
    return np.ascontiguousarray(a.transpose(2, 0, 1)).astype(np.float32) / np.float32(255.0)


def from_tensor(t: np.ndarray) -> np.ndarray:
    """Band-major float32 back to interleaved uint8: clamp to [0, 1], times 255, truncate."""
    v = np.clip(t, np.float32(0.0), np.float32(1.0)).astype(np.float32) * np.float32(255.0)
    return np.ascontiguousarray(v.astype(np.uint8).transpose(1, 2, 0))


def tensor_convert(blocks: DataFrame) -> DataFrame:
    """Each block as a model tensor and back to bytes (no shuffle)."""
    src = blocks.select("scene_id", "block_index", "width", "height", "bands", "data")

    def run(it):
        for pdf in in_slices(it, SLICE):
            rows = []
            for r in pdf.itertuples(index=False):
                a = K.block_array(r.data, int(r.height), int(r.width), int(r.bands))
                t = to_tensor(a)
                rows.append({"scene_id": r.scene_id, "block_index": int(r.block_index),
                             "shape": [int(r.bands), int(r.height), int(r.width)],
                             "tensor": t.ravel(), "back": from_tensor(t).tobytes()})
            yield pd.DataFrame(rows, columns=[f.name for f in TENSOR_SCHEMA.fields])

    return src.mapInPandas(run, TENSOR_SCHEMA)


DOWN_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def downscale_blocks(blocks: DataFrame) -> DataFrame:
    """Halve every block (with ``W, H``) by 2x2 averaging. Blocks start at even
    coordinates, so each 2x2 area lies inside one grid cell; a block that does not
    fill its cell is filled up with 0. Only a scene's odd last row or column is
    dropped. Narrow (no shuffle)."""
    src = blocks.select("scene_id", "x", "y", "width", "height", "bands", "data", "W", "H")

    def run(it):
        for pdf in in_slices(it, SLICE):
            rows = []
            for r in pdf.itertuples(index=False):
                a = K.block_array(r.data, int(r.height), int(r.width), int(r.bands))
                h, w = BLOCK - int(r.y) % BLOCK, BLOCK - int(r.x) % BLOCK
                d = K.downscale2(padded(a, min(h, int(r.H) - int(r.y)), min(w, int(r.W) - int(r.x))))
                if d.size == 0:
                    continue
                rows.append({"scene_id": r.scene_id, "x": int(r.x) // 2, "y": int(r.y) // 2,
                             "width": d.shape[1], "height": d.shape[0], "bands": int(r.bands),
                             "data": d.tobytes()})
            yield pd.DataFrame(rows, columns=[f.name for f in DOWN_SCHEMA.fields])

    return src.mapInPandas(run, DOWN_SCHEMA)
