"""PNG export of scene rasters, compressed in parallel strips.

A PNG's pixels are one zlib stream, but that stream may be split across many
IDAT chunks and built from independently compressed pieces: each strip of rows
is compressed on its own (raw deflate ending in a full flush), framed as an
IDAT chunk with its own CRC, and carries the Adler-32 of its raw bytes. The
final assembly only concatenates chunks and combines the checksums, so the
pixel work is spread over one task per strip and only compressed bytes are
gathered per scene (the result is one value per scene).
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.functions import kernels as K
from scenery.functions import png, tiff
from scenery.operators.rasters import CELL, _paste

ADLER_BASE = 65521

STRIP_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("brow", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("chunk", T.BinaryType()),
    T.StructField("adler", T.LongType()),
    T.StructField("raw_len", T.LongType()),
])


def adler32_combine(a1: int, a2: int, len2: int) -> int:
    """Adler-32 of a concatenation from the checksums of its two parts."""
    rem = len2 % ADLER_BASE
    s1 = a1 & 0xFFFF
    s2 = (rem * s1) % ADLER_BASE
    s1 += (a2 & 0xFFFF) + ADLER_BASE - 1
    s2 += ((a1 >> 16) & 0xFFFF) + ((a2 >> 16) & 0xFFFF) + ADLER_BASE - rem
    s1 %= ADLER_BASE
    s2 %= ADLER_BASE
    return s1 | (s2 << 16)


def _strip(pdf: pd.DataFrame, bands: int) -> np.ndarray:
    """``CELL`` rows of a scene, put together from the blocks that meet them."""
    r0 = pdf.iloc[0]
    y0 = int(r0.brow) * CELL
    strip = np.zeros((min(CELL, int(r0.H) - y0), int(r0.W), bands), np.uint8)
    for r in pdf.itertuples(index=False):
        if r.data is None:
            continue
        a = K.block_array(r.data, int(r.height), int(r.width), int(r.bands))
        _paste(strip, 0, y0, K.to_three_bands(a) if bands == 3 else a, int(r.x), int(r.y))
    return strip


def strips(raster: DataFrame, bands: int = 3) -> DataFrame:
    """Compressed IDAT pieces, one per strip of ``CELL`` rows of each scene.

    ``raster``: blocks with ``W, H`` (uncovered cells may be absent; they
    encode as 0). One shuffle on ``(scene_id, brow)``.
    """
    src = raster.select("scene_id", (raster["y"] / CELL).cast("int").alias("brow"), "W", "H",
                        "x", "y", "width", "height", "bands", "data")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        W, H, brow = int(r0.W), int(r0.H), int(r0.brow)
        strip = _strip(pdf, bands)
        h = len(strip)
        raw = np.concatenate([np.zeros((h, 1), np.uint8), strip.reshape(h, W * bands)], axis=1)
        raw = raw.tobytes()
        c = zlib.compressobj(6, zlib.DEFLATED, -15)
        body = c.compress(raw) + c.flush(zlib.Z_FULL_FLUSH)
        return pd.DataFrame([{"scene_id": r0.scene_id, "brow": brow, "W": W, "H": H,
                              "chunk": png.chunk(b"IDAT", body), "adler": zlib.adler32(raw),
                              "raw_len": len(raw)}], columns=[f.name for f in STRIP_SCHEMA.fields])

    return src.groupBy("scene_id", "brow").applyInPandas(run, STRIP_SCHEMA)


PNG_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])


def assemble(pieces: DataFrame, bands: int = 3) -> DataFrame:
    """Concatenate each scene's strips into one PNG file."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("brow")
        r0 = pdf.iloc[0]
        W, H = int(r0.W), int(r0.H)
        nrow = (H - 1) // CELL + 1
        if len(pdf) != nrow:
            raise ValueError(f"scene {r0.scene_id}: {len(pdf)} of {nrow} strips")
        adler = 1
        for a, n in zip(pdf["adler"], pdf["raw_len"]):
            adler = adler32_combine(adler, int(a), int(n))
        out = [png.header(W, H, bands), png.chunk(b"IDAT", b"\x78\x01")]
        out.extend(bytes(c) for c in pdf["chunk"])
        out.append(png.chunk(b"IDAT", b"\x03\x00" + adler.to_bytes(4, "big")))
        out.append(png.chunk(b"IEND", b""))
        return pd.DataFrame([{"scene_id": r0.scene_id, "width": W, "height": H,
                              "content": b"".join(out)}])

    return pieces.groupBy("scene_id").applyInPandas(run, PNG_SCHEMA)


def export_png(raster: DataFrame, ext: DataFrame, bands: int = 3) -> DataFrame:
    """One PNG per scene. Every strip of the grid is produced, even where no
    block covers it, by adding empty anchors for each block row."""
    anchors = ext.select("scene_id", F.explode(F.sequence(F.lit(0), F.expr(f"(H - 1) div {CELL}")))
                         .alias("brow"), "W", "H").select(
        "scene_id", "W", "H", F.lit(0).alias("x"), (F.col("brow") * CELL).cast("int").alias("y"),
        F.lit(0).alias("width"), F.lit(0).alias("height"), F.lit(bands).alias("bands"),
        F.lit(None).cast("binary").alias("data"))
    src = raster.select("scene_id", "W", "H", "x", "y", "width", "height", "bands", "data")
    return assemble(strips(src.unionByName(anchors), bands), bands)


def export_tiff(raster: DataFrame, geo: DataFrame) -> DataFrame:
    """One RGB TIFF per scene, with the tags that ``geo`` lists for it.

    ``raster``: blocks with ``W, H`` that cover their scenes. ``geo``: ``scene_id`` and
    ``geo``, an array of tag, type and little-endian value. Strips are packed by one task
    each; only packed bytes are gathered per scene. Returns ``scene_id``, ``content``.
    """
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        return pd.DataFrame([(r0.scene_id, r0.brow, r0.W, r0.H, zlib.compress(_strip(pdf, 3).tobytes()))],
                            columns=["scene_id", "brow", "W", "H", "strip"])

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("brow")
        r0 = pdf.iloc[0]
        tags = [(t["tag"], t["type"], bytes(t["value"])) for t in r0.geo]
        return pd.DataFrame([(r0.scene_id, tiff.encode(int(r0.W), int(r0.H), [bytes(s) for s in pdf["strip"]], CELL, tags))],
                            columns=["scene_id", "content"])

    packed = (raster.withColumn("brow", F.expr(f"y div {CELL}").cast("int"))
              .select("scene_id", "brow", "W", "H", "x", "y", "width", "height", "bands", "data").groupBy("scene_id", "brow")
              .applyInPandas(pack, "scene_id string, brow int, W int, H int, strip binary"))
    return packed.join(geo, "scene_id").groupBy("scene_id").applyInPandas(build, "scene_id string, content binary")


TILE_FILE_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("tile_index", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])


def tile_files(tiles: DataFrame) -> DataFrame:
    """Each three-band tile as a PNG named ``<scene_id>/tile_NNN.png``."""
    def run(it):
        for pdf in it:
            pdf["content"] = [png.encode(K.block_array(d, int(h), int(w), 3))
                              for d, h, w in zip(pdf["data"], pdf["height"], pdf["width"])]
            pdf["name"] = [f"{s}/tile_{i:03d}.png" for s, i in zip(pdf["scene_id"], pdf["tile_index"])]
            yield pdf[[f.name for f in TILE_FILE_SCHEMA.fields]]

    return tiles.select("scene_id", "tile_index", "x", "y", "width", "height", "data").mapInPandas(
        run, TILE_FILE_SCHEMA)
