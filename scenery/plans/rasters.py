"""Raster jobs over stored scene blocks.

Each job reads ``scene_blocks`` from a folder, rebuilds scene rasters from
the latest good delivery of every block, and runs one operator. Rasters stay
packed until the last step; long-form results (one row per sample) are made
by a final vectorised explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenery.functions import grid as G
from scenery.functions import kernels as K
from scenery.operators import blocks as B
from scenery.operators import rasters as R
from scenery.sources.tables import read_table


def raw_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scene_blocks")


def scene_raster(spark: SparkSession, folder: str, latest: bool = True):
    """Chosen blocks with their scene extent attached, and the extents.

    The extent is that of the chosen blocks: another delivery may be wider or
    narrower. Both results rest on the same choice, whose shuffle Spark reuses,
    so payloads are read and moved once.
    """
    kept = R.chosen_blocks(raw_blocks(spark, folder), latest=latest)
    ext = R.extents(kept)
    return R.with_extent(kept, ext), ext


# -- checks and inventory ----------------------------------------------------

def check_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with its expected and actual payload length."""
    return B.check_blocks(raw_blocks(spark, folder))


def scene_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per scene: extent, bands, expected and present blocks, bad, repeated
    and re-delivered rows."""
    return B.inventory(raw_blocks(spark, folder))


# -- block conversions -------------------------------------------------------

def unpack_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored sample of the chosen blocks (bands as stored).

    Where two chosen blocks share pixels, the greater ``block_index`` wins.
    """
    return R.explode_samples(R.disjoint(R.chosen_blocks(raw_blocks(spark, folder))))


def crop(spark: SparkSession, folder: str, x0: int = 0, y0: int = 0, w: int = 256,
         h: int = 256) -> DataFrame:
    """Samples of every scene inside the window ``[x0, x0+w) x [y0, y0+h)``,
    with window-relative coordinates. Blocks of which no delivery meets the window
    are skipped before any payload moves."""
    if x0 < 0 or y0 < 0 or w <= 0 or h <= 0:
        raise ValueError("crop needs x0, y0 >= 0 and w, h > 0")
    # A delivery outside the window may replace one inside it, so the window test
    # on the stored rows only finds the blocks; the choice sees all deliveries.
    raw = raw_blocks(spark, folder)
    met = raw.where(
        (F.col("x") < x0 + w) & (F.col("x") + F.col("width") > x0)
        & (F.col("y") < y0 + h) & (F.col("y") + F.col("height") > y0)).select("scene_id", "block_index").distinct()
    kept = R.chosen_blocks(raw.join(met, ["scene_id", "block_index"], "left_semi"))
    return R.explode_samples(R.disjoint(kept), window=(x0, y0, w, h))


def tensor_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Each chosen block as band-major floats in [0, 1] and back to bytes."""
    return B.tensor_convert(R.chosen_blocks(raw_blocks(spark, folder)))


# -- tile grids --------------------------------------------------------------

def _all_row_extents(spark, folder):
    return R.extents(raw_blocks(spark, folder))


def tile_grid_clamped(spark: SparkSession, folder: str, tile_size: int = 512,
                      overlap: int = 32) -> DataFrame:
    """Clamped tile grid of every scene (extent over all stored rows)."""
    ext = _all_row_extents(spark, folder).withColumn("t", G.clamped_side("W", "H", tile_size))
    ext = ext.where(F.expr(G.clamped_valid("W", "t", overlap))
                    & F.expr(G.clamped_valid("H", "t", overlap)))
    g = (ext.withColumn("nx", G.clamped_count("W", "t", overlap))
         .withColumn("ny", G.clamped_count("H", "t", overlap))
         .withColumn("iy", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)))
         .withColumn("ix", F.explode(F.sequence(F.lit(0), F.col("nx") - 1))))
    return g.select(
        "scene_id", (F.col("iy") * F.col("nx") + F.col("ix")).cast("int").alias("tile_index"),
        G.clamped_start("ix", "W", "t", overlap).cast("int").alias("x"),
        G.clamped_start("iy", "H", "t", overlap).cast("int").alias("y"),
        F.col("t").cast("int").alias("width"), F.col("t").cast("int").alias("height"))


def tile_grid_ragged(spark: SparkSession, folder: str, tile_size: int = 512,
                     overlap: int = 32) -> DataFrame:
    """Ragged tile grid of every scene (extent over all stored rows)."""
    G.check_grid("ragged", tile_size, overlap)
    ext = _all_row_extents(spark, folder)
    g = (ext.withColumn("nx", G.ragged_count("W", tile_size, overlap))
         .withColumn("ny", G.ragged_count("H", tile_size, overlap))
         .withColumn("iy", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)))
         .withColumn("ix", F.explode(F.sequence(F.lit(0), F.col("nx") - 1))))
    return g.select(
        "scene_id", (F.col("iy") * F.col("nx") + F.col("ix")).cast("int").alias("tile_index"),
        G.ragged_start("ix", tile_size, overlap).cast("int").alias("x"),
        G.ragged_start("iy", tile_size, overlap).cast("int").alias("y"),
        G.ragged_side("ix", "W", tile_size, overlap).cast("int").alias("width"),
        G.ragged_side("iy", "H", tile_size, overlap).cast("int").alias("height"))


def split_tiles(spark: SparkSession, folder: str, grid: str = "clamped", tile_size: int = 512,
                overlap: int = 32) -> DataFrame:
    """Every scene sample copied into each tile that covers it."""
    raster, _ = scene_raster(spark, folder)
    tiles = R.assemble_tiles(raster, grid, tile_size, overlap)
    return R.explode_samples(tiles, keys=("scene_id", "tile_index"), bands_col=None)


def blend_weights(spark: SparkSession, folder: str, mode: str = "gaussian", ratio: float = 0.5,
                  tile_size: int = 512, overlap: int = 32) -> DataFrame:
    """Blending weight of every in-tile position, for each distinct tile shape
    of the clamped grids of the stored scenes. Pure column arithmetic."""
    ext = _all_row_extents(spark, folder).withColumn("t", G.clamped_side("W", "H", tile_size))
    ext = ext.where(F.expr(G.clamped_valid("W", "t", overlap))
                    & F.expr(G.clamped_valid("H", "t", overlap)))
    shapes = ext.select(F.col("t").cast("int").alias("height"),
                        F.col("t").cast("int").alias("width")).distinct()
    cells = (shapes.withColumn("ty", F.explode(F.sequence(F.lit(0), F.col("height") - 1)))
             .withColumn("tx", F.explode(F.sequence(F.lit(0), F.col("width") - 1))))
    if mode == "gaussian":
        sigma = F.lit(ratio) * F.least("height", "width")
        d2 = (F.pow(F.col("ty") - (F.col("height") - 1) / 2.0, 2)
              + F.pow(F.col("tx") - (F.col("width") - 1) / 2.0, 2))
        weight = F.greatest(F.exp(-d2 / (2 * sigma * sigma)), F.lit(K.WEIGHT_FLOOR))
    elif mode == "constant":
        weight = F.lit(1.0)
    else:
        raise ValueError(f"unknown weight mode {mode!r}")
    return cells.select(
        "height", "width", F.col("ty").cast("int"), F.col("tx").cast("int"),
        weight.alias("weight"),
        F.floor(F.lit(float(K.WEIGHT_SCALE)) * weight + 0.5).cast("long").alias("iweight"))


# -- filters -----------------------------------------------------------------

def enhance_classic(spark: SparkSession, folder: str, tile_size: int = 512,
                    overlap: int = 32) -> DataFrame:
    """Each clamped tile enhanced alone (median then unsharp), as samples."""
    raster, _ = scene_raster(spark, folder)
    tiles = R.assemble_tiles(raster, "clamped", tile_size, overlap, kernel=K.enhance_classic)
    return R.explode_samples(tiles, keys=("scene_id", "tile_index"), bands_col=None)


def _filtered(spark, folder, op, threshold=None, keep_data=True):
    raster, ext = scene_raster(spark, folder)
    return R.neighbourhood_filter(raster, ext, op, threshold=threshold, keep_data=keep_data)


def median_filter(spark: SparkSession, folder: str) -> DataFrame:
    """3x3 median of every scene raster (three bands, edges replicated)."""
    return R.explode_samples(_filtered(spark, folder, "median"), bands_col=None)


def unsharp_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Unsharp mask of every scene raster (three bands, edges replicated)."""
    return R.explode_samples(_filtered(spark, folder, "unsharp"), bands_col=None)


def psnr(spark: SparkSession, folder: str) -> DataFrame:
    """PSNR of each scene against its 3x3 median, all bands pooled."""
    m = R.scene_metrics(_filtered(spark, folder, "median", keep_data=False))
    return m.select("scene_id", "n_samples", "psnr_db")


def ssim(spark: SparkSession, folder: str) -> DataFrame:
    """Global SSIM of each scene against its 3x3 median, all bands pooled."""
    return R.scene_metrics(_filtered(spark, folder, "median", keep_data=False)).select(
        "scene_id", "ssim")


def downscale_2x(spark: SparkSession, folder: str) -> DataFrame:
    """Every scene raster (bands as stored, gaps 0) halved by 2x2 averaging."""
    raster, ext = scene_raster(spark, folder)
    full = B.fill_missing(raster, ext)
    return R.explode_samples(B.downscale_blocks(full))


def align_pair(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Pair raster A (latest deliveries) with raster B (earliest deliveries)
    sample by sample over their common top-left extent (three bands, gaps 0).

    The rasters are joined block by block (packed), and each joined block
    pair is expanded to samples in one vectorised step, so no sample-level
    shuffle happens. ``strict`` keeps only scenes whose two extents agree.
    """
    a, ext_a = scene_raster(spark, folder, latest=True)
    b, ext_b = scene_raster(spark, folder, latest=False)
    common = ext_a.alias("a").join(ext_b.alias("b"), "scene_id").select(
        "scene_id", F.least("a.W", "b.W").alias("W"), F.least("a.H", "b.H").alias("H"),
        ((F.col("a.W") == F.col("b.W")) & (F.col("a.H") == F.col("b.H"))).alias("same"))
    if strict:
        common = common.where("same")
    ext = common.select("scene_id", "W", "H", F.lit(3).alias("B"))

    def cells(blocks, tag):
        full = B.fill_missing(blocks.drop("W", "H").join(ext, "scene_id"), ext)
        full = full.where((F.col("x") < F.col("W")) & (F.col("y") < F.col("H")))
        return full.select("scene_id", "x", "y", "W", "H",
                           *[F.col(c).alias(f"{c}_{tag}") for c in ("width", "height", "bands", "data")])

    pairs = cells(a, "a").join(cells(b, "b"), ["scene_id", "x", "y", "W", "H"])
    return R.explode_pairs(pairs)


def quality_report(spark: SparkSession, folder: str, threshold: int = 50_000_000) -> DataFrame:
    """Score each scene against its 3x3 median: halve both above ``threshold``
    pixels, then PSNR and SSIM; null metrics for scenes without a good block."""
    raster, ext = scene_raster(spark, folder)
    cells = R.neighbourhood_filter(raster, ext, "median", threshold=threshold, keep_data=False)
    m = R.scene_metrics(cells)
    scenes = raw_blocks(spark, folder).select("scene_id").distinct()
    return (scenes.join(ext, "scene_id", "left").join(m, "scene_id", "left").select(
        "scene_id", F.col("W").cast("int").alias("width"), F.col("H").cast("int").alias("height"),
        F.when(F.col("W") * F.col("H") > threshold, 2).otherwise(1).cast("int").alias("factor"),
        "psnr_db", "ssim"))


def compare_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Score each scene's latest delivery against its first, to see what re-deliveries
    changed. Scenes whose shapes differ are reported as ``shape_mismatch``, unscored."""
    latest, ext_l = scene_raster(spark, folder, latest=True)
    first, ext_f = scene_raster(spark, folder, latest=False)
    shapes = ext_f.select("scene_id", F.col("W").alias("first_width"), F.col("H").alias("first_height")).join(
        ext_l.select("scene_id", F.col("W").alias("latest_width"), F.col("H").alias("latest_height")), "scene_id")
    equal = (F.col("first_width") == F.col("latest_width")) & (F.col("first_height") == F.col("latest_height"))
    same = shapes.where(equal).select("scene_id")
    cells = R.compare_rasters(*[d.join(same, "scene_id", "left_semi") for d in (first, latest, ext_l)])
    changed = cells.groupBy("scene_id").agg(F.sum("mismatch").alias("changed_samples"))
    return (shapes.join(R.scene_metrics(cells), "scene_id", "left").join(changed, "scene_id", "left").select(
        "scene_id", F.when(equal, "scored").otherwise("shape_mismatch").alias("status"),
        *[F.col(c).cast("int").alias(c) for c in ("first_width", "first_height", "latest_width", "latest_height")],
        "changed_samples", "psnr_db", "ssim"))


# -- mosaics -----------------------------------------------------------------

def enhanced_fragments(spark, folder, grid="clamped", tile_size=512, overlap=32,
                       kernel=K.enhance_classic, with_original=False, tiled_only=False):
    """Pieces of all enhanced tiles, and empty ones where a scene has no tile; with
    ``tiled_only`` scenes too small for the clamped grid are left out."""
    raster, ext = scene_raster(spark, folder)
    if tiled_only and grid == "clamped":
        fits = [F.expr(G.clamped_valid(s, "t", overlap)) for s in ("W", "H")]
        raster, ext = (d.withColumn("t", G.clamped_side("W", "H", tile_size)).where(fits[0] & fits[1]).drop("t")
                       for d in (raster, ext))
    tiles = R.assemble_tiles(raster, grid, tile_size, overlap, kernel=kernel)
    frags = R.tile_fragments(tiles).unionByName(R.gap_fragments(ext))
    if with_original:
        frags = frags.unionByName(R.original_fragments(raster))
    return frags


def _mosaic(spark, folder, mode):
    blended = R.blend(enhanced_fragments(spark, folder), modes=(mode,))
    return R.explode_samples(blended, bands_col=None)


def mosaic_gaussian(spark: SparkSession, folder: str) -> DataFrame:
    """Enhanced tiles blended back with integer Gaussian weights."""
    return _mosaic(spark, folder, "gaussian")


def mosaic_average(spark: SparkSession, folder: str) -> DataFrame:
    """Enhanced tiles blended back as a plain mean ('none' means the same)."""
    return _mosaic(spark, folder, "average")


def mosaic_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Enhanced tiles pasted back, the highest tile index winning."""
    return _mosaic(spark, folder, "overwrite")


def compare_blend_modes(spark: SparkSession, folder: str) -> DataFrame:
    """PSNR and SSIM of the enhanced mosaic under each blending mode."""
    frags = enhanced_fragments(spark, folder, with_original=True)
    cells = R.blend(frags, modes=R.BLEND_MODES, keep_data=False)
    return R.scene_metrics(cells, keys=("scene_id", "mode")).select(
        "scene_id", "mode", "psnr_db", "ssim")


def tiling_roundtrip_check(spark: SparkSession, folder: str, grid: str = "clamped",
                           tile_size: int = 512, overlap: int = 32) -> DataFrame:
    """Split into tiles and Gaussian-blend back unchanged; count samples that
    do not come back exactly (integer weights make this zero)."""
    frags = enhanced_fragments(spark, folder, grid, tile_size, overlap, kernel=None,
                               with_original=True, tiled_only=True)
    cells = R.blend(frags, modes=("gaussian",), keep_data=False)
    return cells.groupBy("scene_id").agg(
        F.sum("n").cast("long").alias("n_samples"),
        F.sum("mismatch").cast("long").alias("n_mismatch"),
        F.max("max_abs_error").cast("int").alias("max_abs_error"))
