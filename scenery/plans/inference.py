"""Model jobs: batched tile inference and scene enhancement with a model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenery.operators import inference as Inf
from scenery.operators import rasters as R
from scenery.plans import enhance as E
from scenery.plans.rasters import scene_raster
from scenery.session import run_dir
from scenery.sources.tables import read_table


def tiles_of_scenes(spark: SparkSession, folder: str, tile_size: int = 512,
                    overlap: int = 32) -> DataFrame:
    """Clamped tiles (three bands, gaps 0) of every stored scene."""
    raster, _ = scene_raster(spark, folder)
    return R.assemble_tiles(raster, "clamped", tile_size, overlap)


def infer_tiles(spark: SparkSession, folder: str, spec: Inf.ModelSpec = Inf.CLASSIC,
                tile_size: int = 512, overlap: int = 32) -> DataFrame:
    """Run a model over batches of tiles of every stored scene."""
    return Inf.infer(tiles_of_scenes(spark, folder, tile_size, overlap), spec).select(
        "scene_id", "tile_index", "x", "y", "width", "height", "status", "error", "data")


def model_enhance_scenes(spark: SparkSession, folder: str, spec: Inf.ModelSpec = Inf.CLASSIC,
                         store: str | None = None, tile_size: int = 512, overlap: int = 32,
                         ratio: float = 0.5, threshold: int = E.THRESHOLD) -> DataFrame:
    """Enhance stored scenes and image files with a model, then blend, score
    and store them; one row per scene or file."""
    store = store or run_dir(spark, "model-enhanced")
    files = read_table(spark, folder, "image_files")
    f_raster, _, f_scenes, decoded = E.decode_scenes(files, E.screen_files(files))
    cols = ["scene_id", "block_index", "x", "y", "width", "height", "bands", "data", "W", "H"]
    blocks, files = F.lit("scene_blocks").alias("source"), F.lit("image_files").alias("source")
    # Kept, so that the scenes are read from it instead of choosing the blocks again.
    raster = scene_raster(spark, folder)[0].select(*cols, blocks).unionByName(
        f_raster.select(*cols, files)).persist(StorageLevel.MEMORY_AND_DISK)
    ext = raster.select("scene_id", "W", "H", "source").distinct()
    scenes = ext.where("source = 'scene_blocks'").select(
        "scene_id", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"), "W", "H", "source").unionByName(
        f_scenes.select("*", files)).checkpoint()
    out = E.run_enhancement(spark, raster, ext.drop("source"), scenes.drop("source"), store, tile_size,
                            overlap, ratio, threshold, model=spec.name, spec=spec)
    decoded.unpersist()
    return out.join(scenes.select("scene_id", "source"), "scene_id").select(
        "scene_id", "source", F.col("outcome").alias("status"),
        F.coalesce("reason", "tile_error").alias("reason"), F.col("W").cast("int").alias("width"),
        F.col("H").cast("int").alias("height"), "num_tiles", "failed_tiles", "psnr_db", "ssim")


def model_failure_report(spark: SparkSession, folder: str, spec: Inf.ModelSpec,
                         store: str | None = None, tile_size: int = 512, overlap: int = 32,
                         ratio: float = 0.5, threshold: int = E.THRESHOLD) -> DataFrame:
    """Run a model over every stored scene and report the tiles that it failed on.

    One row per scene. Failed tiles enter the stored result unchanged; the scene is
    then ``partial``, or ``failed`` if the model did no tile. A scene too small for the
    grid is ``rejected``. The run records hold the same status, tiles and error.
    """
    store = store or run_dir(spark, "model-failures")
    raster, ext = E.kept_raster(spark, folder)
    scenes = ext.select("scene_id", F.lit("ok").alias("status"),
                        F.lit(None).cast("string").alias("reason"), "W", "H")
    out = E.run_enhancement(spark, raster, ext, scenes, store, tile_size, overlap, ratio, threshold,
                            model=spec.name, spec=spec)
    return out.select("scene_id", F.col("outcome").alias("status"), "num_tiles", "failed_tiles",
                      F.col("tile_error").alias("error"), "psnr_db", "ssim")
