"""Batch scene enhancement: validate, tile, enhance, blend, score and store.

The same plan serves stored block scenes and image files: rasters become
clamped tiles, each tile is enhanced alone, tiles are blended back with
integer Gaussian weights, and every output cell carries the moment sums that
give each scene's PSNR and SSIM. Originals and results are stored by UTC
date, scene and kind; one run record per input is appended as JSON; every
stored file is entered in the access log.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenery.functions import grid as G
from scenery.functions import kernels as K
from scenery.operators import inference as Inf
from scenery.operators import iolog as IO
from scenery.operators import msssim as MS
from scenery.operators import rasters as R
from scenery.plans.rasters import scene_raster
from scenery.session import run_dir
from scenery.sources import images as I
from scenery.sources import store as S
from scenery.sources.tables import read_table

THRESHOLD = 50_000_000


def grid_info(ext: DataFrame, tile_size: int, overlap: int) -> DataFrame:
    """Per scene: whether the clamped grid is valid and its tile count."""
    t = G.clamped_side("W", "H", tile_size)
    e = ext.withColumn("t", t)
    valid = F.expr(G.clamped_valid("W", "t", overlap)) & F.expr(G.clamped_valid("H", "t", overlap))
    n = G.clamped_count("W", "t", overlap) * G.clamped_count("H", "t", overlap)
    return e.select("scene_id", "W", "H", valid.alias("valid"),
                    F.when(valid, n).otherwise(0).cast("int").alias("num_tiles"))


def enhance_cells(raster: DataFrame, tile_size: int = 512, overlap: int = 32,
                  ratio: float = 0.5, threshold: int | None = THRESHOLD,
                  kernel=K.enhance_classic, mode: str = "gaussian",
                  tiles: DataFrame | None = None, keep_original: bool = False, by_region: bool = False) -> DataFrame:
    """Enhanced output cells of every scene with a valid grid, with moments
    against the original. ``raster``: chosen blocks with ``W, H``. ``tiles``: the
    enhanced tiles, where a model has made them; otherwise ``kernel`` does."""
    if tiles is None:
        tiles = R.assemble_tiles(raster, "clamped", tile_size, overlap, kernel=kernel)
    valid = raster.withColumn("t", G.clamped_side("W", "H", tile_size)).where(
        F.expr(G.clamped_valid("W", "t", overlap)) & F.expr(G.clamped_valid("H", "t", overlap))
    ).drop("t")
    frags = R.tile_fragments(tiles).unionByName(R.original_fragments(valid))
    return R.blend(frags, modes=(mode,), ratio=ratio, threshold=threshold, keep_original=keep_original, by_region=by_region)


def _write_store(store, rasters: dict[str, DataFrame], date: dt.date) -> tuple[str | None, dict[str, float]]:
    """Write the rasters of each kind; return an error text and how many
    milliseconds each took."""
    took = {}
    try:
        for kind, blocks in rasters.items():
            t0 = time.time()
            S.write_scene_blocks(blocks, store, kind, date, gathered=kind == "enhanced")
            took[kind] = (time.time() - t0) * 1000.0
    except Exception as e:  # the metrics are kept even when the store fails
        return f"{type(e).__name__}: {e}", took
    return None, took


def _log_writes(store, rasters: dict[str, DataFrame], took: dict[str, float], date, err: str | None, user: str = "spark") -> None:
    """Append one access-log entry per scene folder: the bytes of its samples, and how
    long the write of all scenes of its kind took. What was not written after an error
    is logged as failed."""
    for kind, blocks in rasters.items():
        ok = kind in took
        entries = blocks.groupBy("scene_id").agg(F.sum(F.length("data")).alias("size_bytes")).select(
            F.current_timestamp().alias("timestamp"), F.lit("write").alias("operation"),
            S.scene_path_col(store, date, F.col("scene_id"), kind).alias("path"), F.col("size_bytes").cast("long"),
            F.lit(took.get(kind)).cast("double").alias("duration_ms"), F.lit(ok).alias("success"),
            F.lit(None if ok else err).cast("string").alias("error"), F.lit(user).alias("user"))
        IO.append_entries(entries, f"{store}/io_log")


def _records(scenes: DataFrame, store: str, date, tile_size, overlap, model, infer_s, total_s):
    """Run records: all keys present; shapes and metrics only where known. Paths are
    given for images that were stored; a scene without a tile grid has no result."""
    stored = (F.col("status") == "ok") & F.col("store_error").isNull()
    ok = (F.col("status") == "ok") & F.col("valid")
    shape = F.when(F.col("W").isNotNull(), F.array(F.col("H"), F.col("W"), F.lit(3)))
    return scenes.select(
        F.col("scene_id").alias("image_id"),
        F.when(stored, S.scene_path_col(store, date, F.col("scene_id"), "original")).alias("original_path"),
        F.when(stored & ok,
               S.scene_path_col(store, date, F.col("scene_id"), "enhanced")).alias("enhanced_path"),
        F.lit(S.records_path(store, date)).alias("metadata_path"),
        shape.cast("array<int>").alias("original_shape"),
        F.when(ok, shape).cast("array<int>").alias("enhanced_shape"),
        F.lit(tile_size).cast("int").alias("tile_size"), F.lit(overlap).cast("int").alias("overlap"),
        F.when(ok, F.col("num_tiles")).cast("int").alias("num_tiles"),
        F.lit(infer_s).alias("inference_time_sec"), F.lit(total_s).alias("total_time_sec"),
        F.lit(model).alias("model"), F.lit(False).alias("use_mock"),
        F.when(ok, F.struct("psnr_db", "ssim")).alias("metrics"),
        F.current_timestamp().alias("processed_at_utc"),
        F.when(F.col("status") != "ok", F.coalesce(F.col("reason"), F.lit("failed")))
        .when(~F.col("valid"), "too small for the tile grid").otherwise(F.coalesce("store_error", "tile_error")).alias("error"),
        (F.size("failed_tiles") > 0).alias("local_fallback"),
        F.col("outcome").alias("status"), "failed_tiles")


def run_enhancement(spark: SparkSession, raster: DataFrame, ext: DataFrame, scenes: DataFrame,
                    store: str, tile_size: int = 512, overlap: int = 32, ratio: float = 0.5,
                    threshold: int | None = THRESHOLD, kernel=K.enhance_classic,
                    model: str = "classic", date: dt.date | None = None, spec=None) -> DataFrame:
    """Enhance, score and store ``raster``; return one row per input scene.

    ``scenes``: ``scene_id, status, reason, W, H`` for every input (rejected
    ones included); ``raster`` holds the blocks of the ``ok`` ones. ``outcome`` tells
    how a scene's tiles fared: ``ok``, ``partial`` or ``failed`` by how many of them the
    model failed on (``failed_tiles``; they enter the result unchanged), ``rejected``
    where the scene has no valid grid, else the status of a scene that was not run.
    """
    date = date or dt.datetime.now(dt.timezone.utc).date()
    t0 = time.time()
    # The raster feeds the tiles and the stored originals: choose it once.
    raster = raster.persist(StorageLevel.MEMORY_AND_DISK)
    # Cells feed the scores, the store and the records: keep them (on disk if
    # need be) rather than recompute; a lost executor's share is recomputed.
    tiles = None
    if spec is not None:  # the tiles feed the mosaic and the list of failures
        tiles = Inf.infer(R.assemble_tiles(raster, "clamped", tile_size, overlap), spec).persist(
            StorageLevel.MEMORY_AND_DISK)
    cells = enhance_cells(raster, tile_size, overlap, ratio, threshold, kernel,
                          tiles=tiles, by_region=True).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = R.scene_metrics(cells).checkpoint()  # runs the enhancement
    infer_s = time.time() - t0
    info = grid_info(ext, tile_size, overlap)
    per_row = F.expr(f"(W - 1) div {R.CELL} + 1")
    enhanced = cells.select("scene_id", (F.col("brow") * per_row + F.col("bcol")).cast("int")
                            .alias("block_index"), "x", "y", "width", "height",
                            F.lit(3).alias("bands"), "data")
    rasters = {"original": raster, "enhanced": enhanced}
    store_err, took = _write_store(store, rasters, date)
    out = (scenes.join(info.select("scene_id", "valid", "num_tiles"), "scene_id", "left")
           .join(metrics.select("scene_id", "psnr_db", "ssim"), "scene_id", "left")
           .withColumn("store_error", F.when(F.col("status") == "ok", F.lit(store_err).cast("string"))))
    if tiles is None:
        out = out.withColumns({"failed_tiles": F.lit(None).cast("array<int>"),
                               "tile_error": F.lit(None).cast("string")})
    else:
        out = out.join(Inf.failed_tiles(tiles), "scene_id", "left")
    out = out.withColumn("failed_tiles", F.coalesce("failed_tiles", F.array().cast("array<int>")))
    n_failed = F.size("failed_tiles")
    out = out.withColumn("outcome", F.when(F.col("status") != "ok", F.col("status"))
                         .when(~F.col("valid"), "rejected").when(n_failed == 0, "ok")
                         .when(n_failed < F.col("num_tiles"), "partial").otherwise("failed"))
    out = out.checkpoint()
    _log_writes(store, rasters, took, date, store_err)
    total_s = time.time() - t0
    S.write_run_records(_records(out, store, date, tile_size, overlap, model, infer_s, total_s),
                        store, date)
    cells.unpersist()
    if tiles is not None:
        tiles.unpersist()
    raster.unpersist()
    return out


# -- stored block scenes -----------------------------------------------------------

def kept_raster(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raster of the stored scenes, kept for :func:`run_enhancement` (which releases
    it), and their extents, which are read from it instead of choosing the blocks again."""
    raster = scene_raster(spark, folder)[0].persist(StorageLevel.MEMORY_AND_DISK)
    return raster, raster.select("scene_id", "W", "H").distinct()


def enhance_block_scenes(spark: SparkSession, folder: str, store: str | None = None,
                         tile_size: int = 512, overlap: int = 32, ratio: float = 0.5,
                         threshold: int = THRESHOLD) -> DataFrame:
    """Enhance every stored scene and report its extent, tile count, PSNR and
    SSIM; scenes whose tile would not exceed the overlap get no metrics."""
    store = store or run_dir(spark, "enhanced-blocks")
    raster, ext = kept_raster(spark, folder)
    scenes = ext.select("scene_id", F.lit("ok").alias("status"),
                        F.lit(None).cast("string").alias("reason"), "W", "H")
    out = run_enhancement(spark, raster, ext, scenes, store, tile_size, overlap, ratio, threshold)
    return out.select("scene_id", F.col("W").cast("int").alias("width"),
                      F.col("H").cast("int").alias("height"),
                      F.coalesce("num_tiles", F.lit(0)).cast("int").alias("num_tiles"),
                      F.when(F.col("valid"), F.col("psnr_db")).alias("psnr_db"),
                      F.when(F.col("valid"), F.col("ssim")).alias("ssim"))


def ms_ssim(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-scale structural similarity of each stored scene and its enhanced version;
    null where a side is too short for the smallest scale."""
    raster, ext = scene_raster(spark, folder)
    return ext.select("scene_id").join(MS.ms_ssim(enhance_cells(raster, keep_original=True)), "scene_id", "left")


# -- image files ----------------------------------------------------------------------

def screen_files(files: DataFrame, min_side=I.MIN_SIDE, max_side=I.MAX_SIDE,
                 extensions=I.EXTENSIONS) -> DataFrame:
    """Header checks before any decode: status ``rejected`` (extension, size,
    16-bit) or ``failed`` (no readable header), else pending decode."""
    h = I.headers(files)
    ext_ok = F.col("extension").isin(*extensions)
    no_header = F.col("width").isNull() | F.col("height").isNull()
    size_bad = ((F.col("width") < min_side) | (F.col("height") < min_side)
                | (F.col("width") > max_side) | (F.col("height") > max_side))
    reason = (F.when(~ext_ok, "extension").when(no_header, "undecodable")
              .when(size_bad, "size").when(F.col("depth") == 16, "16-bit samples"))
    status = (F.when(~ext_ok, "rejected").when(no_header, "failed")
              .when(size_bad | (F.col("depth") == 16), "rejected").otherwise("pending"))
    return h.select("path", status.alias("status"), reason.alias("reason"), "width", "height")


def decode_scenes(files: DataFrame, screened: DataFrame):
    """Decode the files that passed screening into three-band blocks keyed
    by ``scene_id`` (the path); returns ``(raster, ext, scenes, decoded)``,
    ``decoded`` being the cached decode to release when done."""
    todo = files.join(screened.where("status = 'pending'").select("path"), "path", "left_semi")
    # Decoded once and kept: blocks, failures and extents all come from it.
    dec = I.decode_blocks(todo, three_bands=True).persist(StorageLevel.MEMORY_AND_DISK)
    failed = dec.where("status = 'failed'").select("path", F.col("error").alias("dec_error"))
    raster = dec.where("status = 'ok'").select(
        F.col("path").alias("scene_id"), "block_index", "x", "y", "width", "height", "bands",
        "data", "W", "H")
    ext = raster.select("scene_id", "W", "H").distinct()
    scenes = screened.join(failed, "path", "left").select(
        F.col("path").alias("scene_id"),
        F.when(F.col("dec_error").isNotNull(), "failed").when(F.col("status") == "pending", "ok")
        .otherwise(F.col("status")).alias("status"),
        F.when(F.col("dec_error").isNotNull(), F.concat(F.lit("undecodable: "), "dec_error"))
        .otherwise(F.col("reason")).alias("reason"),
        F.col("width").alias("W"), F.col("height").alias("H"))
    return raster, ext, scenes, dec


def _enhance_files(spark, folder, prefix, store, tile_size, overlap, ratio, threshold):
    files = read_table(spark, folder, "image_files")
    if prefix:
        files = files.where(F.col("path").startswith(prefix))
    screened = screen_files(files)
    raster, ext, scenes, decoded = decode_scenes(files, screened)
    out = run_enhancement(spark, raster, ext, scenes, store, tile_size, overlap, ratio, threshold)
    decoded.unpersist()
    return out


def enhance_scenes(spark: SparkSession, folder: str, prefix: str | None = None,
                   store: str | None = None, tile_size: int = 512, overlap: int = 32,
                   ratio: float = 0.5, threshold: int = THRESHOLD) -> DataFrame:
    """The batch job over image files: one row per path with its status,
    shape, tile count and scores."""
    store = store or run_dir(spark, "enhanced-files")
    out = _enhance_files(spark, folder, prefix, store, tile_size, overlap, ratio, threshold)
    ok = F.col("status") == "ok"
    return out.select(F.col("scene_id").alias("path"), "status",
                      F.when(~ok, F.coalesce("reason", F.lit("failed"))).alias("reason"),
                      F.when(ok, F.col("W")).cast("int").alias("width"),
                      F.when(ok, F.col("H")).cast("int").alias("height"),
                      F.when(ok, F.col("num_tiles")).cast("int").alias("num_tiles"),
                      F.when(ok, F.col("psnr_db")).alias("psnr_db"),
                      F.when(ok, F.col("ssim")).alias("ssim"))


def run_records(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the batch job and list its run records."""
    store = store or run_dir(spark, "enhanced-files")
    _enhance_files(spark, folder, None, store, 512, 32, 0.5, THRESHOLD)
    return S.read_run_records(spark, store).drop("status", "failed_tiles")


def read_results(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the batch job, then load the enhanced scenes its records point to.

    Records are read with their schema. Only the dates they name are listed, and
    the join on the scene lets dynamic partition pruning read only its folders.
    Records pointing nowhere give no rows (see :func:`unresolved_records`).
    """
    store = store or run_dir(spark, "enhanced-files")
    _enhance_files(spark, folder, None, store, 512, 32, 0.5, THRESHOLD)
    return load_results(spark, store)


def _record_keys(spark, store):
    rec = S.read_run_records(spark, store).where(F.col("enhanced_path").isNotNull())
    return rec.select(
        "image_id", "enhanced_path",
        F.to_date(F.regexp_extract("enhanced_path", r"/date=([0-9-]+)/", 1)).alias("date"))


def _enhanced_blocks(spark, store, keys: DataFrame) -> DataFrame:
    """Enhanced blocks of the dates in ``keys``: one value per calendar day at most."""
    dates = [r.date for r in keys.where("date is not null").select("date").distinct().collect()]
    return S.read_scene_blocks(spark, store, dates).where(F.col("kind") == "enhanced")


def load_results(spark: SparkSession, store: str) -> DataFrame:
    keys = _record_keys(spark, store)
    blocks = _enhanced_blocks(spark, store, keys)
    got = blocks.join(keys, (blocks.scene_id == keys.image_id) & (blocks.date == keys.date))
    return R.explode_samples(got.select("image_id", "x", "y", "width", "height", "bands", "data"),
                             keys=("image_id",))


def unresolved_records(spark: SparkSession, store: str) -> DataFrame:
    """Records whose enhanced path holds no stored scene."""
    keys = _record_keys(spark, store)
    blocks = _enhanced_blocks(spark, store, keys).select(
        F.col("scene_id").alias("image_id"), "date").distinct()
    return keys.join(blocks, ["image_id", "date"], "left_anti")


def throughput(records: DataFrame) -> DataFrame:
    """Tiles and megapixels per second of the last batch run, from the run records.

    One row: images seen, images enhanced, tiles, megapixels, the run's
    wall-clock seconds and the two rates. A plain aggregate over the records.
    """
    last = records.agg(F.max("processed_at_utc").alias("processed_at_utc"))
    records = records.join(F.broadcast(last), "processed_at_utc")  # one row
    ok = F.col("error").isNull() & F.col("num_tiles").isNotNull()
    pixels = F.col("original_shape")[0].cast("long") * F.col("original_shape")[1]
    agg = records.agg(
        F.count(F.lit(1)).alias("images"),
        F.count(F.when(ok, 1)).alias("enhanced"),
        F.coalesce(F.sum(F.when(ok, F.col("num_tiles"))), F.lit(0)).cast("long").alias("tiles"),
        (F.coalesce(F.sum(F.when(ok, pixels)), F.lit(0)) / 1e6).alias("megapixels"),
        F.max("total_time_sec").alias("seconds"))
    secs = F.greatest(F.coalesce("seconds", F.lit(0.0)), F.lit(1e-6))
    return agg.select("images", "enhanced", "tiles", "megapixels", "seconds",
                      (F.col("tiles") / secs).alias("tiles_per_sec"),
                      (F.col("megapixels") / secs).alias("megapixels_per_sec"))


def enhancement_throughput(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the batch enhancement job and report its tiles and megapixels per second."""
    store = store or run_dir(spark, "enhanced-files")
    _enhance_files(spark, folder, None, store, 512, 32, 0.5, THRESHOLD)
    return throughput(S.read_run_records(spark, store))
