"""Enhancement of georeferenced TIFF files, and of archived radar products."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenery.operators import export as X
from scenery.operators import iolog as IO
from scenery.plans.enhance import run_enhancement
from scenery.session import run_dir
from scenery.sources import files as FS
from scenery.sources import images as I
from scenery.sources import store as S
from scenery.sources import tiffs
from scenery.sources.tables import read_table

#: Amplitude that is rendered white.
WHITE = 1000


def _enhance(spark: SparkSession, decoded: DataFrame, scenes: DataFrame, store: str, date: dt.date) -> DataFrame:
    """Enhance the decoded blocks of scenes whose ``status`` is ``ok``; ``scenes`` also has
    the ``path`` of each scene's file."""
    raster = decoded.where(F.col("data").isNotNull()).join(scenes.where("status = 'ok'").select("scene_id", "path"), "path").drop("path", "status", "error", "depth")
    ext = scenes.where("status = 'ok'").select("scene_id", "W", "H")
    return run_enhancement(spark, raster, ext, scenes.withColumn("reason", F.when(F.col("status") != "ok", F.col("status"))).drop("path"), store, date=date)


def _within_limits() -> Column:
    return F.col("W").between(I.MIN_SIDE, I.MAX_SIDE) & F.col("H").between(I.MIN_SIDE, I.MAX_SIDE)


# -- georeferenced TIFF ------------------------------------------------------------

def eight_bit(a: np.ndarray) -> np.ndarray | None:
    """Samples of 8 bits as they are; others are of no use."""
    return a if a.dtype == np.uint8 else None


GEOREFERENCE = "struct<pixel_scale array<double>, tiepoint array<double>, epsg int>"


def georeference(geo):
    """Pixel scale, tie points and EPSG code from an image's tags."""
    values = {t.tag: np.frombuffer(t.value, "<f8" if t.type == 12 else "<u2").tolist() for t in geo or [] if t.type in (3, 12)}
    keys = values.get(34735, [])
    # After four numbers of its own, the list holds four per key: id, place, count, value.
    codes = {int(k): int(v) for k, place, _, v in zip(*(keys[4 + i::4] for i in range(4))) if place == 0}
    return values.get(33550), values.get(33922), codes.get(3072, codes.get(2048))


def enhance_geotiffs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Enhance TIFF files and write each result as a TIFF at the same place on the ground.

    Reads ``raster_files``. Returns a row per file named ``.tif`` or ``.tiff``: its
    ``status`` (``failed``: no complete TIFF; ``rejected``: not 8-bit, or a side outside
    the limits), size, georeference, scores and the new file's ``content``, which is also
    written under ``<store>/geotiffs`` by its path.
    """
    store, date = store or run_dir(spark, "geotiffs"), dt.datetime.now(dt.timezone.utc).date()
    files = read_table(spark, folder, "raster_files").where(F.lower("path").rlike(r"\.tiff?$"))
    decoded = tiffs.decode_files(files, eight_bit).persist(StorageLevel.MEMORY_AND_DISK)
    status = F.when(~F.col("complete"), "failed").when((F.col("depth") != 8) | ~_within_limits(), "rejected").otherwise("ok")
    scenes = tiffs.image_states(decoded).select("path", F.col("path").alias("scene_id"), status.alias("status"), "W", "H")
    out = _enhance(spark, decoded, scenes, store, date)
    geo = tiffs.layouts(files).select(F.col("path").alias("scene_id"), F.coalesce("layout.geo", F.array()).alias("geo"))
    enhanced = (S.read_scene_blocks(spark, store, [date]).where(F.col("kind") == "enhanced")
                .join(out.where("status = 'ok'").select("scene_id", "W", "H"), "scene_id"))
    written = X.export_tiff(enhanced, geo).persist(StorageLevel.MEMORY_AND_DISK)
    target = F.concat(F.lit(f"{store}/geotiffs/"), F.ltrim(F.col("scene_id"), F.lit("/")))
    IO.append_entries(FS.write_files(written.select(target.alias("path"), "content")), f"{store}/io_log")
    decoded.unpersist()
    ok = lambda c: F.when(F.col("status") == "ok", F.col(c)).alias(c.split(".")[-1])
    return (out.join(geo.select("scene_id", F.udf(georeference, GEOREFERENCE)("geo").alias("g")), "scene_id").join(written, "scene_id", "left")
            .select(F.col("scene_id").alias("path"), "status", ok("W").alias("width"), ok("H").alias("height"), ok("g.pixel_scale"),
                    ok("g.tiepoint"), ok("g.epsg"), ok("psnr_db"), ok("ssim"), "content"))


# -- archived radar products -------------------------------------------------------

#: Product key: everything up to the product's folder, then the object's own path.
OBJECT_KEY = r"^([^/]+/[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}/[^/]+/[^/]+/[^/]+\.SAFE/)(.+)$"


def stretched(a: np.ndarray) -> np.ndarray | None:
    """Radar amplitudes as grey, 0 black and ``WHITE`` white; only 16-bit single bands."""
    if a.dtype != np.uint16 or a.shape[2] != 1:
        return None
    return np.floor(255 * np.minimum(a / WHITE, 1) + 0.5).astype(np.uint8)


def archived_products(objects: DataFrame, band: str) -> DataFrame:
    """One row per product of the archive: ``prefix``, its number of ``objects`` and
    ``bytes``, whether it is ``whole`` (every object readable, at its full length), and the
    key of its measurement of ``band`` (``Amplitude_HH``: the first named ``*-hh.tiff``)."""
    measured = F.col("relative").rlike(rf"^measurement/.*-{band.rsplit('_', 1)[-1].lower()}\.tiff$")
    return objects.groupBy("prefix").agg(
        F.count("*").alias("objects"), F.sum("size").alias("bytes"),
        F.bool_and(F.coalesce(F.length("content") == F.col("size"), F.lit(False))).alias("whole"),
        F.min(F.when(measured, F.col("key"))).alias("band_key"))


def archive_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that belong to a product, with its ``prefix`` and their ``relative`` path."""
    part = lambda i: F.regexp_extract("key", OBJECT_KEY, i)
    return read_table(spark, folder, "archive_objects").where(F.col("key").rlike(OBJECT_KEY)).select(
        "key", "size", "content", part(1).alias("prefix"), part(2).alias("relative"))


def copy_products(objects: DataFrame, products: DataFrame, store: str) -> DataFrame:
    """Copy the objects of whole products to ``<store>/products/<key>`` and publish each
    product, by a row in ``<store>/published``, once every copy has its full length there.
    Returns the ``prefix`` of the published ones."""
    known = objects.join(products.where("whole").select("prefix"), "prefix", "left_semi")
    place = f"{store}/products/"
    copies = FS.write_files(known.select(F.concat(F.lit(place), "key").alias("path"), "content"), confirm=True).checkpoint()
    IO.append_entries(copies, f"{store}/io_log")
    done = copies.select(F.regexp_extract(F.substring("path", len(place) + 1, 2**31 - 1), OBJECT_KEY, 1).alias("prefix"), "success")
    published = done.groupBy("prefix").agg(F.bool_and("success").alias("all")).where("all").select("prefix").checkpoint()
    products.join(published, "prefix", "left_semi").select("prefix", "objects", "bytes").write.mode("append").parquet(f"{store}/published")
    return published


def enhance_radar_archive(spark: SparkSession, folder: str, band: str = "Amplitude_HH", store: str | None = None) -> DataFrame:
    """Copy each archived product, render one band to grey, enhance, score and store it.

    Returns a row per product with its ``status``: ``incomplete`` (an object is missing,
    short or could not be copied; nothing of it is published), ``no_band``,
    ``unreadable`` (the measurement is no complete 16-bit TIFF of one band), ``rejected``
    (a side outside the limits) or ``ok``. The rendered band is written as
    ``<store>/images/<product>_<band>.png``.
    """
    store, date = store or run_dir(spark, "radar"), dt.datetime.now(dt.timezone.utc).date()
    objects = archive_objects(spark, folder)
    products = archived_products(objects, band).checkpoint()
    copied = copy_products(objects, products, store).withColumn("copied", F.lit(True))
    products = products.join(copied, "prefix", "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
    bands = products.where("copied").select(F.col("band_key").alias("key"))
    decoded = tiffs.decode_files(objects.join(bands, "key", "left_semi").select(F.col("key").alias("path"), "content"),
                                 stretched).persist(StorageLevel.MEMORY_AND_DISK)
    status = (F.when(~F.col("copied"), "incomplete").when(F.col("band_key").isNull(), "no_band")
              .when(~(F.col("complete") & F.col("usable")), "unreadable").when(~_within_limits(), "rejected").otherwise("ok"))
    scenes = (products.join(tiffs.image_states(decoded).withColumnRenamed("path", "band_key"), "band_key", "left")
              .select(F.col("prefix").alias("scene_id"), F.col("band_key").alias("path"), status.alias("status"), "W", "H",
                      "copied", "objects", "bytes").checkpoint())
    out = _enhance(spark, decoded, scenes.drop("copied", "objects", "bytes"), store, date)
    raster = (decoded.join(scenes.where("status = 'ok'").select("path", "scene_id"), "path").drop("path"))
    pngs = X.export_png(raster, scenes.where("status = 'ok'").select("scene_id", "W", "H"), bands=1)
    name = F.concat(F.regexp_extract("scene_id", r"([^/]+)/$", 1), F.lit(f"_{band}.png"))
    IO.append_entries(FS.write_files(pngs.select(F.concat(F.lit(f"{store}/images/"), name).alias("path"), "content")), f"{store}/io_log")
    decoded.unpersist()
    ok = lambda c: F.when(F.col("status") == "ok", F.col(c))
    count = lambda c: F.when(F.col("copied"), F.col(c)).otherwise(0).cast("long")
    return out.join(scenes.select("scene_id", "copied", "objects", "bytes"), "scene_id").select(
        F.col("scene_id").alias("prefix"), "status", count("objects").alias("staged_objects"), count("bytes").alias("staged_bytes"),
        ok("W").alias("width"), ok("H").alias("height"), ok("num_tiles").alias("num_tiles"), ok("psnr_db").alias("psnr_db"), ok("ssim").alias("ssim"))
