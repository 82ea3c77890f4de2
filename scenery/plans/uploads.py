"""Upload jobs: per-job parameters, ragged tiling, optional enhancement,
blending, stored tiles and results, and one status row per job.

Each job carries its own tile size, overlap, blending and mock flag as
columns, so jobs with different parameters run in the same Spark job. Any
failure (bad parameters, missing or unreadable file) becomes the job's
status; the job never stops the batch.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.functions import grid as G
from scenery.functions import kernels as K
from scenery.functions import png
from scenery.functions.params import resolve_column
from scenery.operators import export as X
from scenery.operators import iolog as IO
from scenery.operators import jobs as J
from scenery.operators import rasters as R
from scenery.session import run_dir
from scenery.sources import files as FS
from scenery.sources import images as I
from scenery.sources.tables import read_table

STATUS_COLUMNS = ["job_id", "status", "error", "tile_size", "overlap", "blending", "use_mock",
                  "tiles_count", "width", "height"]


def screen_jobs(jobs: DataFrame, files: DataFrame, config=None) -> DataFrame:
    """Resolve parameters and check each job's file from its header alone.

    Returns one row per job with resolved parameters (null when they fail),
    the header's size and ``error`` (null when the job can be decoded).
    """
    j = J.distinct_jobs(jobs).select("job_id", "path", "filename",
                                     resolve_column(F.col("params"), config).alias("p"))
    h = I.headers(files).select("path", "extension", "width", "height", "depth",
                                F.lit(True).alias("exists"))
    x = j.join(h, "path", "left")
    p = F.col("p")
    size_bad = ((F.col("width") < I.MIN_SIDE) | (F.col("height") < I.MIN_SIDE)
                | (F.col("width") > I.MAX_SIDE) | (F.col("height") > I.MAX_SIDE))
    error = (F.when(p.problem == "unparseable", "params are not a JSON object")
             .when(p.problem == "blending", F.concat(F.lit("unknown blending mode: "), p.blending))
             .when(p.problem == "overlap", F.lit("overlap must satisfy 0 <= overlap < tile_size"))
             .when(F.col("exists").isNull(), "file not found")
             .when(~I.extension(F.col("path")).isin(*I.EXTENSIONS), "unsupported extension")
             .when(F.col("width").isNull() | F.col("height").isNull(), "undecodable file")
             .when(F.col("depth") == 16, "16-bit samples are not supported")
             .when(size_bad, "image side outside 64..16384"))
    good = p.problem.isNull()
    return x.select(
        "job_id", "path", "filename", error.alias("error"),
        F.when(good, p.tile_size).alias("tile_size"), F.when(good, p.overlap).alias("overlap"),
        F.when(good, p.blending).alias("blending"), F.when(good, p.use_mock).alias("use_mock"),
        "width", "height")


def job_rasters(screened: DataFrame, files: DataFrame):
    """Decode the files of jobs that passed screening, as blocks keyed by job."""
    todo = screened.where(F.col("error").isNull()).select("job_id", "path")
    content = todo.join(files.select("path", "content"), "path").select(
        F.col("job_id").alias("path"), "content")
    dec = I.decode_blocks(content, three_bands=True).persist(StorageLevel.MEMORY_AND_DISK)
    failed = dec.where("status = 'failed'").select(F.col("path").alias("job_id"),
                                                   F.col("error").alias("decode_error"))
    params = screened.select("job_id", "tile_size", "overlap", "blending", "use_mock")
    raster = dec.where("status = 'ok'").select(
        F.col("path").alias("scene_id"), "block_index", "x", "y", "width", "height", "bands",
        "data", "W", "H").join(params.withColumnRenamed("job_id", "scene_id"), "scene_id")
    return raster, failed, dec


def tile_images(raster: DataFrame) -> DataFrame:
    """Ragged tiles of every job (per-job size and overlap), before and after
    the optional classic enhancement."""
    return R.assemble_tiles(raster, "ragged", "tile_size", "overlap", kernel=K.enhance_classic,
                            kernel_col="use_mock", keep_input=True)


def blend_jobs(tiles: DataFrame, params: DataFrame) -> DataFrame:
    frags = R.tile_fragments(tiles).join(
        params.select(F.col("job_id").alias("scene_id"), "blending"), "scene_id")
    return R.blend(frags, mode_col="blending")


TILE_PNG_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tile_index", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])


def tile_pngs(tiles: DataFrame) -> DataFrame:
    """Each tile as ``tile_NNN_original.png`` and ``tile_NNN_enhanced.png``."""
    src = tiles.select("scene_id", "tile_index", "x", "y", "width", "height", "input", "data")

    def run(it):
        for pdf in it:
            rows = []
            for r in pdf.itertuples(index=False):
                for kind, body in (("original", r.input), ("enhanced", r.data)):
                    a = K.block_array(body, int(r.height), int(r.width), 3)
                    rows.append({"job_id": r.scene_id,
                                 "name": f"tile_{int(r.tile_index):03d}_{kind}.png",
                                 "kind": kind, "tile_index": int(r.tile_index), "x": int(r.x),
                                 "y": int(r.y), "width": int(r.width), "height": int(r.height),
                                 "content": png.encode(np.ascontiguousarray(a))})
            yield pd.DataFrame(rows, columns=[f.name for f in TILE_PNG_SCHEMA.fields])

    return src.mapInPandas(run, TILE_PNG_SCHEMA)


def metadata_json(done: DataFrame) -> DataFrame:
    """``metadata.json`` content per completed job: shapes, tile count, config."""
    def run(it):
        for pdf in it:
            out = []
            for r in pdf.itertuples(index=False):
                shape = [int(r.height), int(r.width), 3]
                body = {"job_id": r.job_id, "filename": r.filename, "original_shape": shape,
                        "output_shape": shape, "tiles_count": int(r.tiles_count),
                        "config": {"tile_size": int(r.tile_size), "overlap": int(r.overlap),
                                   "blending": r.blending, "use_mock": bool(r.use_mock)}}
                out.append({"job_id": r.job_id, "content": json.dumps(body).encode()})
            yield pd.DataFrame(out, columns=["job_id", "content"])

    return done.select("job_id", "filename", "width", "height", "tiles_count", "tile_size",
                       "overlap", "blending", "use_mock").mapInPandas(
        run, "job_id string, content binary")


def process(jobs: DataFrame, files: DataFrame, store: str, config=None, write: bool = True):
    """Run upload jobs; returns ``(status, tile_pngs, cached)``, ``cached``
    being the kept intermediates to release once ``tile_pngs`` is used.

    With ``write``, tiles go to ``<store>/processed/<job_id>/tiles/``, the
    blended result to ``result_enhanced.png`` and the job summary to
    ``metadata.json``; every write is appended to the access log.
    """
    screened = screen_jobs(jobs, files, config).checkpoint()
    raster, failed, decoded = job_rasters(screened, files)
    tiles = tile_images(raster).persist(StorageLevel.MEMORY_AND_DISK)
    n_tiles = raster.select("scene_id", "W", "H", "tile_size", "overlap").distinct().select(
        F.col("scene_id").alias("job_id"),
        (G.ragged_count("W", "tile_size", "overlap") * G.ragged_count("H", "tile_size", "overlap"))
        .cast("int").alias("tiles_count"))
    status = (screened.join(failed, "job_id", "left").join(n_tiles, "job_id", "left")
              .withColumn("error", F.coalesce("error", F.when(
                  F.col("decode_error").isNotNull(),
                  F.concat(F.lit("undecodable file: "), "decode_error")))))
    done = F.col("error").isNull()
    status = status.select(
        "job_id", F.when(done, "completed").otherwise("failed").alias("status"), "error",
        F.col("tile_size").cast("int"), F.col("overlap").cast("int"), "blending", "use_mock",
        F.when(done, F.col("tiles_count")).cast("int").alias("tiles_count"),
        F.col("width").cast("int"), F.col("height").cast("int"), "filename").checkpoint()
    pngs = tile_pngs(tiles)
    if write:
        base = f"{store}/processed/"
        cells = blend_jobs(tiles, screened)
        result = X.export_png(cells.select("scene_id", "W", "H", "x", "y", "width", "height",
                                           F.lit(3).alias("bands"), "data"),
                              cells.select("scene_id", "W", "H").distinct())
        meta = metadata_json(status.where("status = 'completed'"))
        outs = (pngs.select(F.concat(F.lit(base), "job_id", F.lit("/tiles/"), "name").alias("path"),
                            "content")
                .unionByName(result.select(F.concat(F.lit(base), "scene_id",
                                                    F.lit("/result_enhanced.png")).alias("path"),
                                           "content"))
                .unionByName(meta.select(F.concat(F.lit(base), "job_id", F.lit("/metadata.json"))
                                         .alias("path"), "content")))
        IO.append_entries(FS.write_files(outs), f"{store}/io_log")
    return status.select(*STATUS_COLUMNS), pngs, [tiles, decoded]


def release(cached) -> None:
    for d in cached:
        d.unpersist()


def process_jobs(spark: SparkSession, folder: str, store: str | None = None,
                 config=None) -> DataFrame:
    """Process every upload job and report its status and resolved parameters."""
    store = store or run_dir(spark, "uploads")
    status, _, cached = process(read_table(spark, folder, "jobs"),
                                read_table(spark, folder, "image_files"), store, config)
    release(cached)
    return status


def write_tiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The numbered tile PNGs, before and after enhancement, of every completed job."""
    store = store or run_dir(spark, "uploads")
    _, pngs, cached = process(read_table(spark, folder, "jobs"),
                              read_table(spark, folder, "image_files"), store, write=False)
    tiles_dir = f"{store}/tiles"
    pngs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "job_id", "kind").parquet(tiles_dir)
    release(cached)
    stored = spark.read.schema(TILE_PNG_SCHEMA).parquet(tiles_dir)
    return stored.select("job_id", "name", "kind", "tile_index", "x", "y", "width", "height",
                         "content")
