"""Rasters when deliveries of a block differ in shape, gaps, and broken input.

All rows are made up for the tests."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from scenery.functions import params
from scenery.operators import iolog
from scenery.operators import rasters as R
from scenery.plans import rasters
from scenery.sources.files import write_files

SCHEMA = ("scene_id string, block_index int, x int, y int, width int, height int, bands int, "
          "data binary, ingested_at timestamp")


def block(scene, index, x, y, w, h, day, value=7, bands=1, data=None):
    return (scene, index, x, y, w, h, bands, bytes([value]) * (w * h * bands) if data is None else data, dt.datetime(2024, 1, day))


def stored(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/scene_blocks.parquet")
    return scratch


def test_extent_is_that_of_the_latest_delivery(spark, scratch):
    folder = stored(spark, scratch, [block("s", 0, 0, 0, 64, 10, 1), block("s", 0, 0, 0, 40, 10, 2),
                                     block("t", 0, 0, 0, 40, 10, 1), block("t", 0, 0, 0, 64, 10, 2)])
    size = lambda df: {r.scene_id: r.w for r in df.groupBy("scene_id").agg((F.max("x") + 1).alias("w")).collect()}
    assert size(rasters.median_filter(spark, folder)) == {"s": 40, "t": 64}
    assert size(rasters.downscale_2x(spark, folder)) == {"s": 20, "t": 32}
    assert size(rasters.align_pair(spark, folder)) == {"s": 40, "t": 40}
    assert rasters.align_pair(spark, folder, strict=True).count() == 0


def test_crop_does_not_bring_back_a_replaced_delivery(spark, scratch):
    folder = stored(spark, scratch, [block("s", 0, 0, 0, 64, 4, 1), block("s", 0, 0, 0, 40, 4, 2)])
    assert rasters.crop(spark, folder, x0=50, y0=0, w=10, h=4).count() == 0
    assert rasters.crop(spark, folder, x0=30, y0=0, w=20, h=4).count() == 40


def test_narrow_block_leaves_zeros(spark, scratch):
    folder = stored(spark, scratch, [block("s", 0, 0, 0, 42, 4, 1), block("s", 1, 0, 64, 52, 4, 1)])
    got = rasters.downscale_2x(spark, folder)
    assert got.count() == 26 * 34
    assert got.where("v > 0").count() == 21 * 2 + 26 * 2


@pytest.mark.parametrize("grid", ["clamped", "ragged"])
def test_blocks_go_only_to_tiles_they_meet(spark, grid):
    side, tile, overlap = 700, 256, 32
    cells = [(x, y, min(64, side - x), min(64, side - y)) for x, y in itertools.product(range(0, side, 64), repeat=2)]
    blocks = spark.createDataFrame([("s", *c, side, side) for c in cells], "scene_id string, x int, y int, width int, height int, W int, H int")
    pairs = R.block_tile_pairs(blocks, grid, tile, overlap).select("x", "y", "width", "height", "tx", "ty", "tw", "th").collect()
    step = tile - overlap
    if grid == "ragged":
        axis = [(s, min(tile, side - s)) for s in range(0, side, step)]
    else:
        axis = [(s, tile) for s in sorted({*range(0, side - tile + 1, step), side - tile})]
    meet = lambda a, n, b, m: a < b + m and b < a + n
    want = {(x, y, w, h, tx, ty, tw, th) for x, y, w, h in cells for tx, tw in axis for ty, th in axis
            if meet(x, w, tx, tw) and meet(y, h, ty, th)}
    assert {tuple(p) for p in pairs} == want and len(pairs) == len(want)


def test_gaps_keep_their_tiles_and_small_scenes_their_pixels(spark, scratch):
    far = [block("gap", 0, 0, 0, 64, 64, 1), block("gap", 399, 1216, 1216, 64, 64, 1)]
    folder = stored(spark, scratch, [*far, block("thin", 0, 0, 0, 64, 32, 1), block("thin", 1, 64, 0, 64, 32, 1)])
    tiles = rasters.split_tiles(spark, folder).where("scene_id = 'gap'").select("tile_index").distinct().count()
    assert tiles == 9
    thin = rasters.mosaic_average(spark, folder).where("scene_id = 'thin'")
    assert thin.count() == 128 * 32 * 3 and thin.where("v <> 0").count() == 0
    assert [r.n_mismatch for r in rasters.tiling_roundtrip_check(spark, folder).collect()] == [0]


def test_absurd_block_sizes_are_flagged(spark, scratch):
    folder = stored(spark, scratch, [block("s", 0, 0, 0, 65536, 65536, 1, bands=3, data=b"xy"), block("s", 1, 0, 0, 8, 8, 1)])
    assert {r.block_index: r.ok for r in rasters.check_tiles(spark, folder).collect()} == {0: False, 1: True}
    assert rasters.median_filter(spark, folder).count() == 8 * 8 * 3


def test_parameters_that_are_not_json():
    for text in ("[" * 100_000, '{"tile_size": NaN}', '{"overlap": Infinity}'):
        assert params.resolve(text)["problem"] == "unparseable"
    assert params.resolve('{"tile_size": 2147483647}')["problem"] is None


def test_appending_to_the_access_log_writes_each_file_once(spark, scratch):
    writes = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            writes.add(len(rows))
            yield rows

    for day in (1, 2):
        files = spark.createDataFrame([(f"{scratch}/f{day}_{i}", b"x") for i in range(5)], "path string, content binary")
        iolog.append_entries(write_files(files.mapInPandas(count, files.schema)), f"{scratch}/log")
        assert writes.value == 5 * day
    assert iolog.read_entries(spark, f"{scratch}/log").count() == 10
