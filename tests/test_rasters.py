"""Block-wise raster jobs against whole-scene NumPy versions of the same rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from scenery.functions import kernels as K
from scenery.plans import ingest
from scenery.plans import rasters as P


def classic(t):
    return brute.unsharp(brute.median3(t))


def collect_long(df, value="v"):
    return {(r.scene_id, r.band, r.y, r.x): getattr(r, value) for r in df.collect()}


@pytest.fixture(scope="module")
def scenes(folder):
    return brute.rasters(folder)


def test_median_filter_matches_whole_scene(spark, folder, scenes):
    got = collect_long(P.median_filter(spark, folder))
    want = {}
    for sid, a in scenes.items():
        want.update(brute.long_rows(sid, brute.median3(a)))
    assert got == want


def test_unsharp_matches_whole_scene(spark, folder, scenes):
    got = collect_long(P.unsharp_mask(spark, folder))
    want = {}
    for sid, a in scenes.items():
        want.update(brute.long_rows(sid, brute.unsharp(a)))
    assert got == want


@pytest.mark.parametrize("mode", ["gaussian", "average", "overwrite"])
def test_mosaics_match_whole_scene(spark, small_folder, mode):
    fn = {"gaussian": P.mosaic_gaussian, "average": P.mosaic_average,
          "overwrite": P.mosaic_overwrite}[mode]
    got = collect_long(fn(spark, small_folder))
    want = {}
    for sid, a in brute.rasters(small_folder).items():
        H, W = a.shape[:2]
        tiles = brute.clamped_tiles(W, H)
        want.update(brute.long_rows(sid, brute.mosaic(a, tiles, mode, classic)))
    assert got == want


def test_psnr_ssim(spark, folder, scenes):
    ps = {r.scene_id: r for r in P.psnr(spark, folder).collect()}
    ss = {r.scene_id: r.ssim for r in P.ssim(spark, folder).collect()}
    assert set(ps) == set(scenes) == set(ss)
    for sid, a in scenes.items():
        m = brute.median3(a)
        assert ps[sid].n_samples == a.size
        want = brute.psnr(a, m)
        assert (math.isinf(want) and math.isinf(ps[sid].psnr_db)) or abs(ps[sid].psnr_db - want) < 1e-6
        assert abs(ss[sid] - brute.ssim(a, m)) < 1e-6


def test_roundtrip_is_exact(spark, folder):
    for grid in ("clamped", "ragged"):
        rows = P.tiling_roundtrip_check(spark, folder, grid=grid, tile_size=96, overlap=16).collect()
        assert rows and all(r.n_mismatch == 0 and r.max_abs_error == 0 for r in rows)


def test_tile_grids(spark, folder):
    raw = brute.load_blocks(folder)
    ext = raw.assign(xe=raw.x + raw.width, ye=raw.y + raw.height).groupby("scene_id").agg(
        W=("xe", "max"), H=("ye", "max"))
    got = {(r.scene_id, r.tile_index): (r.x, r.y, r.width, r.height)
           for r in P.tile_grid_clamped(spark, folder, 100, 10).collect()}
    want = {}
    for sid, r in ext.iterrows():
        for idx, x, y, w, h in brute.clamped_tiles(int(r.W), int(r.H), 100, 10):
            want[(sid, idx)] = (x, y, w, h)
    assert got == want
    got = {(r.scene_id, r.tile_index): (r.x, r.y, r.width, r.height)
           for r in P.tile_grid_ragged(spark, folder, 100, 10).collect()}
    want = {}
    for sid, r in ext.iterrows():
        for idx, x, y, w, h in brute.ragged_tiles(int(r.W), int(r.H), 100, 10):
            want[(sid, idx)] = (x, y, w, h)
    assert got == want


def test_split_tiles_small_grid(spark, small_folder):
    df = P.split_tiles(spark, small_folder, grid="ragged", tile_size=48, overlap=8)
    got = {(r.scene_id, r.tile_index, r.band, r.y, r.x): r.v for r in df.collect()}
    want = {}
    for sid, a in brute.rasters(small_folder).items():
        H, W = a.shape[:2]
        for idx, x, y, w, h in brute.ragged_tiles(W, H, 48, 8):
            for b in range(3):
                for yy in range(y, y + h):
                    for xx in range(x, x + w):
                        want[(sid, idx, b, yy, xx)] = int(a[yy, xx, b])
    assert got == want


def test_blend_weights_match_kernel(spark, folder):
    rows = P.blend_weights(spark, folder).collect()
    shapes = {(r.height, r.width) for r in rows}
    for h, w in shapes:
        q = K.blend_weights(h, w)
        sub = [r for r in rows if (r.height, r.width) == (h, w)]
        assert len(sub) == h * w
        assert all(q[r.ty, r.tx] == r.iweight for r in sub)


def test_downscale(spark, folder):
    got = collect_long(P.downscale_2x(spark, folder))
    want = {}
    for sid, a in brute.rasters(folder, three=False).items():
        want.update(brute.long_rows(sid, K.downscale2(a)))
    assert got == want


def test_kernel_known_cases():
    # Constant and extreme image pairs with known scores.
    x = np.full((64, 64, 3), 100, np.uint8)
    y = np.full((64, 64, 3), 120, np.uint8)
    assert abs(brute.psnr(x, y) - 22.110204) < 1e-5
    assert abs(brute.ssim(x, y) - 0.983611) < 1e-6
    assert brute.psnr(np.zeros((8, 8, 3)), np.full((8, 8, 3), 255)) == 0.0
    t = np.random.default_rng(1).integers(50, 200, (256, 256, 3), dtype=np.uint8)
    e = K.enhance_classic(t)
    assert e.shape == t.shape and e.dtype == np.uint8 and not np.array_equal(e, t)


def test_align_pair(spark, folder):
    got = {(r.scene_id, r.band, r.y, r.x): (r.v_a, r.v_b)
           for r in P.align_pair(spark, folder).collect()}
    a = brute.rasters(folder, latest=True)
    b = brute.rasters(folder, latest=False)
    want = {}
    for sid in a:
        ha, wa = a[sid].shape[:2]
        hb, wb = b[sid].shape[:2]
        h, w = min(ha, hb), min(wa, wb)
        for band in range(3):
            for y in range(h):
                for x in range(w):
                    want[(sid, band, y, x)] = (int(a[sid][y, x, band]), int(b[sid][y, x, band]))
    assert got == want


def test_enhance_classic_tiles(spark, small_folder):
    got = {(r.scene_id, r.tile_index, r.band, r.y, r.x): r.v
           for r in P.enhance_classic(spark, small_folder, tile_size=40, overlap=8).collect()}
    want = {}
    for sid, a in brute.rasters(small_folder).items():
        H, W = a.shape[:2]
        for idx, x, y, w, h in brute.clamped_tiles(W, H, 40, 8):
            e = classic(a[y:y + h, x:x + w])
            for band in range(3):
                for yy in range(h):
                    for xx in range(w):
                        want[(sid, idx, band, y + yy, x + xx)] = int(e[yy, xx, band])
    assert got == want


def test_unpack_blocks_matches_rows(spark, small_folder):
    got = {(r.scene_id, r.band, r.y, r.x): r.v for r in P.unpack_blocks(spark, small_folder).collect()}
    want = {}
    for r in sorted(brute.chosen(brute.load_blocks(small_folder)), key=lambda r: r.block_index):
        a = np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.bands)
        for b in range(r.bands):
            for y in range(r.height):
                for x in range(r.width):
                    want[(r.scene_id, b, r.y + y, r.x + x)] = int(a[y, x, b])
    assert got == want


def made_up_blocks(spark, rows):
    """Blocks of one value each, made up for the test: index, x, y, width, height, value."""
    return spark.createDataFrame(
        [("s", i, x, y, w, h, 1, bytes([v]) * (w * h), None) for i, x, y, w, h, v in rows],
        "scene_id string, block_index int, x int, y int, width int, height int, bands int, data binary, ingested_at timestamp")


def test_overlapping_blocks_give_each_pixel_once(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, *map(int, rng.integers(0, 150, 2)), *map(int, rng.integers(1, 65, 2)), i + 1) for i in range(40)]
    made_up_blocks(spark, rows).withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{scratch}/scene_blocks.parquet")
    want = {}
    for _, x, y, w, h, v in rows:
        want |= {(b, a): v for b in range(y, y + h) for a in range(x, x + w)}
    got = P.unpack_blocks(spark, scratch).collect()
    assert len(got) == len(want) and {(r.y, r.x): r.v for r in got} == want
    cut = P.crop(spark, scratch, 20, 30, 90, 70).collect()
    inside = {(y - 30, x - 20): v for (y, x), v in want.items() if 30 <= y < 100 and 20 <= x < 110}
    assert len(cut) == len(inside) and {(r.y, r.x): r.v for r in cut} == inside
    whole = {(r.y, r.x): r.v for r in P.median_filter(spark, scratch).where("band = 0").collect()}
    raster = np.zeros((max(y for y, _ in want) + 1, max(x for _, x in want) + 1, 3), np.uint8)
    for (y, x), v in want.items():
        raster[y, x] = v
    filtered = brute.median3(raster)
    assert all(v == filtered[y, x, 0] for (y, x), v in whole.items())


def test_oversized_block_is_quarantined(spark, scratch):
    rows = [("s", 0, 0, 0, 2, 2, 1, b"abcd", None), ("s", 1, 2, 0, 100_000, 100_000, 1, b"x", None), ("s", 2, 4, 0, 2**31 - 1, 2**31 - 1, 2**31 - 1, b"x", None)]
    spark.createDataFrame(rows, made_up_blocks(spark, [(0, 0, 0, 1, 1, 1)]).schema).withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{scratch}/scene_blocks.parquet")
    assert [r.block_index for r in ingest.ingest_scene_blocks(spark, scratch, store=f"{scratch}/store").collect()] == [0]
    assert {r.reason for r in spark.read.parquet(f"{scratch}/store/quarantine").collect()} == {
        "payload of 1 bytes, expected 10000000000", "payload of 1 bytes, expected more than can be stored"}
