"""Jobs on deliveries, tile export, other image formats and failing models, against
whole-scene NumPy versions."""

import datetime as dt
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
from scenery.operators import inference as Inf
from scenery.operators.blocks import from_tensor
from scenery.plans import enhance, inference, rasters
from scenery.sources import store as S


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_compare_deliveries(spark, tables):
    latest, first = brute.rasters(tables), brute.rasters(tables, latest=False)
    rows = {r.scene_id: r for r in rasters.compare_deliveries(spark, tables).collect()}
    assert set(rows) == set(latest)
    for s, r in rows.items():
        a, b = first[s], latest[s]
        assert (r.first_height, r.first_width, r.latest_height, r.latest_width) == (*a.shape[:2], *b.shape[:2])
        if a.shape != b.shape:
            assert (r.status, r.changed_samples, r.psnr_db, r.ssim) == ("shape_mismatch", None, None, None)
            continue
        assert r.status == "scored" and r.changed_samples == int((a != b).sum())
        assert r.psnr_db == brute.psnr(a, b) or math.isclose(r.psnr_db, brute.psnr(a, b), rel_tol=1e-9)
        assert math.isclose(r.ssim, brute.ssim(a, b), rel_tol=1e-9)


def test_model_failures_reach_results_and_records(spark, folder, scratch):
    want = brute.rasters(folder)

    def picky(batch):  # made up for the test: a model that cannot do bright tiles
        if any(from_tensor(t).mean() > 90 for t in batch):
            raise RuntimeError("too bright")
        return Inf.classic_model()(batch)

    spec = Inf.ModelSpec("picky", lambda: picky, 2)
    rows = {r.scene_id: r for r in inference.model_failure_report(spark, folder, spec, scratch).collect()}
    records = {r.image_id: r for r in S.read_run_records(spark, scratch).collect()}
    assert set(rows) == set(records) == set(want)
    seen = set()
    for s, a in want.items():
        r, rec = rows[s], records[s]
        seen.add(r.status)
        assert (rec.status, rec.failed_tiles, rec.error) == (r.status, r.failed_tiles, r.error)
        h, w = a.shape[:2]
        if min(512, h, w) <= 32:
            assert (r.status, r.num_tiles, r.psnr_db, r.ssim) == ("rejected", 0, None, None)
            continue
        tiles = brute.clamped_tiles(w, h)
        bad = [i for i, x, y, tw, th in tiles if a[y:y + th, x:x + tw].mean() > 90]
        assert r.num_tiles == len(tiles) and r.failed_tiles == bad and bool(r.error) == bool(bad)
        assert r.status == ("ok" if not bad else "failed" if len(bad) == len(tiles) else "partial")
        keep = lambda t: t if t.mean() > 90 else brute.unsharp(brute.median3(t))
        e = brute.mosaic(a, tiles, "gaussian", keep)
        assert r.psnr_db == brute.psnr(a, e) or math.isclose(r.psnr_db, brute.psnr(a, e), rel_tol=1e-9)
    assert "ok" in seen and "failed" in seen


def test_only_the_named_dates_are_read(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    for day in days[:2]:
        block = spark.createDataFrame([("a b=c", 0, 0, 0, 1, 1, 1, bytes([day.day]))],
                                      "scene_id string, block_index int, x int, y int, width int, height int, bands int, data binary")
        S.write_scene_blocks(block, scratch, "enhanced", day)
    read = lambda *dates: S.read_scene_blocks(spark, scratch, dates)
    rows = read(*days[1:]).collect()
    assert [(r.scene_id, r.kind, r.date, bytes(r.data)) for r in rows] == [("a b=c", "enhanced", days[1], b"\2")]
    assert all("date=2024-01-02" in f for f in read(*days[1:]).inputFiles())
    assert read(*days).count() == 2 and read(days[2]).count() == 0 and read().count() == 0


def test_second_run_leaves_one_record_per_image(spark, small_folder, scratch):
    a = enhance.read_results(spark, small_folder, scratch).count()
    assert a and enhance.read_results(spark, small_folder, scratch).count() == a
    ids = [r.image_id for r in S.read_run_records(spark, scratch).collect()]
    assert len(ids) == len(set(ids))
    assert all(os.path.isdir(r.metadata_path) for r in S.read_run_records(spark, scratch).collect())
