"""Multi-scale similarity against a version that sees whole scenes."""

import os

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

import brute
from scenery.operators import msssim
from scenery.plans import enhance


def whole(x, y):
    g = np.exp(-((np.arange(11) - 5) ** 2) / 4.5)
    g = np.outer(g, g) / g.sum() ** 2
    value = np.ones(3)
    x, y = x.astype(float), y.astype(float)
    for scale, w in enumerate([0.0448, 0.2856, 0.3001, 0.2363, 0.1333]):
        if scale:
            h, v = x.shape[0] // 2 * 2, x.shape[1] // 2 * 2
            x, y = ((a[:h:2, :v:2] + a[1:h:2, :v:2] + a[:h:2, 1:v:2] + a[1:h:2, 1:v:2]) / 4 for a in (x, y))
        mean = lambda a: np.einsum("yxcij,ij->yxc", sliding_window_view(a, (11, 11), axis=(0, 1)), g)
        mx, my = mean(x), mean(y)
        cs = (2 * (mean(x * y) - mx * my) + 58.5225) / (mean(x * x) - mx**2 + mean(y * y) - my**2 + 58.5225)
        if scale == 4:
            cs = cs * (2 * mx * my + 6.5025) / (mx**2 + my**2 + 6.5025)
        value *= np.maximum(cs.mean(axis=(0, 1)), 0) ** w
    return value.mean()


def cells(spark, scenes):
    """Two rasters of each scene as work cells."""
    rows = [(s, x, y, min(256, a.shape[1] - x), min(256, a.shape[0] - y), a.shape[1], a.shape[0],
             *(np.ascontiguousarray(k[y:y + 256, x:x + 256]).tobytes() for k in (a, b)))
            for s, (a, b) in scenes.items() for y in range(0, a.shape[0], 256) for x in range(0, a.shape[1], 256)]
    return spark.createDataFrame(rows, "scene_id string, x int, y int, width int, height int, W int, H int, original binary, data binary")


def test_equals_whole_scenes(spark):
    rng = np.random.default_rng(4)
    scenes = {}
    for h, w in [(176, 176), (177, 530), (600, 263), (4200, 180)]:
        a = np.clip(np.cumsum(rng.normal(0, 9, (h, w, 3)), axis=1) + 128, 0, 255).astype(np.uint8)
        scenes[f"{h}x{w}"] = a, np.clip(a + rng.normal(0, 25, a.shape), 0, 255).astype(np.uint8)
    a, b = scenes["177x530"]
    scenes |= {"same": (a, a), "turned": (b, a), "opposite": (a, 255 - a), "short": (a[:175], b[:175])}
    got = {r.scene_id: r.ms_ssim for r in msssim.ms_ssim(cells(spark, scenes)).collect()}
    assert got["same"] == 1 and got["turned"] == pytest.approx(got["177x530"], rel=1e-12) and "short" not in got
    for s, value in got.items():
        assert value == pytest.approx(whole(*scenes[s]), rel=1e-9)


def test_enhanced_scenes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    want = brute.rasters(folder)
    got = {r.scene_id: r.ms_ssim for r in enhance.ms_ssim(spark, folder).collect()}
    assert set(got) == set(want)
    checked = 0
    for s, a in want.items():
        if min(a.shape[:2]) < 176:
            assert got[s] is None
        elif checked < 12:
            b = brute.mosaic(a, brute.clamped_tiles(a.shape[1], a.shape[0]), "gaussian", lambda t: brute.unsharp(brute.median3(t)))
            assert got[s] == pytest.approx(whole(a, b), rel=1e-9)
            checked += 1
    assert checked
