"""Whole-scene NumPy versions of the raster rules, written directly from their
definitions, used only to check the block-wise Spark jobs on small tables."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq


def load_blocks(folder: str):
    return pq.read_table(f"{folder}/scene_blocks.parquet").to_pandas()


def chosen(df, latest=True):
    good = df[df.data.notna()]
    good = good[good.data.map(len) == good.width * good.height * good.bands]
    out = {}
    for r in good.itertuples(index=False):
        k = (r.scene_id, r.block_index)
        t = r.ingested_at.value
        key = (-t if latest else t, bytes(r.data))
        if k not in out or key < out[k][0]:
            out[k] = (key, r)
    return [v[1] for v in out.values()]


def rasters(folder: str, three=True, latest=True):
    rows = chosen(load_blocks(folder), latest)
    scenes = {}
    for r in rows:
        scenes.setdefault(r.scene_id, []).append(r)
    res = {}
    for sid, bl in scenes.items():
        W = max(r.x + r.width for r in bl)
        H = max(r.y + r.height for r in bl)
        nb = bl[0].bands
        a = np.zeros((H, W, nb), np.uint8)
        for r in sorted(bl, key=lambda r: r.block_index):
            a[r.y:r.y + r.height, r.x:r.x + r.width] = np.frombuffer(
                r.data, np.uint8).reshape(r.height, r.width, r.bands)
        if three:
            if nb in (1, 2):
                a = np.repeat(a[:, :, :1], 3, axis=2)
            elif nb == 4:
                a = a[:, :, :3]
        res[sid] = a
    return res


def median3(a):
    p = np.pad(a, ((1, 1), (1, 1), (0, 0)), mode="edge").astype(np.int32)
    win = np.lib.stride_tricks.sliding_window_view(p, (3, 3), axis=(0, 1))
    H, W, C = a.shape
    flat = win.reshape(H, W, C, 9)
    return np.sort(flat, axis=-1)[..., 4].astype(np.uint8)


def blur_pass(a, axis):
    p = np.pad(a, [(2, 2) if i == axis else (0, 0) for i in range(3)], mode="edge")
    n = a.shape[axis]
    taps = [3, 8, 8, 8, 3]
    acc = np.full(a.shape, 15, np.int64)
    for k, t in enumerate(taps):
        sl = [slice(None)] * 3
        sl[axis] = slice(k, k + n)
        acc += t * p[tuple(sl)]
    return acc // 30


def unsharp(a):
    v = a.astype(np.int64)
    b = v
    for _ in range(3):
        b = blur_pass(b, 1)
    for _ in range(3):
        b = blur_pass(b, 0)
    d = v - b
    adj = (d * 150 / 100).astype(np.int64)
    out = np.where(np.abs(d) > 3, np.clip(v + adj, 0, 255), v)
    return out.astype(np.uint8)


def clamped_starts(L, t, overlap):
    if t >= L:
        return [0]
    step = t - overlap
    s = list(range(0, L - t + 1, step))
    if s[-1] != L - t:
        s.append(L - t)
    return s


def clamped_tiles(W, H, tile=512, overlap=32):
    t = min(tile, W, H)
    xs, ys = clamped_starts(W, t, overlap), clamped_starts(H, t, overlap)
    out = []
    for iy, y in enumerate(ys):
        for ix, x in enumerate(xs):
            out.append((iy * len(xs) + ix, x, y, t, t))
    return out


def ragged_tiles(W, H, tile=512, overlap=32):
    step = tile - overlap
    xs, ys = list(range(0, W, step)), list(range(0, H, step))
    return [(iy * len(xs) + ix, x, y, min(tile, W - x), min(tile, H - y))
            for iy, y in enumerate(ys) for ix, x in enumerate(xs)]


@lru_cache(maxsize=None)
def weights(h, w, mode="gaussian", ratio=0.5):
    q = np.zeros((h, w), np.int64)
    sigma = ratio * min(h, w)
    for ty in range(h):
        for tx in range(w):
            if mode == "gaussian":
                d2 = (ty - (h - 1) / 2) ** 2 + (tx - (w - 1) / 2) ** 2
                wt = max(math.exp(-d2 / (2 * sigma * sigma)), 0.001)
            else:
                wt = 1.0
            q[ty, tx] = math.floor(2 ** 20 * wt + 0.5)
    return q


def mosaic(a, tiles, mode, kernel):
    H, W = a.shape[:2]
    num = np.zeros((H, W, 3), np.int64)
    den = np.zeros((H, W, 1), np.int64)
    over = np.zeros((H, W, 3), np.uint8)
    for idx, x, y, w, h in sorted(tiles):
        t = a[y:y + h, x:x + w]
        e = kernel(t) if kernel else t
        if mode == "overwrite":
            over[y:y + h, x:x + w] = e
            continue
        q = weights(h, w, "gaussian" if mode == "gaussian" else "constant")
        num[y:y + h, x:x + w] += q[:, :, None] * e
        den[y:y + h, x:x + w, 0] += q
    if mode == "overwrite":
        return over
    return np.where(den > 0, num // np.maximum(den, 1), 0).astype(np.uint8)


def psnr(x, y):
    mse = np.mean((x.astype(np.float64) - y.astype(np.float64)) ** 2)
    return float("inf") if mse == 0 else 20 * math.log10(255 / math.sqrt(mse))


def ssim(x, y):
    x = x.astype(np.float64).ravel()
    y = y.astype(np.float64).ravel()
    mx, my = x.mean(), y.mean()
    vx, vy = x.var(), y.var()
    cov = ((x - mx) * (y - my)).mean()
    c1, c2 = 6.5025, 58.5225
    return ((2 * mx * my + c1) * (2 * cov + c2)) / ((mx * mx + my * my + c1) * (vx + vy + c2))


def long_rows(sid, a):
    H, W, nb = a.shape
    return {(sid, b, y, x): int(a[y, x, b]) for b in range(nb) for y in range(H) for x in range(W)}
