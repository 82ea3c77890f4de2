"""NumPy pixel kernels that run inside Spark tasks on bounded arrays.

Arrays are ``(rows, columns, bands)``. Kernels that look at neighbours work on
a *window*: the target block plus a halo of neighbouring pixels. ``margins``
gives the halo on each side (top, bottom, left, right) and ``edges`` says
whether the scene border lies at that side of the window; at a scene border
every filter pass replicates the edge sample, elsewhere it reads the halo.
A tile filtered on its own is a window with no halo and borders all round.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

ALL_EDGES = (True, True, True, True)
NO_MARGINS = (0, 0, 0, 0)

# Radii of the neighbourhood each filter needs around a block.
MEDIAN_HALO = 1
UNSHARP_HALO = 6

# Blur taps of one extended-box pass (sum 30), unsharp percent and threshold.
BLUR_TAPS = (3, 8, 8, 8, 3)
UNSHARP_PERCENT = 150
UNSHARP_THRESHOLD = 3

WEIGHT_SCALE = 1 << 20
WEIGHT_FLOOR = 0.001


def block_array(data: bytes, height: int, width: int, bands: int) -> np.ndarray:
    """Interleaved row-major bytes as a ``(height, width, bands)`` uint8 array."""
    return np.frombuffer(data, dtype=np.uint8, count=height * width * bands).reshape(
        height, width, bands)


def to_three_bands(a: np.ndarray) -> np.ndarray:
    """Grey repeated to three bands; grey+alpha keeps grey; RGBA drops alpha."""
    b = a.shape[2]
    if b == 3:
        return a
    if b in (1, 2):
        return np.repeat(a[:, :, :1], 3, axis=2)
    return a[:, :, :3]


def _pad(a: np.ndarray, axis: int, before: int, after: int) -> np.ndarray:
    if before == 0 and after == 0:
        return a
    pw = [(0, 0)] * a.ndim
    pw[axis] = (before, after)
    return np.pad(a, pw, mode="edge")


def _shrink(margins, edges, axis: int, r: int):
    t, b, l, rr = margins
    et, eb, el, er = edges
    if axis == 0:
        return (t if et else t - r, b if eb else b - r, l, rr)
    return (t, b, l if el else l - r, rr if er else rr - r)


def _pass_1d(a: np.ndarray, margins, edges, axis: int):
    """One blur pass along ``axis`` with edge replication at scene borders.

    Sums stay below 2^15 (30 * 255 + 15), so the pass runs in int16.
    """
    r = len(BLUR_TAPS) // 2
    et, eb, el, er = edges
    lo, hi = (et, eb) if axis == 0 else (el, er)
    p = _pad(a, axis, r if lo else 0, r if hi else 0)
    n = p.shape[axis] - 2 * r

    def tap(k):
        sl = [slice(None)] * p.ndim
        sl[axis] = slice(k, k + n)
        return p[tuple(sl)]

    t0, t1 = BLUR_TAPS[0], BLUR_TAPS[1]
    acc = t0 * (tap(0) + tap(4)) + t1 * (tap(1) + tap(2) + tap(3)) + 15
    return acc // 30, _shrink(margins, edges, axis, r)


def _crop(a: np.ndarray, margins, height: int, width: int) -> np.ndarray:
    t, _, l, _ = margins
    return a[t:t + height, l:l + width]


# Compare-exchange pairs of a median-of-nine sorting network (Paeth); after
# them the fifth value holds the median.
MEDIAN9_NETWORK = ((1, 2), (4, 5), (7, 8), (0, 1), (3, 4), (6, 7), (1, 2), (4, 5), (7, 8),
                   (0, 3), (5, 8), (4, 7), (3, 6), (1, 4), (2, 5), (4, 7), (4, 2), (6, 4),
                   (4, 2))


def median3(win: np.ndarray, margins=NO_MARGINS, edges=ALL_EDGES) -> np.ndarray:
    """3x3 median (fifth smallest of nine) per band; returns the target block."""
    t, b, l, r = margins
    height, width = win.shape[0] - t - b, win.shape[1] - l - r
    et, eb, el, er = edges
    p = _pad(win, 0, int(et), int(eb))
    p = _pad(p, 1, int(el), int(er))
    hh, ww = p.shape[0] - 2, p.shape[1] - 2
    v = [p[dy:dy + hh, dx:dx + ww] for dy in range(3) for dx in range(3)]
    for i, j in MEDIAN9_NETWORK:
        v[i], v[j] = np.minimum(v[i], v[j]), np.maximum(v[i], v[j])
    m = _shrink(_shrink(margins, edges, 0, 1), edges, 1, 1)
    return _crop(v[4], m, height, width).astype(np.uint8)


def unsharp(win: np.ndarray, margins=NO_MARGINS, edges=ALL_EDGES) -> np.ndarray:
    """Unsharp mask: blur by three passes along x then three along y, then add
    150% of the difference where it exceeds 3 (division truncates toward zero),
    clamped to 0..255. Returns the target block."""
    t, b, l, r = margins
    height, width = win.shape[0] - t - b, win.shape[1] - l - r
    v = win.astype(np.int16)
    blur, m = v, margins
    for _ in range(3):
        blur, m = _pass_1d(blur, m, edges, 1)
    for _ in range(3):
        blur, m = _pass_1d(blur, m, edges, 0)
    blur = _crop(blur, m, height, width)
    v = _crop(v, margins, height, width)
    d = v.astype(np.int32) - blur
    adj = np.sign(d) * ((np.abs(d) * UNSHARP_PERCENT) // 100)
    out = np.where(np.abs(d) > UNSHARP_THRESHOLD, np.clip(v + adj, 0, 255), v)
    return out.astype(np.uint8)


def enhance_classic(tile: np.ndarray) -> np.ndarray:
    """The classic enhancer: 3x3 median then unsharp mask, the tile alone."""
    return unsharp(median3(tile))


def downscale2(a: np.ndarray) -> np.ndarray:
    """Halve each side by averaging 2x2 areas: (sum + 2) div 4; an odd last
    row or column is dropped."""
    h, w = (a.shape[0] // 2) * 2, (a.shape[1] // 2) * 2
    s = a[:h, :w].astype(np.int32)
    tot = s[0::2, 0::2] + s[1::2, 0::2] + s[0::2, 1::2] + s[1::2, 1::2]
    return ((tot + 2) // 4).astype(np.uint8)


@lru_cache(maxsize=64)
def blend_weights(height: int, width: int, mode: str = "gaussian", ratio: float = 0.5) -> np.ndarray:
    """Integer blending weights ``floor(2^20 * w + 0.5)`` of a tile shape.

    Gaussian: ``w = max(exp(-d^2 / (2 sigma^2)), 0.001)`` with ``d`` the
    distance from the tile centre and ``sigma = ratio * min(height, width)``;
    constant: ``w = 1``. Cached by shape, since every tile of a grid shares
    one or a few shapes.
    """
    if mode != "gaussian":
        return np.full((height, width), WEIGHT_SCALE, dtype=np.int64)
    sigma = ratio * min(height, width)
    ty = np.arange(height, dtype=np.float64)[:, None] - (height - 1) / 2.0
    tx = np.arange(width, dtype=np.float64)[None, :] - (width - 1) / 2.0
    d2 = ty * ty + tx * tx
    w = np.maximum(np.exp(-d2 / (2.0 * sigma * sigma)), WEIGHT_FLOOR)
    return np.floor(WEIGHT_SCALE * w + 0.5).astype(np.int64)


def moments(x: np.ndarray, y: np.ndarray):
    """Sums ``n, Σx, Σy, Σx², Σy², Σxy`` as Python ints, for pooled metrics."""
    x = x.astype(np.int64).ravel()
    y = y.astype(np.int64).ravel()
    return (int(x.size), int(x.sum()), int(y.sum()), int((x * x).sum()),
            int((y * y).sum()), int((x * y).sum()))
