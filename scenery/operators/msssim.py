"""Multi-scale structural similarity of two rasters of a scene.

Each work cell is averaged down to all scales at once. At every scale the averages are
regrouped into regions of ``REGION`` pixels, each with the border strip that windows
starting in it still reach. So no task holds more than one region, at any scale, and the
score is that of the whole scene.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.operators.rasters import C1, C2, CELL

#: Exponents of the scales, from full size to a sixteenth.
WEIGHTS = (0.0448, 0.2856, 0.3001, 0.2363, 0.1333)
WINDOW, SIGMA = 11, 1.5
REGION = 256
#: Shortest side whose smallest scale still holds a window.
MIN_SIDE = WINDOW << len(WEIGHTS) - 1

PYRAMID = "scene_id string, scale int, row int, col int, x int, y int, width int, height int, first binary, second binary"
SUMS = "scene_id string, scale int, band int, n long, structure double, both double"


def block_sums(a: np.ndarray, side: int) -> np.ndarray:
    """Sums over squares of ``side`` pixels; an incomplete last row or column is dropped.
    Up to side 16, sums of bytes fit 16 bits."""
    h, w = a.shape[0] // side, a.shape[1] // side
    return a[:h * side, :w * side].reshape(h, side, w, side, a.shape[2]).sum(axis=(1, 3), dtype=np.uint16)


def pyramid(cells: DataFrame) -> DataFrame:
    """Every scale of two rasters, cut for the regions that need each part.

    ``cells``: work cells with ``x, y, width, height`` and three-band samples of one
    raster in ``original`` and of the other in ``data``.
    """
    def near(start: int, size: int):
        """Regions whose windows reach pixels from ``start`` on, and what they need."""
        for region in range(max(start // REGION - 1, 0), (start + size - 1) // REGION + 1):
            low, high = max(start, region * REGION), min(start + size, (region + 1) * REGION + WINDOW - 1)
            if low < high:
                yield region, low, high

    def run(batches):
        for rows in batches:
            for r in rows.itertuples(index=False):
                out = []
                pair = [np.frombuffer(d, np.uint8).reshape(r.height, r.width, 3) for d in (r.original, r.data)]
                for scale in range(len(WEIGHTS)):
                    one, two = (block_sums(a, 1 << scale) for a in pair)
                    x, y = r.x >> scale, r.y >> scale
                    for row, top, bottom in near(y, one.shape[0]):
                        for col, left, right in near(x, one.shape[1]):
                            part = slice(top - y, bottom - y), slice(left - x, right - x)
                            out.append((r.scene_id, scale, row, col, left, top, right - left, bottom - top, one[part].tobytes(), two[part].tobytes()))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in PYRAMID.split(", ")])

    return cells.select("scene_id", "x", "y", "width", "height", "original", "data").mapInPandas(run, PYRAMID)


def smoothed(a: np.ndarray) -> np.ndarray:
    """Gaussian means under every window that fits entirely."""
    weights = np.exp(-((np.arange(WINDOW) - WINDOW // 2) ** 2) / (2 * SIGMA**2))
    weights /= weights.sum()
    for axis in (0, 1):
        n = a.shape[axis] - WINDOW + 1
        a = sum(w * a.take(range(i, i + n), axis) for i, w in enumerate(weights))
    return a


def similarity(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Structure, and structure times luminance, at every window position."""
    mx, my = smoothed(x), smoothed(y)
    vx, vy, cov = smoothed(x * x) - mx * mx, smoothed(y * y) - my * my, smoothed(x * y) - mx * my
    structure = (2 * cov + C2) / (vx + vy + C2)
    return structure, structure * (2 * mx * my + C1) / (mx * mx + my * my + C1)


def _score(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of one region over its window positions."""
    r0 = rows.iloc[0]
    left, top = int(r0["col"]) * REGION, int(r0["row"]) * REGION
    shape = (int((rows.y + rows.height).max()) - top, int((rows.x + rows.width).max()) - left, 3)
    if min(shape[:2]) < WINDOW:
        return pd.DataFrame([], columns=[c.split()[0] for c in SUMS.split(", ")])
    pair = np.zeros((2, *shape))
    for r in rows.itertuples(index=False):
        part = slice(r.y - top, r.y - top + r.height), slice(r.x - left, r.x - left + r.width)
        for a, data in zip(pair, (r.first, r.second)):
            a[part] = np.frombuffer(data, np.uint16).reshape(r.height, r.width, 3)
    structure, both = similarity(*(pair / 4.0 ** int(r0.scale)))
    return pd.DataFrame({"scene_id": r0.scene_id, "scale": r0.scale, "band": range(3), "n": structure[:, :, 0].size,
                         "structure": structure.sum(axis=(0, 1)), "both": both.sum(axis=(0, 1))})


def ms_ssim(cells: DataFrame) -> DataFrame:
    """``scene_id`` and ``ms_ssim`` of scenes whose sides reach ``MIN_SIDE``; see
    :func:`pyramid` for ``cells``."""
    sums = pyramid(cells.where((F.col("W") >= MIN_SIDE) & (F.col("H") >= MIN_SIDE))).groupBy("scene_id", "scale", "row", "col").applyInPandas(_score, SUMS)
    total = sums.groupBy("scene_id", "band", "scale").agg(*(F.sum(c).alias(c) for c in ("n", "structure", "both")))
    mean = F.when(F.col("scale") == len(WEIGHTS) - 1, F.col("both")).otherwise(F.col("structure")) / F.col("n")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("scale") + 1)
    bands = total.groupBy("scene_id", "band").agg(F.product(F.pow(F.greatest(mean, F.lit(0.0)), weight)).alias("value"))
    return bands.groupBy("scene_id").agg(F.avg("value").alias("ms_ssim"))
