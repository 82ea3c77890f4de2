"""Catalog jobs: footprints, area-of-interest search against a brute-force
polygon test, sampling weights, catalog upserts and acquisition reruns."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from scenery.operators import catalog as C


# -- brute-force planar polygon test -------------------------------------------

def _orient(p, q, r):
    v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    return (v > 0) - (v < 0)


def _on_segment(p, q, r):
    return (min(p[0], q[0]) <= r[0] <= max(p[0], q[0])
            and min(p[1], q[1]) <= r[1] <= max(p[1], q[1]))


def _segments_meet(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 != o2 and o3 != o4:
        return True
    return ((o1 == 0 and _on_segment(a, b, c)) or (o2 == 0 and _on_segment(a, b, d))
            or (o3 == 0 and _on_segment(c, d, a)) or (o4 == 0 and _on_segment(c, d, b)))


def _inside(pt, ring):
    x, y = pt
    c = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            c = not c
    return c


def meet(p, q):
    n, m = len(p), len(q)
    for i in range(n):
        for j in range(m):
            if _segments_meet(p[i], p[(i + 1) % n], q[j], q[(j + 1) % m]):
                return True
    return _inside(p[0], q) or _inside(q[0], p)


def open_ring(r):
    return r[:-1] if len(r) > 1 and r[-1] == r[0] else r


SQUARE = [[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0]]
CASES = {
    "partial": ([[5.0, 5.0], [15.0, 5.0], [15.0, 15.0], [5.0, 15.0]], True),
    "inside": ([[2.0, 2.0], [4.0, 2.0], [4.0, 4.0]], True),
    "containing": ([[-5.0, -5.0], [20.0, -5.0], [20.0, 20.0], [-5.0, 20.0]], True),
    "corner": ([[10.0, 10.0], [12.0, 10.0], [12.0, 12.0]], True),
    "crossing": ([[-2.0, 4.0], [12.0, 4.0], [12.0, 6.0], [-2.0, 6.0]], True),
    "disjoint": ([[20.0, 20.0], [25.0, 20.0], [25.0, 25.0]], False),
    "box_only": ([[9.0, 13.0], [13.0, 9.0], [13.0, 13.0]], False),
}


def test_sample_scenes_follows_day_weights(spark):
    # Made-up catalog: day one holds one product, day two holds nine.
    rows = [("GRD/2024/1/1/EW/DH/A.SAFE/manifest.safe", "<r/>")]
    rows += [(f"GRD/2024/1/2/EW/DH/B{i}.SAFE/manifest.safe", "<r/>") for i in range(9)]
    man = spark.createDataFrame(rows, "key string, content string")
    cands = C.candidates(man, "2024-01-01", "2024-01-02")
    # The first draw of 2000 seeds at once: the smallest key per seed.
    keyed = (cands.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(1999))))
             .withColumn("k", C.sample_key(F.col("seed"))))
    first = keyed.groupBy("seed").agg(F.min_by("acq_date", "k").alias("d"))
    share = first.where(F.dayofmonth("d") == 1).count() / 2000
    assert abs(share - 0.5) < 0.05
    same = C.sample_scenes(man, "2024-01-01", "2024-01-02", max_scenes=4, seed=7).collect()
    again = C.sample_scenes(man, "2024-01-01", "2024-01-02", max_scenes=4, seed=7).collect()
    assert same == again and len({r.product_name for r in same}) == 4
    assert len(C.sample_scenes(man, "2024-01-01", "2024-01-02", max_scenes=50).collect()) == 10


def test_reversed_range_is_an_error(spark):
    man = spark.createDataFrame([("k", "c")], "key string, content string")
    with pytest.raises(ValueError):
        C.catalog_prefixes(man, "2024-02-01", "2024-01-01")
