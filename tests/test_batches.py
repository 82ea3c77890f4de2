"""Long-form results come in bounded pieces."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.operators import blocks as B
from scenery.operators import inference as Inf
from scenery.operators import rasters as R


def test_frames_are_put_together_up_to_a_bound(monkeypatch):
    monkeypatch.setattr(R, "BATCH_SAMPLES", 10)
    sizes = [3, 4, 5, 1, 30, 2]
    got = list(R.in_batches(pd.DataFrame({"v": np.arange(n)}) for n in sizes))
    assert [len(f) for f in got] == [12, 31, 2] and list(R.in_batches([])) == []


def test_pieces_hold_every_sample(spark, monkeypatch):
    """Made-up blocks of all band counts, one without data."""
    monkeypatch.setattr(R, "BATCH_SAMPLES", 50)
    rng = np.random.default_rng(1)
    rows, want = [], set()
    for i in range(12):
        h, w, b = int(rng.integers(1, 9)), int(rng.integers(1, 9)), i % 4 + 1
        a = rng.integers(0, 256, (h, w, b), dtype=np.uint8)
        rows.append((f"s{i}", 5, 7, w, h, b, a.tobytes()))
        want |= {(f"s{i}", k, y + 7, x + 5, int(a[y, x, k])) for k in range(b) for y in range(h) for x in range(w)}
    blocks = spark.createDataFrame([*rows, ("none", 0, 0, 1, 1, 1, None)], "scene_id string, x int, y int, width int, height int, bands int, data binary")
    assert {tuple(r) for r in R.explode_samples(blocks.coalesce(1)).collect()} == want
    inside = R.explode_samples(blocks, window=(6, 8, 3, 2)).collect()
    assert {tuple(r) for r in inside} == {(s, k, y - 8, x - 6, v) for s, k, y, x, v in want if 8 <= y < 10 and 6 <= x < 9}


class Plan:
    """Stands for a DataFrame and keeps the function that its workers would run."""
    schema = T.StructType([T.StructField("path", T.StringType()), *(T.StructField(f"image_{c}", T.IntegerType()) for c in ("width", "height", "bands"))])

    def select(self, *columns):
        return self

    def mapInPandas(self, run, schema):
        self.run = run
        return self

    mapInArrow = mapInPandas


def blocks_of(n, side=64, **more):
    """One large batch of ``n`` equal three-band blocks."""
    data = np.arange(side * side * 3, dtype=np.int64).astype(np.uint8).tobytes()
    one = {"scene_id": "s", "block_index": 0, "x": 0, "y": 0, "width": side, "height": side, "bands": 3, "W": side, "H": side, "data": data}
    return pd.DataFrame([one | more] * n)


def test_tensors_are_handed_on_before_the_next_are_made():
    got = [len(f) for f in B.tensor_convert(Plan()).run([blocks_of(1000)])]
    assert sum(got) == 1000 and max(got) <= 256


def test_model_results_are_handed_on_before_the_next_are_made():
    spec = Inf.ModelSpec("unchanged", lambda: lambda batch: batch, 2)
    got = [len(f) for f in Inf.infer(Plan(), spec).run([blocks_of(50, 16, tile_index=0)])]
    assert sum(got) == 50 and max(got) <= 8


def test_failed_tiles_are_handed_on_before_the_next_are_made():
    def fail(batch):
        raise ValueError("no result")

    spec = Inf.ModelSpec("fails always", lambda: fail, 2)
    got = list(Inf.infer(Plan(), spec).run([blocks_of(50, 16, tile_index=0)]))
    assert max(map(len, got)) <= 8 and pd.concat(got)["status"].tolist() == ["fallback"] * 50


def test_cells_of_a_region_are_blended_in_one_task(spark):
    ext = spark.createDataFrame([("a", 5000, 300, 3), ("b", 300, 2500, 3)], "scene_id string, W int, H int, B int")
    cells = {by: R.blend(R.gap_fragments(ext), by_region=by).withColumn("task", F.spark_partition_id()).collect() for by in (False, True)}
    region = {}
    for c in cells[True]:
        region.setdefault((c.scene_id, c.brow // R.REGION, c.bcol // R.REGION), set()).add(c.task)
    assert len(region) == 5 and all(len(tasks) == 1 for tasks in region.values())
    assert {c[:-1] for c in cells[True]} == {c[:-1] for c in cells[False]} and len(cells[True]) == len(cells[False]) == 60


def test_halved_blocks_are_handed_on_before_the_next_are_made():
    got = [len(f) for f in B.downscale_blocks(Plan()).run([blocks_of(1000)])]
    assert sum(got) == 1000 and max(got) <= 256
