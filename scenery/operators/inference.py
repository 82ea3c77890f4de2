"""Model inference over tiles.

A model is any callable taking a float32 batch ``(N, C, H, W)`` in [0, 1]
and returning a batch of the same shape. It is described by a
:class:`ModelSpec` whose ``loader`` builds it; each Python worker process
loads a spec once and keeps it in a module-level cache, so a model is not
reloaded per task or per batch. Tiles reach the model through
``mapInPandas`` in bounded batches; tiles of different shapes (ragged grid
edges) are batched separately because they do not stack.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.functions import kernels as K
from scenery.operators.blocks import from_tensor, to_tensor
from scenery.operators.rasters import in_slices


@dataclass(frozen=True)
class ModelSpec:
    """How to build a model: a name, a loader and the batch size.

    The name identifies the model within a worker process: give two models, or two
    versions of one, different names.
    """
    name: str
    loader: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 2


#: Model batches whose results a worker holds before it hands them on.
SLICE = 4

_CACHE: dict = {}


def load(spec: ModelSpec):
    """The model of ``spec``, loaded at most once per worker process."""
    # A loader is a new object in every task, so the name is the key.
    m = _CACHE.get(spec.name)
    if m is None:
        m = spec.loader()
        _CACHE[spec.name] = m
    return m


def _classic(batch: np.ndarray) -> np.ndarray:
    out = np.empty_like(batch)
    for i in range(batch.shape[0]):
        tile = from_tensor(batch[i])
        out[i] = to_tensor(K.enhance_classic(tile))
    return out


def classic_model() -> Callable[[np.ndarray], np.ndarray]:
    """The classic enhancer (median then unsharp mask) behind the model interface."""
    return _classic


def onnx_model(path: str, input_name: str | None = None):
    """A loader for an ONNX image model (``(N, C, H, W)`` float32 in and out)."""
    def loader():
        import onnxruntime as ort
        sess = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        name = input_name or sess.get_inputs()[0].name

        def run(batch: np.ndarray) -> np.ndarray:
            return sess.run(None, {name: batch.astype(np.float32)})[0]
        return run
    return loader


CLASSIC = ModelSpec("classic", classic_model, 2)

RESULT_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("tile_index", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("data", T.BinaryType()),
])


def _run_batch(model, tiles):
    batch = np.stack([to_tensor(t) for t in tiles])
    out = np.asarray(model(batch), dtype=np.float32)
    if out.shape != batch.shape:
        raise ValueError(f"model returned shape {out.shape} for input {batch.shape}")
    return [from_tensor(o) for o in out]


def infer(tiles: DataFrame, spec: ModelSpec = CLASSIC, fallback: bool = True) -> DataFrame:
    """Run the model over three-band tiles (``scene_id, tile_index, x, y,
    width, height, W, H, data``).

    Batches hold up to ``spec.batch_size`` tiles of one shape. With
    ``fallback`` a failed batch is retried tile by tile and a tile that still
    fails passes through unchanged with status ``fallback`` and its error;
    otherwise a failure fails the task. Every tile's result depends only on
    the tile, not on its batch.
    """
    src = tiles.select("scene_id", "tile_index", "x", "y", "width", "height", "W", "H", "data")
    cols = [f.name for f in RESULT_SCHEMA.fields]

    def run(it):
        model = load(spec)
        for pdf in in_slices(it, SLICE * spec.batch_size):
            rows = []
            groups: OrderedDict = OrderedDict()
            for r in pdf.itertuples(index=False):
                groups.setdefault((int(r.height), int(r.width)), []).append(r)
            for (h, w), rs in groups.items():
                for k in range(0, len(rs), spec.batch_size):
                    part = rs[k:k + spec.batch_size]
                    arrays = [K.block_array(r.data, h, w, 3) for r in part]
                    try:
                        results = [(o, "ok", None) for o in _run_batch(model, arrays)]
                    except Exception:  # retry the batch tile by tile
                        if not fallback:
                            raise
                        results = []
                        for a in arrays:
                            try:
                                results.append((_run_batch(model, [a])[0], "ok", None))
                            except Exception as e:  # the tile passes through unchanged
                                results.append((a, "fallback", f"{type(e).__name__}: {e}" or "error"))
                    for r, (o, st, err) in zip(part, results):
                        rows.append({"scene_id": r.scene_id, "tile_index": int(r.tile_index),
                                     "x": int(r.x), "y": int(r.y), "width": w, "height": h,
                                     "W": int(r.W), "H": int(r.H), "status": st, "error": err,
                                     "data": np.ascontiguousarray(o).tobytes()})
            yield pd.DataFrame(rows, columns=cols)

    return src.mapInPandas(run, RESULT_SCHEMA)


def failed_tiles(tiles: DataFrame) -> DataFrame:
    """Scenes with tiles that the model failed on: their indexes, ascending, and the
    error of the first one."""
    return tiles.where("status = 'fallback'").groupBy("scene_id").agg(
        F.sort_array(F.collect_list("tile_index")).alias("failed_tiles"),
        F.min_by("error", "tile_index").alias("tile_error"))
