"""Scene rasters held as packed pixel blocks.

A scene is stored as blocks of at most 64x64 pixels on a grid from (0, 0);
``data`` holds ``width * height * bands`` bytes, row-major, bands interleaved.
All raster work here keeps that packed form: Spark shuffles blocks, tiles or
block fragments (each bounded by the tile size), and NumPy kernels run inside
``applyInPandas`` / ``mapInPandas`` on one bounded group at a time. No step
gathers a whole scene into one task, so a long strip scene is spread over as
many tasks as it has tiles or blocks.

Long form (one row per ``scene_id, band, y, x``) is produced only at the end,
by :func:`explode_samples`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.functions import grid as G
from scenery.functions import kernels as K

BLOCK = 64
# Side of the work cells that blending and whole-scene filters group by: a
# multiple of the stored block size, so each stored block lies in one cell.
# Larger cells mean fewer Python groups and relatively smaller halos.
CELL = 256
# Side, in work cells, of the regions of a scene that one task blends where the result is
# stored: the cells of a region then go to one file without another shuffle.
REGION = 8

BLOCK_COLS = ["scene_id", "block_index", "x", "y", "width", "height", "bands", "data",
              "ingested_at"]


# ---------------------------------------------------------------------------
# Clean blocks and scene extents
# ---------------------------------------------------------------------------

def declared_size() -> Column:
    """Bytes that a row's payload should have; null beyond 64 bits."""
    return F.try_multiply(F.col("width").cast("long") * F.col("height"), F.col("bands"))


def is_good() -> Column:
    """A stored row is good when its payload is present and has the declared size."""
    return F.col("data").isNotNull() & F.coalesce(F.length("data") == declared_size(), F.lit(False))


def chosen_blocks(blocks: DataFrame, latest: bool = True) -> DataFrame:
    """One good row per ``(scene_id, block_index)``.

    ``latest=True`` keeps the delivery with the latest ``ingested_at``,
    ``latest=False`` the earliest; ties go to the smallest payload in byte
    order. The minimum lets Spark collapse exact repeats and re-deliveries
    map-side before the shuffle on the block key. Time and payload lead the compared
    row, so that each payload is moved and sorted once, not as a value and as its order.
    """
    micros = F.unix_micros(F.col("ingested_at"))
    rest = [c for c in BLOCK_COLS if c not in ("scene_id", "block_index", "data")]
    picked = (blocks.where(is_good())
              .groupBy("scene_id", "block_index")
              .agg(F.min(F.struct((-micros if latest else micros).alias("t"), "data", *rest)).alias("b")))
    return picked.select(*[c if c in ("scene_id", "block_index") else f"b.{c}" for c in BLOCK_COLS])


def disjoint(blocks: DataFrame) -> DataFrame:
    """Cut away what another block of the same scene covers: of two blocks that share
    pixels, the one with the greater ``block_index`` keeps them.

    Shared pixels are found from the blocks' bounds alone. Only blocks that lose some are
    rewritten, as the rectangles that are left of them.
    """
    bounds = F.struct("block_index", "x", "y", "width", "height")
    cells = lambda at, size: F.sequence(F.expr(f"{at} div {BLOCK}"), F.expr(f"({at} + {size} - 1) div {BLOCK}"))
    places = (blocks.select("scene_id", bounds.alias("b"), F.explode(cells("y", "height")).alias("row"), "x", "width")
              .select("scene_id", "b", "row", F.explode(cells("x", "width")).alias("col")))
    crowded = places.groupBy("scene_id", "row", "col").agg(F.collect_set("b").alias("all")).where(F.size("all") > 1)
    over = lambda b: F.filter("all", lambda o: (o["block_index"] > b["block_index"]) & (o["x"] < b["x"] + b["width"]) & (b["x"] < o["x"] + o["width"])
                              & (o["y"] < b["y"] + b["height"]) & (b["y"] < o["y"] + o["height"]))
    losers = (crowded.select("scene_id", F.explode(F.transform("all", lambda b: F.struct(b["block_index"].alias("block_index"), over(b).alias("over")))).alias("l"))
              .select("scene_id", "l.block_index", F.explode("l.over").alias("o"))
              .groupBy("scene_id", "block_index").agg(F.collect_set("o").alias("over")))

    def cut(batches):
        for rows in batches:
            for r in rows.itertuples(index=False):
                a = K.block_array(r.data, r.height, r.width, r.bands)
                free = np.ones(a.shape[:2], bool)
                for o in r.over:
                    free[max(o["y"] - r.y, 0):max(o["y"] + o["height"] - r.y, 0), max(o["x"] - r.x, 0):max(o["x"] + o["width"] - r.x, 0)] = False
                # Rows with the same free stretches make up rectangles.
                tops = [0, *(np.flatnonzero((free[1:] != free[:-1]).any(axis=1)) + 1), len(free)]
                left = []
                for top, bottom in zip(tops, tops[1:]):
                    turns = np.flatnonzero(np.diff(free[top].astype(np.int8), prepend=0, append=0))
                    for x0, x1 in turns.reshape(-1, 2):
                        left.append(r._replace(x=r.x + x0, y=r.y + top, width=x1 - x0, height=bottom - top, data=a[top:bottom, x0:x1].tobytes()))
                yield pd.DataFrame(left, columns=rows.columns)[names]

    names, keys = blocks.columns, ["scene_id", "block_index"]
    return blocks.join(losers, keys, "left_anti").unionByName(blocks.join(losers, keys).mapInPandas(cut, blocks.schema))


def extents(blocks: DataFrame) -> DataFrame:
    """Scene extent ``W = max(x + width)``, ``H = max(y + height)`` per scene.

    A plain aggregate: partial aggregation keeps a hot scene from landing
    whole in one task.
    """
    return blocks.groupBy("scene_id").agg(
        F.max(F.col("x") + F.col("width")).alias("W"),
        F.max(F.col("y") + F.col("height")).alias("H"),
        F.max("bands").alias("B"))


def with_extent(blocks: DataFrame, ext: DataFrame | None = None) -> DataFrame:
    """Attach ``W, H`` to every block (adaptive execution splits a skewed scene)."""
    if ext is None:
        ext = extents(blocks)
    return blocks.join(ext, "scene_id")


def grid_cells(ext: DataFrame, size: int = BLOCK) -> DataFrame:
    """Every cell of each scene's grid of ``size``-pixel squares, with its bounds."""
    return (ext
            .withColumn("brow", F.explode(F.sequence(F.lit(0), F.expr(f"(H - 1) div {size}"))))
            .withColumn("bcol", F.explode(F.sequence(F.lit(0), F.expr(f"(W - 1) div {size}"))))
            .withColumn("x", F.col("bcol") * size)
            .withColumn("y", F.col("brow") * size)
            .withColumn("width", F.least(F.lit(size), F.col("W") - F.col("x")))
            .withColumn("height", F.least(F.lit(size), F.col("H") - F.col("y"))))


# ---------------------------------------------------------------------------
# Long form
# ---------------------------------------------------------------------------

SAMPLE_SCHEMA = "scene_id string, band int, y int, x int, v int"

#: Samples that a worker expands before it hands them on, plus those of one tile.
BATCH_SAMPLES = 1 << 18


def in_slices(frames, rows: int):
    """Take large frames in pieces of ``rows`` rows: what is made of one piece can be handed
    on before the next, so a worker's memory does not grow with Spark's batches."""
    for frame in frames:
        for k in range(0, len(frame), rows):
            yield frame.iloc[k:k + rows]


def in_batches(frames):
    """Put small frames together until they hold ``BATCH_SAMPLES`` rows."""
    held, n = [], 0
    for frame in frames:
        held.append(frame)
        n += len(frame)
        if n >= BATCH_SAMPLES:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def explode_samples(df: DataFrame, keys=("scene_id",), bands_col: str | None = "bands",
                    three_bands: bool = False, window=None, out_keys=None,
                    value: str = "v", depth_col: str | None = None) -> DataFrame:
    """One row per sample of packed blocks: ``keys..., band, y, x, v``.

    ``df`` needs ``x, y, width, height, data`` and either a ``bands`` column or
    three-band data. ``three_bands`` converts grey and RGBA to three bands.
    ``window=(x0, y0, w, h)`` keeps samples inside the window and shifts
    coordinates to it. Where ``depth_col`` is 16, samples are big-endian pairs of bytes.
    Runs as a vectorised ``mapInArrow``: no shuffle.
    """
    keys = list(keys)
    out_keys = out_keys or keys
    fields = []
    in_schema = df.schema
    for k, ok in zip(keys, out_keys):
        fields.append(T.StructField(ok, in_schema[k].dataType, True))
    fields += [T.StructField("band", T.IntegerType()), T.StructField("y", T.IntegerType()),
               T.StructField("x", T.IntegerType()), T.StructField(value, T.IntegerType())]
    out_schema = T.StructType(fields)
    cols = keys + ["x", "y", "width", "height", "data"] + [c for c in (bands_col, depth_col) if c]
    src = df.select(*[F.col(c) for c in cols])

    names = [f.name for f in out_schema.fields]

    def samples(a, x0: int, y0: int):
        """Band, row, column and value of each sample, in this order."""
        h, w, nb = a.shape
        xr, yr = np.arange(x0, x0 + w, dtype=np.int32), np.arange(y0, y0 + h, dtype=np.int32)
        if window is not None:
            wx, wy, ww, wh = window
            cx, cy = (xr >= wx) & (xr < wx + ww), (yr >= wy) & (yr < wy + wh)
            a, xr, yr = a[cy][:, cx], xr[cx] - wx, yr[cy] - wy
        return (np.repeat(np.arange(nb, dtype=np.int32), len(yr) * len(xr)), np.tile(np.repeat(yr, len(xr)), nb),
                np.tile(xr, nb * len(yr)), np.ascontiguousarray(a.transpose(2, 0, 1)).ravel().astype(np.int32))

    def run(batches):
        for batch in batches:
            d = {c: batch.column(c) for c in cols if c not in keys}
            held, of, n = [], [], 0
            for i in range(batch.num_rows):
                r = {c: column[i].as_py() for c, column in d.items()}
                if r["data"] is not None:
                    shape = r["height"], r["width"], r[bands_col] if bands_col else 3
                    if depth_col and r[depth_col] == 16:
                        a = np.frombuffer(r["data"], ">u2").reshape(shape)
                    else:
                        a = K.block_array(r["data"], *shape)
                    held.append(samples(K.to_three_bands(a) if three_bands else a, r["x"], r["y"]))
                    of.append(np.full(len(held[-1][0]), i))
                    n += len(of[-1])
                if n >= BATCH_SAMPLES or n and i == batch.num_rows - 1:
                    take = pa.array(np.concatenate(of))
                    yield pa.RecordBatch.from_arrays([*(batch.column(k).take(take) for k in keys),
                                                      *(pa.array(np.concatenate(c), pa.int32()) for c in zip(*held))], names=names)
                    held, of, n = [], [], 0

    return src.mapInArrow(run, out_schema)


def padded(a: np.ndarray, h: int, w: int) -> np.ndarray:
    """``a`` as an array of ``h`` rows and ``w`` columns: cut, or filled up with 0."""
    a = a[:h, :w]
    return np.pad(a, ((0, h - a.shape[0]), (0, w - a.shape[1]), (0, 0)))


PAIR_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("band", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("v_a", T.IntegerType()),
    T.StructField("v_b", T.IntegerType()),
])


def explode_pairs(pairs: DataFrame) -> DataFrame:
    """Samples of two aligned rasters side by side.

    ``pairs``: one row per grid cell with ``x, y, W, H`` and ``width_a,
    height_a, bands_a, data_a`` and the same with ``_b``. Both sides are made
    three-band and cut to the common extent ``W x H``.
    """
    def expand(it):
        for pdf in it:
            for r in pdf.itertuples(index=False):
                W, H, x0, y0 = int(r.W), int(r.H), int(r.x), int(r.y)
                arrs = []
                for w, h, b, d in ((r.width_a, r.height_a, r.bands_a, r.data_a),
                                   (r.width_b, r.height_b, r.bands_b, r.data_b)):
                    arrs.append(K.to_three_bands(K.block_array(d, int(h), int(w), int(b))))
                h, w = min(BLOCK, H - y0), min(BLOCK, W - x0)
                if h <= 0 or w <= 0:
                    continue
                arrs = [padded(a, h, w) for a in arrs]
                va, vb = (a[:h, :w].transpose(2, 0, 1).ravel().astype(np.int32) for a in arrs)
                band, yy, xx = np.meshgrid(np.arange(3, dtype=np.int32),
                                           np.arange(y0, y0 + h, dtype=np.int32),
                                           np.arange(x0, x0 + w, dtype=np.int32), indexing="ij")
                yield pd.DataFrame({"scene_id": r.scene_id, "band": band.ravel(),
                                    "y": yy.ravel(), "x": xx.ravel(), "v_a": va, "v_b": vb})

    return pairs.mapInPandas(lambda it: in_batches(expand(it)), PAIR_SCHEMA)


# ---------------------------------------------------------------------------
# Tiles
# ---------------------------------------------------------------------------

TILE_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("tile_index", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def block_tile_pairs(blocks: DataFrame, grid: str, tile_size: int, overlap: int) -> DataFrame:
    """Each block paired with every tile of the grid that it meets.

    ``blocks`` must carry ``W, H``. The covering tiles are computed by
    arithmetic on the block bounds, so no grid is joined and no range join is
    needed. Scenes without a valid clamped grid drop out.
    """
    G.check_grid(grid, tile_size, overlap)
    b = blocks
    if grid == "clamped":
        b = b.withColumn("t", G.clamped_side("W", "H", tile_size)).where(
            F.expr(G.clamped_valid("W", "t", overlap)) & F.expr(G.clamped_valid("H", "t", overlap)))
        b = (b.withColumn("nx", G.clamped_count("W", "t", overlap))
             .withColumn("ix", F.explode(G.clamped_covering("x", "x + width - 1", "W", "t", overlap)))
             .withColumn("iy", F.explode(G.clamped_covering("y", "y + height - 1", "H", "t", overlap)))
             .withColumn("tx", G.clamped_start("ix", "W", "t", overlap))
             .withColumn("ty", G.clamped_start("iy", "H", "t", overlap))
             .withColumn("tw", F.col("t"))
             .withColumn("th", F.col("t")))
    else:
        b = (b.withColumn("nx", G.ragged_count("W", tile_size, overlap))
             .withColumn("ix", F.explode(G.ragged_covering("x", "x + width - 1", "W", tile_size, overlap)))
             .withColumn("iy", F.explode(G.ragged_covering("y", "y + height - 1", "H", tile_size, overlap)))
             .withColumn("tx", G.ragged_start("ix", tile_size, overlap))
             .withColumn("ty", G.ragged_start("iy", tile_size, overlap))
             .withColumn("tw", G.ragged_side("ix", "W", tile_size, overlap))
             .withColumn("th", G.ragged_side("iy", "H", tile_size, overlap)))
    return b.withColumn("tile_index", (F.col("iy") * F.col("nx") + F.col("ix")).cast("int"))


def _paste(dst: np.ndarray, ox: int, oy: int, a: np.ndarray, ax: int, ay: int) -> None:
    """Copy the part of ``a`` (origin ``ax, ay``) that falls inside ``dst`` (origin ``ox, oy``)."""
    h, w = dst.shape[:2]
    x0, y0 = max(ax, ox), max(ay, oy)
    x1, y1 = min(ax + a.shape[1], ox + w), min(ay + a.shape[0], oy + h)
    if x0 >= x1 or y0 >= y1:
        return
    dst[y0 - oy:y1 - oy, x0 - ox:x1 - ox] = a[y0 - ay:y1 - ay, x0 - ax:x1 - ax]


def assemble_tiles(blocks: DataFrame, grid: str = "clamped", tile_size=512,
                   overlap=32, kernel=None, kernel_col: str | None = None,
                   keep_input: bool = False) -> DataFrame:
    """Cut scenes into tiles (three bands, uncovered pixels 0).

    ``blocks``: chosen blocks with ``W, H``. One shuffle on
    ``(scene_id, tile_index)`` brings each tile's blocks together; a group
    holds at most one tile's worth of pixels. Tiles without any block come out
    empty. ``kernel`` (array -> array of
    the same shape) is applied to each tile alone, e.g.
    :func:`scenery.functions.kernels.enhance_classic`. With ``kernel_col``
    (a boolean column of ``blocks``) the kernel runs only where it is true.
    ``tile_size`` and ``overlap`` may be column names for per-scene grids.
    ``keep_input`` adds the tile before the kernel as ``input``.
    """
    flag = [F.col(kernel_col)] if kernel_col else [F.lit(True)]
    own = [c for c in (tile_size, overlap) if isinstance(c, str)]
    scene = ["scene_id", "W", "H", *dict.fromkeys(own)]
    cols = [*scene, "block_index", "x", "y", "width", "height", "bands", "data", "_apply"]
    blocks = blocks.withColumn("_apply", *flag)
    # One empty block as large as its scene meets every tile.
    whole = blocks.select(*scene, "_apply").distinct().withColumns({
        "block_index": F.lit(-1), "x": F.lit(0), "y": F.lit(0), "width": F.col("W"), "height": F.col("H"), "bands": F.lit(3),
        "data": F.lit(None).cast("binary")})
    pairs = block_tile_pairs(blocks.select(*cols).unionByName(whole), grid, tile_size, overlap).select(
        "scene_id", "tile_index", "tx", "ty", "tw", "th", "W", "H", "block_index",
        "x", "y", "width", "height", "bands", "data", "_apply")

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        tx, ty, tw, th = int(r0.tx), int(r0.ty), int(r0.tw), int(r0.th)
        tile = np.zeros((th, tw, 3), np.uint8)
        # Where blocks overlap, the greater index is on top.
        for r in pdf[pdf.data.notna()].sort_values("block_index").itertuples(index=False):
            a = K.to_three_bands(K.block_array(r.data, int(r.height), int(r.width), int(r.bands)))
            _paste(tile, tx, ty, a, int(r.x), int(r.y))
        raw = tile.tobytes()
        if kernel is not None and bool(r0._apply):
            tile = kernel(tile)
        out = {"scene_id": [r0.scene_id], "tile_index": [int(r0.tile_index)], "x": [tx], "y": [ty],
               "width": [tw], "height": [th], "W": [int(r0.W)], "H": [int(r0.H)],
               "data": [tile.tobytes()]}
        if keep_input:
            out["input"] = [raw]
        return pd.DataFrame(out)

    schema = TILE_SCHEMA
    if keep_input:
        schema = T.StructType(TILE_SCHEMA.fields + [T.StructField("input", T.BinaryType())])
    return pairs.groupBy("scene_id", "tile_index").applyInPandas(build, schema)


FRAGMENT_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("brow", T.IntegerType()),
    T.StructField("bcol", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tile_index", T.IntegerType()),
    T.StructField("tx", T.IntegerType()),
    T.StructField("ty", T.IntegerType()),
    T.StructField("tw", T.IntegerType()),
    T.StructField("th", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def tile_fragments(tiles: DataFrame) -> DataFrame:
    """Cut three-band tiles into pieces on the scene's 64-pixel block grid.

    Each piece keeps its tile's origin and size so blending weights can be
    recomputed where the pieces meet. Narrow (no shuffle).
    """
    src = tiles.select("scene_id", "tile_index", "x", "y", "width", "height", "W", "H", "data")

    def cut(it):
        for pdf in it:
            out = {f.name: [] for f in FRAGMENT_SCHEMA.fields}
            for r in pdf.itertuples(index=False):
                tx, ty, tw, th = int(r.x), int(r.y), int(r.width), int(r.height)
                a = K.block_array(r.data, th, tw, 3)
                for brow in range(ty // CELL, (ty + th - 1) // CELL + 1):
                    for bcol in range(tx // CELL, (tx + tw - 1) // CELL + 1):
                        x0, y0 = max(tx, bcol * CELL), max(ty, brow * CELL)
                        x1 = min(tx + tw, (bcol + 1) * CELL)
                        y1 = min(ty + th, (brow + 1) * CELL)
                        piece = a[y0 - ty:y1 - ty, x0 - tx:x1 - tx]
                        for k, v in (("scene_id", r.scene_id), ("brow", brow), ("bcol", bcol),
                                     ("W", int(r.W)), ("H", int(r.H)), ("kind", "tile"),
                                     ("tile_index", int(r.tile_index)), ("tx", tx), ("ty", ty),
                                     ("tw", tw), ("th", th), ("x", x0), ("y", y0),
                                     ("width", x1 - x0), ("height", y1 - y0), ("bands", 3),
                                     ("data", np.ascontiguousarray(piece).tobytes())):
                            out[k].append(v)
            yield pd.DataFrame(out, columns=[f.name for f in FRAGMENT_SCHEMA.fields])

    return src.mapInPandas(cut, FRAGMENT_SCHEMA)


def original_fragments(blocks: DataFrame) -> DataFrame:
    """Chosen blocks (with ``W, H``) as ``orig`` pieces keyed by their grid cell; their
    ``tile_index`` is the block's, the greatest being on top."""
    index = F.col("block_index") if "block_index" in blocks.columns else F.lit(None)
    return blocks.select(
        "scene_id",
        (F.col("y") / CELL).cast("int").alias("brow"),
        (F.col("x") / CELL).cast("int").alias("bcol"),
        F.col("W").cast("int"), F.col("H").cast("int"), F.lit("orig").alias("kind"),
        index.cast("int").alias("tile_index"), F.lit(None).cast("int").alias("tx"),
        F.lit(None).cast("int").alias("ty"), F.lit(None).cast("int").alias("tw"),
        F.lit(None).cast("int").alias("th"),
        F.col("x").cast("int"), F.col("y").cast("int"), F.col("width").cast("int"),
        F.col("height").cast("int"), F.col("bands").cast("int"), "data")


def gap_fragments(ext: DataFrame) -> DataFrame:
    """An empty piece for every work cell, so that pixels no tile covers get 0."""
    return original_fragments(cell_anchors(ext)).withColumn("kind", F.lit("gap"))


BLENDED_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("brow", T.IntegerType()),
    T.StructField("bcol", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.LongType()),
    T.StructField("sy", T.LongType()),
    T.StructField("sxx", T.LongType()),
    T.StructField("syy", T.LongType()),
    T.StructField("sxy", T.LongType()),
    T.StructField("mismatch", T.LongType()),
    T.StructField("max_abs_error", T.IntegerType()),
])

BLEND_MODES = ("gaussian", "average", "overwrite")


def normalize_mode(mode: str) -> str:
    m = (mode or "").strip().lower()
    if m == "none":
        m = "average"
    if m not in BLEND_MODES:
        raise ValueError(f"unknown blending mode {mode!r}")
    return m


def blend(fragments: DataFrame, modes=("gaussian",), ratio: float = 0.5,
          threshold: int | None = None, keep_data: bool = True,
          mode_col: str | None = None, keep_original: bool = False, by_region: bool = False) -> DataFrame:
    """Blend overlapping tile pieces back into scene blocks, and score them.

    ``fragments``: ``tile`` pieces from :func:`tile_fragments`, optionally
    with ``orig`` pieces from :func:`original_fragments`. One shuffle on the
    output cell ``(scene_id, brow, bcol)``; each group holds the few pieces
    that cover one 64x64 cell. Modes:

    * ``gaussian``: ``sum(q * v) div sum(q)`` with integer weights ``q``;
    * ``average``: ``sum(v) div count``;
    * ``overwrite``: the piece of the highest ``tile_index`` wins.

    Integer weights make the result independent of summation order and make
    a blend of unchanged tiles return the input exactly. Against the ``orig``
    pieces (uncovered pixels 0, three bands) each output cell also carries
    the moment sums ``n, Σx, Σy, Σx², Σy², Σxy`` (after 2x2 halving when the
    scene has more than ``threshold`` pixels) plus mismatch counts, which
    :func:`scene_metrics` adds up per scene. With ``mode_col`` each scene's
    mode is read from that column of the pieces instead. ``keep_original`` adds the
    cell's three-band ``original``. With ``by_region`` all cells of a region of a scene
    come out of one task, ready to be stored.
    """
    schema = BLENDED_SCHEMA
    if keep_original:
        schema = T.StructType([*BLENDED_SCHEMA.fields, T.StructField("original", T.BinaryType())])
    modes = [normalize_mode(m) for m in modes]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        brow, bcol, W, H = int(r0.brow), int(r0.bcol), int(r0.W), int(r0.H)
        x0, y0 = bcol * CELL, brow * CELL
        w, h = min(CELL, W - x0), min(CELL, H - y0)
        orig = np.zeros((h, w, 3), np.uint8)
        tiles = pdf[pdf.kind == "tile"].sort_values("tile_index")
        for r in pdf[pdf.kind == "orig"].sort_values("tile_index").itertuples(index=False):
            a = K.to_three_bands(K.block_array(r.data, int(r.height), int(r.width), int(r.bands)))
            _paste(orig, x0, y0, a, int(r.x), int(r.y))
        factor = 2 if threshold is not None and W * H > threshold else 1
        rows = []
        for mode in (modes if mode_col is None else [normalize_mode(str(r0[mode_col]))]):
            num = np.zeros((h, w, 3), np.int64)
            den = np.zeros((h, w, 1), np.int64)
            over = np.zeros((h, w, 3), np.uint8)
            for r in tiles.itertuples(index=False):
                fx, fy, fw, fh = int(r.x), int(r.y), int(r.width), int(r.height)
                a = K.block_array(r.data, fh, fw, 3)
                sy, sx = slice(fy - y0, fy - y0 + fh), slice(fx - x0, fx - x0 + fw)
                if mode == "overwrite":
                    over[sy, sx] = a
                    continue
                q = K.blend_weights(int(r.th), int(r.tw), mode, ratio)
                q = q[fy - int(r.ty):fy - int(r.ty) + fh, fx - int(r.tx):fx - int(r.tx) + fw]
                num[sy, sx] += q[:, :, None] * a
                den[sy, sx, 0] += q
            if mode == "overwrite":
                out = over
            else:
                out = np.where(den > 0, num // np.maximum(den, 1), 0)
                out = np.clip(out, 0, 255).astype(np.uint8)
            xa, ya = (orig, out) if factor == 1 else (K.downscale2(orig), K.downscale2(out))
            m = K.moments(xa, ya)
            diff = np.abs(orig.astype(np.int32) - out.astype(np.int32))
            rows.append({
                "scene_id": r0.scene_id, "mode": mode, "brow": brow, "bcol": bcol,
                "W": W, "H": H, "x": x0, "y": y0, "width": w, "height": h,
                "data": out.tobytes() if keep_data else None,
                "n": m[0], "sx": m[1], "sy": m[2], "sxx": m[3], "syy": m[4], "sxy": m[5],
                "mismatch": int((diff > 0).sum()), "max_abs_error": int(diff.max(initial=0)),
                "original": orig.tobytes() if keep_original else None})
        return pd.DataFrame(rows, columns=schema.names)

    keys = ["scene_id", "brow", "bcol"]
    if by_region:  # grouping needs no shuffle of its own if it is by these columns, too
        region = {f"{c}_region": F.expr(f"{c} div {REGION}") for c in ("brow", "bcol")}
        fragments, keys = fragments.withColumns(region).repartition("scene_id", *region), [*keys, *region]
    return fragments.groupBy(*keys).applyInPandas(run, schema)


# ---------------------------------------------------------------------------
# Whole-scene neighbourhood filters
# ---------------------------------------------------------------------------

HALO_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("brow", T.IntegerType()),
    T.StructField("bcol", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("block_index", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def halo_pieces(blocks: DataFrame, halo: int) -> DataFrame:
    """Send each block to its own cell and, where it lies within ``halo``
    pixels of a neighbouring cell, that strip to the neighbour.

    Only the strips a neighbour needs travel, so the shuffle carries about
    ``1 + 4 * halo / CELL`` times the raster instead of nine copies.
    """
    src = blocks.select("scene_id", "W", "H", "x", "y", "width", "height", "bands", "block_index", "data")

    def emit(it):
        for pdf in it:
            out = {f.name: [] for f in HALO_SCHEMA.fields}
            for r in pdf.itertuples(index=False):
                W, H = int(r.W), int(r.H)
                x, y, w, h, b = int(r.x), int(r.y), int(r.width), int(r.height), int(r.bands)
                a = K.block_array(r.data, h, w, b)
                crow, ccol = y // CELL, x // CELL
                nrow, ncol = (H - 1) // CELL + 1, (W - 1) // CELL + 1
                for tr in (crow - 1, crow, crow + 1):
                    for tc in (ccol - 1, ccol, ccol + 1):
                        if not (0 <= tr < nrow and 0 <= tc < ncol):
                            continue
                        # The target cell's window: the cell plus its halo.
                        wx0, wy0 = tc * CELL - halo, tr * CELL - halo
                        wx1, wy1 = (tc + 1) * CELL + halo, (tr + 1) * CELL + halo
                        px0, py0 = max(x, wx0), max(y, wy0)
                        px1, py1 = min(x + w, wx1), min(y + h, wy1)
                        if px0 >= px1 or py0 >= py1:
                            continue
                        piece = a[py0 - y:py1 - y, px0 - x:px1 - x]
                        for k, v in (("scene_id", r.scene_id), ("brow", tr), ("bcol", tc),
                                     ("W", W), ("H", H), ("x", px0), ("y", py0),
                                     ("width", px1 - px0), ("height", py1 - py0),
                                     ("bands", b), ("block_index", r.block_index), ("data", np.ascontiguousarray(piece).tobytes())):
                            out[k].append(v)
            yield pd.DataFrame(out, columns=[f.name for f in HALO_SCHEMA.fields])

    return src.mapInPandas(emit, HALO_SCHEMA)


def cell_anchors(ext: DataFrame) -> DataFrame:
    """An empty piece for every work cell, so cells without data still get output."""
    return grid_cells(ext, CELL).select(
        "scene_id", F.col("brow").cast("int"), F.col("bcol").cast("int"),
        F.col("W").cast("int"), F.col("H").cast("int"), F.col("x").cast("int"),
        F.col("y").cast("int"), F.lit(0).alias("width"), F.lit(0).alias("height"),
        F.lit(3).alias("bands"), F.lit(None).cast("int").alias("block_index"), F.lit(None).cast("binary").alias("data"))


FILTERED_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("brow", T.IntegerType()),
    T.StructField("bcol", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("W", T.IntegerType()),
    T.StructField("H", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.LongType()),
    T.StructField("sy", T.LongType()),
    T.StructField("sxx", T.LongType()),
    T.StructField("syy", T.LongType()),
    T.StructField("sxy", T.LongType()),
])

FILTERS = {"median": (K.MEDIAN_HALO, K.median3), "unsharp": (K.UNSHARP_HALO, K.unsharp)}


def neighbourhood_filter(blocks: DataFrame, ext: DataFrame, op: str,
                         threshold: int | None = None, keep_data: bool = True) -> DataFrame:
    """Filter whole scene rasters (three bands, uncovered pixels 0) block by block.

    ``op`` is ``median`` (3x3, fifth smallest of nine) or ``unsharp``. Scene
    borders replicate their edge samples; between blocks the filter reads the
    neighbours' halo strips, so the result equals filtering the whole scene
    at once. Each output cell also carries moment sums of the original
    against the filtered block (halved when the scene exceeds ``threshold``
    pixels) for PSNR and SSIM.
    """
    halo, fn = FILTERS[op]
    pieces = halo_pieces(blocks, halo).unionByName(cell_anchors(ext))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        brow, bcol, W, H = int(r0.brow), int(r0.bcol), int(r0.W), int(r0.H)
        x0, y0 = bcol * CELL, brow * CELL
        w, h = min(CELL, W - x0), min(CELL, H - y0)
        ml, mt = min(halo, x0), min(halo, y0)
        mr, mb = min(halo, W - x0 - w), min(halo, H - y0 - h)
        edges = (y0 - mt == 0, y0 + h + mb == H, x0 - ml == 0, x0 + w + mr == W)
        win = np.zeros((mt + h + mb, ml + w + mr, 3), np.uint8)
        for r in pdf[pdf.data.notna()].sort_values("block_index").itertuples(index=False):
            a = K.to_three_bands(K.block_array(r.data, int(r.height), int(r.width), int(r.bands)))
            _paste(win, x0 - ml, y0 - mt, a, int(r.x), int(r.y))
        out = fn(win, (mt, mb, ml, mr), edges)
        orig = win[mt:mt + h, ml:ml + w]
        factor = 2 if threshold is not None and W * H > threshold else 1
        xa, ya = (orig, out) if factor == 1 else (K.downscale2(orig), K.downscale2(out))
        m = K.moments(xa, ya)
        return pd.DataFrame([{
            "scene_id": r0.scene_id, "brow": brow, "bcol": bcol, "x": x0, "y": y0,
            "width": w, "height": h, "W": W, "H": H,
            "data": out.tobytes() if keep_data else None,
            "n": m[0], "sx": m[1], "sy": m[2], "sxx": m[3], "syy": m[4], "sxy": m[5]}],
            columns=[f.name for f in FILTERED_SCHEMA.fields])

    return pieces.groupBy("scene_id", "brow", "bcol").applyInPandas(run, FILTERED_SCHEMA)


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------

C1 = 6.5025
C2 = 58.5225


def scene_metrics(cells: DataFrame, keys=("scene_id",)) -> DataFrame:
    """PSNR and global SSIM per scene from per-cell moment sums.

    Sums are exact (decimal); moments use population statistics. PSNR is
    ``20 log10(255 / sqrt(MSE))``, +infinity when MSE is 0.
    """
    dec = "decimal(38,0)"
    agg = cells.groupBy(*keys).agg(
        *[F.sum(F.col(c).cast(dec)).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n").cast("double")
    sse = (F.col("sxx") + F.col("syy") - 2 * F.col("sxy")).cast("double")
    mse = sse / n
    psnr = F.when(F.col("n") == 0, None).when(
        sse == 0, F.lit(float("inf"))).otherwise(20 * F.log10(F.lit(255.0) / F.sqrt(mse)))
    mx, my = F.col("sx").cast("double") / n, F.col("sy").cast("double") / n
    nn = n * n
    vx = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double") / nn
    vy = (F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")).cast("double") / nn
    cov = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double") / nn
    ssim = F.when(F.col("n") == 0, None).otherwise(
        ((2 * mx * my + C1) * (2 * cov + C2)) / ((mx * mx + my * my + C1) * (vx + vy + C2)))
    return agg.select(*keys, F.col("n").cast("long").alias("n_samples"),
                      psnr.alias("psnr_db"), ssim.alias("ssim"))


def side_by_side(left: DataFrame, right: DataFrame, key: str = "scene_id") -> DataFrame:
    """Place two long-form rasters of each scene next to each other.

    ``right`` is shifted right by the width of ``left`` (its largest ``x``
    plus one, per scene), as when an original and its enhanced version are
    shown together. A per-scene aggregate and a join on the scene key.
    """
    width = left.groupBy(key).agg((F.max("x") + 1).alias("_shift"))
    shifted = right.join(width, key).withColumn("x", (F.col("x") + F.col("_shift")).cast("int"))
    return left.unionByName(shifted.drop("_shift"))


COMPARED_SCHEMA = ("scene_id string, n long, sx long, sy long, sxx long, syy long, sxy long, "
                   "mismatch long")


def compare_rasters(first: DataFrame, second: DataFrame, ext: DataFrame) -> DataFrame:
    """Moment sums (for :func:`scene_metrics`) and differing samples of two rasters.

    ``first``, ``second``: chosen blocks with ``W, H``, of scenes whose two extents are
    equal and in ``ext``. Three bands, uncovered pixels 0. One shuffle on the work cell.
    """
    pieces = (original_fragments(first).withColumn("kind", F.lit("first"))
              .unionByName(original_fragments(second).withColumn("kind", F.lit("second")))
              .unionByName(gap_fragments(ext)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        x0, y0 = int(r0.bcol) * CELL, int(r0.brow) * CELL
        shape = (min(CELL, int(r0.H) - y0), min(CELL, int(r0.W) - x0), 3)
        sides = {"first": np.zeros(shape, np.uint8), "second": np.zeros(shape, np.uint8)}
        for r in pdf[pdf.kind != "gap"].sort_values("tile_index").itertuples(index=False):
            a = K.to_three_bands(K.block_array(r.data, int(r.height), int(r.width), int(r.bands)))
            _paste(sides[r.kind], x0, y0, a, int(r.x), int(r.y))
        m = K.moments(sides["first"], sides["second"])
        return pd.DataFrame([(r0.scene_id, *m, int((sides["first"] != sides["second"]).sum()))],
                            columns=["scene_id", "n", "sx", "sy", "sxx", "syy", "sxy", "mismatch"])

    return pieces.groupBy("scene_id", "brow", "bcol").applyInPandas(run, COMPARED_SCHEMA)
