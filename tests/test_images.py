"""Image codecs, header reading, PNG export, enhancement runs and run records."""

import datetime as dt
import math
import os
import struct
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
from scenery.functions import png
from scenery.operators import export as X
from scenery.plans import enhance
from scenery.sources import store as S


def test_png_round_trip_all_layouts():
    rng = np.random.default_rng(3)
    for bands in (1, 2, 3, 4):
        a = rng.integers(0, 256, (37, 53, bands), dtype=np.uint8)
        b, depth, _ = png.decode(png.encode(a))
        assert depth == 8 and np.array_equal(a, b)


def _png(width, height, color, depth, rows, filt=0, plte=None):
    raw = b"".join(bytes([filt]) + r for r in rows)
    out = png.SIGNATURE + png.chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, 0))
    if plte is not None:
        out += png.chunk(b"PLTE", plte)
    return out + png.chunk(b"IDAT", zlib.compress(raw)) + png.chunk(b"IEND", b"")


def test_png_filters_palette_and_16_bit():
    # Sub-filtered RGB rows: each byte adds the byte one pixel to the left.
    rows = [bytes([10, 20, 30, 1, 1, 1]), bytes([5, 5, 5, 250, 250, 250])]
    a, _, _ = png.decode(_png(2, 2, 2, 8, rows, filt=1))
    assert a[0].tolist() == [[10, 20, 30], [11, 21, 31]]
    assert a[1].tolist() == [[5, 5, 5], [255, 255, 255]]
    # Paeth on grey.
    a, _, _ = png.decode(_png(3, 1, 0, 8, [bytes([7, 1, 1])], filt=4))
    assert a[:, :, 0].tolist() == [[7, 8, 9]]
    # Palette expands to RGB.
    a, _, _ = png.decode(_png(2, 1, 3, 8, [bytes([1, 0])], plte=bytes([0, 0, 0, 9, 8, 7])))
    assert a[0].tolist() == [[9, 8, 7], [0, 0, 0]]
    # 16-bit grey keeps both bytes.
    a, depth, _ = png.decode(_png(2, 1, 0, 16, [struct.pack(">HH", 1000, 65535)]))
    assert depth == 16 and a[:, :, 0].tolist() == [[1000, 65535]]


def test_png_rejects_truncated_and_corrupt():
    good = png.encode(np.zeros((8, 8, 3), np.uint8))
    for bad in (good[:-20], good[:40], b"", b"not a png", good[:30] + b"x" + good[31:]):
        with pytest.raises(ValueError):
            png.decode(bad)


def test_adler_combine():
    a, b = os.urandom(1000), os.urandom(777)
    assert X.adler32_combine(zlib.adler32(a), zlib.adler32(b), len(b)) == zlib.adler32(a + b)


def test_enhance_scenes_records_and_results(spark, folder, scratch):
    out = {r.path: r for r in enhance.enhance_scenes(spark, folder, store=scratch).collect()}
    files = pq.read_table(f"{folder}/image_files.parquet").to_pylist()
    assert set(out) == {f["path"] for f in files}
    recs = {r.image_id: r for r in S.read_run_records(spark, scratch).collect()}
    assert set(recs) == set(out)
    results = {}
    for r in enhance.load_results(spark, scratch).collect():
        results[(r.image_id, r.band, r.y, r.x)] = r.v
    for f in files:
        o, rec = out[f["path"]], recs[f["path"]]
        if o.status != "ok":
            assert o.reason and rec.error and rec.metrics is None and rec.num_tiles is None
            continue
        a, _, _ = png.decode(f["content"])
        a = np.repeat(a[:, :, :1], 3, axis=2) if a.shape[2] in (1, 2) else a[:, :, :3]
        tiles = brute.clamped_tiles(a.shape[1], a.shape[0])
        e = brute.mosaic(a, tiles, "gaussian", lambda t: brute.unsharp(brute.median3(t)))
        assert (o.width, o.height, o.num_tiles) == (a.shape[1], a.shape[0], len(tiles))
        want = brute.psnr(a, e)
        assert math.isclose(o.psnr_db, want, rel_tol=1e-9) or (math.isinf(want) and math.isinf(o.psnr_db))
        assert abs(o.ssim - brute.ssim(a, e)) < 1e-9
        assert rec.metrics.psnr_db == o.psnr_db and rec.original_shape == [a.shape[0], a.shape[1], 3]
        for band in range(3):
            for y in range(0, a.shape[0], 17):
                for x in range(0, a.shape[1], 13):
                    assert results[(f["path"], band, y, x)] == e[y, x, band]


def test_run_records_keep_infinity_and_nulls(spark, scratch):
    # Made-up records: one perfect score, one failure with every optional field null.
    rows = [("a", "p", "e", "m", [2, 2, 3], [2, 2, 3], 512, 32, 1, 0.1, 0.2, "classic", False,
             (float("inf"), 1.0), None, None, False),
            ("b", None, None, "m", None, None, 512, 32, None, 0.1, 0.2, "classic", False,
             None, None, "undecodable", False)]
    df = spark.createDataFrame([(*r, "ok", []) for r in rows], S.RUN_RECORD_SCHEMA)
    day = dt.date(2024, 5, 1)
    S.write_run_records(df, scratch, day)
    back = {r.image_id: r for r in S.read_run_records(spark, scratch).collect()}
    assert math.isinf(back["a"].metrics.psnr_db) and back["a"].metrics.ssim == 1.0
    assert back["b"].metrics is None and back["b"].error == "undecodable"
    where = S.records_path(scratch, day)
    text = "".join(open(os.path.join(where, f)).read() for f in os.listdir(where) if f.endswith(".json"))
    assert text.count('"enhanced_path":null') == 1


def test_enhancement_throughput(spark, folder, scratch):
    row = enhance.enhancement_throughput(spark, folder, store=scratch).collect()[0]
    recs = S.read_run_records(spark, scratch).collect()
    ok = [r for r in recs if r.error is None]
    assert row.images == len(recs) and row.enhanced == len(ok)
    assert row.tiles == sum(r.num_tiles for r in ok)
    assert abs(row.megapixels - sum(r.original_shape[0] * r.original_shape[1] for r in ok) / 1e6) < 1e-9
    assert row.tiles_per_sec > 0 and row.seconds > 0


def _tiff(a, big_endian=False, photometric=None):
    """A made-up uncompressed single-strip TIFF of array ``a``."""
    e = ">" if big_endian else "<"
    h, w, spp = a.shape
    depth = 16 if a.dtype == np.uint16 else 8
    body = a.astype(np.dtype(e + ("u2" if depth == 16 else "u1"))).tobytes()
    photometric = photometric if photometric is not None else (2 if spp >= 3 else 1)
    entries = [(256, 4, 1, w), (257, 4, 1, h), (259, 3, 1, 1), (262, 3, 1, photometric),
               (273, 4, 1, 0), (277, 3, 1, spp), (278, 4, 1, h), (279, 4, 1, len(body))]
    bits_off = 8 + 2 + 12 * (len(entries) + 1) + 4
    if spp == 1:
        entries.append((258, 3, 1, depth))
        extra = b""
    else:
        entries.append((258, 3, spp, bits_off))
        extra = struct.pack(e + "H" * spp, *([depth] * spp))
    entries.sort()
    data_off = bits_off + len(extra)
    ifd = struct.pack(e + "H", len(entries))
    for tag, typ, count, val in entries:
        if tag == 273:
            val = data_off
        if typ == 3 and count == 1:
            ifd += struct.pack(e + "HHIHH", tag, typ, count, val, 0)
        else:
            ifd += struct.pack(e + "HHII", tag, typ, count, val)
    ifd += b"\x00\x00\x00\x00"
    head = (b"MM\x00*" if big_endian else b"II*\x00") + struct.pack(e + "I", 8)
    return head + ifd + extra + body
