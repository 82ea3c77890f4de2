"""TIFF packings, georeferenced files and archived radar products."""

import math
import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
from scenery.functions import png
from scenery.plans import georeferenced
from scenery.sources import store as S


def pack_lzw(data: bytes) -> bytes:
    """Plain LZW packing, high bits first, with the code length growing early."""
    out, bits, n, width = [], 0, 0, 9

    def put(code):
        nonlocal bits, n
        bits, n = bits << width | code, n + width

    known, text = {bytes([i]): i for i in range(256)}, b""
    put(256)
    for byte in data:
        longer = text + bytes([byte])
        if longer in known:
            text = longer
            continue
        put(known[text])
        known[longer] = len(known) + 2
        text = bytes([byte])
        if len(known) + 2 == 4094:
            put(known[text])
            put(256)
            known, text, width = {bytes([i]): i for i in range(256)}, b"", 9
        elif len(known) + 3 > 1 << width:
            width += 1
    if text:
        put(known[text])
        if len(known) + 4 > 1 << width and width < 12:
            width += 1
    put(257)
    return (bits << -n % 8).to_bytes((n + 7) // 8, "big")


def pack_bits(data: bytes) -> bytes:
    out = b""
    while data:
        n = next((i for i, b in enumerate(data[:128]) if b != data[0]), min(len(data), 128))
        out += bytes([257 - n, data[0]]) if n > 1 else bytes([0, data[0]])
        data = data[n:]
    return out


PACK = {1: bytes, 5: pack_lzw, 8: zlib.compress, 32773: pack_bits}


def make_tiff(a, order="<", packing=1, rows=None, planar=False, differences=False, tile=None, more=()):
    """A made-up TIFF of the samples ``a``."""
    h, w, bands = a.shape
    depth, rows = a.dtype.itemsize * 8, rows or h
    boxes = [(y, x, *tile) for y in range(0, h, tile[0]) for x in range(0, w, tile[1])] if tile else [(y, 0, min(rows, h - y), w) for y in range(0, h, rows)]
    parts = []
    for plane in np.split(a, bands, axis=2) if planar else [a]:
        for y, x, high, wide in boxes:
            part = np.zeros((high, wide, plane.shape[2]), a.dtype)
            cut = plane[y:y + high, x:x + wide]
            part[:cut.shape[0], :cut.shape[1]] = cut
            if differences:
                part[:, 1:] = part[:, 1:] - part[:, :-1]
            parts.append(PACK[packing](part.astype(part.dtype.newbyteorder(order)).tobytes()))
    at = np.cumsum([8, *map(len, parts)]).tolist()
    tags = [(256, "H", [w]), (257, "H", [h]), (258, "H", [depth] * bands), (259, "H", [packing]), (262, "H", [2 if bands > 2 else 1]), (277, "H", [bands]),
            (284, "H", [1 + planar]), (317, "H", [1 + differences]), *more]
    tags += [(322, "H", [tile[1]]), (323, "H", [tile[0]]), (324, "I", at[:-1]), (325, "I", list(map(len, parts)))] if tile else [
        (273, "I", at[:-1]), (278, "H", [rows]), (279, "I", list(map(len, parts)))]
    kinds, after, directory, values = {"H": 3, "I": 4, "d": 12}, at[-1] + 2 + 12 * len(tags) + 4, b"", b""
    for tag, code, value in sorted(tags):
        raw = struct.pack(order + code * len(value), *value)
        directory += struct.pack(order + "HHI", tag, kinds[code], len(value)) + (raw.ljust(4, b"\0") if len(raw) <= 4 else struct.pack(order + "I", after + len(values)))
        values += raw if len(raw) > 4 else b""
    head = (b"II*\0" if order == "<" else b"MM\0*") + struct.pack(order + "I", at[-1])
    return head + b"".join(parts) + struct.pack(order + "H", len(tags)) + directory + b"\0" * 4 + values


def made_up_files():
    rng = np.random.default_rng(5)
    out = []
    for k, (packing, order, kind) in enumerate((p, o, k) for p in PACK for o in "<>" for k in (np.uint8, np.uint16)):
        shape = (int(rng.integers(1, 200)), int(rng.integers(1, 150)), int(rng.choice([1, 3, 4])))
        a = (rng.integers(0, np.iinfo(kind).max, shape) // (1 + k % 3 * 40) * (rng.random(shape) < 0.4)).astype(kind)
        options = [{}, {"rows": 7}, {"planar": True, "rows": 70}, {"tile": (32, 48)}, {"tile": (16, 16), "planar": True}][k % 5]
        out.append((a, make_tiff(a, order, packing, differences=k % 2 == 0, **options)))
    noise = rng.integers(0, 256, (300, 90, 3), dtype=np.uint8)  # fills the table of codes
    return [*out, (noise, make_tiff(noise, packing=5))]


def enhanced(a):
    """The whole-scene rule on three bands."""
    a = np.repeat(a[:, :, :1], 3, axis=2) if a.shape[2] < 3 else a[:, :, :3]
    return a, brute.mosaic(a, brute.clamped_tiles(a.shape[1], a.shape[0]), "gaussian", lambda t: brute.unsharp(brute.median3(t)))


def same_scores(r, a, b):
    assert r.psnr_db == brute.psnr(a, b) or math.isclose(r.psnr_db, brute.psnr(a, b), rel_tol=1e-9)
    assert math.isclose(r.ssim, brute.ssim(a, b), rel_tol=1e-9)


def test_enhance_radar_archive(spark, scratch):
    rng = np.random.default_rng(9)
    a = rng.integers(0, 1500, (70, 90, 1)).astype(np.uint16)
    band, other = make_tiff(a, packing=8), make_tiff(a[:, :, :1].astype(np.uint8))
    products = {
        "good": {"manifest.safe": b"m", "measurement/b-hh.tiff": band, "measurement/c-hh.tiff": b"later", "measurement/a-hv.tiff": b"hv", "measurement/.partial": b""},
        "short": {"manifest.safe": b"m", "measurement/b-hh.tiff": (band, len(band) + 1)}, "gone": {"manifest.safe": (None, 3), "measurement/b-hh.tiff": band},
        "bare": {"manifest.safe": b"m"}, "broken": {"measurement/b-hh.tiff": band[:900]}, "eight": {"measurement/b-hh.tiff": other},
        "small": {"measurement/b-hh.tiff": make_tiff(a[:63])}}
    prefix = "GRD/2024/3/9/EW/DH/{}.SAFE/".format
    rows = [(prefix(p) + name, len(c) if isinstance(c, bytes) else c[1], None, c if isinstance(c, bytes) else c[0]) for p, objects in products.items() for name, c in objects.items()]
    spark.createDataFrame([*rows, ("other/key.txt", 1, None, b"x")], "key string, size long, last_modified timestamp, content binary").write.parquet(f"{scratch}/archive_objects.parquet")
    store = f"{scratch}/store"
    got = {r.prefix: r for r in georeferenced.enhance_radar_archive(spark, scratch, store=store).collect()}
    want = {"good": "ok", "short": "incomplete", "gone": "incomplete", "bare": "no_band", "broken": "unreadable", "eight": "unreadable", "small": "rejected"}
    assert {p: r.status for p, r in got.items()} == {prefix(p): s for p, s in want.items()}
    for p, objects in products.items():
        whole, r = want[p] != "incomplete", got[prefix(p)]
        assert (r.staged_objects, r.staged_bytes) == ((len(objects), sum(map(len, objects.values()))) if whole else (0, 0))
        for name, content in objects.items():
            path = f"{store}/products/{prefix(p)}{name}"
            assert os.path.exists(path) == whole and (not whole or open(path, "rb").read() == content)
    grey = np.floor(255 * np.minimum(a / 1000, 1) + 0.5).astype(np.uint8)
    before, after = enhanced(grey)
    r = got[prefix("good")]
    assert (r.width, r.height, r.num_tiles) == (90, 70, len(brute.clamped_tiles(90, 70)))
    same_scores(r, before, after)
    with open(f"{store}/images/good.SAFE_Amplitude_HH.png", "rb") as f:
        assert np.array_equal(png.decode(f.read())[0], grey)
    assert {r.prefix for r in spark.read.parquet(f"{store}/published").collect()} == {prefix(p) for p, s in want.items() if s != "incomplete"}
    assert {r.image_id: r.error for r in S.read_run_records(spark, store).collect()} == {prefix(p): None if s == "ok" else s for p, s in want.items()}
