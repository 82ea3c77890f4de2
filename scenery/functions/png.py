"""PNG encoding and decoding with zlib and NumPy.

Used inside Spark tasks on one image or one strip at a time. Decoding accepts
8- and 16-bit grey, grey+alpha, RGB, RGBA and palette images, without
interlacing; anything else, a truncated body or a bad checksum raises
``ValueError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def chunk(kind: bytes, body: bytes) -> bytes:
    """One PNG chunk: length, type, body and CRC."""
    return struct.pack(">I", len(body)) + kind + body + struct.pack(
        ">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def header(width: int, height: int, bands: int) -> bytes:
    """Signature and IHDR of an 8-bit grey (1 band) or RGB (3 bands) image."""
    color = {1: 0, 3: 2, 4: 6, 2: 4}[bands]
    return SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0))


def encode(a: np.ndarray) -> bytes:
    """Encode a ``(height, width, bands)`` uint8 array as a PNG."""
    h, w, b = a.shape
    rows = np.concatenate([np.zeros((h, 1), np.uint8), a.reshape(h, w * b)], axis=1)
    return (header(w, h, b) + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6))
            + chunk(b"IEND", b""))


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    if len(raw) < height * (stride + 1):
        raise ValueError("truncated image data")
    rows = np.frombuffer(raw, np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    out = np.zeros((height, stride), np.uint8)
    prev = np.zeros(stride, np.uint8)
    for i in range(height):
        f, line = rows[i, 0], rows[i, 1:]
        if f == 0:
            cur = line.copy()
        elif f == 1:
            pad = (-stride) % bpp
            cur = np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp)
            cur = (np.cumsum(cur, axis=0, dtype=np.uint64) % 256).astype(np.uint8).ravel()[:stride]
        elif f == 2:
            cur = (line.astype(np.uint16) + prev) .astype(np.uint8)
        elif f in (3, 4):
            cur = bytearray(line.tobytes())
            up = prev.tobytes()
            for j in range(stride):
                left = cur[j - bpp] if j >= bpp else 0
                if f == 3:
                    cur[j] = (cur[j] + ((left + up[j]) >> 1)) & 0xFF
                else:
                    ul = up[j - bpp] if j >= bpp else 0
                    cur[j] = (cur[j] + _paeth(left, up[j], ul)) & 0xFF
            cur = np.frombuffer(bytes(cur), np.uint8)
        else:
            raise ValueError(f"bad filter type {f}")
        out[i] = cur
        prev = out[i]
    return out


def decode(data: bytes):
    """Decode a PNG to ``(array, bit_depth, color_type)``.

    The array is ``(height, width, channels)``: uint8 for 8-bit images,
    uint16 for 16-bit ones; palette images come back as RGB.
    """
    if data is None or not data.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    pos, idat, ihdr, plte, ended = 8, [], None, None, False
    n_data = len(data)
    while pos + 8 <= n_data:
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + n]
        if len(body) < n or pos + 12 + n > n_data:
            raise ValueError("truncated chunk")
        (crc,) = struct.unpack(">I", data[pos + 8 + n:pos + 12 + n])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError("bad chunk checksum")
        pos += 12 + n
        if kind == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            plte = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if ihdr is None or not ended or not idat:
        raise ValueError("incomplete PNG")
    width, height, depth, color, _, _, interlace = ihdr
    if interlace != 0 or color not in _CHANNELS or depth not in (1, 2, 4, 8, 16):
        raise ValueError("unsupported PNG layout")
    if width == 0 or height == 0:
        raise ValueError("empty image")
    ch = _CHANNELS[color]
    if depth < 8 and color not in (0, 3):
        raise ValueError("unsupported PNG layout")
    bits = width * ch * depth
    stride = (bits + 7) // 8
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as e:
        raise ValueError(f"bad image data: {e}") from e
    rows = _unfilter(raw, height, stride, max(1, ch * depth // 8))
    if depth == 16:
        a = rows.view(">u2").reshape(height, width, ch).astype(np.uint16)
    elif depth == 8:
        a = rows.reshape(height, width, ch)
    else:
        per = 8 // depth
        bitsarr = np.unpackbits(rows, axis=1)[:, : width * depth].reshape(height, width, depth)
        vals = np.zeros((height, width), np.uint16)
        for k in range(depth):
            vals = (vals << 1) | bitsarr[:, :, k]
        a = vals.astype(np.uint8)[:, :, None]
        if color == 0:
            a = (a.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
        del per
    if color == 3:
        if plte is None:
            raise ValueError("palette image without palette")
        idx = a[:, :, 0].astype(np.intp)
        if idx.max(initial=0) >= len(plte):
            raise ValueError("palette index out of range")
        a = plte[idx]
        depth = 8
    return a, depth, color
