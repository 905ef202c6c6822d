"""A tiny PNG writer for tests: any colour type, any filter per row."""

from __future__ import annotations

import struct
import zlib

import numpy as np

COLOR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(
        ">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _filter_row(row: bytes, prior: bytes, bpp: int, ftype: int) -> bytes:
    out = bytearray(len(row))
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prior[i]
        c = prior[i - bpp] if i >= bpp else 0
        pred = (0, a, b, (a + b) >> 1, _paeth(a, b, c))[ftype]
        out[i] = (x - pred) & 0xFF
    return bytes(out)


def encode_png(img: np.ndarray, filters=(0, 1, 2, 3, 4)) -> bytes:
    """Encode an (h, w, c) uint8 array; row r uses filter ``filters[r % len(filters)]``."""
    h, w, c = img.shape
    bpp = c
    raw = bytearray()
    prior = bytes(w * c)
    for r in range(h):
        row = img[r].tobytes()
        ftype = filters[r % len(filters)]
        raw += bytes([ftype]) + _filter_row(row, prior, bpp, ftype)
        prior = row
    header = struct.pack(">IIBBBBB", w, h, 8, COLOR_TYPES[c], 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header)
            + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b""))
