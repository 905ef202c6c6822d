"""A small PNG reader for the per-file helper of the photo decoder.

Decodes non-interlaced 8-bit PNGs (grey, grey with alpha, RGB, RGBA and 8-bit palettes) into
raw samples, row-major and channels-last. It checks every chunk's CRC, requires IHDR first
and IEND last, and requires the inflated data to be exactly the expected size, so truncated
or corrupted files are rejected rather than half-read. It is called once per file inside a
Spark task; Spark spreads the files.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel of each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class UndecodableImage(ValueError):
    """The bytes are not a complete image this reader can decode."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while True:
        if pos + 8 > end:
            raise UndecodableImage("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise UndecodableImage("truncated chunk")
        body = data[pos + 8:body_end]
        (crc,) = struct.unpack(">I", data[body_end:body_end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise UndecodableImage("bad chunk checksum")
        yield kind, body
        pos = body_end + 4
        if kind == b"IEND":
            return


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters (none, sub, up, average, Paeth)."""
    rows = np.frombuffer(raw, np.uint8).reshape(height, 1 + width * bpp)
    kinds, lines = rows[:, 0], rows[:, 1:].reshape(height, width, bpp)
    if kinds.max() > 4:
        raise UndecodableImage("unknown filter type")
    if kinds.max() > 2:
        return _unfilter_diagonals(kinds, lines)
    out = np.empty_like(lines)
    prior = np.zeros((width, bpp), np.uint8)
    for r, kind in enumerate(kinds.tolist()):
        prior = (lines[r] if kind == 0 else lines[r] + prior if kind == 2
                 else np.cumsum(lines[r], axis=0, dtype=np.uint8))
        out[r] = prior
    return out


def _unfilter_diagonals(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo any filters one anti-diagonal at a time.

    A pixel depends on those to its left, above and above left, which lie on the two diagonals
    before its own, so all pixels of a diagonal are restored together.
    """
    height, width, bpp = lines.shape
    row = np.arange(height)[:, None]
    diagonal = row + np.arange(width)
    coded = np.zeros((height + width - 1, height, bpp), np.uint8)
    coded[diagonal, row] = lines
    done = np.zeros((height + width + 1, height + 1, bpp), np.uint8)
    for d in range(height + width - 1):
        lo, hi = max(0, d - width + 1), min(height, d + 1)
        left = done[d + 1, lo + 1:hi + 1].astype(np.int16)
        up = done[d + 1, lo:hi].astype(np.int16)
        corner = done[d, lo:hi].astype(np.int16)
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left,
                           np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[lo:hi, None], [np.zeros_like(up), left, up, (left + up) >> 1,
                                               nearest])
        done[d + 2, lo + 1:hi + 1] = coded[d, lo:hi] + guess.astype(np.uint8)
    return done[diagonal + 2, row + 1]


def decode_png(data: bytes) -> tuple[int, int, int, bytes]:
    """Return (height, width, channels, samples) of a PNG, or raise UndecodableImage.

    Channels are 1 (grey), 2 (grey with alpha), 3 (RGB) or 4 (RGBA), as stored; palette
    images expand to RGB, or RGBA when they carry transparency.
    """
    if not data.startswith(PNG_SIGNATURE):
        raise UndecodableImage("not a PNG")
    header = None
    palette = None
    alpha = None
    idat = []
    seen_end = False
    for kind, body in _chunks(data):
        if header is None:
            if kind != b"IHDR" or len(body) != 13:
                raise UndecodableImage("IHDR must come first")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"PLTE":
            if len(body) % 3:
                raise UndecodableImage("malformed palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            alpha = np.frombuffer(body, dtype=np.uint8)
        elif kind == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise UndecodableImage("incomplete PNG")
    width, height, depth, ctype, compression, filt, interlace = header
    if width == 0 or height == 0 or depth != 8 or ctype not in _SAMPLES:
        raise UndecodableImage("unsupported PNG format")
    if compression != 0 or filt != 0 or interlace != 0:
        raise UndecodableImage("unsupported PNG encoding")
    samples = _SAMPLES[ctype]
    stride = width * samples
    stream = zlib.decompressobj()
    try:  # never inflate more than the header announces
        raw = stream.decompress(b"".join(idat), height * (stride + 1) + 1)
    except zlib.error as exc:
        raise UndecodableImage("corrupt image data") from exc
    if not stream.eof or len(raw) != height * (stride + 1):
        raise UndecodableImage("wrong image data size")
    pixels = _unfilter(raw, height, width, samples)
    if ctype == 3:
        if palette is None:
            raise UndecodableImage("palette missing")
        idx = pixels.reshape(-1)
        if idx.max(initial=0) >= len(palette):
            raise UndecodableImage("palette index out of range")
        rgb = palette[idx]
        if alpha is not None:
            a = np.full(len(palette), 255, dtype=np.uint8)
            a[:len(alpha)] = alpha[:len(palette)]
            rgb = np.concatenate([rgb, a[idx][:, None]], axis=1)
        channels = rgb.shape[1]
        return height, width, channels, rgb.tobytes()
    return height, width, samples, pixels.tobytes()
