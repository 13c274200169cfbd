"""Independent PNG encode/decode in plain Python, used only as a check in tests.

The encoder writes 8-bit gray, RGB or RGBA images with filter type 0. The
decoder handles those colour types with all five scanline filters, and applies
the same gray rule as the library (sample s becomes round(255 * E(s / 255)),
E the sRGB encoding curve), so that decoded pixels can be compared byte for
byte with the JVM path.
"""

from __future__ import annotations

import struct
import zlib

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 6: 4, 4: 2}


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png(width: int, height: int, color_type: int, samples: bytes) -> bytes:
    """PNG bytes for ``samples`` (row-major, CHANNELS[color_type] bytes per pixel)."""
    n = CHANNELS[color_type]
    assert len(samples) == width * height * n
    raw = b"".join(b"\x00" + samples[y * width * n:(y + 1) * width * n] for y in range(height))
    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


def rgb_png(width: int, height: int, pixel) -> bytes:
    """RGB PNG whose pixel (x, y) is ``pixel(x, y) -> (r, g, b)``."""
    data = bytearray()
    for y in range(height):
        for x in range(width):
            data.extend(pixel(x, y))
    return encode_png(width, height, 2, bytes(data))


def srgb_gray(s: int) -> int:
    x = s / 255.0
    e = 12.92 * x if x <= 0.0031308 else 1.055 * x ** (1 / 2.4) - 0.055
    return int(255.0 * e + 0.5)


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def decode_png(data: bytes):
    """``(width, height, rgb bytes)`` of an 8-bit gray/RGB/RGBA PNG, or None if it is not a complete PNG."""
    if not data or not data.startswith(SIGNATURE):
        return None
    pos, idat, ihdr, ended = 8, b"", None, False
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if pos + 12 + length > len(data):
            return None
        (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            return None
        if kind == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat += body
        pos += 12 + length
        if kind == b"IEND":
            ended = pos == len(data)
            break
    if not ended or ihdr is None or not idat:
        return None
    width, height, depth, color_type, _, _, interlace = ihdr
    if depth != 8 or interlace != 0 or color_type not in CHANNELS:
        return None
    n = CHANNELS[color_type]
    raw = zlib.decompress(idat)
    stride = width * n
    prev = bytearray(stride)
    out = bytearray()
    for y in range(height):
        ftype = raw[y * (stride + 1)]
        line = bytearray(raw[y * (stride + 1) + 1:(y + 1) * (stride + 1)])
        for i in range(stride):
            a = line[i - n] if i >= n else 0
            b = prev[i]
            c = prev[i - n] if i >= n else 0
            if ftype == 1:
                line[i] = (line[i] + a) & 0xFF
            elif ftype == 2:
                line[i] = (line[i] + b) & 0xFF
            elif ftype == 3:
                line[i] = (line[i] + (a + b) // 2) & 0xFF
            elif ftype == 4:
                line[i] = (line[i] + _paeth(a, b, c)) & 0xFF
        for x in range(width):
            px = line[x * n:(x + 1) * n]
            if n in (1, 2):
                g = srgb_gray(px[0])
                out.extend((g, g, g))
            else:
                out.extend(px[:3])
        prev = line
    return width, height, bytes(out)


def gray_tiles(width: int, height: int, rgb: bytes, right=320, top=33, rows=4, cols=4, divisor=510.0):
    """Expected gray features per tile (row-major tiles, row-major pixels)."""
    tw, th = (width - right) // cols, (height - top) // rows
    tiles = []
    for r in range(rows):
        for c in range(cols):
            feats = []
            for y in range(top + r * th, top + (r + 1) * th):
                for x in range(c * tw, (c + 1) * tw):
                    o = (y * width + x) * 3
                    px = rgb[o:o + 3]
                    feats.append((min(px) / 255.0 + max(px) / 255.0) / divisor)
            tiles.append(feats)
    return tiles


def forest_shares(trees: dict, feats: list[float]) -> list[float]:
    """Class probabilities of a plain classification: mean leaf shares over trees."""
    sums = None
    for tid in sorted(trees):
        nodes = trees[tid]
        node = nodes[0]
        while node["feature_idx"] is not None:
            node = nodes[node["left_id"] if feats[node["feature_idx"]] <= node["threshold"] else node["right_id"]]
        probs = node["probabilities"]
        sums = list(probs) if sums is None else [s + p for s, p in zip(sums, probs)]
    return [s / len(trees) for s in sums]


def forest_label(trees: dict, feats: list[float]) -> int:
    """The class with the highest probability, ties to the lowest class."""
    means = forest_shares(trees, feats)
    return means.index(max(means))
