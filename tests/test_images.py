"""Decoding, cropping, tiling and gray features of the JVM image functions."""

import pytest
from pyspark.sql import functions as F

from framecount.functions import images
from framecount.functions.images import Geometry

from pngkit import decode_png, encode_png, rgb_png, srgb_gray

# Gray-feature goldens for a 4x4 and a 9x9 image: every value is k / 130050 with
# k = min(r,g,b) + max(r,g,b). Grids in row-major order, 4x4 and 9x9 pixels.
GOLDEN_4x4 = [
    435, 387, 347, 353,
    381, 359, 349, 361,
    339, 345, 363, 379,
    341, 357, 381, 393,
]
GOLDEN_9x9 = [
    457, 383, 341, 367, 391, 387, 395, 425, 377,
    371, 343, 341, 375, 391, 379, 375, 391, 379,
    325, 337, 363, 387, 389, 379, 373, 377, 381,
    347, 365, 379, 377, 373, 377, 381, 379, 383,
    367, 375, 369, 355, 357, 373, 379, 371, 379,
    369, 369, 363, 361, 371, 381, 379, 367, 373,
    373, 367, 367, 377, 381, 379, 375, 375, 367,
    379, 367, 365, 373, 369, 357, 361, 377, 363,
    373, 367, 361, 361, 367, 371, 373, 371, 369,
]

WHOLE = Geometry(right=0, top=0, rows=1, cols=1)


def _frames(spark, payloads):
    images.use_images(spark)
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload binary")


def _golden_png(side, ks):
    # Unequal channels (255, k-255, k-255) make mean or luma formulas fail.
    return rgb_png(side, side, lambda x, y: (255, ks[y * side + x] - 255, ks[y * side + x] - 255))


@pytest.mark.parametrize("side,ks", [(4, GOLDEN_4x4), (9, GOLDEN_9x9)])
def test_gray_goldens(spark, side, ks):
    df = _frames(spark, [_golden_png(side, ks)])
    row = df.select(images.image_gray_tiles(F.col("payload"), WHOLE).alias("g")).first()
    feats = row["g"]["tiles"][0]
    assert len(feats) == side * side
    for got, k in zip(feats, ks):
        assert abs(got - k / 130050) < 1e-12


def test_bad_payloads_do_not_decode(spark):
    good = rgb_png(6, 5, lambda x, y: (x * 10, y * 20, 7))
    cut_after_data = good[: good.rindex(b"IEND") - 4]  # made-up damage: IEND chunk removed
    flipped_crc = good[:-1] + bytes([good[-1] ^ 1])  # made-up damage: corrupted checksum
    html = b"<!DOCTYPE html><html><body>503</body></html>"  # made-up error page
    df = _frames(spark, [good, good[:40], cut_after_data, flipped_crc, html, b"", None])
    got = [r["ok"] for r in df.orderBy("id").select(images.decode_png(F.col("payload")).isNotNull().alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_pixels_are_bgr_and_match_plain_decoder(spark):
    png = rgb_png(7, 3, lambda x, y: (200 + x, 10 * y, 3))
    d = _frames(spark, [png]).select(images.decode_png(F.col("payload")).alias("f")).first()["f"]
    w, h, rgb = decode_png(png)
    assert (d["width"], d["height"]) == (w, h)
    data = bytes(d["data"])
    assert data[0:3] == bytes([3, 0, 200])  # B, G, R of the top-left pixel
    assert bytes(data[i] for i in range(2, len(data), 3)) == bytes(rgb[i] for i in range(0, len(rgb), 3))


def test_gray_and_alpha_rules(spark):
    gray = encode_png(2, 1, 0, bytes([128, 0]))
    rgba = encode_png(2, 1, 6, bytes([10, 20, 30, 0, 40, 50, 60, 255]))
    rgb = encode_png(2, 1, 2, bytes([10, 20, 30, 40, 50, 60]))
    rows = _frames(spark, [gray, rgba, rgb]).orderBy("id").select(images.decode_png(F.col("payload")).alias("f")).collect()
    assert bytes(rows[0]["f"]["data"]) == bytes([srgb_gray(128)] * 3 + [0, 0, 0])
    assert srgb_gray(128) == 188
    assert bytes(rows[1]["f"]["data"]) == bytes(rows[2]["f"]["data"])


def test_crop_tile_and_remainders(spark):
    # A 17 x 13 region after the crop: 4 x 3 tiles with one column and one row left over.
    w, h = 22, 15
    png = rgb_png(w, h, lambda x, y: ((x * 7 + y) % 256, (x * y) % 256, (3 * x + 5 * y) % 256))
    g = Geometry(right=5, top=2, rows=4, cols=4)
    df = _frames(spark, [png]).select(images.decode_png(F.col("payload")).alias("f"))
    crop = df.select(images.crop(F.col("f"), g).alias("c")).first()["c"]
    assert (crop["width"], crop["height"]) == (17, 13)
    tiles = df.select(F.inline(images.tiles(F.col("f"), g))).orderBy("tile_idx").collect()
    assert [(t["tile_idx"], t["tile_row"], t["tile_col"], t["width"], t["height"]) for t in tiles[:2]] == [
        (0, 0, 0, 4, 3),
        (1, 0, 1, 4, 3),
    ]
    assert len(tiles) == 16
    _, _, rgb = decode_png(png)
    # Tile 5 is row 1, col 1: x in [4, 8), y in [2 + 3, 2 + 6).
    t5 = bytes(tiles[5]["data"])
    expect = bytearray()
    for y in range(5, 8):
        for x in range(4, 8):
            r, gg, b = rgb[(y * w + x) * 3:(y * w + x) * 3 + 3]
            expect.extend((b, gg, r))
    assert t5 == bytes(expect)


def test_fused_equals_stepwise(spark, sf001):
    images.use_images(spark)
    recs = spark.read.parquet(f"{sf001}/frame_records.parquet").select("offset", "value")
    fused = recs.select("offset", images.image_gray_tiles(F.col("value")).alias("g"))
    step = recs.select("offset", images.gray_tiles(images.decode_png(F.col("value"))).alias("t"))
    j = {r["offset"]: r["g"]["tiles"] if r["g"] else None for r in fused.collect()}
    for r in step.collect():
        assert j[r["offset"]] == r["t"]


def test_too_small_frames_have_no_tiles(spark):
    small = rgb_png(323, 37, lambda x, y: (1, 2, 3))
    ok = rgb_png(324, 37, lambda x, y: (1, 2, 3))
    rows = _frames(spark, [small, ok]).orderBy("id").select(images.image_gray_tiles(F.col("payload")).alias("g")).collect()
    assert rows[0]["g"]["tiles"] is None
    assert len(rows[1]["g"]["tiles"]) == 16 and all(len(t) == 1 for t in rows[1]["g"]["tiles"])


def test_encode_round_trip(spark):
    png = rgb_png(40, 30, lambda x, y: ((x * 6) % 256, (y * 8) % 256, 90))
    df = _frames(spark, [png]).select(images.decode_png(F.col("payload")).alias("f"))
    out = df.select(
        "f",
        images.decode_image(images.encode(F.col("f"), "png")).alias("p"),
        images.decode_image(images.encode(F.col("f"), "jpg")).alias("j"),
    ).first()
    assert bytes(out["p"]["data"]) == bytes(out["f"]["data"])
    src, jpg = bytes(out["f"]["data"]), bytes(out["j"]["data"])
    assert (out["j"]["width"], out["j"]["height"]) == (40, 30)
    assert sum(abs(a - b) for a, b in zip(src, jpg)) / len(src) <= 16
