"""Column functions over frames: decode, crop, tile, unpack and featurize.

Every function returns a :class:`~pyspark.sql.Column` that calls one of the JVM
UDFs registered by :func:`framecount.functions.udfs.register_image_functions`;
call :func:`use_images` (or any operator in :mod:`framecount.operators`) on the
session first. A decoded frame is ``struct<width:int, height:int, data:binary>``
with ``data`` holding 3 bytes per pixel, B, G, R, row-major from the top-left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.functions.udfs import register_image_functions

# Divisor of the tile model's gray feature (min/255 + max/255) / 510: HSL lightness
# divided by 255 once more, the scale the model was trained on; features lie in [0, 1/255].
MODEL_GRAY_DIVISOR = 510.0
# Divisor giving plain lightness in [0, 1].
LIGHTNESS_DIVISOR = 2.0


@dataclass(frozen=True)
class Geometry:
    """Region of interest and grid: ``right``/``top`` pixels are cut off, then a rows x cols grid.

    The defaults are the camera setup the tile model was trained for: cut the
    right 320 columns and top 33 rows, then split the rest 4 x 4.
    """

    right: int = 320
    top: int = 33
    rows: int = 4
    cols: int = 4

    @property
    def tiles(self) -> int:
        return self.rows * self.cols

    def fits(self, width: Column, height: Column) -> Column:
        """True when every tile of the grid gets at least one pixel."""
        return (width >= self.right + self.cols) & (height >= self.top + self.rows)

    def tile_width(self, width: Column) -> Column:
        return F.floor((width - self.right) / self.cols).cast("int")

    def tile_height(self, height: Column) -> Column:
        return F.floor((height - self.top) / self.rows).cast("int")

    def features_per_tile(self, width: Column, height: Column) -> Column:
        return self.tile_width(width) * self.tile_height(height)


DEFAULT_GEOMETRY = Geometry()


def use_images(spark: SparkSession) -> None:
    """Register the image functions in ``spark`` (idempotent)."""
    register_image_functions(spark)


def _call(name: str, *args) -> Column:
    cols = [a if isinstance(a, Column) else F.lit(a) for a in args]
    return F.call_function(name, *cols)


def decode_png(payload: Column) -> Column:
    """``struct<width, height, data>`` of a complete, valid PNG; null for any other bytes."""
    return _call("fc_decode_png", payload)


def decode_image(payload: Column) -> Column:
    """Like :func:`decode_png` but for any format the JDK reads (PNG, JPEG, BMP, GIF)."""
    return _call("fc_decode_any", payload)


def crop(frame: Column, geometry: Geometry = DEFAULT_GEOMETRY) -> Column:
    """Crop a decoded frame; null when nothing is left."""
    return _call(
        "fc_crop_frame", frame["data"], frame["width"], frame["height"], geometry.right, geometry.top
    )


def tiles(frame: Column, geometry: Geometry = DEFAULT_GEOMETRY) -> Column:
    """Array of ``struct<tile_idx, tile_row, tile_col, width, height, data>`` in row-major order."""
    return _call(
        "fc_tile_frame",
        frame["data"],
        frame["width"],
        frame["height"],
        geometry.right,
        geometry.top,
        geometry.rows,
        geometry.cols,
    )


def gray_tiles(
    frame: Column, geometry: Geometry = DEFAULT_GEOMETRY, divisor: float = MODEL_GRAY_DIVISOR
) -> Column:
    """One gray feature vector per tile, in tile order, from a decoded frame."""
    return _call(
        "fc_gray_tiles",
        frame["data"],
        frame["width"],
        frame["height"],
        geometry.right,
        geometry.top,
        geometry.rows,
        geometry.cols,
        F.lit(float(divisor)),
    )


def image_gray_tiles(
    payload: Column,
    geometry: Geometry = DEFAULT_GEOMETRY,
    divisor: float = MODEL_GRAY_DIVISOR,
    image_format: str = "png",
) -> Column:
    """Fused decode, crop, tile and gray: ``struct<width, height, tiles>``.

    Null when the payload is not a complete image of the format, ``png`` or
    ``jpg``; ``tiles`` is null when the frame is too small for the grid. Only the features leave the UDF, never pixels.
    """
    return _call(
        "fc_image_gray_tiles",
        payload,
        geometry.right,
        geometry.top,
        geometry.rows,
        geometry.cols,
        F.lit(float(divisor)),
        image_format,
    )


def resize_tiles(tiles: Column, width: Column, height: Column, cols: int, rows: int) -> Column:
    """Gray tiles of ``width`` x ``height`` values brought to ``cols`` x ``rows``, each cell the mean over its area."""
    return _call("fc_resize_tiles", tiles, width, height, cols, rows)


def unpack_rgb(data: Column) -> Column:
    """``array<struct<r, g, b>>`` of packed BGR bytes, in buffer order."""
    return _call("fc_unpack_rgb", data)


def encode(frame: Column, fmt: str = "jpg") -> Column:
    """Encode a decoded frame as ``jpg`` (baseline JPEG) or ``png``."""
    return _call("fc_encode_frame", frame["data"], frame["width"], frame["height"], fmt)


def attach(df: DataFrame, **columns: Column) -> DataFrame:
    """Add decoded-frame columns behind a generator, so each is computed once per row.

    Catalyst pushes filters below projections; a filter on a column made by an
    expensive image call would then re-run the call inside the filter, and even
    below a preceding repartition. Columns produced by a generator are not
    pushed through, so the call runs exactly once, where it is placed.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))
