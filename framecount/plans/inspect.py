"""Per-record and per-tile views of the frame records, step by step.

These jobs expose each stage of the counting pipeline on its own (parse,
decode, crop, tile, pixels, features, binding, classification) so that any
stage can be inspected, tested or exported. Records repeated at the same
topic position are reduced to one before decoding, so every view has one row
per record (or per tile of a record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.functions import images
from framecount.functions.images import DEFAULT_GEOMETRY, LIGHTNESS_DIVISOR, Geometry
from framecount.functions.keys import key_to_millis
from framecount.operators import frames
from framecount.operators.forest import DEFAULT_MODEL, MODEL_INPUT_WIDTH, load_forest
from framecount.sources import tables

POSITION = frames.POSITION


def unique_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record dump with one row per topic position (copies share every column)."""
    return frames.spread(tables.frame_records(spark, folder).dropDuplicates(POSITION))


def dedupe_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Remove verbatim repeats of a topic position and write the result as a table."""
    path = f"{session.run_dir(spark, 'dedupe_frame_records')}/records"
    tables.frame_records(spark, folder).dropDuplicates(POSITION).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Capture time from the 8-byte key and the payload of every record."""
    return frames.parse_records(unique_frame_records(spark, folder)).select(
        *POSITION, "camera_id", "ts_ms", "key_ok", "payload"
    )


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    images.use_images(spark)
    r = unique_frame_records(spark, folder).select(
        *POSITION, "camera_id", key_to_millis(F.col("key")).alias("ts_ms"), "value"
    )
    return images.attach(r, frame=images.decode_png(F.col("value"))).drop("value")


def decode_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload decoded to packed B,G,R pixels, or ``decoded = false``."""
    d = _decoded(spark, folder)
    return d.select(
        *POSITION,
        F.col("frame").isNotNull().alias("decoded"),
        F.col("frame.width").alias("width"),
        F.col("frame.height").alias("height"),
        F.col("frame.data").alias("data"),
    )


def crop_frames(spark: SparkSession, folder: str, geometry: Geometry = DEFAULT_GEOMETRY) -> DataFrame:
    """Each decoded frame cut to the region of interest (right and top strips removed)."""
    d = _decoded(spark, folder).withColumn("crop", images.crop(F.col("frame"), geometry))
    return d.select(
        *POSITION,
        F.col("crop").isNotNull().alias("cropped"),
        F.col("crop.width").alias("width"),
        F.col("crop.height").alias("height"),
        F.col("crop.data").alias("data"),
    )


def _tiles(spark: SparkSession, folder: str, geometry: Geometry) -> DataFrame:
    d = _decoded(spark, folder)
    return d.select(*POSITION, "camera_id", "ts_ms", F.inline(images.tiles(F.col("frame"), geometry)))


def tile_frames(spark: SparkSession, folder: str, geometry: Geometry = DEFAULT_GEOMETRY) -> DataFrame:
    """One row per tile of the grid over every big-enough cropped frame, with its pixels."""
    return _tiles(spark, folder, geometry).select(
        *POSITION, "camera_id", "ts_ms", "tile_idx", "tile_row", "tile_col", "width", "height", "data"
    )


def rgb_pixels(spark: SparkSession, folder: str, geometry: Geometry = DEFAULT_GEOMETRY) -> DataFrame:
    """Each tile's pixels as ``(r, g, b)`` structs in row-major order."""
    return _tiles(spark, folder, geometry).select(*POSITION, "tile_idx", images.unpack_rgb(F.col("data")).alias("pixels"))


def gray_features(spark: SparkSession, folder: str, geometry: Geometry = DEFAULT_GEOMETRY) -> DataFrame:
    """Each tile's gray feature vector: per pixel (min/255 + max/255) / 510, row-major."""
    images.use_images(spark)
    r = unique_frame_records(spark, folder).select(
        *POSITION, "camera_id", key_to_millis(F.col("key")).alias("ts_ms"), "value"
    )
    g = images.attach(r, frame=images.image_gray_tiles(F.col("value"), geometry))
    return g.select(*POSITION, "camera_id", "ts_ms", F.posexplode("frame.tiles").alias("tile_idx", "features"))


def bind_features(spark: SparkSession, folder: str, expected: int = MODEL_INPUT_WIDTH) -> DataFrame:
    """Every tile's vector checked against the model's input width, bound by position when it fits."""
    g = gray_features(spark, folder)
    n = F.size("features")
    ok = n == F.lit(expected)
    return g.select(
        *POSITION,
        F.col("tile_idx").cast("int").alias("tile_idx"),
        n.cast("int").alias("n_features"),
        F.lit(expected).cast("int").alias("expected"),
        ok.alias("ok"),
        F.when(ok, F.col("features")).alias("features"),
    )


def classify_tiles(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Label, label index, class probabilities and class names of every tile with model-sized features."""
    forest = load_forest(tables.forest_nodes(spark, folder), model)
    g = gray_features(spark, folder).filter(F.size("features") == forest.n_features)
    p = g.select(*POSITION, F.col("tile_idx").cast("int").alias("tile_idx"), forest.predict(F.col("features")).alias("p"))
    return p.select(*POSITION, "tile_idx", "p.label", "p.label_index", "p.probabilities", "p.categories")


def frame_brightness_series(spark: SparkSession, folder: str, geometry: Geometry = DEFAULT_GEOMETRY, dark_below: float = 0.25) -> DataFrame:
    """Mean lightness in [0, 1] over the tiles of every usable frame, and whether it is dark."""
    images.use_images(spark)
    r = frames.spread(tables.frame_records(spark, folder)).select(
        *POSITION, "camera_id", key_to_millis(F.col("key")).alias("ts_ms"), "value"
    )
    g = images.attach(r, frame=images.image_gray_tiles(F.col("value"), geometry, divisor=LIGHTNESS_DIVISOR))
    flat = F.flatten("frame.tiles")
    mean = F.aggregate(flat, F.lit(0.0), lambda a, x: a + x) / F.size(flat)
    # One small row per delivery; repeats are resolved on these rows, not on payloads.
    per_row = g.select(*POSITION, "camera_id", "ts_ms", mean.alias("brightness"))
    return frames.unique_records(per_row).filter(F.col("brightness").isNotNull()).withColumn(
        "dark", F.col("brightness") < dark_below
    )

