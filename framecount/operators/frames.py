"""Frame records: parse, validate, featurize, score and count.

A frame record has the columns a Kafka source returns (``topic, partition,
offset, key, value, timestamp, ...``) plus an optional ``camera_id``. Rows that
share ``(topic, partition, offset)`` are the same record delivered twice.

Records are validated in a fixed order and the first failing check is the
record's ``reason``:

``key``      the key is null or not exactly 8 bytes (the capture time);
``payload``  the value is not a complete, valid image of the expected format (PNG by default);
``size``     the frame is too small for the crop and grid;
``width``    the tiles do not have as many pixels as the model has inputs.

Scoring never moves pixels across a shuffle: payloads are decoded, featurized
and classified in the scan's stage, and only small per-record rows (position,
camera, time, count) are exchanged. Repeated deliveries are resolved after
scoring, on those small rows, so the payload column is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecount.functions import images
from framecount.functions.images import DEFAULT_GEOMETRY, Geometry
from framecount.functions.keys import key_ok, key_to_millis
from framecount.functions.times import to_timestamp
from framecount.operators.forest import Forest, MODEL_INPUT_WIDTH

POSITION = ["topic", "partition", "offset"]
REASONS = ["key", "payload", "size", "width"]
MODEL_TILE_WIDTH, MODEL_TILE_HEIGHT = 8, 12  # pixels of the tiles that the model was trained on


def spread(records: DataFrame) -> DataFrame:
    """Deal records out to as many partitions as ``spark.framecount.decodePartitions`` says.

    Unset, as on large inputs, records are decoded where they are read. Setting it
    helps when a table is one large row group, which a single task would decode.
    """
    partitions = records.sparkSession.conf.get("spark.framecount.decodePartitions", None)
    return records.repartition(int(partitions)) if partitions else records


def parse_records(records: DataFrame) -> DataFrame:
    """Capture time and payload of each row: ``ts_ms`` from an 8-byte key, ``key_ok``, ``payload``."""
    return records.select(
        *POSITION,
        "camera_id",
        key_to_millis(F.col("key")).alias("ts_ms"),
        key_ok(F.col("key")).alias("key_ok"),
        F.col("value").alias("payload"),
    )


def validation_reason(
    key_is_ok: Column,
    frame: Column,
    geometry: Geometry = DEFAULT_GEOMETRY,
    model_width: int = MODEL_INPUT_WIDTH,
) -> Column:
    """First failing check of a record, or null when the record is valid."""
    w, h = frame["width"], frame["height"]
    return (
        F.when(~key_is_ok, F.lit("key"))
        .when(frame.isNull(), F.lit("payload"))
        .when(~geometry.fits(w, h), F.lit("size"))
        .when(geometry.features_per_tile(w, h) != F.lit(model_width), F.lit("width"))
    )


def frame_features(
    records: DataFrame,
    geometry: Geometry = DEFAULT_GEOMETRY,
    model_width: int = MODEL_INPUT_WIDTH,
    keep: tuple[str, ...] = (),
    image_format: str = "png",
) -> DataFrame:
    """Per row: position, camera, ``ts_ms``, frame size, gray ``tiles`` and ``reason``.

    ``tiles`` is an array of ``geometry.tiles`` feature vectors, set only for
    valid records. Extra input columns named in ``keep`` are carried along.
    """
    images.use_images(records.sparkSession)
    base = records.select(
        *POSITION,
        "camera_id",
        "timestamp",
        *keep,
        key_ok(F.col("key")).alias("key_ok"),
        key_to_millis(F.col("key")).alias("ts_ms"),
        F.col("value").alias("_payload"),
    )
    feats = images.attach(base, frame=images.image_gray_tiles(F.col("_payload"), geometry, image_format=image_format)).drop("_payload")
    reason = validation_reason(F.col("key_ok"), F.col("frame"), geometry, model_width)
    return feats.select(
        *POSITION,
        "camera_id",
        "timestamp",
        *keep,
        "ts_ms",
        F.col("frame.width").alias("width"),
        F.col("frame.height").alias("height"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("frame.tiles")).alias("tiles"),
    )


def frame_count(tiles: Column, forest: Forest) -> Column:
    """Sum of the predicted class indexes of a frame's tiles."""
    labels = forest.label_indexes(tiles)
    return F.aggregate(labels, F.lit(0).cast("long"), lambda acc, x: acc + x)


def score_records(
    records: DataFrame,
    forest: Forest,
    geometry: Geometry = DEFAULT_GEOMETRY,
    keep: tuple[str, ...] = (),
    image_format: str = "png",
) -> DataFrame:
    """Per row: position, camera, ``ts_ms``, ``reason`` and the frame's vehicle ``count`` (valid rows)."""
    feats = frame_features(records, geometry, forest.n_features, keep, image_format)
    return feats.select(
        *POSITION,
        "camera_id",
        "timestamp",
        *keep,
        "ts_ms",
        "width",
        "height",
        "reason",
        F.when(F.col("reason").isNull(), frame_count(F.col("tiles"), forest)).alias("count"),
    )


def score_other_sizes(records: DataFrame, forest: Forest, geometry: Geometry = DEFAULT_GEOMETRY) -> DataFrame:
    """Like :func:`score_records`, for the records that it rejects with reason ``width``, and only them.

    Their tiles are brought to the model's size by area means and then scored; ``reason`` is null.
    """
    images.use_images(records.sparkSession)
    base = records.select(
        *POSITION, "camera_id", key_ok(F.col("key")).alias("key_ok"), key_to_millis(F.col("key")).alias("ts_ms"), "value"
    )
    feats = images.attach(base, frame=images.image_gray_tiles(F.col("value"), geometry)).drop("value")
    width, height = F.col("frame.width"), F.col("frame.height")
    resized = images.resize_tiles(
        F.col("frame.tiles"), geometry.tile_width(width), geometry.tile_height(height), MODEL_TILE_WIDTH, MODEL_TILE_HEIGHT
    )
    return feats.filter(validation_reason(F.col("key_ok"), F.col("frame"), geometry, forest.n_features) == "width").select(
        *POSITION, "camera_id", "ts_ms", F.lit(None).cast("string").alias("reason"), frame_count(resized, forest).alias("count")
    )


def tile_rows(feats: DataFrame) -> DataFrame:
    """One row per tile of the valid rows of :func:`frame_features`: ``tile_idx`` and ``features``."""
    return feats.select(
        *[c for c in feats.columns if c not in ("tiles",)],
        F.posexplode("tiles").alias("tile_idx", "features"),
    )


def unique_records(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(topic, partition, offset)`` of small per-record rows.

    Repeats of a position are identical rows, so any copy will do. With ``keys``
    the input is first hash-partitioned by them and the de-duplication runs
    inside those partitions: a following aggregation on ``keys`` then needs no
    second exchange.
    """
    rest = [c for c in scored.columns if c not in (*keys, *POSITION)]
    source = scored.repartition(*keys) if keys else scored
    return source.groupBy(*keys, *POSITION).agg(*[F.max(c).alias(c) for c in rest])


def count_per_frame(scored: DataFrame, keys: tuple[str, ...] = ("camera_id",)) -> DataFrame:
    """Vehicle counts per ``(*keys, ts_ms)`` of the valid scored records.

    ``frames`` is the number of distinct valid records and ``count`` the sum of
    their frame counts; ``t`` is ``ts_ms`` as a timestamp. One exchange, keyed
    by ``(*keys, ts_ms)``, serves both de-duplication and the sum.
    """
    group = (*keys, "ts_ms")
    per_record = unique_records(scored.select(*POSITION, *group, "reason", "count"), group)
    valid = per_record.filter(F.col("reason").isNull())
    return valid.groupBy(*group).agg(
        F.count(F.lit(1)).alias("frames"), F.sum("count").cast("long").alias("count")
    ).select(*keys, "ts_ms", to_timestamp(F.col("ts_ms")).alias("t"), "frames", "count")


def quarantined(scored: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per invalid record: position, camera and ``reason`` (plus ``extra`` columns).

    ``extra`` columns are kept for invalid rows only, so valid payloads never
    travel through the de-duplication exchange.
    """
    bad = F.col("reason").isNotNull()
    rows = scored.select(*POSITION, "camera_id", "reason", *[F.when(bad, F.col(c)).alias(c) for c in extra])
    return unique_records(rows).filter(F.col("reason").isNotNull())
