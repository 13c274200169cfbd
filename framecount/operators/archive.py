"""Snapshot archive: capture times from file names, matching against the stream, backfill counts.

The archive is a folder of snapshot files listed with Spark's ``binaryFile``
source: ``(path, modificationTime, length, content)``. A file name is
``cm`` + 13-digit camera id + ``_`` + local capture time ``yyyyMMddHHmmss``
(Europe/Berlin wall clock) + an extension; characters 16 to 29 of the name
carry the time. Names are parsed strictly: an impossible date gives no time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.functions import images, times
from framecount.functions.images import DEFAULT_GEOMETRY, Geometry
from framecount.operators import quantiles
from framecount.operators.forest import Forest
from framecount.operators.frames import frame_count

ARCHIVE_ZONE = "Europe/Berlin"
MATCH_WINDOW_MS = 30_000


def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def name_camera(name: Column) -> Column:
    """Camera id from characters 2..14 of a name starting ``cm``, else null."""
    digits = F.substring(name, 3, 13)
    ok = name.startswith("cm") & digits.rlike("^[0-9]{13}$")
    return F.when(ok, digits.cast("long"))


def name_capture_millis(name: Column, zone: str = ARCHIVE_ZONE) -> Column:
    """Epoch ms of the wall time in characters 16..29 of a name, read strictly in ``zone``."""
    return times.strict_wall_to_millis(F.substring(name, 17, 14), zone)


def capture_times(listing: DataFrame, zone: str = ARCHIVE_ZONE) -> DataFrame:
    """Per file: path, name, camera id and capture time from the name."""
    name = file_name(F.col("path"))
    return listing.select(
        "path",
        name.alias("name"),
        name_camera(name).alias("camera_id"),
        name_capture_millis(name, zone).alias("ts_ms"),
    )


def read_archive(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a snapshot folder (recursively) as binary files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def stream_matches(archive_times: DataFrame, record_meta: DataFrame, window_ms: int = MATCH_WINDOW_MS) -> DataFrame:
    """Pairs of archive files and stream records of the same camera within ``window_ms``.

    A band join: records are bucketed by ``floor(ts / window)``, and each file
    looks up only the three buckets its window can touch, so a camera with many
    frames is never joined all-against-all.
    """
    files = archive_times.filter(F.col("camera_id").isNotNull() & F.col("ts_ms").isNotNull())
    b = F.floor(F.col("ts_ms") / F.lit(window_ms)).cast("long")
    files = files.select(
        "path",
        "camera_id",
        F.col("ts_ms").alias("archive_ts_ms"),
        F.explode(F.array(b - 1, b, b + 1)).alias("bucket"),
    )
    recs = record_meta.filter(F.col("camera_id").isNotNull() & F.col("key_ok")).select(
        "camera_id",
        "topic",
        "partition",
        "offset",
        F.col("ts_ms").alias("record_ts_ms"),
        F.floor(F.col("ts_ms") / F.lit(window_ms)).cast("long").alias("bucket"),
    )
    j = files.join(recs, ["camera_id", "bucket"])
    diff = F.col("record_ts_ms") - F.col("archive_ts_ms")
    return j.filter(F.abs(diff) <= window_ms).select(
        "path", "camera_id", "archive_ts_ms", "topic", "partition", "offset", "record_ts_ms", diff.alias("diff_ms")
    )


def clock_skew(listing: DataFrame, zone: str = ARCHIVE_ZONE) -> DataFrame:
    """Per camera: upload lag after capture (min, lower median, max) and uploads before capture."""
    t = capture_times(listing, zone).join(listing.select("path", "modificationTime"), "path")
    t = t.filter(F.col("camera_id").isNotNull() & F.col("ts_ms").isNotNull()).withColumn(
        "lag_ms", times.epoch_millis(F.col("modificationTime")) - F.col("ts_ms")
    )
    stats = t.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("lag_ms") < 0, 1)).alias("negative"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    med = quantiles.lower_median(t, ["camera_id"], "lag_ms").withColumnRenamed("camera_id", "_m_cam")
    j = stats.join(med, stats["camera_id"] == med["_m_cam"], "left")
    return j.select("camera_id", "files", "negative", "min_lag_ms", F.col("lag_ms").alias("median_lag_ms"), "max_lag_ms")


def duplicate_files(listing: DataFrame) -> DataFrame:
    """Contents shared by two or more non-empty files: digest, file count, sorted paths, distinct names."""
    f = listing.filter(F.octet_length("content") > 0).select(
        "path", file_name(F.col("path")).alias("name"), F.sha2(F.col("content"), 256).alias("digest")
    )
    g = f.groupBy("digest").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.countDistinct("name").alias("names"),
    )
    return g.filter(F.col("files") >= 2)


def score_files(
    listing: DataFrame,
    forest: Forest,
    geometry: Geometry = DEFAULT_GEOMETRY,
    zone: str = ARCHIVE_ZONE,
) -> DataFrame:
    """Per file: name, camera, capture time, content digest, ``reason`` (null when valid) and frame ``count``.

    Reasons, first failing: ``name`` (no capture time in the name), ``payload``
    (not a complete PNG), ``size`` and ``width`` as for frame records.
    """
    images.use_images(listing.sparkSession)
    name = file_name(F.col("path"))
    base = listing.select(
        "path",
        "modificationTime",
        name.alias("name"),
        name_camera(name).alias("camera_id"),
        name_capture_millis(name, zone).alias("ts_ms"),
        F.sha2(F.col("content"), 256).alias("digest"),
        "content",
    )
    f = images.attach(base, frame=images.image_gray_tiles(F.col("content"), geometry)).drop("content")
    w, h = F.col("frame.width"), F.col("frame.height")
    reason = (
        F.when(F.col("ts_ms").isNull(), F.lit("name"))
        .when(F.col("frame").isNull(), F.lit("payload"))
        .when(~geometry.fits(w, h), F.lit("size"))
        .when(geometry.features_per_tile(w, h) != F.lit(forest.n_features), F.lit("width"))
    )
    return f.select(
        "path",
        "modificationTime",
        "name",
        "camera_id",
        "ts_ms",
        "digest",
        reason.alias("reason"),
        F.when(reason.isNull(), frame_count(F.col("frame.tiles"), forest)).alias("count"),
    )


def backfill_counts(scored_files: DataFrame) -> DataFrame:
    """Counts per ``(camera_id, ts_ms)`` of valid files; a name with the same content counts once."""
    v = scored_files.filter(F.col("reason").isNull()).dropDuplicates(["name", "digest"])
    return v.groupBy("camera_id", "ts_ms").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("count").cast("long").alias("count")
    ).select("camera_id", "ts_ms", times.to_timestamp(F.col("ts_ms")).alias("t"), "frames", "count")


def fill_holes(streamed: DataFrame, archived: DataFrame, window_ms: int = MATCH_WINDOW_MS) -> DataFrame:
    """Streamed counts plus the archived ones of cameras without a streamed count within ``window_ms``.

    Times are compared in cells as wide as the window, so each archived row looks
    at three cells and at most one earliest and one latest streamed time in each.
    """
    cell = F.floor(F.col("ts_ms") / F.lit(window_ms)).cast("long")
    times_seen = streamed.filter(F.col("camera_id").isNotNull()).groupBy("camera_id", cell.alias("cell")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    near = (
        archived.select("camera_id", "ts_ms", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"), cell.alias("own"))
        .join(times_seen, ["camera_id", "cell"])
        .filter(
            (F.col("cell") == F.col("own"))
            | ((F.col("cell") < F.col("own")) & (F.col("ts_ms") - F.col("last_ms") <= window_ms))
            | ((F.col("cell") > F.col("own")) & (F.col("first_ms") - F.col("ts_ms") <= window_ms))
        )
        .select("camera_id", "ts_ms")
    )
    holes = archived.filter(F.col("camera_id").isNotNull()).join(near, ["camera_id", "ts_ms"], "left_anti")
    columns = ["camera_id", "ts_ms", "t", "frames", "count"]
    return streamed.select(*columns, F.lit("stream").alias("source")).unionByName(
        holes.select(*columns, F.lit("archive").alias("source"))
    )
