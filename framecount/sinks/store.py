"""A store of frame images by capture day, each image once.

``images/`` holds the bytes under camera, capture time and digest; ``sources/`` says which
feeds delivered them. Both are partitioned by UTC day, so a recount reads only the days it
needs, and an insert looks only at the days it touches. Insertion can be repeated: what is
there already is found by its key, on narrow rows, before any image is moved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.functions import images, times
from framecount.functions.keys import key_ok, key_to_millis
from framecount.operators import archive
from framecount.operators.forest import Forest
from framecount.operators.frames import POSITION, frame_count

KEY = ["camera_id", "ts_ms", "digest"]
TOPIC, ARCHIVE = "topic", "archive"
IMAGES = "camera_id long, ts_ms long, digest string, length long, image binary, day date"
SOURCES = "camera_id long, ts_ms long, digest string, length long, source string, day date"
LEFT_OUT = "source string, place string, camera_id long, reason string"


def record_images(records: DataFrame) -> DataFrame:
    """Images of frame records; ``place`` is the record's position in the topic."""
    return records.select(
        F.lit(TOPIC).alias("source"),
        F.concat_ws("/", *POSITION).alias("place"),
        "camera_id",
        key_to_millis(F.col("key")).alias("ts_ms"),
        F.when(~key_ok(F.col("key")), F.lit("key")).alias("reason"),
        F.col("value").alias("image"),
    )


def file_images(listing: DataFrame) -> DataFrame:
    """Images of archived files; ``place`` is the file's path."""
    name = archive.file_name(F.col("path"))
    ts_ms = archive.name_capture_millis(name)
    return listing.select(
        F.lit(ARCHIVE).alias("source"),
        F.col("path").alias("place"),
        archive.name_camera(name).alias("camera_id"),
        ts_ms.alias("ts_ms"),
        F.when(ts_ms.isNull(), F.lit("name")).alias("reason"),
        F.col("content").alias("image"),
    )


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= left[c].eqNullSafe(right[c])
    return same


@dataclass
class FrameStore:
    spark: SparkSession
    path: str

    def _read(self, part: str, schema: str, days: list | None = None) -> DataFrame:
        if not session.path_exists(self.spark, f"{self.path}/{part}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{part}")
        if days is None:
            return rows
        dated = F.col("day").isin([d for d in days if d is not None])
        return rows.filter(dated | F.col("day").isNull() if None in days else dated)

    def _append(self, part: str, rows: DataFrame) -> None:
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{self.path}/{part}")

    def insert(self, found: DataFrame) -> None:
        """Add the images of :func:`record_images` or :func:`file_images` that the store lacks.

        Rows without a capture time and images that are not complete PNGs go to
        ``quarantine/`` with the reason, once however often they come.
        """
        images.use_images(self.spark)
        staged = f"{session.run_dir(self.spark, 'frame_store')}/checked"
        checked = images.attach(found, frame=images.image_gray_tiles(F.col("image")))
        checked.select(
            "source",
            "place",
            "camera_id",
            "ts_ms",
            F.sha2("image", 256).alias("digest"),
            F.octet_length("image").cast("long").alias("length"),
            times.utc_date(F.col("ts_ms")).alias("day"),
            F.coalesce("reason", F.when(F.col("frame").isNull(), F.lit("payload"))).alias("reason"),
        ).write.parquet(staged)
        rows = self.spark.read.parquet(staged)

        left_out = rows.filter("reason is not null").select("source", "place", "camera_id", "reason")
        left_out.subtract(self.left_out()).write.mode("append").parquet(f"{self.path}/quarantine")

        valid = rows.filter("reason is null")
        days = [r["day"] for r in valid.select("day").distinct().collect()]
        known = self._read("images", IMAGES, days).select(KEY)
        chosen = valid.groupBy(*KEY, "length", "day").agg(F.min(F.struct("source", "place")).alias("at"))
        chosen = chosen.join(known, _same(chosen, known, KEY), "left_anti")
        chosen = chosen.select("at.source", "at.place", "digest", "length", "day")
        new = found.join(chosen, ["source", "place"]).dropDuplicates(["source", "place"])
        self._append("images", new.select(*KEY, "length", "image", "day"))

        sources = valid.select(*KEY, "length", "source", "day")
        self._append("sources", sources.subtract(self._read("sources", SOURCES, days)))

    def left_out(self) -> DataFrame:
        """What was not stored, and why."""
        return self._read("quarantine", LEFT_OUT)

    def contents(self) -> DataFrame:
        """One row for each stored image, without its bytes, with the feeds that delivered it."""
        return self._read("sources", SOURCES).groupBy(*KEY, "length").agg(
            F.bool_or(F.col("source") == TOPIC).alias("in_topic"), F.bool_or(F.col("source") == ARCHIVE).alias("in_archive")
        )

    def recount(self, forest: Forest, days: list | None = None) -> DataFrame:
        """Vehicle counts of the stored images of some days (all by default), per camera and capture time."""
        images.use_images(self.spark)
        geometry = images.DEFAULT_GEOMETRY
        stored = self._read("images", IMAGES, days).select("camera_id", "ts_ms", "image")
        rows = images.attach(stored, frame=images.image_gray_tiles(F.col("image"), geometry)).drop("image")
        width, height = F.col("frame.width"), F.col("frame.height")
        fits = geometry.fits(width, height) & (geometry.features_per_tile(width, height) == forest.n_features)
        counted = rows.select("camera_id", "ts_ms", F.when(fits, frame_count(F.col("frame.tiles"), forest)).alias("count"))
        return counted.filter("count is not null").groupBy("camera_id", "ts_ms").agg(
            F.count(F.lit(1)).alias("frames"), F.sum("count").alias("count")
        )
