"""Snapshot-archive jobs: capture times, stream matching, backfill counts, export and replay.

The jobs take a binary-file listing of the archive ``(path, modificationTime,
length, content)``; :func:`framecount.operators.archive.read_archive` produces
one from a folder. Query functions read the stored listing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.functions import images
from framecount.functions.keys import millis_to_key
from framecount.operators import archive, feeds, frames, retries
from framecount.operators.forest import DEFAULT_MODEL, load_forest
from framecount.plans.counting import vehicle_counts
from framecount.sinks import store
from framecount.sinks import topic as topic_sink
from framecount.sources import tables

FRAME_TOPIC = "traffic.frames.v1"


def archive_capture_times(spark: SparkSession, folder: str) -> DataFrame:
    """Camera and capture time of every archived snapshot, from its file name."""
    return archive.capture_times(tables.archive_files(spark, folder))


def archive_stream_match(spark: SparkSession, folder: str) -> DataFrame:
    """Archived snapshots paired with stream records of the same camera within 30 seconds."""
    t = archive.capture_times(tables.archive_files(spark, folder))
    meta = feeds.record_meta(tables.frame_records(spark, folder))
    return archive.stream_matches(t, meta)


def missing_from_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archived snapshots with no stream record of their camera within 30 seconds."""
    t = archive.capture_times(tables.archive_files(spark, folder)).filter(
        F.col("camera_id").isNotNull() & F.col("ts_ms").isNotNull()
    )
    meta = feeds.record_meta(tables.frame_records(spark, folder))
    matched = archive.stream_matches(t, meta).select("path")
    return t.join(matched, "path", "left_anti").select("path", "camera_id", "ts_ms")


def capture_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lag after capture per camera, and uploads that claim to precede capture."""
    return archive.clock_skew(tables.archive_files(spark, folder))


def duplicate_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files with byte-identical content."""
    return archive.duplicate_files(tables.archive_files(spark, folder))


def run_backfill(spark: SparkSession, listing: DataFrame, nodes: DataFrame, out_dir: str, model: str = DEFAULT_MODEL) -> str:
    """Score every listed file, write quarantine and counts tables; returns the counts path."""
    forest = load_forest(nodes, model)
    scored_path = f"{out_dir}/files"
    archive.score_files(frames.spread(listing), forest).write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    scored.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    counts_path = f"{out_dir}/counts"
    archive.backfill_counts(scored).write.mode("overwrite").parquet(counts_path)
    return counts_path


def archive_backfill_counts_from(spark: SparkSession, listing: DataFrame, nodes: DataFrame) -> DataFrame:
    """Backfill counts for an archive listing (e.g. from ``read_archive``)."""
    path = run_backfill(spark, listing, nodes, session.run_dir(spark, "archive_backfill_counts"))
    return spark.read.parquet(path)


def archive_backfill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle counts of every archived snapshot, timed by its file name."""
    return archive_backfill_counts_from(spark, tables.archive_files(spark, folder), tables.forest_nodes(spark, folder))


def _decoded_files(spark: SparkSession, listing: DataFrame) -> DataFrame:
    images.use_images(spark)
    return images.attach(listing.select("path", "content"), frame=images.decode_png(F.col("content")))


def encode_frames(spark: SparkSession, folder: str, fmt: str = "jpg") -> DataFrame:
    """Decoded archive snapshots re-encoded as JPEG or PNG."""
    d = _decoded_files(spark, tables.archive_files(spark, folder)).filter(F.col("frame").isNotNull())
    return d.select(
        "path",
        F.lit(fmt).alias("format"),
        F.col("frame.width").alias("width"),
        F.col("frame.height").alias("height"),
        images.encode(F.col("frame"), fmt).alias("payload"),
    )


def replay_files(listing: DataFrame) -> DataFrame:
    """Per archive file: camera, capture time, digest, its image as JPEG (``value``) or the ``reason`` it has none."""
    images.use_images(listing.sparkSession)
    name = archive.file_name(F.col("path"))
    files = listing.select(
        "path",
        name.alias("name"),
        archive.name_camera(name).alias("camera_id"),
        archive.name_capture_millis(name).alias("ts_ms"),
        F.sha2("content", 256).alias("digest"),
        "content",
    )
    decoded = images.attach(files, frame=images.decode_png(F.col("content"))).drop("content")
    reason = F.when(F.col("ts_ms").isNull(), F.lit("name")).when(F.col("frame").isNull(), F.lit("payload"))
    return decoded.select(
        "path", "name", "camera_id", "ts_ms", "digest",
        reason.alias("reason"),
        F.when(reason.isNull(), images.encode(F.col("frame"), "jpg")).alias("value"),
    )


def publish_archive(spark: SparkSession, listing: DataFrame, out_dir: str) -> DataFrame:
    """Publish an archive listing to the stand-in topic ``<out_dir>/topic``; unreadable files go to ``quarantine``.

    A name uploaded again with the same content is published once, under its smallest
    path. Returns the published records with their paths.
    """
    replay_files(listing).write.mode("overwrite").parquet(f"{out_dir}/staged")
    staged = spark.read.parquet(f"{out_dir}/staged")
    staged.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    valid = staged.filter(F.col("reason").isNull())
    chosen = valid.groupBy("name", "digest").agg(F.min("path").alias("path")).select("path")
    records = valid.join(chosen, "path", "left_semi").select(
        "path", "camera_id", "ts_ms", millis_to_key(F.col("ts_ms")).alias("key"), "value"
    )
    topic_sink.publish_frames(records, FRAME_TOPIC, path=f"{out_dir}/topic")
    return records


def replay_archive_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Replay archived snapshots as JPEG records keyed by capture time (Parquet topic stand-in)."""
    return publish_archive(spark, tables.archive_files(spark, folder), session.run_dir(spark, "replay_archive_to_topic"))


def fill_counts_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One count history per camera: streamed counts, and archive counts where the stream has a hole.

    An archived frame fills a hole when its camera has no streamed count within 30 seconds.
    """
    path = f"{session.run_dir(spark, 'fill_counts_from_archive')}/history"
    streamed = vehicle_counts(spark, folder)
    archive.fill_holes(streamed, archive_backfill_counts(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def live_camera_ingest(spark: SparkSession, folder: str, timeout_s: float = 10.0) -> DataFrame:
    """Fetch one snapshot per enabled camera, publish the fetched frames, quarantine the failures.

    Fetched frames are decoded and re-encoded as JPEG, keyed by the fetch time
    and published to the frame topic (offline: a Parquet stand-in). Returns one
    row per enabled camera with the outcome of its fetch.
    """
    from framecount.sources.cameras import fetch_snapshots

    out_dir = session.run_dir(spark, "live_camera_ingest")
    fetch_snapshots(tables.cameras(spark, folder), timeout_s).write.mode("overwrite").parquet(f"{out_dir}/fetched")
    fetched = spark.read.parquet(f"{out_dir}/fetched")
    images.use_images(spark)
    decoded = images.attach(fetched, frame=images.decode_image(F.col("payload")))
    ok = decoded.filter(F.col("frame").isNotNull()).select(
        "camera_id", "ts_ms", images.encode(F.col("frame"), "jpg").alias("value")
    )
    topic_sink.publish_frames(topic_sink.as_records(ok, FRAME_TOPIC), FRAME_TOPIC, path=f"{out_dir}/topic")
    failed = decoded.filter(F.col("frame").isNull()).select(
        "camera_id", "url", "ts_ms", F.coalesce(F.col("error"), F.lit("not an image")).alias("reason")
    )
    failed.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return decoded.select(
        "camera_id",
        "url",
        "ts_ms",
        F.col("frame").isNotNull().alias("published"),
        F.octet_length("payload").cast("long").alias("bytes"),
        "error",
    )


def fetch_retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """When to fetch each enabled camera next: failing cameras less often, requests to one host a second apart.

    The written table also has the cameras' URLs; :func:`framecount.sources.cameras.fetch_snapshots`
    takes those of its rows whose time has come.
    """
    path = f"{session.run_dir(spark, 'fetch_retry_plan')}/plan"
    retries.plan_fetches(tables.cameras(spark, folder), tables.fetch_log(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select("camera_id", "host", "failures", "due_ms", "start_ms")


def archive_backfill_counts_from_folder(spark: SparkSession, root: str, nodes: DataFrame) -> DataFrame:
    """Backfill counts for a snapshot folder, listed (recursively) as binary files."""
    return archive_backfill_counts_from(spark, archive.read_archive(spark, root), nodes)


def build_frame_store(spark: SparkSession, folder: str) -> DataFrame:
    """The images of topic and archive gathered by capture day, each once; see :mod:`framecount.sinks.store`."""
    frame_store = store.FrameStore(spark, f"{session.run_dir(spark, 'build_frame_store')}/store")
    frame_store.insert(store.record_images(tables.frame_records(spark, folder)))
    frame_store.insert(store.file_images(tables.archive_files(spark, folder)))
    return frame_store.contents()
