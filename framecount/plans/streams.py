"""Streaming jobs run to completion over the stored record dump.

Each function starts the streaming job of :mod:`framecount.streaming.jobs`
on the record table read as a file stream, with the ``available_now`` trigger
so that it processes everything present and stops, then reads the job's
output back. In production the same ``start_*`` functions run with the
default 60-second processing-time trigger against a live source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.operators.forest import Forest, load_forest
from framecount.plans import archive
from framecount.sources import tables
from framecount.streaming import jobs
from framecount.streaming.archive_watch import ArchiveWatch

NOW = jobs.AVAILABLE_NOW


def _setup(spark: SparkSession, folder: str, name: str):
    out = session.run_dir(spark, name)
    forest = load_forest(tables.forest_nodes(spark, folder))
    return out, forest, tables.frame_record_stream(spark, folder)


def stream_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch vehicle counts with preview and index documents; totals per camera and capture time."""
    out, forest, records = _setup(spark, folder, "stream_vehicle_counts")
    jobs.run_to_end(jobs.start_vehicle_counts(records, forest, out, trigger=NOW))
    return jobs.vehicle_count_totals(spark, out)


def stream_vehicle_counts_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Counts merged across batches by capture time under a 10-minute watermark."""
    out, forest, records = _setup(spark, folder, "stream_vehicle_counts_event_time")
    jobs.run_to_end(jobs.start_event_time_counts(records, forest, out, trigger=NOW))
    c = spark.read.parquet(f"{out}/counts")
    return c.select("camera_id", F.unix_millis("t").alias("ts_ms"), "t", "frames", "count")


def stream_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A counts table kept current by merging every micro-batch by key."""
    out, forest, records = _setup(spark, folder, "stream_counts_upsert")
    table = f"{out}/counts"
    jobs.run_to_end(jobs.start_counts_upsert(records, forest, table, out, trigger=NOW))
    return jobs.upserted_counts(spark, table)


def published_frame_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive into the frame topic as JPEG, read the topic back as a stream and count vehicles."""
    out, forest, _ = _setup(spark, folder, "published_frame_counts")
    archive.publish_archive(spark, tables.archive_files(spark, folder), out)
    return count_published(spark, out, forest)


def count_published(spark: SparkSession, out: str, forest: Forest) -> DataFrame:
    """Count what was published to ``<out>/topic`` since the last call; returns all counts so far."""
    records = tables.record_files_stream(spark, f"{out}/topic", max_files_per_trigger=1000)
    table = f"{out}/counts"
    jobs.run_to_end(jobs.start_counts_upsert(records, forest, table, out, trigger=NOW, image_format="jpg"))
    return jobs.upserted_counts(spark, table)


def stream_dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record stream with repeated deliveries of a topic position dropped."""
    out = session.run_dir(spark, "stream_dedupe_records")
    jobs.run_to_end(jobs.start_dedupe(tables.frame_record_stream(spark, folder), out, trigger=NOW))
    return spark.read.parquet(f"{out}/records")


def stream_quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records routed out of the stream with their reason."""
    out = session.run_dir(spark, "stream_quarantine_records")
    jobs.run_to_end(jobs.start_quarantine(tables.frame_record_stream(spark, folder), out, trigger=NOW))
    return spark.read.parquet(f"{out}/quarantine").select("topic", "partition", "offset", "camera_id", "reason")


def stream_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-camera counts in 10-minute windows sliding every 5 minutes."""
    out, forest, records = _setup(spark, folder, "stream_sliding_counts")
    jobs.run_to_end(jobs.start_sliding_counts(records, forest, out, trigger=NOW))
    return jobs.sliding_counts(spark, out)


def stream_congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per run of three consecutive frames with at least twelve vehicles."""
    out, forest, records = _setup(spark, folder, "stream_congestion_alerts")
    jobs.run_to_end(jobs.start_congestion_alerts(records, forest, out, trigger=NOW))
    return jobs.congestion_alerts(spark, out)


def stream_stale_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for cameras that sent no frame for ten minutes of capture time, with registry details."""
    out = session.run_dir(spark, "stream_stale_cameras")
    jobs.run_to_end(jobs.start_stale_cameras(tables.frame_record_stream(spark, folder), out, trigger=NOW))
    alerts = jobs.silence_alerts(spark, out)
    cams = tables.cameras(spark, folder).select("camera_id", "site_name", "road", "enabled")
    return alerts.join(cams, "camera_id", "left")


def stream_camera_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each camera's uptime: sessions of countable frames at most half an hour apart."""
    out = session.run_dir(spark, "stream_camera_sessions")
    jobs.run_to_end(jobs.start_camera_sessions(tables.frame_record_stream(spark, folder), out, trigger=NOW))
    return jobs.sessions_table(spark, f"{out}/sessions", 30 * 60_000).read()


def stream_missing_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Archived snapshots that never reached the topic, found while both are read as streams."""
    watch = ArchiveWatch(spark, session.run_dir(spark, "stream_missing_from_topic"))
    jobs.run_to_end(watch.start(tables.archive_file_stream(spark, folder), tables.frame_record_stream(spark, folder), trigger=NOW))
    watch.close()
    return watch.missing()


def stream_archive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Archived snapshots counted as their listing grows, re-uploads once; counts merged by key."""
    out = session.run_dir(spark, "stream_archive_counts")
    forest = load_forest(tables.forest_nodes(spark, folder))
    return count_archived(spark, tables.archive_file_stream(spark, folder), forest, out)


def count_archived(spark: SparkSession, listing: DataFrame, forest: Forest, out: str) -> DataFrame:
    """Count the snapshots that a listing stream holds since the last call with ``out``; returns all counts so far."""
    table = f"{out}/counts"
    jobs.run_to_end(jobs.start_archive_counts(listing, forest, table, out, trigger=NOW))
    return jobs.upserted_counts(spark, table)
