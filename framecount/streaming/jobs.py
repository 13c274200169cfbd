"""Structured Streaming jobs over the frame-record stream and the snapshot archive.

Every job reads a stream with a fixed schema, keeps its progress in a
checkpoint folder, and writes sinks that tolerate a replayed micro-batch:
file sinks are exactly-once by construction, and ``foreachBatch`` sinks write
one folder per batch id (or merge under the batch id), so a batch run again
after a failure overwrites its own output instead of adding to it.

Repeated deliveries of a topic position are dropped with a streaming
``dropDuplicates`` on ``(topic, partition, offset)``; its state holds only the
position columns.

``trigger`` is a processing-time interval such as ``"60 seconds"`` (the
production cadence), or ``"available_now"`` to process everything present and
stop, which is how backfills and tests run the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framecount.functions import times
from framecount.operators import archive, frames, runs, sessions, upsert
from framecount.operators.forest import Forest
from framecount.operators.updates import UpdateTable
from framecount.sinks import index, topic
from framecount.sources import tables
from framecount.streaming.feed import DayRows, ResultFeed

POSITION = frames.POSITION
DEFAULT_TRIGGER = "60 seconds"
COMPACT_EVERY = 500  # batches after which a table's updates are folded into a snapshot
AVAILABLE_NOW = "available_now"


def start_query(writer, trigger: str, checkpoint: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def _unique(records: DataFrame) -> DataFrame:
    """Each topic position once; applied to scored rows, so that no image crosses the shuffle."""
    return records.dropDuplicates(POSITION)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def merge_update(table: UpdateTable, update: DataFrame, batch_id: int) -> None:
    """Apply a batch's update once, and keep the table quick to read."""
    table.apply(update, f"batch-{batch_id}")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        table.compact()


# -- the counting job: per-batch counts, preview and index ----------------------


def start_vehicle_counts(
    records: DataFrame,
    forest: Forest,
    out_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    preview_rows: int = 10,
    index_name: str = index.DEFAULT_INDEX,
    preview: Callable[[DataFrame, int], None] = topic.console_preview,
) -> StreamingQuery:
    """Count vehicles per micro-batch and capture time; preview and index each batch's counts.

    Per batch: invalid records go to ``quarantine/``, the batch's counts per
    ``(camera_id, ts_ms)`` to ``counts/`` and, as documents with ids from
    ``(batch, camera_id, ts_ms)``, to the index under ``index/``. Equal keys in
    different batches stay separate documents: the index shows what each batch saw.
    """
    scored = _unique(frames.score_records(records, forest))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        frames.quarantined(batch).write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/quarantine", batch_id))
        counts = frames.count_per_frame(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        preview(counts.select("camera_id", "ts_ms", "t", "count"), preview_rows)
        counts.write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/counts", batch_id))
        docs = index.count_documents(counts, ("batch_id", "camera_id", "ts_ms")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        index.write_index(docs, _batch_dir(f"{out_dir}/index", batch_id), index_name, mode="overwrite")
        counts.unpersist()
        batch.unpersist()

    return start_query(scored.writeStream.foreachBatch(per_batch), trigger, f"{out_dir}/_checkpoint")


def vehicle_count_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per ``(camera_id, ts_ms)``: documents written over all batches and the sum of their counts."""
    docs = index.read_index(spark, f"{out_dir}/index")
    body = F.from_json("document", "t string, count long")
    return docs.groupBy("camera_id", "ts_ms").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(body["count"]).cast("long").alias("count")
    )


# -- counts merged by capture time under a watermark ---------------------------


def start_event_time_counts(
    records: DataFrame,
    forest: Forest,
    out_dir: str,
    delay: str = "10 minutes",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Counts per ``(camera_id, t)`` merged across batches; records later than ``delay`` are dropped.

    A key's row is written once the watermark (latest capture time minus
    ``delay``) passes it, so the output is append-only. Because repeated
    deliveries are dropped by a stateful step ahead of the aggregation, a
    micro-batch discards records older than the previous batch's watermark
    (Spark's rule for chained stateful operators).
    """
    scored = frames.score_records(records, forest).filter(F.col("reason").isNull())
    timed = scored.withColumn("t", times.to_timestamp(F.col("ts_ms"))).withWatermark("t", delay)
    unique = timed.dropDuplicates([*POSITION, "t"])
    counts = unique.groupBy("camera_id", "t").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("count").cast("long").alias("count")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/counts")
    return start_query(writer, trigger, f"{out_dir}/_checkpoint")


# -- keyed merge of each batch into a counts table -----------------------------


def start_counts_upsert(
    records: DataFrame,
    forest: Forest,
    table: str,
    out_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    image_format: str = "png",
) -> StreamingQuery:
    """Merge each batch's counts into the counts table at ``table``, once per batch id."""
    scored = _unique(frames.score_records(records, forest, image_format=image_format))
    upsert.ensure_table(records.sparkSession, table)
    merged = upsert.counts_table(records.sparkSession, table)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        frames.quarantined(batch).write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/quarantine", batch_id))
        merge_update(merged, frames.count_per_frame(batch).withColumn("updates", F.lit(1)), batch_id)
        batch.unpersist()

    return start_query(scored.writeStream.foreachBatch(per_batch), trigger, f"{out_dir}/_checkpoint")


def upserted_counts(spark: SparkSession, table: str) -> DataFrame:
    c = upsert.read_table(spark, table)
    return c.select("camera_id", "ts_ms", times.to_timestamp(F.col("ts_ms")).alias("t"), "frames", "count")


# -- de-duplication and quarantine ----------------------------------------------


def start_dedupe(records: DataFrame, out_dir: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each topic position once to ``records/``; repeats, even after a restart, are dropped."""
    writer = _unique(records).writeStream.format("parquet").option("path", f"{out_dir}/records")
    return start_query(writer, trigger, f"{out_dir}/_checkpoint")


def start_quarantine(records: DataFrame, out_dir: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append every invalid record once, with key, value and reason, to ``quarantine/``."""
    checked = frames.frame_features(records, keep=("key", "value"))
    bad = _unique(checked.filter(F.col("reason").isNotNull())).select(*POSITION, "camera_id", "reason", "key", "value")
    writer = bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
    return start_query(writer, trigger, f"{out_dir}/_checkpoint")


# -- sliding windows for the dashboard ------------------------------------------


def start_sliding_counts(
    records: DataFrame,
    forest: Forest,
    out_dir: str,
    width: str = "10 minutes",
    slide: str = "5 minutes",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Per camera, frames and vehicles in sliding windows of capture time; updated windows per batch.

    No watermark: a late record still updates its windows. Each batch's updated
    rows are written under its batch id; :func:`sliding_counts` keeps the
    latest version of every window.
    """
    scored = _unique(frames.score_records(records, forest))
    valid = scored.filter(F.col("reason").isNull() & F.col("camera_id").isNotNull())
    w = F.window(times.to_timestamp(F.col("ts_ms")), width, slide)
    counts = valid.groupBy("camera_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("frames"), F.sum("count").cast("long").alias("count_sum")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "camera_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "frames", "count_sum",
        ).write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/updates", batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch)
    return start_query(writer, trigger, f"{out_dir}/_checkpoint")


def sliding_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted version of every ``(camera_id, window_start)``."""
    u = spark.read.parquet(f"{out_dir}/updates")
    latest = u.groupBy("camera_id", "window_start").agg(
        F.max_by(F.struct("window_end", "frames", "count_sum"), F.col("batch_id")).alias("v")
    )
    return latest.select("camera_id", "window_start", "v.window_end", "v.frames", "v.count_sum")


# -- results that late records may change: congestion, silence, uptime -------------


def start_congestion_alerts(
    records: DataFrame,
    forest: Forest,
    out_dir: str,
    threshold: int = 12,
    run_length: int = 3,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Alert once per run of ``run_length`` consecutive frames of a camera with ``count >= threshold``.

    Frames count in arrival order (broker time, partition, offset), whatever batch brings
    them. Each batch adds its small scored rows to the days they belong to and sums up these
    days anew; an alert that a late record undoes is withdrawn (see :func:`congestion_alerts`).
    Repeated deliveries are removed where a day is read, so no state grows with the topic.
    """
    spark = records.sparkSession
    scored = frames.score_records(records, forest).filter(F.col("reason").isNull() & F.col("camera_id").isNotNull())
    day = F.floor(times.epoch_millis(F.col("timestamp")) / times.DAY_MS)
    rows = scored.select("camera_id", day.alias("day"), "timestamp", *POSITION, "ts_ms", "count")
    kept = DayRows(spark, f"{out_dir}/frames", runs.FRAMES)
    days = UpdateTable(spark, f"{out_dir}/days", runs.DAYS, runs.latest_days)
    alerts = _congestion_feed(spark, out_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept.append(batch)
        touched = batch.select("camera_id", "day").distinct().persist()
        names = [r["day"] for r in touched.select("day").distinct().collect()]
        if names:
            rows = kept.read(names)
            whole = rows.join(touched, rows["day"].eqNullSafe(touched["day"]) & (rows["camera_id"] == touched["camera_id"]), "left_semi")
            summed = runs.day_runs(whole.dropDuplicates(POSITION), threshold, run_length)
            merge_update(days, summed.withColumn("version", F.lit(batch_id)), batch_id)
            alerts.publish(runs.run_alerts(days.read(), run_length), batch_id)
        touched.unpersist()

    return start_query(rows.writeStream.foreachBatch(per_batch), trigger, f"{out_dir}/_checkpoint")


def _congestion_feed(spark: SparkSession, out_dir: str) -> ResultFeed:
    return ResultFeed(spark, f"{out_dir}/alerts", runs.ALERTS)


def congestion_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand."""
    return _congestion_feed(spark, out_dir).standing()


def sessions_table(spark: SparkSession, path: str, gap_ms: int) -> UpdateTable:
    """A table of sessions that joins what batches add; see :mod:`framecount.operators.sessions`."""
    return UpdateTable(spark, path, sessions.ROWS, lambda rows: sessions.join_sessions(rows, gap_ms))


def start_camera_sessions(
    records: DataFrame, out_dir: str, gap_minutes: int = 30, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Keep each camera's uptime sessions under ``sessions/`` current, however late frames arrive."""
    gap_ms = gap_minutes * times.MINUTE_MS
    table = sessions_table(records.sparkSession, f"{out_dir}/sessions", gap_ms)
    checked = frames.frame_features(records).filter(F.col("reason").isNull() & F.col("camera_id").isNotNull())
    valid = _unique(checked.select(*POSITION, "camera_id", "ts_ms"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_update(table, sessions.of_frames(batch, gap_ms), batch_id)

    return start_query(valid.writeStream.foreachBatch(per_batch), trigger, f"{out_dir}/_checkpoint")


SILENCE = "camera_id long, last_ts_ms long, next_ts_ms long, silent_ms long, kind string"


def start_stale_cameras(
    records: DataFrame, out_dir: str, silence_minutes: int = 10, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Alert when a camera sends no frame for ``silence_minutes`` of capture time.

    A camera that stays behind the others raises a ``silent`` alert. Its next frame
    replaces that by a ``gap`` with both ends, and frames that arrive late may shorten,
    split or withdraw a gap (see :func:`silence_alerts`).
    """
    gap_ms = silence_minutes * times.MINUTE_MS
    spark = records.sparkSession
    table = sessions_table(spark, f"{out_dir}/sessions", gap_ms)
    alerts = ResultFeed(spark, f"{out_dir}/alerts", SILENCE)
    keyed = records.filter(F.col("camera_id").isNotNull() & (F.octet_length("key") == 8))
    rows = frames.parse_records(keyed).select("camera_id", "ts_ms")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_update(table, sessions.of_frames(batch, gap_ms), batch_id)
        alerts.publish(sessions.silences(table.read(), gap_ms), batch_id)

    return start_query(rows.writeStream.foreachBatch(per_batch), trigger, f"{out_dir}/_checkpoint")


def silence_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silences that stand."""
    return ResultFeed(spark, f"{out_dir}/alerts", SILENCE).standing()


# -- archive folder as a file stream ---------------------------------------------


def archive_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """New snapshot files under ``root`` (any depth) as a stream of binary-file rows."""
    return (
        spark.readStream.schema(tables.ARCHIVE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(root)
    )


def start_archive_counts(
    listing: DataFrame, forest: Forest, table: str, out_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Count archived snapshots as files arrive and merge the counts into ``table`` by key.

    A file whose name and content were already seen (a re-upload), in this or
    any earlier batch, is dropped by a streaming ``dropDuplicates`` on
    ``(name, digest)``. Unreadable files go to ``quarantine/`` per batch.
    """
    scored = archive.score_files(listing, forest).dropDuplicates(["name", "digest"])
    upsert.ensure_table(listing.sparkSession, table)
    merged = upsert.counts_table(listing.sparkSession, table)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(
            _batch_dir(f"{out_dir}/quarantine", batch_id)
        )
        valid = batch.filter(F.col("reason").isNull())
        counts = valid.groupBy("camera_id", "ts_ms").agg(
            F.count(F.lit(1)).alias("frames"), F.sum("count").cast("long").alias("count"), F.lit(1).alias("updates")
        )
        merge_update(merged, counts, batch_id)
        batch.unpersist()

    return start_query(scored.writeStream.foreachBatch(per_batch), trigger, f"{out_dir}/_checkpoint")
