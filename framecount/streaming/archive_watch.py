"""Archive and topic read side by side: which archived snapshots never reached the topic.

Both feeds run in one query. A batch looks up its new files among the records near them
in time, and its new records among the files still waiting; only files without a record
are kept waiting. A file is reported once both feeds have moved past its capture time,
and a report is withdrawn when its record arrives after all, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framecount.functions import times
from framecount.operators import archive, frames
from framecount.operators.updates import UpdateTable
from framecount.streaming import jobs
from framecount.streaming.feed import DayRows, ResultFeed

FILES = "path string, camera_id long, ts_ms long"
RECORDS = "camera_id long, ts_ms long, day long"


def _unmatched(rows: DataFrame) -> DataFrame:
    """Files that no update has found a record for."""
    return rows.groupBy("path", "camera_id", "ts_ms").agg(F.bool_and("waiting").alias("waiting")).filter("waiting")


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind").agg(F.max("newest_ms").alias("newest_ms"), F.max("version").alias("version"))


class ArchiveWatch:
    """The tables behind one watch, under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, window_ms: int = archive.MATCH_WINDOW_MS):
        self.out_dir, self.window_ms = out_dir, window_ms
        self.records = DayRows(spark, f"{out_dir}/records", RECORDS)
        self.waiting = UpdateTable(spark, f"{out_dir}/waiting", f"{FILES}, waiting boolean", _unmatched)
        self.progress = UpdateTable(spark, f"{out_dir}/progress", "kind string, newest_ms long, version long", _newest)
        self.reports = ResultFeed(spark, f"{out_dir}/reports", FILES)

    def start(self, listing: DataFrame, records: DataFrame, trigger: str = jobs.DEFAULT_TRIGGER) -> StreamingQuery:
        files = archive.capture_times(listing).select(F.lit("file").alias("kind"), "path", "camera_id", "ts_ms")
        sent = frames.parse_records(records).filter("key_ok")
        sent = sent.select(F.lit("record").alias("kind"), F.lit(None).cast("string").alias("path"), "camera_id", "ts_ms")
        both = files.unionByName(sent).filter("camera_id is not null and ts_ms is not null")
        return jobs.start_query(both.writeStream.foreachBatch(self._per_batch), trigger, f"{self.out_dir}/_checkpoint")

    def _per_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files = batch.filter("kind = 'file'").drop("kind")
        day = F.floor(F.col("ts_ms") / times.DAY_MS)
        new = batch.filter("kind = 'record'").select("camera_id", "ts_ms", day.alias("day")).distinct()
        self.records.append(new)
        near = F.array(*(F.floor((F.col("ts_ms") + d) / times.DAY_MS) for d in (-self.window_ms, self.window_ms)))
        days = [r[0] for r in files.select(F.explode(near)).distinct().collect()]
        found = self._matched(files, self.records.read(days)).unionByName(self._matched(self.waiting.read(), new))
        update = files.withColumn("waiting", F.lit(True)).unionByName(found.withColumn("waiting", F.lit(False)))
        jobs.merge_update(self.waiting, update, batch_id)
        newest = batch.groupBy("kind").agg(F.max("ts_ms").alias("newest_ms")).withColumn("version", F.lit(batch_id))
        jobs.merge_update(self.progress, newest, batch_id)
        self._report(batch_id)
        batch.unpersist()

    def _matched(self, files: DataFrame, records: DataFrame) -> DataFrame:
        """The files with a record of their camera within the window."""
        nowhere = (F.lit(None).cast(t).alias(c) for c, t in (("topic", "string"), ("partition", "int"), ("offset", "long")))
        meta = records.select("camera_id", "ts_ms", F.lit(True).alias("key_ok"), *nowhere)
        pairs = archive.stream_matches(files, meta, self.window_ms)
        return pairs.select("path", "camera_id", F.col("archive_ts_ms").alias("ts_ms")).distinct()

    def _report(self, batch_id: int) -> None:
        """Publish what is missing as far as both feeds have come; a report stands until its record arrives."""
        newest = {r["kind"]: r["newest_ms"] for r in self.progress.read().collect()}
        passed = min(newest.values()) - self.window_ms if len(newest) == 2 else None
        waiting = self.waiting.read().drop("waiting")
        late = waiting.filter(F.col("ts_ms") < F.lit(passed).cast("long"))
        self.reports.publish(late.union(waiting.intersect(self.reports.standing())).distinct(), 2 * batch_id)

    def close(self) -> None:
        """Report every file still waiting, once both feeds have ended; the watch can be started again."""
        last = self.progress.read().agg(F.max("version")).first()[0]
        if last is not None:
            self.reports.publish(self.waiting.read(), 2 * last + 1)

    def missing(self) -> DataFrame:
        """The reports that stand."""
        return self.reports.standing()
