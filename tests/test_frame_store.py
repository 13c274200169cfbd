"""The frame store against a plain pass over both feeds, inserted twice, and recounted by day."""

import datetime
import hashlib
import struct

import pytest

from framecount.operators.forest import load_forest
from framecount.plans import archive, counting
from framecount.sinks import store
from framecount.sources import tables


def _images(spark, folder):
    """Both feeds' valid images by camera, time and digest, with the sources of each."""
    bad = {(r.topic, r.partition, r.offset) for r in counting.quarantine_bad_records(spark, folder).filter("reason in ('key', 'payload')").collect()}
    found = {}
    for r in tables.frame_records(spark, folder).collect():
        if (r.topic, r.partition, r.offset) not in bad:
            found.setdefault((r.camera_id, *struct.unpack(">q", r.key), hashlib.sha256(r.value).hexdigest(), len(r.value)), set()).add("topic")
    times = {r.path: (r.camera_id, r.ts_ms) for r in archive.archive_capture_times(spark, folder).collect() if r.ts_ms is not None}
    broken = {r.path for r in archive.replay_files(tables.archive_files(spark, folder)).filter("reason = 'payload'").collect()}
    for r in tables.archive_files(spark, folder).collect():
        if r.path in times and r.path not in broken:
            found.setdefault((*times[r.path], hashlib.sha256(r.content).hexdigest(), len(r.content)), set()).add("archive")
    return {(*key, "topic" in s, "archive" in s) for key, s in found.items()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_store_equals_plain_pass_and_repeats_add_nothing(spark, data_root, scratch, size):
    folder = f"{data_root}/{size}"
    wanted = _images(spark, folder)
    frame_store = store.FrameStore(spark, f"{scratch}/store")
    for _ in range(2):
        frame_store.insert(store.file_images(tables.archive_files(spark, folder)))
        frame_store.insert(store.record_images(tables.frame_records(spark, folder)))
        rows = frame_store.contents().select(*store.KEY, "length", "in_topic", "in_archive").collect()
        assert len(rows) == len(wanted) and set(map(tuple, rows)) == wanted
        stored = spark.read.parquet(f"{scratch}/store/images").select("camera_id", "ts_ms", "digest", "image").collect()
        assert len(stored) == len(wanted) and all(hashlib.sha256(r.image).hexdigest() == r.digest for r in stored)
        reasons = {r.place: r.reason for r in frame_store.left_out().collect()}
        assert frame_store.left_out().count() == len(reasons) and set(reasons.values()) == {"key", "name", "payload"}


def test_recount_reads_only_its_day(spark, sf001, scratch):
    frame_store = store.FrameStore(spark, f"{scratch}/store")
    frame_store.insert(store.record_images(tables.frame_records(spark, sf001)))
    forest = load_forest(tables.forest_nodes(spark, sf001))
    day = datetime.date(2024, 3, 31)
    one = frame_store.recount(forest, [day])
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()
    # The batch job counts a resend at another offset again; the store has each image once.
    unique = {}
    for r in counting.scored_records(spark, sf001).filter("reason is null").join(
        tables.frame_records(spark, sf001).select("topic", "partition", "offset", "value"), ["topic", "partition", "offset"]
    ).collect():
        unique[r.camera_id, r.ts_ms, bytes(r.value)] = r["count"]
    wanted = {}
    for (camera, ts, _), count in unique.items():
        if datetime.datetime.fromtimestamp(ts / 1000, datetime.UTC).date() == day:
            wanted[camera, ts] = wanted.get((camera, ts), 0) + count
    assert wanted and {(r.camera_id, r.ts_ms): r["count"] for r in one.collect()} == wanted
