"""Congestion alerts, silences and uptime sessions when records arrive in any order."""

import datetime
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framecount.operators import runs, sessions
from framecount.operators.forest import load_forest
from framecount.plans import analytics, counting, streams
from framecount.sources import tables
from framecount.streaming import jobs


@pytest.fixture(scope="module")
def shuffled(spark, sf01, tmp_path_factory):
    """The record table as four files that each span the whole time, and the scored valid records."""
    path = str(tmp_path_factory.mktemp("shuffled"))
    records = tables.frame_records(spark, sf01)
    for i in range(4):
        part = records.filter(F.pmod(F.xxhash64("offset", "partition"), F.lit(4)) == i).toArrow()
        pq.write_table(part, os.path.join(path, f"frame_records-{i}.parquet"))
        os.utime(os.path.join(path, f"frame_records-{i}.parquet"), (1_700_000_000 + 60 * i,) * 2)
    scored = counting.scored_records(spark, sf01).filter("reason is null and camera_id is not null")
    return path, scored.dropDuplicates(["topic", "partition", "offset"]).collect()


def _plain_alerts(rows, threshold, length):
    found, run, camera = set(), 0, None
    for r in sorted(rows, key=lambda r: (r.camera_id, r.timestamp, r.partition, r.offset)):
        run = (run if r.camera_id == camera else 0) + 1 if r["count"] >= threshold else 0
        camera = r.camera_id
        if run == length:
            found.add((r.camera_id, r.ts_ms, r.topic, r.partition, r.offset))
    return found


def test_alerts_do_not_depend_on_batches(spark, sf01, shuffled, scratch):
    source, rows = shuffled
    forest = load_forest(tables.forest_nodes(spark, sf01))
    for _ in range(2):  # the second start finds nothing new
        stream = tables.frame_record_stream(spark, source, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_congestion_alerts(stream, forest, scratch, threshold=7, trigger=jobs.AVAILABLE_NOW))
    found = [tuple(r) for r in jobs.congestion_alerts(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_alerts(rows, 7, 3)
    assert not spark.read.parquet(f"{scratch}/alerts").filter("not raised").isEmpty()  # some were raised too early and withdrawn


def test_runs_across_days(spark):
    # Made-up counts: runs that begin, go on and end on different days.
    draw = random.Random(2)
    start = datetime.datetime(2024, 3, 30)
    rows = [
        (c, (start + datetime.timedelta(hours=5 * i)), "t", 0, i, i, 12 if draw.random() < (0.5 if c else 0.95) else 3)
        for c in range(4) for i in range(120)
    ]
    frames = spark.createDataFrame(rows, "camera_id long, timestamp timestamp, topic string, partition int, offset long, ts_ms long, count long")
    frames = frames.withColumn("day", F.floor(F.unix_millis("timestamp") / 86_400_000))
    for length in (1, 2, 3, 7):
        days = runs.day_runs(frames, 12, length).withColumn("version", F.lit(0))
        assert {tuple(r) for r in runs.run_alerts(days, length).collect()} == _plain_alerts(frames.collect(), 12, length)


def _plain_sessions(rows, gap):
    found = []
    for camera, ts in sorted((r.camera_id, r.ts_ms) for r in rows):
        if found and found[-1][0] == camera and ts - found[-1][2] <= gap:
            found[-1] = (camera, found[-1][1], ts, found[-1][3] + 1)
        else:
            found.append((camera, ts, ts, 1))
    return found


def test_sessions_equal_a_plain_sort(spark, sf01, shuffled, scratch):
    source, rows = shuffled
    wanted = _plain_sessions(rows, 1_800_000)
    for _ in range(2):
        stream = tables.frame_record_stream(spark, source, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_camera_sessions(stream, scratch, trigger=jobs.AVAILABLE_NOW))
    table = jobs.sessions_table(spark, f"{scratch}/sessions", 1_800_000)
    assert sorted(map(tuple, table.read().collect())) == wanted
    table.compact()
    assert sorted(map(tuple, table.read().collect())) == wanted
    assert sorted(map(tuple, streams.stream_camera_sessions(spark, sf01).collect())) == wanted
    assert analytics.camera_feed_gaps(spark, sf01).count() == len(wanted) - len({w[0] for w in wanted})


def test_silences(spark):
    minute = 60_000
    rows = spark.createDataFrame([(1, 0), (1, 5 * minute), (1, 30 * minute), (2, 0), (None, 0), (3, 25 * minute), (4, -(1 << 63))], "camera_id long, ts_ms long")
    found = sessions.silences(sessions.of_frames(rows, 10 * minute), 10 * minute)
    assert {tuple(r) for r in found.collect()} == {
        (1, 5 * minute, 30 * minute, 25 * minute, "gap"),
        (2, 0, None, None, "silent"),
        (4, -(1 << 63), None, None, "silent"),
    }
