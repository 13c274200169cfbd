"""The plan of the next fetches against a plain loop over cameras and hosts."""

import datetime
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framecount.operators import retries
from framecount.plans import archive
from framecount.sources.cameras import fetch_snapshots

CAMERAS = "camera_id long, url string, enabled boolean"
LOG = "fetch_id long, camera_id long, started_at timestamp, error string"


def millis(moment):
    return (moment - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(milliseconds=1)


def plain_plan(cameras, log):
    attempts = {}
    for r in log:
        attempts[r["fetch_id"]] = (millis(r["started_at"]), r["fetch_id"], r["camera_id"], r["error"])
    now = max((a[0] for a in attempts.values()), default=0)
    due = []
    for c in cameras:
        if not c["enabled"]:
            continue
        failures, last = 0, None
        for ms, _, camera, error in sorted(attempts.values(), key=lambda a: a[:2]):
            if camera == c["camera_id"]:
                last = ms
                failures = failures + 1 if error is not None else 0
        found = re.search(r"://([^/?#]*)", c["url"] or "")
        host = re.sub(r":\d*$", "", found.group(1).rpartition("@")[2]).lower() if found else ""
        due.append((now if last is None else max(now, last + 60_000 * 2 ** min(failures, 6)), c["camera_id"], host, failures))
    plan, free = {}, {}
    for ms, camera, host, failures in sorted(due):
        start = max(ms, free.get(host, ms))
        free[host] = start + 1000
        plan[camera] = (host, failures, ms, start)
    return plan


def planned(rows):
    return {r["camera_id"]: (r["host"], r["failures"], r["due_ms"], r["start_ms"]) for r in rows.collect()}


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_plan_of_the_stored_log(spark, data_root, copy):
    folder = os.path.join(data_root, copy)
    want = plain_plan(*(pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("cameras", "fetch_log")))
    assert planned(archive.fetch_retry_plan(spark, folder)) == want and want


def test_one_busy_host_over_many_parts(spark):
    cameras = spark.range(3000).select(
        F.col("id").alias("camera_id"),
        F.when(F.col("id") % 10 < 9, F.lit("http://me:pw@Busy.example:81/x@y")).otherwise(F.lit("no address")).alias("url"),
        F.lit(True).alias("enabled"),
    )
    # Attempts at most 20 minutes apart, so that the queue has both crowds and gaps.
    log = spark.range(9000).select(
        F.col("id").alias("fetch_id"),
        (F.xxhash64("id") % 2900).alias("camera_id"),
        F.timestamp_millis(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_200_000)) * 3).alias("started_at"),
        F.when(F.xxhash64("id", F.lit(2)) % 3 != 0, F.lit("")).alias("error"),
    )
    rows = [{**r.asDict(), "started_at": datetime.datetime.fromtimestamp(r["ms"] / 1000, datetime.timezone.utc)}
            for r in log.withColumn("ms", F.unix_millis("started_at")).collect()]
    want = plain_plan([r.asDict() for r in cameras.collect()], rows)
    assert planned(retries.plan_fetches(cameras, log)) == want
    assert {host for host, *_ in want.values()} == {"busy.example", ""}


def test_empty_log_and_no_cameras(spark):
    log = spark.createDataFrame([], LOG)
    cameras = spark.createDataFrame([(2, "http://a/1", True), (1, "http://a/2", True), (3, None, True), (4, "http://a/3", None)], CAMERAS)
    assert planned(retries.plan_fetches(cameras, log)) == {1: ("a", 0, 0, 0), 2: ("a", 0, 0, 1000), 3: ("", 0, 0, 0)}
    assert planned(retries.plan_fetches(cameras.limit(0), log)) == {}


def test_fetching_follows_the_plan(spark, scratch):
    address = f"file://{scratch}/picture"
    with open(f"{scratch}/picture", "wb") as f:
        f.write(b"made-up snapshot")
    moment = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    cameras = spark.createDataFrame([(1, address, True), (2, address, True)], CAMERAS)
    log = spark.createDataFrame([(1, 1, moment, "timeout")], LOG)
    plan = retries.plan_fetches(cameras, log)
    ready = plan.filter(F.col("start_ms") <= millis(moment))
    assert [(r["camera_id"], bytes(r["payload"])) for r in fetch_snapshots(ready).collect()] == [(2, b"made-up snapshot")]
