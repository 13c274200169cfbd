"""Streaming jobs: same totals as the batch job, across a stop and a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from framecount.operators.forest import load_forest
from framecount.plans import counting
from framecount.sources import tables
from framecount.streaming import jobs


def _split_records(src_folder, dest, parts):
    """Write the record table as ``parts`` files, each repeated row landing in a later file."""
    t = pq.read_table(os.path.join(src_folder, "frame_records.parquet"))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(dest, f"frame_records-{i:03d}.parquet"))
    # A verbatim repeat of the first rows arriving in the last file.
    pq.write_table(t.slice(0, 3), os.path.join(dest, f"frame_records-{parts:03d}.parquet"))


def test_counts_survive_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_records(sf001, src, 3)
    late = os.path.join(src, "frame_records-003.parquet")
    held = os.path.join(scratch, "held.parquet")
    os.rename(late, held)  # the last file arrives after a restart
    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    out = os.path.join(scratch, "out")
    table = os.path.join(scratch, "counts")
    shown = []

    def run():
        stream = tables.frame_record_stream(spark, src, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_vehicle_counts(stream, forest, out, trigger=jobs.AVAILABLE_NOW, preview=lambda df, n: shown.append(df.limit(n).count())))
        stream = tables.frame_record_stream(spark, src, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_counts_upsert(stream, forest, table, os.path.join(scratch, "up"), trigger=jobs.AVAILABLE_NOW))

    run()
    os.rename(held, late)
    run()
    batch = {(r["camera_id"], r["ts_ms"]): r["count"] for r in counting.count_vehicles(spark, sf001).collect()}
    totals = {(r["camera_id"], r["ts_ms"]): r["count"] for r in jobs.vehicle_count_totals(spark, out).collect()}
    assert totals == batch
    assert all(n <= 10 for n in shown) and len(shown) >= 3
    merged = {(r["camera_id"], r["ts_ms"]): r["count"] for r in jobs.upserted_counts(spark, table).collect()}
    assert merged == batch


def test_dedupe_and_sliding_windows(spark, sf001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_records(sf001, src, 2)
    out = os.path.join(scratch, "dedupe")
    jobs.run_to_end(jobs.start_dedupe(tables.frame_record_stream(spark, src, max_files_per_trigger=1), out, trigger=jobs.AVAILABLE_NOW))
    got = spark.read.parquet(f"{out}/records")
    want = spark.read.parquet(f"{sf001}/frame_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    assert got.count() == want.count() == got.select("topic", "partition", "offset").distinct().count()

    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    sl = os.path.join(scratch, "sliding")
    jobs.run_to_end(jobs.start_sliding_counts(tables.frame_record_stream(spark, src, max_files_per_trigger=1), forest, sl, trigger=jobs.AVAILABLE_NOW))
    windows = jobs.sliding_counts(spark, sl)
    counts = counting.count_vehicles(spark, sf001).filter(F.col("camera_id").isNotNull())
    # Every record falls in exactly two 10-minute windows sliding by 5 minutes.
    assert windows.agg(F.sum("frames")).first()[0] == 2 * counts.agg(F.sum("frames")).first()[0]
    assert windows.agg(F.sum("count_sum")).first()[0] == 2 * counts.agg(F.sum("count")).first()[0]


def _valid_payloads(folder, n):
    """Payloads of n records whose PNG header says 352 x 81 (the model's frame size)."""
    out = []
    for r in pq.read_table(os.path.join(folder, "frame_records.parquet")).to_pylist():
        v = r["value"]
        if v and v[:8] == b"\x89PNG\r\n\x1a\n" and v[16:24] == bytes.fromhex("0000016000000051"):
            out.append(v)
        if len(out) == n:
            return out
    raise AssertionError("not enough frames")


def test_event_time_counts_drop_late_records(spark, sf001, scratch):
    import pyarrow as pa

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    payloads = _valid_payloads(sf001, 6)
    t0 = 1711800000000  # 2024-03-30 12:00 UTC
    minute, hour = 60_000, 3_600_000
    # Made-up deliveries: (file, offset, capture time). With de-duplication ahead of the
    # aggregation, a batch drops rows older than the previous batch's watermark, so the
    # late record comes one file after the watermark (latest time - 10 min) has passed it.
    plan = [(0, 1, t0), (0, 2, t0), (0, 3, t0 + minute), (1, 4, t0 + hour), (2, 6, t0 + 2 * hour), (3, 5, t0 + minute)]
    schema = pq.read_schema(os.path.join(sf001, "frame_records.parquet"))
    for f in range(4):
        rows = [
            {
                "topic": "t", "partition": 0, "offset": off, "key": ts.to_bytes(8, "big", signed=True),
                "value": payloads[off - 1], "timestamp": None, "timestamp_type": 0, "camera_id": 7, "headers": [],
            }
            for ff, off, ts in plan if ff == f
        ]
        path = os.path.join(src, f"frame_records-{f}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + 60 * f, 1_700_000_000 + 60 * f))  # files arrive in this order
    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    out = os.path.join(scratch, "out")
    jobs.run_to_end(jobs.start_event_time_counts(tables.frame_record_stream(spark, src, max_files_per_trigger=1), forest, out, trigger=jobs.AVAILABLE_NOW))
    got = {(r["camera_id"], int(r["t"].timestamp() * 1000)): r["frames"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got[(7, t0)] == 2
    assert got[(7, t0 + minute)] == 1  # the late copy of this capture minute was dropped
    assert got[(7, t0 + hour)] == 1
    assert (7, t0 + 2 * hour) not in got  # still held: the watermark has not passed it


def test_congestion_alerts_match_arrival_order_runs(spark, sf01, scratch):
    from framecount.operators import frames

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    t = pq.read_table(os.path.join(sf01, "frame_records.parquet")).sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]
    )
    n = t.num_rows
    for i in range(3):
        path = os.path.join(src, f"frame_records-{i}.parquet")
        pq.write_table(t.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    forest = load_forest(spark.read.parquet(f"{sf01}/forest_nodes.parquet"))
    threshold = 8
    out = os.path.join(scratch, "alerts")
    stream = tables.frame_record_stream(spark, src, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_congestion_alerts(stream, forest, out, threshold=threshold, trigger=jobs.AVAILABLE_NOW))
    got = {(r["topic"], r["partition"], r["offset"]) for r in spark.read.parquet(f"{out}/alerts").collect()}

    scored = frames.unique_records(
        frames.score_records(spark.read.parquet(f"{sf01}/frame_records.parquet"), forest).select(
            *frames.POSITION, "camera_id", "timestamp", "reason", "count"
        )
    ).filter("reason IS NULL AND camera_id IS NOT NULL")
    by_cam = {}
    for r in scored.collect():
        by_cam.setdefault(r["camera_id"], []).append(r)
    want = set()
    for rows in by_cam.values():
        run = 0
        for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
            run = run + 1 if r["count"] >= threshold else 0
            if run == 3:
                want.add((r["topic"], r["partition"], r["offset"]))
    assert want and got == want


def _write_batches(src, sf001, plan, cameras=None):
    """Write made-up deliveries ``(file, offset, capture time[, camera])`` as ordered files."""
    import pyarrow as pa

    payloads = _valid_payloads(sf001, 4)
    schema = pq.read_schema(os.path.join(sf001, "frame_records.parquet"))
    for f in sorted({p[0] for p in plan}):
        rows = [
            {
                "topic": "t", "partition": 0, "offset": p[1], "key": p[2].to_bytes(8, "big", signed=True),
                "value": payloads[(p[1] - 1) % len(payloads)], "timestamp": None, "timestamp_type": 0,
                "camera_id": p[3] if len(p) > 3 else 7, "headers": [],
            }
            for p in plan if p[0] == f
        ]
        path = os.path.join(src, f"frame_records-{f}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + 60 * f, 1_700_000_000 + 60 * f))


def test_equal_keys_in_two_batches_are_two_documents(spark, sf001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    t0 = 1711800000000
    # Made-up deliveries: the same capture time twice in batch 0 and once more in batch 1.
    _write_batches(src, sf001, [(0, 1, t0), (0, 2, t0), (1, 3, t0), (1, 4, t0 + 60_000)])
    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    out = os.path.join(scratch, "out")
    jobs.run_to_end(jobs.start_vehicle_counts(tables.frame_record_stream(spark, src, max_files_per_trigger=1), forest, out, trigger=jobs.AVAILABLE_NOW, preview=lambda df, n: None))
    docs = {(r["camera_id"], r["ts_ms"]): r["documents"] for r in jobs.vehicle_count_totals(spark, out).collect()}
    assert docs == {(7, t0): 2, (7, t0 + 60_000): 1}
    per_batch = spark.read.parquet(f"{out}/counts").filter(F.col("ts_ms") == t0)
    assert sorted((r["batch_id"], r["frames"]) for r in per_batch.collect()) == [(0, 2), (1, 1)]


def test_stream_quarantine_equals_batch(spark, sf001, scratch):
    from framecount.operators import frames

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_records(sf001, src, 3)
    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    out = os.path.join(scratch, "q")
    jobs.run_to_end(jobs.start_quarantine(tables.frame_record_stream(spark, src, max_files_per_trigger=1), out, trigger=jobs.AVAILABLE_NOW))
    got = sorted((r["offset"], r["partition"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect())
    batch = frames.quarantined(frames.score_records(spark.read.parquet(f"{sf001}/frame_records.parquet"), forest))
    assert got == sorted((r["offset"], r["partition"], r["reason"]) for r in batch.collect())


def test_stale_camera_alerts(spark, sf001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    t0, minute = 1711800000000, 60_000
    # Made-up feeds: camera 7 pauses 25 minutes inside batch 0 and then stops;
    # camera 8 keeps sending, which moves the watermark past camera 7's silence.
    plan = [(0, 1, t0, 7), (0, 2, t0 + 25 * minute, 7), (0, 3, t0, 8)]
    plan += [(1, 4 + i, t0 + (5 + 5 * i) * minute, 8) for i in range(12)]
    _write_batches(src, sf001, plan)
    out = os.path.join(scratch, "stale")
    jobs.run_to_end(jobs.start_stale_cameras(tables.frame_record_stream(spark, src, max_files_per_trigger=1), out, trigger=jobs.AVAILABLE_NOW))
    alerts = {(r["camera_id"], r["kind"], r["last_ts_ms"]) for r in spark.read.parquet(f"{out}/alerts").collect()}
    assert (7, "gap", t0) in alerts
    assert (7, "silent", t0 + 25 * minute) in alerts
    assert not any(cam == 8 and kind == "gap" for cam, kind, _ in alerts)


def test_sliding_windows_match_records(spark, sf001, scratch):
    from framecount.operators import frames

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split_records(sf001, src, 2)
    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    out = os.path.join(scratch, "sliding")
    jobs.run_to_end(jobs.start_sliding_counts(tables.frame_record_stream(spark, src, max_files_per_trigger=1), forest, out, trigger=jobs.AVAILABLE_NOW))
    got = {
        (r["camera_id"], int(r["window_start"].timestamp() * 1000)): (r["frames"], r["count_sum"])
        for r in jobs.sliding_counts(spark, out).collect()
    }
    scored = frames.unique_records(
        frames.score_records(spark.read.parquet(f"{sf001}/frame_records.parquet"), forest).select(
            *frames.POSITION, "camera_id", "ts_ms", "reason", "count"
        )
    ).filter("reason IS NULL AND camera_id IS NOT NULL")
    five = 300_000
    want = {}
    for r in scored.collect():
        first = r["ts_ms"] - r["ts_ms"] % five
        for start in (first, first - five):
            f, c = want.get((r["camera_id"], start), (0, 0))
            want[(r["camera_id"], start)] = (f + 1, c + r["count"])
    assert got == want
