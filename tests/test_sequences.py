"""Chunked per-key operations equal their plain whole-key versions."""

import random

import pytest
from pyspark.sql import functions as F

from framecount.operators import sequences, traffic


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for cam in (1, 2, 3):
        t = 0
        # Camera 1 is hot: most rows, so its chunks carry runs across boundaries.
        for _ in range(n if cam == 1 else n // 8):
            t += rnd.choice([1, 2, 3, 5, 60, 61])
            rows.append((cam, t * 1000, rnd.choice([0, 5, 12, 13, 20])))
    return rows


def _by_cam(rows):
    out = {}
    for cam, ts, c in sorted(rows):
        out.setdefault(cam, []).append((ts, c))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_previous_row_and_gaps(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    p = sequences.with_previous(df, ["camera_id"], ["ts_ms"], ["ts_ms", "count"], chunk_ms=37_000)
    got = {(r["camera_id"], r["ts_ms"]): (r["prev_ts_ms"], r["prev_count"]) for r in p.collect()}
    want = {}
    for cam, seq in _by_cam(rows).items():
        prev = (None, None)
        for ts, c in seq:
            want[(cam, ts)] = prev
            prev = (ts, c)
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_runs_match_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    got = {(r["camera_id"], r["start_ms"]): (r["end_ms"], r["rows"], r["max_count"]) for r in traffic.runs_at_least(df, 12, 2).collect()}
    want = {}
    for cam, seq in _by_cam(rows).items():
        run = []
        for ts, c in seq + [(None, -1)]:
            if c >= 12:
                run.append((ts, c))
            else:
                if len(run) >= 2:
                    want[(cam, run[0][0])] = (run[-1][0], len(run), max(x[1] for x in run))
                run = []
    assert got == want


def test_runs_with_small_chunks(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    hot = F.col("count") >= 12
    p = sequences.with_previous(df, ["camera_id"], ["ts_ms"], ["count"], chunk_ms=7_000)
    starts = hot & (F.col("prev_count").isNull() | (F.col("prev_count") < 12))
    small = sequences.with_run_start(p, ["camera_id"], ["ts_ms"], hot, starts, chunk_ms=7_000)
    big = sequences.with_run_start(p, ["camera_id"], ["ts_ms"], hot, starts, chunk_ms=10**12)
    def by_row(df):
        return {(r["camera_id"], r["ts_ms"]): r["run_start"] for r in df.collect()}

    assert by_row(small) == by_row(big)


def test_trailing_window(spark):
    rows = _rows(6)
    df = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    w = 15_000
    out = sequences.trailing_window(df, ["camera_id"], "ts_ms", w, {"n": F.count(F.lit(1)), "s": F.sum("count")}, chunk_ms=20_000)
    got = {(r["camera_id"], r["ts_ms"]): (r["n"], r["s"]) for r in out.collect()}
    want = {}
    for cam, seq in _by_cam(rows).items():
        for ts, _ in seq:
            inside = [c for t, c in seq if ts - w < t <= ts]
            want[(cam, ts)] = (len(inside), sum(inside))
    assert got == want


def test_daily_uptime_counts_clock_changes(spark):
    import datetime
    import zoneinfo

    from framecount.operators.traffic import daily_uptime

    berlin = zoneinfo.ZoneInfo("Europe/Berlin")
    # Made-up frame times around the 2024 spring clock change, two per minute for some minutes.
    base = int(datetime.datetime(2024, 3, 30, 22, 0, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    rows = [(1, base + m * 60_000 + s, 3) for m in range(0, 400, 7) for s in (0, 30_000)]
    rows += [(2, base + m * 60_000, 1) for m in range(0, 90)]
    counts = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    cams = spark.createDataFrame([(1, "Europe/Berlin"), (3, None)], "camera_id long, tz string")
    got = {(r["camera_id"], r["day"]): (r["minutes_with_frames"], r["day_minutes"]) for r in daily_uptime(counts, cams).collect()}
    want = {}
    for cam, ts, _ in rows:
        zone = berlin if cam == 1 else datetime.timezone.utc
        day = datetime.datetime.fromtimestamp(ts / 1000, zone).date()
        want.setdefault((cam, day), set()).add(ts // 60_000)
    for (cam, day), mins in want.items():
        zone = berlin if cam == 1 else datetime.timezone.utc
        start = datetime.datetime.combine(day, datetime.time(), zone)
        end = datetime.datetime.combine(day + datetime.timedelta(days=1), datetime.time(), zone)
        # Aware datetimes sharing a zone subtract as wall times; compare the instants in UTC.
        span = end.astimezone(datetime.timezone.utc) - start.astimezone(datetime.timezone.utc)
        want[(cam, day)] = (len(mins), int(span.total_seconds() // 60))
    assert got == want
    assert got[(1, datetime.date(2024, 3, 31))][1] == 1380
