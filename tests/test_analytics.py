"""Count analytics against plain Python on made-up count rows."""

import math
import random

from framecount.operators import traffic

HOUR = 3_600_000


def test_chart_series_fills_empty_buckets(spark):
    start, end = 0, 6 * HOUR
    rows = [(1, 10, 3), (1, 20, 5), (1, 3 * HOUR + 5, 7), (None, HOUR, 2), (2, 7 * HOUR, 9), (1, -5, 4)]
    counts = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    got = {
        (r["camera_id"], int(r["bucket_start"].timestamp() * 1000)): (r["frames"], r["count_sum"], r["count_min"], r["count_max"])
        for r in traffic.chart_series(counts, start, end, HOUR).collect()
    }
    want = {}
    for cam in (1, None):  # camera 2 has no row inside the span
        for b in range(6):
            inside = [c for k, t, c in rows if k == cam and b * HOUR <= t < (b + 1) * HOUR]
            want[(cam, b * HOUR)] = (len(inside), sum(inside) if inside else None, min(inside, default=None), max(inside, default=None))
    assert got == want


def test_road_correlation(spark):
    rnd = random.Random(4)
    cams = spark.createDataFrame(
        [(1, " a9 "), (2, "A9"), (3, "a9"), (4, "B13")], "camera_id long, road string"
    )
    rows = []
    for h in range(10):
        for cam in (1, 2, 4):
            for _ in range(2):
                rows.append((cam, h * HOUR + rnd.randrange(HOUR), rnd.randrange(20)))
        rows.append((3, h * HOUR + 1, 5))  # constant: zero variance
    rows += [(5, 0, 1)]  # unregistered camera
    counts = spark.createDataFrame(rows, "camera_id long, ts_ms long, count long")
    got = {(r["camera_a"], r["camera_b"]): (r["road"], r["hours"], r["corr"]) for r in traffic.road_correlation(counts, cams).collect()}

    def hourly(cam):
        per = {}
        for c, t, n in rows:
            if c == cam:
                per.setdefault(t // HOUR, []).append(n)
        return {h: sum(v) / len(v) for h, v in per.items()}

    def pearson(x, y):
        mx, my = sum(x) / len(x), sum(y) / len(y)
        vx = sum((a - mx) ** 2 for a in x)
        vy = sum((b - my) ** 2 for b in y)
        if vx == 0 or vy == 0:
            return None
        return sum((a - mx) * (b - my) for a, b in zip(x, y)) / math.sqrt(vx * vy)

    want = {}
    for a, b in [(1, 2), (1, 3), (2, 3)]:
        ha, hb = hourly(a), hourly(b)
        hours = sorted(set(ha) & set(hb))
        want[(a, b)] = ("A9", len(hours), pearson([ha[h] for h in hours], [hb[h] for h in hours]))
    assert set(got) == set(want)
    for k, (road, hours, corr) in want.items():
        assert got[k][:2] == (road, hours)
        assert (corr is None and got[k][2] is None) or abs(got[k][2] - corr) < 1e-9


def test_daily_hourly_anomalies_top_last_seen_quantiles(spark):
    import datetime
    import statistics
    import zoneinfo

    rnd = random.Random(8)
    t0 = int(datetime.datetime(2024, 3, 30, 20, 0, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    rows = []
    for cam in (1, 2, 3, None, 9):
        for i in range(60):
            rows.append((cam, t0 + i * 11 * 60_000 + (cam or 0), 1, rnd.choice([0, 1, 2, 3, 30]) if cam == 1 else rnd.randrange(10)))
    counts = spark.createDataFrame(rows, "camera_id long, ts_ms long, frames long, count long")
    # Made-up registry: camera 2 without zone, camera 9 unregistered, camera 12 never sends.
    cams = spark.createDataFrame(
        [(1, "Europe/Berlin", True), (2, None, True), (3, "America/New_York", False), (12, "UTC", None)],
        "camera_id long, tz string, enabled boolean",
    )
    zones = {1: "Europe/Berlin", 3: "America/New_York"}

    def local(cam, ts):
        return datetime.datetime.fromtimestamp(ts / 1000, zoneinfo.ZoneInfo(zones.get(cam, "UTC")))

    daily = {(r["camera_id"], r["day"]): (r["rows"], r["count_sum"], r["count_max"]) for r in traffic.daily_counts(counts, cams).collect()}
    want = {}
    for cam, ts, _, c in rows:
        k = (cam, local(cam, ts).date())
        n, s, m = want.get(k, (0, 0, 0))
        want[k] = (n + 1, s + c, max(m, c))
    assert daily == want

    hourly = {(r["camera_id"], r["hour"]): r["rows"] for r in traffic.hourly_profile(counts, cams).collect()}
    want_h = {}
    for cam, ts, _, _ in rows:
        if cam is not None:
            want_h[(cam, local(cam, ts).hour)] = want_h.get((cam, local(cam, ts).hour), 0) + 1
    assert hourly == want_h

    anomalies = {(r["camera_id"], r["ts_ms"]) for r in traffic.anomalies(counts).collect()}
    want_a = set()
    for cam in (1, 2, 3, 9):
        vals = [(ts, c) for k, ts, _, c in rows if k == cam]
        mean = statistics.fmean(c for _, c in vals)
        std = statistics.pstdev(c for _, c in vals)
        want_a |= {(cam, ts) for ts, c in vals if std > 0 and abs(c - mean) > 3 * std}
    assert anomalies == want_a

    top = [(r["rank"], r["camera_id"]) for r in traffic.top_cameras(counts, 2).orderBy("rank").collect()]
    totals = sorted(((sum(c for k, _, _, c in rows if k == cam), cam) for cam in (1, 2, 3, 9)), key=lambda x: (-x[0], x[1]))
    assert top == [(1, totals[0][1]), (2, totals[1][1])]

    seen = {r["camera_id"]: (r["last_ts_ms"], r["silent"]) for r in traffic.last_seen(counts, cams).collect()}
    end = max(ts for _, ts, _, _ in rows)
    assert seen[12] == (None, True)
    for cam in (1, 2, 3):
        last = max(ts for k, ts, _, _ in rows if k == cam)
        assert seen[cam] == (last, end - last > HOUR)
    assert set(seen) == {1, 2, 3, 12}

    for r in traffic.count_quantiles(counts).collect():
        vals = sorted(c for k, _, _, c in rows if k == r["camera_id"])
        n = len(vals)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert sum(v <= r[col] for v in vals) >= (q - 0.01) * n
            assert sum(v >= r[col] for v in vals) >= (1 - q - 0.01) * n
