"""The counting job against a brute-force Python pipeline over the same tables."""

import collections
import os
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framecount.operators import frames
from framecount.operators.forest import load_forest
from framecount.plans import counting

from pngkit import decode_png, forest_label, gray_tiles


def _trees(folder, model="tiles-2024-02"):
    t = pq.read_table(os.path.join(folder, "forest_nodes.parquet")).to_pylist()
    trees = collections.defaultdict(dict)
    for r in t:
        if r["model"] == model:
            trees[r["tree_id"]][r["node_id"]] = r
    return trees


def brute_force(folder, model_folder):
    """Per record: (position, camera, ts_ms, reason, count) computed without Spark."""
    trees = _trees(model_folder)
    seen = {}
    for r in pq.read_table(os.path.join(folder, "frame_records.parquet")).to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        key, value = r["key"], r["value"]
        ts = struct.unpack(">q", key)[0] if key is not None and len(key) == 8 else None
        reason, count = None, None
        if ts is None:
            reason = "key"
        else:
            dec = decode_png(value) if value else None
            if dec is None:
                reason = "payload"
            else:
                w, h, rgb = dec
                if w < 324 or h < 37:
                    reason = "size"
                elif ((w - 320) // 4) * ((h - 33) // 4) != 96:
                    reason = "width"
                else:
                    count = sum(forest_label(trees, f) for f in gray_tiles(w, h, rgb))
        seen[pos] = (r["camera_id"], ts, reason, count)
    return seen


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model_folder(data_root):
    # The odd copy's node table is deliberately damaged; records of every copy
    # are scored with the intact model.
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def expected(folder, model_folder):
    return brute_force(folder, model_folder)


def test_vehicle_counts_match_brute_force(spark, folder, model_folder, expected):
    forest = load_forest(spark.read.parquet(f"{model_folder}/forest_nodes.parquet"))
    counts = counting.count_vehicles(spark, folder, forest=forest)
    got = {(r["camera_id"], r["ts_ms"]): (r["frames"], r["count"]) for r in counts.collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for cam, ts, reason, count in expected.values():
        if reason is None:
            want[(cam, ts)][0] += 1
            want[(cam, ts)][1] += count
    assert got == {k: tuple(v) for k, v in want.items()}


def test_quarantine_law(spark, folder, model_folder, expected):
    forest = load_forest(spark.read.parquet(f"{model_folder}/forest_nodes.parquet"))
    scored = frames.score_records(spark.read.parquet(f"{folder}/frame_records.parquet"), forest)
    bad = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in frames.quarantined(scored).collect()}
    assert bad == {pos: v[2] for pos, v in expected.items() if v[2] is not None}


def test_flagship_writes_counts_and_quarantine(spark, sf001):
    expected = brute_force(sf001, sf001)
    counts = counting.vehicle_counts(spark, sf001)
    assert counts.columns == ["camera_id", "ts_ms", "t", "frames", "count"]
    assert counts.agg(F.sum("frames")).first()[0] == sum(1 for v in expected.values() if v[2] is None)
    q = counting.quarantine_bad_records(spark, sf001)
    assert q.count() == sum(1 for v in expected.values() if v[2] is not None)


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    forest = load_forest(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    recs = spark.read.parquet(f"{sf001}/frame_records.parquet")
    a = frames.count_per_frame(frames.score_records(recs.repartition(1), forest))
    b = frames.count_per_frame(frames.score_records(recs.repartition(7, "offset"), forest))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_flagship_plan_shuffles_no_pixels(spark, sf001):
    df = counting.count_vehicles(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    # One exchange keyed by (camera_id, ts_ms), plus the spread of a small input.
    keyed = [e for e in exchanges if "hashpartitioning(camera_id" in e]
    assert len(keyed) == 1
    assert all("value" not in e for e in keyed)
    assert df.filter(F.col("frames") < 1).count() == 0


def test_confusion_matrix_matches_brute_force(spark, data_root):
    from framecount.plans import model as model_plans

    from pngkit import decode_png as plain_decode

    folder = os.path.join(data_root, "sf0.01")
    labels = {}
    seen = set()
    for r in pq.read_table(os.path.join(folder, "tile_labels.parquet")).to_pylist():
        if r["label_id"] in seen:
            continue
        seen.add(r["label_id"])
        if r["cars"] in (0, 1, 2):
            labels.setdefault((r["path"], r["tile_idx"]), []).append(r["cars"])
    truth = {}
    for k, votes in labels.items():
        tally = collections.Counter(votes).most_common()
        if len(tally) == 1 or tally[0][1] > tally[1][1]:
            truth[k] = tally[0][0]
    files = {r["path"]: r["content"] for r in pq.read_table(os.path.join(folder, "archive_files.parquet")).to_pylist()}
    want = collections.Counter()
    for name in ("tiles-2024-02", "tiles-2024-03"):
        trees = _trees(folder, name)
        for (path, tile), cls in truth.items():
            dec = plain_decode(files.get(path))
            if dec is None:
                continue
            w, h, rgb = dec
            if w < 324 or h < 37 or ((w - 320) // 4) * ((h - 33) // 4) != 96:
                continue
            want[(name, cls, forest_label(trees, gray_tiles(w, h, rgb)[tile]))] += 1
    got = {(r["model"], r["true_class"], r["predicted_class"]): r["tiles"] for r in model_plans.evaluate_tile_classifier(spark, folder).collect()}
    assert got == dict(want) and got


def test_archive_backfill_matches_brute_force(spark, data_root):
    import datetime
    import hashlib
    import re
    import zoneinfo

    from framecount.plans import archive as archive_plans

    from pngkit import decode_png as plain_decode

    folder = os.path.join(data_root, "sf0.01")
    berlin = zoneinfo.ZoneInfo("Europe/Berlin")
    trees = _trees(folder)
    seen, want = set(), collections.defaultdict(lambda: [0, 0])
    for r in pq.read_table(os.path.join(folder, "archive_files.parquet")).to_pylist():
        name = r["path"].rsplit("/", 1)[-1]
        stamp = name[16:30]
        if not re.fullmatch(r"[0-9]{14}", stamp) or int(stamp[12:14]) > 59:
            continue
        try:
            wall = datetime.datetime.strptime(stamp, "%Y%m%d%H%M%S")
        except ValueError:
            continue
        # fold=0: a skipped time keeps the earlier offset, a repeated time takes the earlier instant.
        ts = int(wall.replace(tzinfo=berlin, fold=0).timestamp() * 1000)
        cam = int(name[2:15]) if name.startswith("cm") and re.fullmatch(r"[0-9]{13}", name[2:15]) else None
        dec = plain_decode(r["content"])
        if dec is None:
            continue
        w, h, rgb = dec
        if w < 324 or h < 37 or ((w - 320) // 4) * ((h - 33) // 4) != 96:
            continue
        ident = (name, hashlib.sha256(r["content"]).hexdigest())
        if ident in seen:
            continue
        seen.add(ident)
        want[(cam, ts)][0] += 1
        want[(cam, ts)][1] += sum(forest_label(trees, f) for f in gray_tiles(w, h, rgb))
    got = {(r["camera_id"], r["ts_ms"]): (r["frames"], r["count"]) for r in archive_plans.archive_backfill_counts(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in want.items()} and got


def test_replay_records(spark, data_root):
    import hashlib

    from framecount.functions import images
    from framecount.plans import archive as archive_plans

    from pngkit import decode_png as plain_decode

    folder = os.path.join(data_root, "sf0.01")
    times = {r["path"]: r["ts_ms"] for r in archive_plans.archive_capture_times(spark, folder).collect()}
    first = {}
    for r in pq.read_table(os.path.join(folder, "archive_files.parquet")).to_pylist():
        ident = (r["path"].rsplit("/", 1)[-1], hashlib.sha256(r["content"]).hexdigest())
        if times[r["path"]] is not None and plain_decode(r["content"]) is not None:
            first[ident] = min(first.get(ident, r["path"]), r["path"])
    recs = archive_plans.replay_archive_to_topic(spark, folder)
    images.use_images(spark)
    rows = recs.select("path", "ts_ms", "key", images.decode_image(F.col("value")).alias("j")).collect()
    assert sorted(r["path"] for r in rows) == sorted(first.values())
    sources = {r["path"]: r["content"] for r in pq.read_table(os.path.join(folder, "archive_files.parquet")).to_pylist()}
    for r in rows:
        assert r["ts_ms"] == times[r["path"]]
        assert struct.unpack(">q", bytes(r["key"]))[0] == r["ts_ms"]
        w, h, rgb = plain_decode(sources[r["path"]])
        assert (r["j"]["width"], r["j"]["height"]) == (w, h)
        bgr = bytes(r["j"]["data"])
        diff = sum(abs(bgr[i] - rgb[i - i % 3 + 2 - i % 3]) for i in range(len(bgr))) / len(bgr)
        assert diff <= 16


def test_feature_summary_matches_brute_force(spark, sf001):
    import statistics

    from framecount.plans import model as model_plans

    from pngkit import decode_png as plain_decode

    seen, columns = set(), [[] for _ in range(96)]
    for r in pq.read_table(os.path.join(sf001, "frame_records.parquet")).to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        if r["key"] is None or len(r["key"]) != 8:
            continue
        dec = plain_decode(r["value"]) if r["value"] else None
        if dec is None:
            continue
        w, h, rgb = dec
        if w < 324 or h < 37 or ((w - 320) // 4) * ((h - 33) // 4) != 96:
            continue
        for tile in gray_tiles(w, h, rgb):
            for i, v in enumerate(tile):
                columns[i].append(v)
    got = {r["feature_idx"]: r for r in model_plans.feature_summary_stats(spark, sf001).collect()}
    assert set(got) == set(range(96))
    for i, vals in enumerate(columns):
        r = got[i]
        assert r["n"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
        assert abs(r["mean"] - statistics.fmean(vals)) < 1e-12
        assert abs(r["std"] - statistics.pstdev(vals)) < 1e-12
