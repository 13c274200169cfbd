"""Camera backgrounds against medians over all frames at once."""

import collections
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framecount.operators import backgrounds

from pngkit import decode_png, rgb_png


def plain_backgrounds(rows):
    seen, frames = set(), collections.defaultdict(list)
    for r in rows:
        position = (r["topic"], r["partition"], r["offset"])
        decoded = decode_png(r["value"]) if r["value"] and r["camera_id"] is not None and position not in seen else None
        seen.add(position)
        if decoded:
            w, h, rgb = decoded
            frames[r["camera_id"], w, h].append(np.frombuffer(rgb, np.uint8).reshape(-1, 3)[:, ::-1].ravel())
    return {k: (len(v), np.sort(np.array(v), axis=0)[(len(v) - 1) // 2].tobytes()) for k, v in frames.items()}


def found(rows):
    return {(r["camera_id"], r["width"], r["height"]): (r["frames"], bytes(r["background"])) for r in rows.collect()}


def test_stacks_and_histograms_agree():
    random = np.random.default_rng(5)
    for n in (1, 2, 7, 2047, 2048, 5000):
        rows = (random.integers(0, 256, (n, 6)) // random.integers(1, 60)).astype(np.uint8)
        want = np.sort(rows, axis=0)[(n - 1) // 2].tobytes()
        parts = [backgrounds.Values(6) for _ in range(3)]
        for i, row in enumerate(rows):
            parts[0 if i % 10 else 1 + i % 2].add(1, row.tobytes(), None)
        whole = backgrounds.Values(6)
        for part in parts:
            whole.add(*part.summary())
        assert whole.frames == n and whole.lower_median() == want


def test_only_cameras_of_several_tasks_pass_on_pixels(spark):
    """Most cameras' medians are ready where their frames are decoded, however the rest is split."""
    pictures = [rgb_png(3, 2, lambda x, y, i=i: (i, (i * x) % 256, (i + y) % 256)) for i in range(200)]
    rows = [("t", i % 3, i, i // 5 if i < 100 else 20 + i // 100 * (i % 7 > 0), p) for i, p in enumerate(pictures)]
    rows += [("t", 9, 0, 7, rgb_png(2, 2, lambda x, y: (x, y, 9))), ("t", 9, 1, 7, b""), ("t", 9, 2, 8, None), ("t", 9, 3, None, pictures[0])]
    schema = "topic string, partition int, offset long, camera_id long, value binary"
    records = spark.createDataFrame(rows + rows[:30], schema).repartition(5)
    want = plain_backgrounds([dict(zip(schema.replace(",", "").split()[::2], r)) for r in rows])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = backgrounds.summaries(records).select("camera_id", "begins", "ends", "frames", "median").collect()
        assert len({r.camera_id for r in parts if r.median is None}) <= 9 and sum(r.median is not None for r in parts) >= 12
        assert sum(r.frames for r in parts) == sum(n for n, _ in want.values())
        assert all((r.median is not None) == (r.begins and r.ends) for r in parts)
        assert found(backgrounds.camera_backgrounds(records)) == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_camera_too_large_to_hold(monkeypatch):
    """Passing on summaries early, in small blocks and in groups of few tasks changes no median."""
    draw = np.random.default_rng(3)
    frames = [(camera, 3, 2, draw.integers(0, 9, 18, np.uint8).tobytes()) for camera in (1, 2, 3) for _ in range(40)]
    monkeypatch.setattr(backgrounds, "BLOCK", 7)
    monkeypatch.setattr(backgrounds, "HELD_BYTES", 100)
    monkeypatch.setattr(backgrounds, "MERGED", 2)
    groups = {}
    for task, at in enumerate(range(0, 120, 25)):
        monkeypatch.setattr(backgrounds.TaskContext, "get", lambda task=task: SimpleNamespace(partitionId=lambda: task))
        columns = [pa.array(c) for c in zip(*frames[at:at + 25])]
        batch = pa.RecordBatch.from_arrays(columns, names=["camera_id", "width", "height", "data"])
        for row in backgrounds._sum_up(iter([batch.slice(0, 10), batch.slice(10)])):
            groups.setdefault(tuple(row.column(c)[0] for c in (*backgrounds.PLACE, "part")), []).append(row)
    places = {}
    for key, rows in groups.items():
        places.setdefault(key[:4], []).extend(backgrounds._merge(key, iter(rows)))
    got = {}
    for key, rows in sorted(places.items(), key=lambda p: [k.as_py() for k in p[0]]):
        (row,) = backgrounds._finish(key, iter(rows))
        assert row.column("frames")[0].as_py() == 40
        got[key[0].as_py()] = got.get(key[0].as_py(), b"") + row.column("median")[0].as_py()
    for camera in (1, 2, 3):
        own = np.array([list(f[3]) for f in frames if f[0] == camera], np.uint8)
        assert got[camera] == np.sort(own, axis=0)[19].tobytes()


def test_a_busy_camera_over_many_parts(spark):
    pictures = [rgb_png(3, 2, lambda x, y, i=i: (i, (i * x) % 256, (i + y) % 256)) for i in range(200)]
    rows = [("t", 0, i, 1 if i % 50 else None, p) for i, p in enumerate(pictures)] + [("t", 1, 0, 2, pictures[9]), ("t", 1, 1, 2, b"cut off")]
    schema = "topic string, partition int, offset long, camera_id long, value binary"
    records = spark.createDataFrame(rows + rows[:30], schema).repartition(20)
    names = schema.replace(",", "").split()[::2]
    want = plain_backgrounds([dict(zip(names, r)) for r in rows])
    assert found(backgrounds.camera_backgrounds(records)) == want
    assert want[2, 3, 2][0] == 1
    assert found(backgrounds.camera_backgrounds(records.filter(F.lit(False)))) == {}
