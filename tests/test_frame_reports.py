"""Views and reports over frames, their tiles and the stored models, against plain Python over the same tables."""

import collections
import datetime
import os
import struct

import pyarrow.parquet as pq
import pytest

from framecount.plans import counting, inspect, model

from pngkit import decode_png, forest_shares, gray_tiles
from test_counts import _trees

MODELS = ("tiles-2024-02", "tiles-2024-03")
GRID = [(r, c) for r in range(4) for c in range(4)]


class Record:
    """One record, decoded and scored in plain Python."""

    def __init__(self, row, trees):
        self.camera, self.key, self.value = row["camera_id"], row["key"], row["value"]
        self.ts = struct.unpack(">q", self.key)[0] if self.key is not None and len(self.key) == 8 else None
        decoded = decode_png(self.value) if self.value else None
        self.width, self.height, self.rgb = decoded or (None, None, None)
        self.tiles = gray_tiles(*decoded) if decoded and self.width >= 324 and self.height >= 37 else None
        fits = self.tiles and len(self.tiles[0]) == 96
        checks = [("key", self.ts is not None), ("payload", decoded), ("size", self.tiles), ("width", fits)]
        self.reason = next((name for name, passed in checks if not passed), None)
        self.shares = {m: [forest_shares(trees[m], t) for t in self.tiles] for m in MODELS} if not self.reason else None

    def classes(self, name=MODELS[0]):
        return [s.index(max(s)) for s in self.shares[name]]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root, tmp_path_factory):
    """Records and cameras of each copy beside the intact models: the odd copy's own models are damaged."""
    out = tmp_path_factory.mktemp("tables")
    for name, copy in [("frame_records", request.param), ("cameras", request.param), ("forest_nodes", "sf0.001")]:
        os.symlink(os.path.join(data_root, copy, f"{name}.parquet"), out / f"{name}.parquet")
    return str(out)


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(f"{folder}/frame_records.parquet").to_pylist()


@pytest.fixture(scope="module")
def records(folder, rows):
    trees = {m: _trees(folder, m) for m in MODELS}
    found = {}
    for r in rows:
        position = (r["topic"], r["partition"], r["offset"])
        if position not in found:
            found[position] = Record(r, trees)
    return found


@pytest.fixture(scope="module")
def valid(records):
    return {p: r for p, r in records.items() if not r.reason}


def by_key(df, n):
    """Rows as a dict from their first ``n`` values to the others; keys must be unique."""
    collected = [tuple(r) for r in df.collect()]
    found = {r[:n]: r[n:] for r in collected}
    assert len(found) == len(collected)
    return found


def close(got, want):
    assert got.keys() == want.keys() and want
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-12), key


def test_rgb_pixels(spark, folder, records):
    got = by_key(inspect.rgb_pixels(spark, folder), 4)
    want = 0
    for position, r in records.items():
        if not r.tiles:
            continue
        w, h = (r.width - 320) // 4, (r.height - 33) // 4
        for i, (row, col) in enumerate(GRID):
            places = [((33 + row * h + y) * r.width + col * w + x) * 3 for y in range(h) for x in range(w)]
            assert [tuple(p) for p in got[*position, i][0]] == [tuple(r.rgb[o:o + 3]) for o in places]
            want += 1
    assert len(got) == want > 0


def test_bind_features(spark, folder, records):
    want = {
        (*p, i): (len(t), 96, len(t) == 96, t if len(t) == 96 else None)
        for p, r in records.items() if r.tiles for i, t in enumerate(r.tiles)
    }
    assert by_key(inspect.bind_features(spark, folder), 4) == want
    assert {ok for _, _, ok, _ in want.values()} == {True, False}


def test_brightness(spark, folder, records):
    want = {}
    for p, r in records.items():
        if r.tiles:
            light = [255 * v for t in r.tiles for v in t]
            mean = sum(light) / len(light)
            want[p] = (r.camera, r.ts, mean, mean < 0.25)
    got = by_key(inspect.frame_brightness_series(spark, folder), 3)
    assert {k: v[:2] + v[3:] for k, v in got.items()} == {k: v[:2] + v[3:] for k, v in want.items()}
    close({k: v[2] for k, v in got.items()}, {k: v[2] for k, v in want.items()})


def test_counts_per_model(spark, folder, valid):
    want = collections.defaultdict(lambda: [0, 0])
    for r in valid.values():
        for m in MODELS:
            want[m, r.camera, r.ts][0] += 1
            want[m, r.camera, r.ts][1] += sum(r.classes(m))
    assert by_key(counting.rescore_counts_with_model(spark, folder), 3) == {k: tuple(v) for k, v in want.items()}


def test_class_shares(spark, folder, valid):
    days = collections.defaultdict(collections.Counter)
    for r in valid.values():
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=r.ts // 86_400_000)
        days[day].update(r.classes())
    close(by_key(model.class_share_daily(spark, folder), 2), {(d, c): (n, n / t.total()) for d, t in days.items() for c, n in t.items()})


def test_occupancy(spark, folder, valid):
    seen = collections.defaultdict(list)
    for r in valid.values():
        if r.camera is not None:
            for i, c in enumerate(r.classes()):
                seen[r.camera, i].append(c)
    want = {k: (len(v), sum(v) / len(v), sum(c >= 1 for c in v) / len(v)) for k, v in seen.items()}
    close(by_key(model.tile_occupancy_map(spark, folder), 2), want)


def test_unsure_tiles(spark, folder, valid):
    want = {}
    for p, r in valid.items():
        for i, s in enumerate(r.shares[MODELS[0]]):
            low, second, top = sorted(s)
            if top < 0.5:
                want[*p, i] = (r.camera, r.ts, s.index(top), top, top - second)
    got = by_key(model.low_confidence_tiles(spark, folder), 4)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    close({k: v[3:] for k, v in got.items()}, {k: v[3:] for k, v in want.items()})


def test_agreement_of_two_models(spark, folder, valid):
    groups = collections.defaultdict(list)
    for r in valid.values():
        groups[r.camera,].append([r.classes(m) for m in MODELS])
    want = {}
    for camera, pairs in groups.items():
        apart = [abs(sum(a) - sum(b)) for a, b in pairs]
        agree = sum(x == y for a, b in pairs for x, y in zip(a, b))
        want[camera] = (len(pairs), 16 * len(pairs), agree, apart.count(0), sum(apart) / len(pairs))
    close(by_key(model.model_agreement(spark, folder), 1), want)
