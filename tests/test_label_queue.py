"""The batch of tiles to label against a plain farthest-first search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from framecount.operators import label_queue, labels
from framecount.plans import model

TILES = "path string, tile_idx int, features array<double>"


def plain_picks(tiles, known, picks):
    have = [f for p, i, f in tiles if (p, i) in known]
    left = sorted(t for t in tiles if (t[0], t[1]) not in known)
    chosen = []
    while left and len(chosen) < picks:
        far = [min((float(np.sqrt(((np.array(f) - np.array(k)) ** 2).sum())) for k in have), default=np.inf) for _, _, f in left]
        best = max(range(len(left)), key=lambda i: far[i])
        if far[best] <= 0:
            break
        path, tile, features = left.pop(best)
        chosen.append((path, tile, far[best] if have else None))
        have.append(features)
    return chosen


def picked(rows):
    found = sorted(rows.collect())
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    return [(r["path"], r["tile_idx"], r["novelty"]) for r in found]


@pytest.mark.parametrize("known", [set(), {("a3", 1), ("a7", 0), ("gone", 2)}])
@pytest.mark.parametrize("fetched", [1, 7, 1000])
def test_picks_equal_a_plain_search(spark, known, fetched):
    random = np.random.default_rng(3)
    # Whole numbers on a small grid: many copies and many equal distances.
    tiles = [(f"a{i // 4}", i % 4, [float(x) for x in random.integers(0, 3, 3)]) for i in range(60)]
    labelled = spark.createDataFrame(list(known), "path string, tile_idx int")
    got = picked(label_queue.tiles_to_label(spark.createDataFrame(tiles, TILES), labelled, 12, fetched))
    want = plain_picks(tiles, known, 12)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_nothing_new_to_label(spark):
    tiles = spark.createDataFrame([("a", 0, [1.0, 2.0]), ("a", 1, [1.0, 2.0])], TILES)
    labelled = spark.createDataFrame([("a", 0)], "path string, tile_idx int")
    assert picked(label_queue.tiles_to_label(tiles, labelled)) == []
    assert picked(label_queue.tiles_to_label(tiles.limit(0), labelled)) == []


def test_batch_from_the_archive(spark, sf01):
    got = picked(model.tiles_to_label_next(spark, sf01))
    tiles = [tuple(r) for r in labels.file_tiles(spark.read.parquet(f"{sf01}/archive_files.parquet")).collect()]
    marks = labels.label_agreement(spark.read.parquet(f"{sf01}/tile_labels.parquet")).select("path", F.col("tile_idx"))
    want = plain_picks(tiles, {tuple(r) for r in marks.collect()}, 5)
    assert [g[:2] for g in got[:5]] == [w[:2] for w in want] and len(got) == 100
    assert picked(model.tiles_to_label_next(spark, sf01)) == got
