"""Counting published frames across a restart, and filling stream holes from the archive."""

import itertools

from pyspark.sql import functions as F

from framecount.operators.archive import fill_holes
from framecount.operators.forest import load_forest
from framecount.plans import archive, streams
from framecount.sinks.topic import CAMERA_HEADER, camera_of
from framecount.sources import tables

COUNTS = "camera_id long, ts_ms long, t timestamp, frames long, count long"


def test_published_archive_is_counted_once_across_a_restart(spark, sf01, scratch):
    listing = tables.archive_files(spark, sf01)
    forest = load_forest(tables.forest_nodes(spark, sf01))
    half = F.pmod(F.xxhash64(F.substring_index("path", "/", -1)), F.lit(2))
    archive.publish_archive(spark, listing.filter(half == 0), scratch)
    first = streams.count_published(spark, scratch, forest).count()
    archive.publish_archive(spark, listing.filter(half == 1), scratch)
    got = {(r["camera_id"], r["ts_ms"]): r for r in streams.count_published(spark, scratch, forest).collect()}
    want = {(r["camera_id"], r["ts_ms"]): r for r in archive.archive_backfill_counts(spark, sf01).collect()}
    assert 0 < first < len(got)
    assert {k: (r["t"], r["frames"]) for k, r in got.items()} == {k: (r["t"], r["frames"]) for k, r in want.items()}
    off = sum(abs(got[k]["count"] - want[k]["count"]) for k in want)
    assert off <= max(15, 2 * sum(r["frames"] for r in want.values()))

    topic = spark.read.schema(tables.RECORD_SCHEMA).parquet(f"{scratch}/topic")
    assert topic.select("topic", "partition", "offset").distinct().count() == topic.count()
    assert topic.filter(~camera_of(F.col("headers")).eqNullSafe(F.col("camera_id"))).isEmpty()


def test_camera_header_that_is_no_number_gives_no_camera(spark):
    row = spark.sql(f"select array(struct('{CAMERA_HEADER}' as key, cast('x' as binary) as value)) as h")
    assert row.select(camera_of(F.col("h"))).first()[0] is None


def test_holes_are_filled_when_no_streamed_time_is_within_the_window(spark):
    w = 30_000
    streamed = [(c, t) for c, t in itertools.product((1, 2, None), (0, 29_999, 150_000, -45_001))]
    archived = [(c, t) for c in (1, 3, None) for t in (-75_001, -75_002, 59_999, 60_000, 119_999, 120_000, 180_000, 180_001)]

    def rows(keys):
        return spark.createDataFrame([(c, t, None, 1, 5) for c, t in keys], COUNTS)

    got = {(r["camera_id"], r["ts_ms"], r["source"]) for r in fill_holes(rows(streamed), rows(archived), w).collect()}
    holes = {
        (c, t, "archive") for c, t in archived
        if c is not None and not any(c == s and abs(t - u) <= w for s, u in streamed)
    }
    assert got == {(*k, "stream") for k in streamed} | holes and len(holes) > 8
