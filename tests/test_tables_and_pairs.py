"""Keyed merges, near-duplicate search and label consolidation."""

import itertools
import math
import glob
import os
import random

from pyspark.sql import functions as F

from framecount.functions import times
from framecount.operators import upsert
from framecount.operators.labels import label_agreement
from framecount.sinks import index


def test_merge_adds_and_replays_are_skipped(spark, scratch):
    base = spark.createDataFrame([(1, 10, 1, 3), (None, 10, 1, 2), (2, 20, 2, 9)], "camera_id long, ts_ms long, frames long, count long")
    upd = spark.createDataFrame([(1, 10, 1, 4), (None, 10, 1, 1), (3, 30, 1, 5)], "camera_id long, ts_ms long, frames long, count long")
    table = f"{scratch}/counts"
    upsert.create_table(base, table)
    assert upsert.merge_counts(spark, table, upd, "u1")
    assert not upsert.merge_counts(spark, table, upd, "u1")
    got = {(r["camera_id"], r["ts_ms"]): (r["frames"], r["count"], r["updated"]) for r in upsert.read_table(spark, table).collect()}
    assert got == {
        (1, 10): (2, 7, True),
        (None, 10): (2, 3, True),
        (2, 20): (2, 9, False),
        (3, 30): (1, 5, True),
    }


def test_interrupted_merge_counts_once_after_its_replay(spark, scratch):
    schema = "camera_id long, ts_ms long, frames long, count long"
    table = f"{scratch}/counts"
    upsert.ensure_table(spark, table)
    update = spark.createDataFrame([(c, 10, 1, 5) for c in range(40)], schema)
    assert upsert.merge_counts(spark, table, update.repartition(4), "u1")
    os.unlink(f"{table}/update_id=u1/_SUCCESS")  # as if the writer had died with some files in place
    os.unlink(sorted(glob.glob(f"{table}/update_id=u1/*.parquet"))[0])
    assert upsert.read_table(spark, table).count() == 0
    assert upsert.merge_counts(spark, table, update, "u1")
    assert not upsert.merge_counts(spark, table, update, "u1")
    assert upsert.read_table(spark, table).agg(F.sum("count")).first()[0] == 200


def test_index_returns_the_last_written_document(spark, scratch):
    for count in (3, 4, 1):
        counts = spark.createDataFrame([(1, 1_711_800_000_000, 1, count)], "camera_id long, ts_ms long, frames long, count long")
        index.write_index(index.count_documents(counts.withColumn("t", times.to_timestamp(F.col("ts_ms")))), f"{scratch}/index")
    assert ['"count":1' in r["document"] for r in index.read_index(spark, f"{scratch}/index").collect()] == [True]


def test_label_agreement(spark):
    rows = [
        (1, "p1", 0, 1, "ann_a"),
        (1, "p1", 0, 1, "ann_a"),  # the same label stored twice
        (2, "p1", 0, 1, "ANN_A "),
        (3, "p1", 0, 2, "ann_b"),
        (4, "p1", 1, 0, "ann_a"),
        (5, "p1", 1, 2, "ann_b"),
        (6, "p1", 2, None, "ann_a"),
        (7, "p1", 2, 3, "ann_b"),
        (8, "p2", 5, 0, "ann_c"),
    ]
    df = spark.createDataFrame(rows, "label_id long, path string, tile_idx int, cars int, annotator string")
    got = {(r["path"], r["tile_idx"]): (r["votes"], r["annotators"], r["majority"], r["unanimous"]) for r in label_agreement(df).collect()}
    assert got == {
        ("p1", 0): (3, 2, 1, False),
        ("p1", 1): (2, 2, None, False),
        ("p2", 5): (1, 1, 0, True),
    }


def test_sample_is_seeded_and_partition_free(spark):
    from framecount.operators.traffic import bernoulli_sample

    df = spark.range(20000).withColumn("k", F.col("id") * 7)
    a = {r["id"] for r in bernoulli_sample(df.repartition(3), 0.01, 5, ["id", "k"]).collect()}
    b = {r["id"] for r in bernoulli_sample(df.repartition(11), 0.01, 5, ["id", "k"]).collect()}
    assert a == b
    assert abs(len(a) - 200) < 4 * math.sqrt(20000 * 0.01 * 0.99)
