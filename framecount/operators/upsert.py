"""The counts table: keyed merges of frames and counts, applied once each.

A key's value is the sum over all updates (see :mod:`framecount.operators.updates`), so a
merge writes its own rows only, never the history, and a replayed one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.operators.updates import UpdateTable

KEYS = ["camera_id", "ts_ms"]
BASE = "base"
SUMS = ["frames", "count", "updates"]
ROWS = "camera_id long, ts_ms long, frames long, count long, updates long"


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))


def counts_table(spark: SparkSession, path: str) -> UpdateTable:
    """The counts table at ``path``; ``updates`` is the number of updates behind a row, the initial table not counted."""
    return UpdateTable(spark, path, ROWS, _summed)


def create_table(counts: DataFrame, path: str) -> None:
    """Write the initial table from count rows ``(camera_id, ts_ms, frames, count)``; one that exists stays."""
    counts_table(counts.sparkSession, path).apply(counts.withColumn("updates", F.lit(0)), BASE)


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create an empty table at ``path`` unless one exists."""
    create_table(spark.createDataFrame([], ROWS), path)


def merge_counts(spark: SparkSession, path: str, update: DataFrame, update_id: str) -> bool:
    """Add ``update``'s frames and count to the rows with the same key; returns False if already applied."""
    return counts_table(spark, path).apply(update.withColumn("updates", F.lit(1)), update_id)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per key: summed ``frames`` and ``count``, and whether an update touched it."""
    return counts_table(spark, path).read().withColumn("updated", F.col("updates") > 0).drop("updates")
