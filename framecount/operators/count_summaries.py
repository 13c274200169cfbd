"""Hourly summaries of vehicle counts that answer quantiles of any longer bucket.

Each camera's hour is a small quantile sketch. Sketches merge, so medians and high
percentiles of a day or a week come from the stored hours alone. The table is partitioned
by hour, and writing hours anew replaces just these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.functions import times

SIZE = 1000  # of a sketch; its rank error is then about 0.3 %, and an hour of fewer counts is exact
SUMMARIES = "camera_id long, rows long, sketch binary, hour_ms long"


def summarise(counts: DataFrame) -> DataFrame:
    """A sketch of the counts of each camera and UTC hour; a capture time beyond the calendar has no hour."""
    hour = times.floor_ms(times.in_calendar(F.col("ts_ms")), times.HOUR_MS)
    return counts.groupBy("camera_id", hour.alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint("count", F.lit(SIZE)).alias("sketch")
    )


def store(summaries: DataFrame, path: str) -> None:
    """Write hours, replacing those that are there already and no others."""
    rows = summaries.select("camera_id", "rows", "sketch", "hour_ms").repartition("hour_ms")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_ms").parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def bucket_quantiles(summaries: DataFrame, hours: int, quantiles: dict[str, float]) -> DataFrame:
    """Per camera and bucket of ``hours`` (from midnight UTC on): number of rows and a count value for each quantile."""
    start = F.timestamp_millis(times.floor_ms(F.col("hour_ms"), hours * times.HOUR_MS))
    merged = summaries.groupBy("camera_id", start.alias("bucket_start")).agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("sketch", F.lit(SIZE)).alias("sketch")
    )
    values = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in quantiles.items())
    return merged.select("camera_id", "bucket_start", "rows", *values)
