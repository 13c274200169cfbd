"""Publishing frames to the frame topic, and the console preview.

:func:`publish_frames` writes ``(key, value)`` records keyed by capture time
(8-byte big-endian epoch ms). With the Kafka connector it writes to the topic;
offline it appends Parquet files with the record schema, which the file-stream
reader in :mod:`framecount.sources.tables` consumes like the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecount.functions.keys import millis_to_key
from framecount.session import path_exists

CAMERA_HEADER = "camera_id"


def as_records(frames: DataFrame, topic: str, ts_col: str = "ts_ms", value_col: str = "value") -> DataFrame:
    """Topic records for frames: ``key`` from the capture time, ``value`` the encoded frame."""
    return frames.select(
        F.lit(topic).alias("topic"),
        millis_to_key(F.col(ts_col)).alias("key"),
        F.col(value_col).alias("value"),
        *[c for c in ("camera_id",) if c in frames.columns],
    )


def publish_frames(
    records: DataFrame,
    topic: str,
    path: str | None = None,
    kafka_options: dict | None = None,
) -> None:
    """Send records to ``topic`` through the Kafka sink, or append them as Parquet under ``path``.

    The camera travels in the ``camera_id`` header. The Parquet stand-in has all
    columns of the topic; its positions continue after those already published,
    so one publisher at a time may append to it.
    """
    camera = F.col("camera_id").cast("string").cast("binary")
    headers = F.when(camera.isNotNull(), F.array(F.struct(F.lit(CAMERA_HEADER).alias("key"), camera.alias("value"))))
    if kafka_options is not None:
        (
            records.select("key", "value", headers.alias("headers"))
            .write.format("kafka")
            .options(**kafka_options)
            .option("includeHeaders", "true")
            .option("topic", topic)
            .save()
        )
        return
    spark = records.sparkSession
    published = spark.read.parquet(path).agg(F.max("offset")).first()[0] if path_exists(spark, path) else None
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    records.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (row_in_task + F.lit(0 if published is None else published + 1)).alias("offset"),
        "key",
        "value",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        "camera_id",
        headers.alias("headers"),
    ).write.mode("append").parquet(path)


def camera_of(headers: Column) -> Column:
    """The camera id that :func:`publish_frames` put into a record's headers; null without one."""
    found = F.filter(headers, lambda h: h["key"] == CAMERA_HEADER)
    return F.try_element_at(found, F.lit(1))["value"].cast("string").try_cast("long")


def console_preview(batch: DataFrame, n: int = 10) -> None:
    """Print at most ``n`` rows of a micro-batch, unordered, like a DStream ``print()``."""
    batch.show(n, truncate=False)
