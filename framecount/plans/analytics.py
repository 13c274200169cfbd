"""Traffic reports built on the per-frame vehicle counts.

Each job counts the record dump with the stored tree model (see
:mod:`framecount.plans.counting`) and then summarizes the counts: per day
and hour in the camera's zone, per road, as chart series, smoothed, as
outages, congestion episodes, anomalies, quantiles and audit samples.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.functions import times
from framecount.operators import count_summaries, frames, traffic
from framecount.operators.forest import load_forest
from framecount.plans.counting import count_vehicles, scored_records
from framecount.sources import tables

SPAN_START = datetime(2024, 3, 30, tzinfo=timezone.utc)
SPAN_END = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _ms(dt: datetime) -> int:
    return int(dt.timestamp() * 1000)


def camera_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals and statistics per camera, days in the camera's own zone."""
    return traffic.daily_counts(count_vehicles(spark, folder), tables.cameras(spark, folder))


def camera_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vehicle count per camera and local hour of day."""
    out = traffic.hourly_profile(count_vehicles(spark, folder), tables.cameras(spark, folder))
    return out.select("camera_id", F.col("hour").cast("int").alias("hour"), "rows", "count_avg")


def road_direction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vehicle totals per road and direction over all registered cameras."""
    return traffic.road_direction_totals(count_vehicles(spark, folder), tables.cameras(spark, folder))


def top_busiest_cameras(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` cameras with the most vehicles."""
    return traffic.top_cameras(count_vehicles(spark, folder), n)


def count_moving_average(spark: SparkSession, folder: str, minutes: int = 15) -> DataFrame:
    """Each camera's count smoothed over a trailing time window."""
    out = traffic.moving_average(count_vehicles(spark, folder), minutes * times.MINUTE_MS)
    return out.select("camera_id", "ts_ms", F.col("count").cast("long").alias("count"), "window_rows", "avg_count")


def camera_feed_gaps(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Outages: consecutive countable frames of a camera more than ``minutes`` apart."""
    return traffic.feed_gaps(count_vehicles(spark, folder), minutes * times.MINUTE_MS)


def congestion_episodes(spark: SparkSession, folder: str, threshold: int = 12) -> DataFrame:
    """Runs of two or more consecutive frames with at least ``threshold`` vehicles."""
    return traffic.runs_at_least(count_vehicles(spark, folder), threshold, min_rows=2)


def count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Frames more than three standard deviations from their camera's mean count."""
    return traffic.anomalies(count_vehicles(spark, folder))


def road_camera_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of hourly traffic between cameras on the same road."""
    return traffic.road_correlation(count_vehicles(spark, folder), tables.cameras(spark, folder))


def camera_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Last countable frame of every registered camera, and whether it went silent."""
    session.work_dir(spark)
    return traffic.last_seen(count_vehicles(spark, folder), tables.cameras(spark, folder))


def count_chart_series(
    spark: SparkSession,
    folder: str,
    bucket_minutes: int = 60,
    start: datetime = SPAN_START,
    end: datetime = SPAN_END,
) -> DataFrame:
    """Dashboard series per camera and bucket, empty buckets included."""
    session.work_dir(spark)
    return traffic.chart_series(count_vehicles(spark, folder), _ms(start), _ms(end), bucket_minutes * times.MINUTE_MS)


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of the frame counts per camera."""
    return traffic.count_quantiles(count_vehicles(spark, folder))


def sampled_frame_audit(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20240330) -> DataFrame:
    """A seeded one-percent sample of countable frames with their counts, for human review."""
    forest = load_forest(tables.forest_nodes(spark, folder))
    scored = scored_records(spark, folder, forest=forest)
    valid = frames.unique_records(
        scored.select(*frames.POSITION, "camera_id", "ts_ms", "reason", "count")
    ).filter(F.col("reason").isNull())
    return traffic.bernoulli_sample(valid, fraction, seed, frames.POSITION).select(
        *frames.POSITION, "camera_id", "ts_ms", F.col("count").cast("long").alias("count")
    )


def camera_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each local day's minutes in which a camera delivered a countable frame."""
    return traffic.daily_uptime(count_vehicles(spark, folder), tables.cameras(spark, folder))


def count_quantile_rollup(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Median, p90 and p99 of the counts per camera and bucket, answered from stored hourly summaries."""
    path = f"{session.run_dir(spark, 'count_quantile_rollup')}/hours"
    count_summaries.store(count_summaries.summarise(count_vehicles(spark, folder)), path)
    return count_summaries.bucket_quantiles(count_summaries.stored(spark, path), hours, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
