"""Traffic analytics over per-frame vehicle counts.

Inputs are count rows ``(camera_id, ts_ms, t, frames, count)`` as produced by
:func:`framecount.operators.frames.count_per_frame`, and the camera registry.
Everything is grouping, joining and windowing on small rows; per-camera
ordered work goes through :mod:`framecount.operators.sequences`, so a camera
that sends a large share of the frames does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framecount.functions import times
from framecount.operators import sequences

UTC = "UTC"


def norm_text(c: Column) -> Column:
    """Registry text compared loosely: surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def with_camera_zone(counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``tz``: the camera's zone, or UTC when unknown, unregistered or camera-less."""
    zones = cameras.select("camera_id", F.col("tz").alias("_tz"))
    return counts.join(zones, "camera_id", "left").withColumn(
        "tz", F.coalesce(F.col("_tz"), F.lit(UTC))
    ).drop("_tz")


def daily_counts(counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per camera and local calendar day: rows, frames and count statistics."""
    z = with_camera_zone(counts, cameras)
    day = F.to_date(times.local_wall(F.col("ts_ms"), F.col("tz")))
    return z.groupBy("camera_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("frames").cast("long").alias("frames"),
        F.sum("count").cast("long").alias("count_sum"),
        F.avg("count").alias("count_avg"),
        F.max("count").cast("long").alias("count_max"),
    )


def hourly_profile(counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per camera and local hour of day 0..23: rows and mean count."""
    z = with_camera_zone(counts.filter(F.col("camera_id").isNotNull()), cameras)
    hour = F.hour(times.local_wall(F.col("ts_ms"), F.col("tz")))
    return z.groupBy("camera_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("count").alias("count_avg")
    )


def road_direction_totals(counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Hourly totals per normalized road and direction over registered cameras."""
    cams = cameras.select(
        "camera_id", norm_text(F.col("road")).alias("road"), norm_text(F.col("direction")).alias("direction")
    )
    j = counts.filter(F.col("camera_id").isNotNull()).join(cams, "camera_id", "inner")
    return j.groupBy("road", "direction", times.utc_hour_start(F.col("ts_ms")).alias("hour_start")).agg(
        F.countDistinct("camera_id").alias("cameras"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("count").cast("long").alias("count_sum"),
    )


def top_cameras(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cameras with the most vehicles; ties to the smaller camera id."""
    per = counts.filter(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.sum("count").cast("long").alias("count_sum"), F.count(F.lit(1)).alias("rows")
    )
    top = per.orderBy(F.col("count_sum").desc(), F.col("camera_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count_sum").desc(), F.col("camera_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "camera_id", "count_sum", "rows")


def moving_average(counts: DataFrame, width_ms: int = 15 * times.MINUTE_MS) -> DataFrame:
    """Per row: rows and mean count of the camera's rows with time in ``(t - w, t]``."""
    c = counts.filter(F.col("camera_id").isNotNull()).select("camera_id", "ts_ms", "count")
    return sequences.trailing_window(
        c,
        ["camera_id"],
        "ts_ms",
        width_ms,
        {"window_rows": F.count(F.lit(1)), "avg_count": F.avg("count")},
    )


def feed_gaps(counts: DataFrame, gap_ms: int = 30 * times.MINUTE_MS) -> DataFrame:
    """Pairs of consecutive frame times of a camera more than ``gap_ms`` apart."""
    c = counts.filter(F.col("camera_id").isNotNull()).select("camera_id", "ts_ms")
    p = sequences.with_previous(c, ["camera_id"], ["ts_ms"], ["ts_ms"])
    longest = F.lit((1 << 63) - 1)  # for times so far apart that their distance is no 64-bit number
    gap = F.when(F.col("prev_ts_ms").isNotNull(), F.coalesce(F.try_subtract("ts_ms", "prev_ts_ms"), longest))
    return p.filter(gap > gap_ms).select(
        "camera_id",
        F.col("prev_ts_ms").alias("gap_start_ms"),
        F.col("ts_ms").alias("gap_end_ms"),
        gap.alias("gap_ms"),
    )


def runs_at_least(
    counts: DataFrame, threshold: int = 12, min_rows: int = 2
) -> DataFrame:
    """Maximal runs of consecutive rows of a camera with ``count >= threshold``."""
    c = counts.filter(F.col("camera_id").isNotNull()).select("camera_id", "ts_ms", "count")
    hot = F.col("count") >= threshold
    p = sequences.with_previous(c, ["camera_id"], ["ts_ms"], ["count"])
    starts = hot & (F.col("prev_count").isNull() | (F.col("prev_count") < threshold))
    r = sequences.with_run_start(p, ["camera_id"], ["ts_ms"], hot, starts)
    runs = r.filter(F.col("run_start").isNotNull()).groupBy("camera_id", F.col("run_start.ts_ms").alias("start_ms")).agg(
        F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("rows"),
        F.max("count").cast("long").alias("max_count"),
    )
    return runs.filter(F.col("rows") >= min_rows)


def anomalies(counts: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose count lies more than ``k`` population standard deviations from the camera mean."""
    c = counts.filter(F.col("camera_id").isNotNull())
    stats = c.groupBy("camera_id").agg(F.avg("count").alias("mean"), F.stddev_pop("count").alias("std"))
    j = c.join(stats, "camera_id")
    return j.filter((F.col("std") > 0) & (F.abs(F.col("count") - F.col("mean")) > k * F.col("std"))).select(
        "camera_id",
        "ts_ms",
        F.col("count").cast("long").alias("count"),
        "mean",
        "std",
        ((F.col("count") - F.col("mean")) / F.col("std")).alias("z"),
    )


def road_correlation(counts: DataFrame, cameras: DataFrame, min_hours: int = 6) -> DataFrame:
    """Pearson correlation of hourly mean counts for camera pairs on the same road.

    The result has one row per pair, so it is quadratic in the cameras of a
    road by definition. Each side is first reduced to one row per camera and
    hour, and pairs aggregate sufficient statistics, never raw frames.
    """
    cams = cameras.select("camera_id", norm_text(F.col("road")).alias("road"))
    hourly = (
        counts.filter(F.col("camera_id").isNotNull())
        .join(cams, "camera_id", "inner")
        .groupBy("road", "camera_id", times.floor_ms(F.col("ts_ms"), times.HOUR_MS).alias("hour"))
        .agg(F.avg("count").alias("m"))
    )
    a = hourly.select("road", "hour", F.col("camera_id").alias("camera_a"), F.col("m").alias("x"))
    b = hourly.select("road", "hour", F.col("camera_id").alias("camera_b"), F.col("m").alias("y"))
    pairs = a.join(b, ["road", "hour"]).filter(F.col("camera_a") < F.col("camera_b"))
    agg = pairs.groupBy("road", "camera_a", "camera_b").agg(
        F.count(F.lit(1)).alias("hours"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    corr = F.when(
        (F.col("vx") > 0) & (F.col("vy") > 0),
        F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy"))),
    )
    return agg.filter(F.col("hours") >= min_hours).select("road", "camera_a", "camera_b", "hours", corr.alias("corr"))


def last_seen(counts: DataFrame, cameras: DataFrame, silent_ms: int = times.HOUR_MS) -> DataFrame:
    """Every registered camera with its last frame time and whether it fell silent."""
    # One row per camera, kept so that its two uses do not score the frames twice.
    last = counts.groupBy("camera_id").agg(F.max("ts_ms").alias("last_ts_ms")).checkpoint()
    end_ms = last.agg(F.max("last_ts_ms")).scalar()
    j = cameras.select("camera_id", "enabled").join(last, "camera_id", "left")
    silent = F.col("last_ts_ms").isNull() | (times.millis_between(F.col("last_ts_ms"), end_ms) > silent_ms)
    return j.select("camera_id", "enabled", "last_ts_ms", F.coalesce(silent, F.lit(True)).alias("silent"))


def chart_series(
    counts: DataFrame, start_ms: int, end_ms: int, bucket_ms: int = times.HOUR_MS
) -> DataFrame:
    """Per camera with rows in ``[start, end)``, every bucket of the span with frames and count statistics.

    The bucket grid is generated per camera with ``sequence`` and ``explode``
    (no cross join), then left-joined to the bucket aggregates; empty buckets
    get 0 frames and null statistics.
    """
    n = (end_ms - start_ms + bucket_ms - 1) // bucket_ms
    inside = counts.filter((F.col("ts_ms") >= start_ms) & (F.col("ts_ms") < end_ms))
    bucket = F.lit(start_ms) + F.floor((F.col("ts_ms") - F.lit(start_ms)) / F.lit(bucket_ms)).cast("long") * F.lit(bucket_ms)
    stats = inside.groupBy("camera_id", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("count").cast("long").alias("count_sum"),
        F.avg("count").alias("count_avg"),
        F.min("count").cast("long").alias("count_min"),
        F.max("count").cast("long").alias("count_max"),
    ).checkpoint()  # small rows; the grid and the join both read them
    grid = stats.select("camera_id").distinct().select(
        "camera_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("k"),
    ).select("camera_id", (F.lit(start_ms) + F.col("k") * F.lit(bucket_ms)).alias("b"))
    s = stats.withColumnRenamed("camera_id", "_cam").withColumnRenamed("b", "_b")
    j = grid.join(s, grid["camera_id"].eqNullSafe(s["_cam"]) & (grid["b"] == s["_b"]), "left")
    return j.select(
        "camera_id",
        times.to_timestamp(F.col("b")).alias("bucket_start"),
        F.coalesce(F.col("frames"), F.lit(0)).cast("long").alias("frames"),
        "count_sum",
        "count_avg",
        "count_min",
        "count_max",
    )


def count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per camera: exact row count and approximate p50, p90 and p99 of the frame counts.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a camera
    with a large share of the rows is summarized in parallel; the rank error is
    at most ``1 / accuracy`` of the camera's rows.
    """
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("camera_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "camera_id",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the row's key and the seed, so the same seed
    gives the same sample however the data is partitioned or retried.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)
    return df.filter(u < F.lit(fraction))


def daily_uptime(counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per camera and local day: minutes with at least one countable frame, against the day's minutes.

    A local day is not always 1440 minutes: a spring-forward day has 1380 and
    an autumn day 1500. Its length is the difference of the UTC instants of
    the two local midnights, so clock changes are counted right.
    """
    z = with_camera_zone(counts.filter(F.col("camera_id").isNotNull()), cameras)
    wall = times.local_wall(F.col("ts_ms"), F.col("tz"))
    per = z.groupBy("camera_id", "tz", F.to_date(wall).alias("day")).agg(
        F.countDistinct(F.floor(F.col("ts_ms") / F.lit(times.MINUTE_MS))).alias("minutes_with_frames")
    )
    start = F.convert_timezone(F.col("tz"), F.lit("UTC"), F.col("day").cast("timestamp_ntz"))
    end = F.convert_timezone(F.col("tz"), F.lit("UTC"), F.date_add(F.col("day"), 1).cast("timestamp_ntz"))
    minutes = F.timestamp_diff("MINUTE", start, end).cast("long")
    return per.select(
        "camera_id",
        "day",
        "minutes_with_frames",
        minutes.alias("day_minutes"),
        (F.col("minutes_with_frames") / minutes).alias("uptime"),
    )
