"""Sessions: unbroken stretches of a camera's frames, and the silences between them.

A session is an interval of capture times with its number of frames. Sessions of any two
sets of frames can be joined without the frames themselves, so they merge across batches
in any order. Intervals are joined within each camera's day first; only what is left, a
few rows a day, is put in order for the camera as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framecount.functions import times

ROWS = "camera_id long, start_ms long, end_ms long, frames long"


def _joined_within(rows: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (times.millis_between(reached, F.col("start_ms")) > gap_ms)
    marked = rows.withColumn("_apart", apart.cast("long"))
    numbered = marked.withColumn("_session", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("frames").alias("frames")
    )


def join_sessions(rows: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of each camera, those at most ``gap_ms`` apart made one."""
    day = F.floor(F.col("start_ms") / times.DAY_MS)
    daily = _joined_within(rows.withColumn("_day", day), ["camera_id", "_day"], gap_ms)
    return _joined_within(daily.drop("_session"), ["camera_id"], gap_ms).select("camera_id", "start_ms", "end_ms", "frames")


def of_frames(frames: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of the frames ``(camera_id, ts_ms)``; one without a camera is in none."""
    single = frames.filter("camera_id is not null").groupBy("camera_id", "ts_ms").agg(F.count(F.lit(1)).alias("frames"))
    return join_sessions(single.select("camera_id", F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"), "frames"), gap_ms)


def silences(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Times without frames: a ``gap`` between two sessions, or ``silent`` since the last one.

    A camera is silent if another one sent a frame more than ``gap_ms`` after its last.
    """
    following = F.lead("start_ms").over(Window.partitionBy("camera_id").orderBy("start_ms"))
    newest_ms = sessions.agg(F.max("end_ms")).scalar()
    ends = sessions.select("camera_id", F.col("end_ms").alias("last_ts_ms"), following.alias("next_ts_ms"))
    gap = times.millis_between(F.col("last_ts_ms"), F.col("next_ts_ms"))
    silent = F.col("next_ts_ms").isNotNull() | (times.millis_between(F.col("last_ts_ms"), newest_ms) > gap_ms)
    kind = F.when(F.col("next_ts_ms").isNull(), "silent").otherwise("gap")
    return ends.filter(silent).select("camera_id", "last_ts_ms", "next_ts_ms", gap.alias("silent_ms"), kind.alias("kind"))
