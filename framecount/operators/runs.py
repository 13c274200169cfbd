"""Alerts on runs of busy frames, kept right when records arrive out of order.

Frames are judged in the order the broker took them. A camera's day is summed up in one
row: the alerts of runs that began within it, the first frames of a run that may have
begun before, and how long the run at its end is. A record that arrives late changes its
own day's row only; the rows of a camera then say which run goes on from day to day. So
neither a camera nor its history is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FRAMES = "camera_id long, day long, timestamp timestamp, topic string, partition int, offset long, ts_ms long, count long"
ALERTS = "camera_id long, ts_ms long, topic string, partition int, offset long"
_FRAME = "struct<place: long, ts_ms: long, topic: string, partition: int, offset: long>"
DAYS = f"camera_id long, day long, cold long, opening array<{_FRAME}>, alerts array<{_FRAME}>, closing long, version long"
_ARRIVAL = ["timestamp", "partition", "offset", "topic"]


def day_runs(frames: DataFrame, threshold: int, length: int) -> DataFrame:
    """One row for each camera and day of ``frames``, which must hold these days whole."""
    so_far = Window.partitionBy("camera_id", "day").orderBy(*_ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    stretch = F.sum((F.col("count") < threshold).cast("long")).over(so_far)
    rows = frames.withColumn("stretch", stretch)
    number = F.row_number().over(Window.partitionBy("camera_id", "day", "stretch").orderBy(*_ARRIVAL)).cast("long")
    # Every stretch but the first begins with the frame below the threshold that ended the run before.
    rows = rows.withColumn("place", number - (F.col("stretch") > 0).cast("long"))
    frame = F.struct("place", "ts_ms", "topic", "partition", "offset")
    first = F.col("stretch") == 0
    return rows.groupBy("camera_id", "day").agg(
        F.max("stretch").alias("cold"),
        F.collect_list(F.when(first & (F.col("place") <= length), frame)).alias("opening"),
        F.collect_list(F.when(~first & (F.col("place") == length), frame)).alias("alerts"),
        F.max_by("place", F.struct(*_ARRIVAL)).alias("closing"),
    )


def latest_days(rows: DataFrame) -> DataFrame:
    """The newest version of every camera's day."""
    rest = [c for c in rows.columns if c not in ("camera_id", "day")]
    newest = rows.groupBy("camera_id", "day").agg(F.max_by(F.struct(*rest), "version").alias("row"))
    return newest.select("camera_id", "day", "row.*")


def run_alerts(days: DataFrame, length: int) -> DataFrame:
    """The frame that makes a run ``length`` long, for every run, in whatever day it began."""
    by_day = Window.partitionBy("camera_id").orderBy("day")
    rows = days.withColumn("_part", F.sum((F.col("cold") > 0).cast("long")).over(by_day))
    since = Window.partitionBy("camera_id", "_part").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_after", F.sum("closing").over(since))
    before = F.coalesce(F.lag("_after").over(by_day), F.lit(0))
    rows = rows.withColumn("_needed", length - before)
    carried = F.filter("opening", lambda f: f["place"] == F.col("_needed"))
    found = rows.select("camera_id", F.explode(F.concat("alerts", carried)).alias("frame"))
    return found.select("camera_id", "frame.ts_ms", "frame.topic", "frame.partition", "frame.offset")
