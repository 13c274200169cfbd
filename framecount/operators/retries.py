"""When to fetch each camera's next snapshot, from the log of earlier attempts.

A camera that fails waits twice as long after every further failure, up to a limit, and
requests to one host are kept apart. One host may serve most cameras, so its queue is not
worked off row by row: the start of the i-th request is ``max over j <= i of
(due_j + (i - j) * spacing)``, a running maximum that is joined across parts of the queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host name of a URL, without user and port; empty if there is none."""
    server = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    name = F.regexp_replace(F.regexp_replace(server, r"(?s)^.*@", ""), r":[0-9]*$", "")
    return F.coalesce(F.lower(name), F.lit(""))


def failures_in_a_row(log: DataFrame) -> DataFrame:
    """Per camera: start of its last attempt (``last_ms``) and ``failures``, the attempts since its last success.

    Rows that share a ``fetch_id`` are one attempt; an attempt with any ``error``, even an empty one, failed.
    """
    attempts = log.dropDuplicates(["fetch_id"]).select(
        "camera_id", F.struct(F.unix_millis("started_at").alias("ms"), "fetch_id").alias("at"), F.col("error").isNull().alias("ok")
    )
    last = attempts.groupBy("camera_id").agg(F.max("at.ms").alias("last_ms"), F.max(F.when(F.col("ok"), F.col("at"))).alias("ok_at"))
    since = attempts.join(last, "camera_id").filter(F.col("ok_at").isNull() | (F.col("at") > F.col("ok_at")))
    return last.join(since.groupBy("camera_id").agg(F.count(F.lit(1)).alias("failures")), "camera_id", "left").select(
        "camera_id", "last_ms", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )


def keep_apart(queue: DataFrame, host: str, due: str, tie: str, spacing_ms: int) -> DataFrame:
    """Add ``start_ms``: each row's turn in its host's queue, ordered by ``due`` and ``tie``, ``spacing_ms`` apart."""
    # Checkpointed, so that both readings below see the same parts.
    parts = queue.repartitionByRange(host, due, tie).withColumn("_part", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy(host, "_part").orderBy(due, tie)
    placed = parts.withColumn("_place", F.row_number().over(order)).withColumn("_lead", F.col(due) - spacing_ms * F.col("_place"))
    earlier = Window.partitionBy("_host").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(F.col(host).alias("_host"), F.col("_part").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_lead").alias("_most")
    )
    sums = sums.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    sums = sums.withColumn("_carried", F.max(F.col("_most") - spacing_ms * F.col("_before")).over(earlier))
    joined = placed.join(sums, (F.col(host) == F.col("_host")) & (F.col("_part") == F.col("_p")))
    shift = spacing_ms * F.col("_before")
    lead = F.greatest("_carried", F.max("_lead").over(order) - shift)
    start = lead + shift + spacing_ms * F.col("_place")
    return joined.withColumn("start_ms", start).select(*queue.columns, "start_ms")


def plan_fetches(
    cameras: DataFrame, log: DataFrame, interval_ms: int = 60_000, most_doublings: int = 6, spacing_ms: int = 1000
) -> DataFrame:
    """The next fetch of every enabled camera: ``camera_id, url, enabled, host, failures, due_ms, start_ms``.

    Times count from the latest attempt in the log (from 0 if it is empty): nothing is due
    before it, and a camera that was never tried is due at once.
    """
    tried = failures_in_a_row(log)
    now = F.lit(log.agg(F.max(F.unix_millis("started_at"))).first()[0] or 0)
    wait = interval_ms * F.pow(F.lit(2.0), F.least("failures", F.lit(most_doublings))).cast("long")
    queue = cameras.filter("enabled").select("camera_id", "url", "enabled").join(tried, "camera_id", "left")
    queue = queue.select(
        "camera_id", "url", "enabled", url_host(F.col("url")).alias("host"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        F.greatest(now, F.col("last_ms") + wait).alias("due_ms"),
    )
    return keep_apart(queue, "host", "due_ms", "camera_id", spacing_ms)
