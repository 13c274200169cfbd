"""Live snapshots: fetch one frame per enabled camera URL.

Fetching is I/O, not computation, so it runs in ``mapInPandas`` over the
camera registry: the registry is spread over tasks by camera, each task
downloads its cameras' snapshots one after another with a timeout, and every
camera yields one row, with the payload or the error that prevented it. The
capture time is the fetching machine's clock right after the download, as a
camera's own snapshot carries no time.

A fetch is not repeatable (a retried task gets another picture at another
time), so callers write the result before using it.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "camera_id long, url string, ts_ms long, payload binary, error string"


def _fetcher(timeout_s: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cams in batches:
            for camera_id, url in zip(cams["camera_id"], cams["url"]):
                payload, error = None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                        payload = resp.read()
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                row = (camera_id, url, int(time.time() * 1000), payload, error)
                yield pd.DataFrame([row], columns=["camera_id", "url", "ts_ms", "payload", "error"])

    return fetch


def fetch_snapshots(
    cameras: DataFrame,
    timeout_s: float = 10.0,
    partitions: int | None = None,
) -> DataFrame:
    """One row per enabled camera: ``camera_id, url, ts_ms`` (fetch time), ``payload`` or ``error``."""
    enabled = cameras.filter(F.coalesce(F.col("enabled"), F.lit(False))).select("camera_id", "url")
    n = partitions or cameras.sparkSession.sparkContext.defaultParallelism
    return enabled.repartition(n, "camera_id").mapInPandas(_fetcher(timeout_s), FETCH_SCHEMA)
