"""Snapshot fetching from camera URLs, checked with local file URLs."""

import os

from framecount.sources.cameras import fetch_snapshots

from pngkit import rgb_png


def test_fetch_snapshots(spark, scratch):
    png = rgb_png(5, 4, lambda x, y: (x, y, 9))
    path = os.path.join(scratch, "cam1.png")
    with open(path, "wb") as f:
        f.write(png)
    # Made-up registry rows: one reachable file URL, one missing file, one disabled camera.
    cams = spark.createDataFrame(
        [(1, f"file://{path}", True), (2, f"file://{scratch}/missing.png", True), (3, f"file://{path}", False)],
        "camera_id long, url string, enabled boolean",
    )
    rows = {r["camera_id"]: r for r in fetch_snapshots(cams, timeout_s=5).collect()}
    assert set(rows) == {1, 2}
    assert bytes(rows[1]["payload"]) == png and rows[1]["error"] is None and rows[1]["ts_ms"] > 0
    assert rows[2]["payload"] is None and rows[2]["error"]
