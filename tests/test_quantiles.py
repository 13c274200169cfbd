"""Exact lower medians with a dominant key."""

import random

from framecount.operators.quantiles import lower_median


def test_lower_median_with_a_hot_key(spark):
    rnd = random.Random(9)
    rows = [(1, rnd.randint(-50, 5000)) for _ in range(3000)]  # one key with most rows
    rows += [(k, rnd.randint(0, 100)) for k in range(2, 40) for _ in range(rnd.randint(1, 9))]
    rows += [(None, 7), (None, 3), (None, 3), (None, 9), (5, None)]
    df = spark.createDataFrame(rows, "camera_id long, delay long")
    got = {r["camera_id"]: r["delay"] for r in lower_median(df, ["camera_id"], "delay", partitions=16).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == key and v is not None)
        if vals:
            want[key] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want
