"""Exact order statistics per key that stay parallel when one key is huge.

``percentile_disc`` keeps all distinct values of a group in one aggregation
buffer, so a camera with a third of the rows lands in one task. Here the rows
are range-partitioned by ``(key, value)`` instead: a large key spans many
partitions. Per partition and key only a count is kept; a small running sum
over those counts finds the partition that holds the wanted rank, and the
element is picked there by a window over that partition's share of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys] + [left[c] == r[c] for c in extra]
    joined = left.join(r, cond)
    for c in extra:
        joined = joined.drop(r[c])
    return joined.drop(*[f"_r_{k}" for k in keys])


def lower_median(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Per key: the smallest value with at least half of the key's non-null values at or below it.

    Returns ``(*keys, value)``. Exact. The range-partitioned rows are
    checkpointed (to the session's checkpoint folder) so that both passes see
    the same partitions.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    ranged = d.repartitionByRange(n, *keys, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_pid")
    parts = parts.withColumn("_before", F.sum("_c").over(w) - F.col("_c")).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    k = F.ceil(F.col("_n") / F.lit(2))
    target = parts.filter((F.col("_before") < k) & (F.col("_before") + F.col("_c") >= k)).select(
        *keys, "_pid", (k - F.col("_before")).alias("_local")
    )
    located = _join_on(ranged, target, keys, extra=["_pid"])
    rank = F.row_number().over(Window.partitionBy(*keys, "_pid").orderBy("_v"))
    picked = located.withColumn("_r", rank).filter(F.col("_r") == F.col("_local"))
    return picked.select(*keys, F.col("_v").alias(value))
