"""Ordered per-key operations that stay parallel when one key is huge.

Gap detection, run detection and trailing time windows are naturally written
as window functions partitioned by camera. A window partitioned by camera puts
all of one camera's rows into one task, and one camera may send a third of all
frames. These helpers partition by ``(key, time chunk)`` instead:

* :func:`with_previous` gives every row the values of the row before it within
  its key. Inside a chunk that is ``lag``; the first row of a chunk takes the
  last row of the nearest earlier non-empty chunk, found on a small per-chunk
  summary.
* :func:`with_run_start` labels every row of a run (a maximal stretch of
  consecutive rows that continue each other) with the run's first row, again
  carrying the open run from earlier chunks through the per-chunk summary.
* :func:`trailing_window` evaluates a trailing time window, ``(t - w, t]``, by
  copying the last ``w`` of each chunk into the next chunk as a halo.

All three give the same result as the plain window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 86_400_000


def _chunk(ts: Column, chunk_ms: int) -> Column:
    return F.floor(ts / F.lit(chunk_ms)).cast("long")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunk_ms: int = DEFAULT_CHUNK_MS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value in the previous row of the same key.

    Rows are ordered by ``order``, whose first column is an epoch-ms time used
    for chunking; the other columns break ties. The first row of a key gets nulls.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    ts = order[0]
    d = df.withColumn("_chunk", _chunk(F.col(ts), chunk_ms))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = d
    for c in carry:
        local = local.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    local = local.withColumn("_first", F.row_number().over(w) == 1)

    # Last row of every (key, chunk), then the last row of the nearest earlier chunk.
    last = d.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    wk = Window.partitionBy(*keys).orderBy("_chunk")
    before = last.select(*keys, "_chunk", F.lag("_last").over(wk).alias("_before"))
    joined = _null_safe_join(local, before, [*keys, "_chunk"])
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"{prefix}{c}"))
        )
    return joined.drop("_chunk", "_first", "_before")


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    in_run: Column,
    starts_run: Column,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``run_start``, a struct of the ``order`` values of the first row of the row's run.

    ``in_run`` marks rows that belong to some run and ``starts_run`` the rows
    that open one (a run continues over following ``in_run`` rows until the
    next start or a row outside runs). Rows outside runs get null.
    """
    keys, order = list(keys), list(order)
    ts = order[0]
    d = (
        df.withColumn("_chunk", _chunk(F.col(ts), chunk_ms))
        .withColumn("_in", F.coalesce(in_run, F.lit(False)))
        .withColumn("_start", F.when(F.coalesce(starts_run, F.lit(False)), F.struct(*[F.col(c) for c in order])))
    )
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # A break (row outside runs) resets the fill: remember the last break and the last start.
    d = d.withColumn("_brk", F.when(~F.col("_in"), F.struct(*[F.col(c) for c in order])))
    d = d.withColumn("_last_start", F.last("_start", ignorenulls=True).over(w)).withColumn(
        "_last_brk", F.last("_brk", ignorenulls=True).over(w)
    )
    # Per chunk: the run still open at its end (last start, unless a break follows it).
    summary = d.groupBy(*keys, "_chunk").agg(
        F.max("_start").alias("_cs"), F.max("_brk").alias("_cb")
    )
    summary = summary.withColumn(
        "_open", F.when(F.col("_cs").isNotNull() & (F.col("_cb").isNull() | (F.col("_cb") < F.col("_cs"))), F.col("_cs"))
    ).withColumn("_closed", F.col("_cb").isNotNull())
    wk = Window.partitionBy(*keys).orderBy("_chunk")
    # The run carried into a chunk: the open run of the latest earlier chunk that
    # either opened a run or closed one, looking back past chunks with neither.
    summary = summary.withColumn(
        "_marker", F.when(F.col("_cs").isNotNull() | F.col("_closed"), F.struct(F.col("_chunk"), F.col("_open")))
    )
    carried = summary.select(
        *keys,
        "_chunk",
        F.last("_marker", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = _null_safe_join(d, carried, [*keys, "_chunk"])
    local_ok = F.col("_last_start").isNotNull() & (
        F.col("_last_brk").isNull() | (F.col("_last_brk") < F.col("_last_start"))
    )
    carried_ok = F.col("_last_brk").isNull() & F.col("_carry").isNotNull()
    run_start = (
        F.when(~F.col("_in"), F.lit(None))
        .when(local_ok, F.col("_last_start"))
        .when(carried_ok, F.col("_carry._open"))
    )
    return joined.withColumn("run_start", run_start).drop(
        "_chunk", "_in", "_start", "_brk", "_last_start", "_last_brk", "_carry"
    )


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    width_ms: int,
    aggs: dict[str, Column],
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add one column per ``aggs`` entry, aggregated over rows of the key with time in ``(t - w, t]``."""
    if width_ms > chunk_ms:
        chunk_ms = width_ms
    keys = list(keys)
    home = _chunk(F.col(ts), chunk_ms)
    to_next = F.lit(chunk_ms) - F.pmod(F.col(ts), F.lit(chunk_ms))
    targets = F.when(to_next < width_ms, F.array(home, home + 1)).otherwise(F.array(home))
    d = df.withColumn("_home", home).withColumn("_target", F.explode(targets))
    order = F.greatest(F.col(ts), F.lit(width_ms - (1 << 63)))  # a window cannot reach below the smallest number
    w = Window.partitionBy(*keys, "_target").orderBy(order).rangeBetween(-(width_ms - 1), 0)
    for name, agg in aggs.items():
        d = d.withColumn(name, agg.over(w))
    return d.filter(F.col("_target") == F.col("_home")).drop("_home", "_target")


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on columns that may be null, treating null as a value."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])
