"""Batch vehicle counting: frame records in, counts per camera and capture time out.

This is the flagship job. Per record it decodes the PNG payload, crops the
region of interest, splits it into the tile grid, builds the gray feature
vector of every tile, classifies each tile with the tree model (0, 1 or 2
vehicles) and sums the classes into the frame's count. Counts are then summed
per ``(camera_id, ts_ms)``. Invalid records are set aside with a reason.

All pixel work happens in the scan stage; the only exchange carries small
per-record rows keyed by ``(camera_id, ts_ms)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.functions.images import DEFAULT_GEOMETRY, Geometry
from framecount.functions.times import to_timestamp
from framecount.operators import frames
from framecount.operators.forest import DEFAULT_MODEL, Forest, load_forest
from framecount.sources import tables

COUNT_COLUMNS = ["camera_id", "ts_ms", "t", "frames", "count"]


@dataclass
class CountOutputs:
    """Tables written by :func:`run_vehicle_counts`."""

    records: str
    counts: str
    quarantine: str


def scored_records(
    spark: SparkSession,
    folder: str,
    model: str = DEFAULT_MODEL,
    geometry: Geometry = DEFAULT_GEOMETRY,
    forest: Forest | None = None,
) -> DataFrame:
    """Per row of the record dump: position, camera, time, reason and frame count."""
    records = frames.spread(tables.frame_records(spark, folder))
    if forest is None:
        forest = load_forest(tables.forest_nodes(spark, folder), model)
    return frames.score_records(records, forest, geometry)


def count_vehicles(
    spark: SparkSession,
    folder: str,
    model: str = DEFAULT_MODEL,
    geometry: Geometry = DEFAULT_GEOMETRY,
    forest: Forest | None = None,
) -> DataFrame:
    """Counts per ``(camera_id, ts_ms)`` as a lazy DataFrame (nothing written)."""
    return frames.count_per_frame(scored_records(spark, folder, model, geometry, forest))


def run_vehicle_counts(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    model: str = DEFAULT_MODEL,
    geometry: Geometry = DEFAULT_GEOMETRY,
) -> CountOutputs:
    """Score every record once, then write the count and quarantine tables.

    The per-record results are written first (small rows, no pixels), so both
    outputs derive from one decoding pass and a lost executor only recomputes
    its own part of that pass.
    """
    out = CountOutputs(f"{out_dir}/records", f"{out_dir}/counts", f"{out_dir}/quarantine")
    scored_records(spark, folder, model, geometry).write.mode("overwrite").parquet(out.records)
    scored = spark.read.parquet(out.records)
    frames.quarantined(scored).write.mode("overwrite").parquet(out.quarantine)
    frames.count_per_frame(scored).write.mode("overwrite").parquet(out.counts)
    return out


def vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle counts of every frame in the record dump, per camera and capture time."""
    out = run_vehicle_counts(spark, folder, session.run_dir(spark, "vehicle_counts"))
    return spark.read.parquet(out.counts).select(*COUNT_COLUMNS)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records with the first check they fail; written with key and value to a quarantine table."""
    records = frames.spread(tables.frame_records(spark, folder))
    scored = frames.frame_features(records, keep=("key", "value"))
    bad = frames.quarantined(scored, extra=("key", "value"))
    path = f"{session.run_dir(spark, 'quarantine_bad_records')}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "camera_id", "reason")


def recover_other_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle counts of frames whose tiles do not fit the model, with the tiles brought to its size."""
    forest = load_forest(tables.forest_nodes(spark, folder))
    scored = frames.score_other_sizes(frames.spread(tables.frame_records(spark, folder)), forest)
    path = f"{session.run_dir(spark, 'recover_other_sizes')}/counts"
    frames.count_per_frame(scored).write.parquet(path)
    return spark.read.parquet(path).select("camera_id", "ts_ms", "t", "frames", "count")


def index_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per-frame counts as search-index documents with ids from camera and capture time.

    Offline the bulk requests go to NDJSON files; the index state read back from
    them has one document per id however often the job runs.
    """
    from framecount.sinks import index

    counts = count_vehicles(spark, folder)
    docs = index.count_documents(counts)
    path = f"{session.run_dir(spark, 'index_count_documents')}/{index.DEFAULT_INDEX}"
    index.write_index(docs, path)
    return index.read_index(spark, path).select("camera_id", "ts_ms", "doc_id", "document")


def rescore_counts(
    spark: SparkSession, folder: str, table: str, models: list[str] | None = None
) -> None:
    """Count all frames with each model, in one decoding pass, and overwrite only those models' partitions of ``table``."""
    from framecount.operators.forest import model_names

    nodes = tables.forest_nodes(spark, folder)
    forests = [load_forest(nodes, name) for name in models or model_names(nodes)]
    features = frames.frame_features(frames.spread(tables.frame_records(spark, folder)))
    per_model = F.array(*[
        F.struct(F.lit(f.name).alias("model"), frames.frame_count(F.col("tiles"), f).alias("count")) for f in forests
    ])
    scored = features.select(*frames.POSITION, "camera_id", "ts_ms", "reason", F.inline(per_model))
    (
        frames.count_per_frame(scored, ("model", "camera_id"))
        .drop("t")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model")
        .parquet(table)
    )


def rescore_counts_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per model version, stored partitioned by model."""
    table = f"{session.run_dir(spark, 'rescore_counts_with_model')}/counts"
    rescore_counts(spark, folder, table)
    return spark.read.parquet(table).select("model", "camera_id", "ts_ms", "frames", "count")


def upsert_frame_counts(spark: SparkSession, folder: str, cutoff_ms: int = 1711886400000) -> DataFrame:
    """Counts from deliveries before ``cutoff_ms`` (broker time), then merged with the later ones.

    The default cutoff is 2024-03-31 12:00 UTC.
    """
    from framecount.operators import upsert

    scored = scored_records(spark, folder).withColumn("broker_ms", F.unix_millis("timestamp"))
    early = frames.count_per_frame(scored.filter(F.col("broker_ms") < cutoff_ms)).drop("t")
    late = frames.count_per_frame(scored.filter(F.col("broker_ms") >= cutoff_ms)).drop("t")
    table = f"{session.run_dir(spark, 'upsert_frame_counts')}/counts"
    upsert.create_table(early, table)
    upsert.merge_counts(spark, table, late, "late-deliveries")
    upsert.merge_counts(spark, table, late, "late-deliveries")
    return upsert.read_table(spark, table)


def compact_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """A counts table fed minute by minute of broker time, its updates folded into one snapshot.

    The first half of the minutes is applied and folded; then all are applied, which skips
    those known already, and folded again. ``updates`` is the number of minutes that touched a row.
    """
    from framecount.operators import upsert

    out = session.run_dir(spark, "compact_counts_table")
    minute = F.floor(F.unix_millis("timestamp") / 60_000).cast("string").alias("update_id")
    scored = scored_records(spark, folder).select(*frames.POSITION, "camera_id", "ts_ms", "reason", "count", minute)
    valid = frames.unique_records(scored, ("camera_id", "ts_ms")).filter("reason is null")
    per_minute = valid.groupBy("camera_id", "ts_ms", "update_id").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("count").alias("count"), F.lit(1).alias("updates")
    )
    per_minute.write.parquet(f"{out}/updates")
    updates = spark.read.parquet(f"{out}/updates")
    table = upsert.counts_table(spark, f"{out}/counts")
    middle = updates.agg(F.percentile_approx(F.col("update_id").cast("long"), 0.5)).first()[0] or 0
    table.apply_each(updates.filter(F.col("update_id").cast("long") <= middle), "first")
    table.compact()
    table.apply_each(updates, "all")
    table.compact()
    rows = table.read().withColumn("t", to_timestamp(F.col("ts_ms")))
    return rows.select(*COUNT_COLUMNS, "updates")
