"""Tile-model jobs: model checks, per-tile reports, evaluation, training and tuning."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecount import session
from framecount.functions import times
from framecount.operators import frames, label_queue, labels, training
from framecount.operators.forest import (
    DEFAULT_MODEL,
    Forest,
    check_forest,
    load_forest,
    model_names,
)
from framecount.plans.counting import count_vehicles
from framecount.plans.inspect import unique_frame_records
from framecount.sources import tables

POSITION = frames.POSITION
TRAINED_MODEL = "tiles-trained"


def forest_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Structure and validity report of every stored model."""
    return check_forest(tables.forest_nodes(spark, folder))


def _features(spark: SparkSession, folder: str, model_width: int) -> DataFrame:
    """Per record row: features of valid records (``tiles`` is null for invalid ones)."""
    records = frames.spread(tables.frame_records(spark, folder))
    return frames.frame_features(records, model_width=model_width)


def _tile_predictions(spark: SparkSession, folder: str, forest: Forest) -> DataFrame:
    """Per valid record (one row per position): camera, time and the prediction of each tile.

    Predictions are made before the de-duplication exchange, so only the small
    prediction arrays are shuffled, never features.
    """
    f = _features(spark, folder, forest.n_features)
    p = f.select(
        *POSITION, "camera_id", "ts_ms",
        forest.predict_tiles(F.col("tiles")).alias("preds"),
    )
    return frames.unique_records(p).filter(F.col("preds").isNotNull())


def class_share_daily(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Share of each predicted tile class per UTC day."""
    forest = load_forest(tables.forest_nodes(spark, folder), model)
    p = _tile_predictions(spark, folder, forest)
    t = p.select(times.utc_date(F.col("ts_ms")).alias("day"), F.explode("preds").alias("p"))
    g = t.groupBy("day", F.col("p.label_index").alias("label_index")).agg(F.count(F.lit(1)).alias("tiles"))
    share = F.col("tiles") / F.sum("tiles").over(Window.partitionBy("day"))
    return g.select("day", F.col("label_index").cast("int").alias("label_index"), "tiles", share.alias("share"))


def tile_occupancy_map(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per camera and tile position: tiles, mean predicted class and share of occupied tiles."""
    forest = load_forest(tables.forest_nodes(spark, folder), model)
    p = _tile_predictions(spark, folder, forest).filter(F.col("camera_id").isNotNull())
    t = p.select("camera_id", F.posexplode("preds").alias("tile_idx", "p"))
    return t.groupBy("camera_id", F.col("tile_idx").cast("int").alias("tile_idx")).agg(
        F.count(F.lit(1)).alias("tiles"),
        F.avg("p.label_index").alias("avg_class"),
        F.avg((F.col("p.label_index") >= 1).cast("double")).alias("occupied_share"),
    )


def low_confidence_tiles(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL, below: float = 0.5) -> DataFrame:
    """Tiles whose highest class probability is below ``below``, for human review."""
    forest = load_forest(tables.forest_nodes(spark, folder), model)
    p = _tile_predictions(spark, folder, forest)
    t = p.select(*POSITION, "camera_id", "ts_ms", F.posexplode("preds").alias("tile_idx", "p"))
    probs = F.array_sort(F.col("p.probabilities"))
    top = F.element_at(probs, -1)
    second = F.element_at(probs, -2)
    return t.select(
        *POSITION,
        F.col("tile_idx").cast("int").alias("tile_idx"),
        "camera_id",
        "ts_ms",
        F.col("p.label_index").alias("label_index"),
        top.alias("top_prob"),
        (top - second).alias("margin"),
    ).filter(F.col("top_prob") < below)


def model_agreement(spark: SparkSession, folder: str, model_a: str = "tiles-2024-02", model_b: str = "tiles-2024-03") -> DataFrame:
    """Tile agreement and frame-count differences of two models, per camera."""
    nodes = tables.forest_nodes(spark, folder)
    fa, fb = load_forest(nodes, model_a), load_forest(nodes, model_b)
    f = _features(spark, folder, fa.n_features)
    pairs = F.arrays_zip(fa.label_indexes(F.col("tiles")).alias("a"), fb.label_indexes(F.col("tiles")).alias("b"))
    per = f.select(*POSITION, "camera_id", pairs.alias("ab"))
    per = per.select(
        *POSITION,
        "camera_id",
        F.size("ab").alias("tiles"),
        F.aggregate("ab", F.lit(0).cast("long"), lambda acc, x: acc + F.when(x["a"] == x["b"], 1).otherwise(0)).alias("agree"),
        F.aggregate("ab", F.lit(0).cast("long"), lambda acc, x: acc + x["a"]).alias("count_a"),
        F.aggregate("ab", F.lit(0).cast("long"), lambda acc, x: acc + x["b"]).alias("count_b"),
    )
    per = frames.unique_records(per).filter(F.col("tiles") >= 0)
    return per.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("tiles").cast("long").alias("tiles"),
        F.sum("agree").cast("long").alias("tiles_agree"),
        F.count(F.when(F.col("count_a") == F.col("count_b"), 1)).alias("counts_equal"),
        F.avg(F.abs(F.col("count_a") - F.col("count_b"))).alias("mean_abs_diff"),
    )


def feature_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature position: tiles, mean, population std, min and max over all countable frames.

    Copies of a record must count once, so the records are de-duplicated before
    decoding (a shuffle of the compressed payloads, not of the much larger
    decoded features). Each task sums up its tiles as vectors.
    """
    f = frames.frame_features(unique_frame_records(spark, folder))
    tiles = f.select(F.explode("tiles").alias("t")).select(array_to_vector(F.col("t").cast("array<double>")).alias("v"))
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("v"))
    # Grouped by a constant, so that no tiles give no rows.
    s = tiles.groupBy(F.lit(0).alias("all")).agg(summary.alias("s")).select(
        F.col("s.count").alias("n"), *(vector_to_array(f"s.{m}").alias(m) for m in ("mean", "variance", "min", "max"))
    )
    x = s.select("n", F.posexplode(F.arrays_zip("mean", "variance", "min", "max")).alias("feature_idx", "v"))
    return x.select(
        F.col("feature_idx").cast("int").alias("feature_idx"),
        "n",
        "v.mean",
        F.sqrt(F.col("v.variance") * (F.col("n") - 1) / F.col("n")).alias("std"),
        "v.min",
        "v.max",
    )


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated human labels per annotated tile."""
    return labels.label_agreement(tables.tile_labels(spark, folder))


def tile_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where human labels are too thin to train on: annotated tiles per camera, position and class."""
    return labels.label_coverage(tables.tile_labels(spark, folder), tables.archive_files(spark, folder))


def tiles_to_label_next(spark: SparkSession, folder: str) -> DataFrame:
    """The next hundred archive tiles for people to label: those least like anything labelled so far."""
    labelled = labels.label_agreement(tables.tile_labels(spark, folder))
    return label_queue.tiles_to_label(labels.file_tiles(tables.archive_files(spark, folder)), labelled)


def weighted_tile_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One label per annotated tile, with votes weighed by each annotator's estimated reliability."""
    session.work_dir(spark)
    return labels.weighted_labels(tables.tile_labels(spark, folder))


def evaluate_tile_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of each stored model against the human majority labels."""
    nodes = tables.forest_nodes(spark, folder)
    tiles = labels.labelled_tiles(tables.tile_labels(spark, folder), tables.archive_files(spark, folder))
    parts = []
    for name in model_names(nodes):
        forest = load_forest(nodes, name)
        parts.append(
            tiles.select(
                F.lit(name).alias("model"),
                F.col("label").cast("int").alias("true_class"),
                forest.label_index(F.col("features")).cast("int").alias("predicted_class"),
            )
        )
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("model", "true_class", "predicted_class").agg(F.count(F.lit(1)).alias("tiles"))


def _split_tiles(spark: SparkSession, folder: str) -> DataFrame:
    tiles = labels.labelled_tiles(tables.tile_labels(spark, folder), tables.archive_files(spark, folder))
    return tiles.withColumn("split", F.when(labels.held_out(), F.lit("test")).otherwise(F.lit("train")))


def train_classifier(spark: SparkSession, folder: str, out_dir: str, num_trees: int = 30, max_depth: int = 6) -> tuple[Forest, DataFrame, str]:
    """Train on the training split, export the node table and load it back as a :class:`Forest`.

    Returns the forest, the labelled tiles (cut from lineage in ``out_dir``)
    and the path of the written node table.
    """
    tiles_path = f"{out_dir}/labelled_tiles"
    _split_tiles(spark, folder).write.mode("overwrite").parquet(tiles_path)
    tiles = spark.read.parquet(tiles_path)
    model = training.train_forest(tiles.filter(F.col("split") == "train"), num_trees, max_depth)
    nodes_path = f"{out_dir}/forest_nodes"
    training.export_nodes(spark, model, f"{out_dir}/mllib_model", TRAINED_MODEL).write.mode("overwrite").parquet(nodes_path)
    forest = load_forest(spark.read.parquet(nodes_path), TRAINED_MODEL)
    return forest, tiles, nodes_path


def train_tile_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forest on labelled archive tiles, save it as node rows, report accuracy per split."""
    forest, tiles, _ = train_classifier(spark, folder, session.run_dir(spark, "train_tile_classifier"))
    pred = tiles.withColumn("predicted", forest.label_index(F.col("features")))
    acc = pred.groupBy("split").agg(training.accuracy(pred).alias("accuracy"))
    return training.majority_share(tiles).join(acc, "split").select("split", "tiles", "majority_share", "accuracy")


def tune_tile_classifier(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Cross-validated accuracy over forest size and depth, folds split by file.

    Every fold gets whole files, as evenly as can be. With fewer files than folds, each file
    is a fold; with less than two, nothing can be validated: accuracies are null and the
    smallest forest is chosen.
    """
    tiles = _split_tiles(spark, folder).filter(F.col("split") == "train")
    out = session.run_dir(spark, "tune_tile_classifier")
    tiles.write.parquet(f"{out}/tiles")
    stored = spark.read.parquet(f"{out}/tiles")
    stored.join(training.deal_folds(stored, folds), "path").write.parquet(f"{out}/folds")
    dealt = spark.read.parquet(f"{out}/folds")
    results = training.cross_validate(dealt, folds=dealt.select("fold").distinct().count())
    best = min(results, key=lambda r: (-(r[2] or 0), r[0], r[1]))
    rows = [(t, d, acc, (t, d) == best[:2]) for t, d, acc in results]
    return spark.createDataFrame(rows, "trees int, max_depth int, mean_accuracy double, chosen boolean")


def counts_with_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle counts of every frame, classified by a newly trained forest."""
    forest, _, _ = train_classifier(spark, folder, session.run_dir(spark, "counts_with_trained_model"))
    return count_vehicles(spark, folder, forest=forest)
