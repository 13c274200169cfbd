"""Train, tune and export the tile classifier with Spark MLlib.

Training uses ``RandomForestClassifier`` on the gray features of labelled
tiles, with the human majority class as the label (0, 1, 2 in that order, no
re-indexing by frequency). A trained model is exported to the node-table
schema of ``forest_nodes`` from the Parquet node data MLlib writes when it
saves a model, so a newly trained model scores exactly like a stored one.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framecount.operators.forest import CLASS_NAMES


def as_training_rows(tiles: DataFrame, n_classes: int = len(CLASS_NAMES)) -> DataFrame:
    """``features`` as an MLlib vector and ``label`` as a double declared nominal with ``n_classes`` values.

    Declaring the class count keeps every class in the model (and in its leaf
    statistics) even when a training sample happens to lack one.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return tiles.withColumn("features", array_to_vector("features")).withColumn(
        "label", F.col("label").cast("double").alias("label", metadata=meta)
    )


def train_forest(
    tiles: DataFrame, num_trees: int = 30, max_depth: int = 6, seed: int = 7
) -> RandomForestClassificationModel:
    """Fit a random forest on ``(features array<double>, label int)`` rows."""
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt")
    return rf.fit(as_training_rows(tiles))


def export_nodes(spark: SparkSession, model: RandomForestClassificationModel, path: str, name: str) -> DataFrame:
    """Save ``model`` under ``path`` and return its trees as node rows named ``name``.

    MLlib stores one row per node (``treeID``, ``nodeData``) with child ids,
    the split and the class statistics. A node with a split becomes a row with
    ``feature_idx``/``threshold``/children; a leaf gets its class statistics
    normalized to shares.
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    nd = F.col("nodeData")
    leaf = nd["leftChild"] < 0
    stats = nd["impurityStats"]
    total = F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)
    probs = F.transform(stats, lambda x: x / total)
    return data.select(
        F.lit(name).alias("model"),
        F.col("treeID").cast("int").alias("tree_id"),
        nd["id"].cast("int").alias("node_id"),
        F.when(~leaf, nd["split"]["featureIndex"]).cast("int").alias("feature_idx"),
        F.when(~leaf, nd["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(~leaf, nd["leftChild"]).cast("int").alias("left_id"),
        F.when(~leaf, nd["rightChild"]).cast("int").alias("right_id"),
        F.when(leaf, probs).alias("probabilities"),
    )


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "predicted") -> F.Column:
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def majority_share(tiles: DataFrame, label: str = "label") -> DataFrame:
    """Share of the most common label, as one aggregate row per split."""
    per = tiles.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("split").agg(
        F.sum("n").alias("tiles"), (F.max("n") / F.sum("n")).alias("majority_share")
    )


def deal_folds(tiles: DataFrame, folds: int) -> DataFrame:
    """``path`` and ``fold`` of every file: files are dealt round-robin in the order of a hash of their path.

    Each task numbers a range of the hashes; the number of files before its range is added.
    """
    order = [F.xxhash64("path"), F.col("path")]
    files = tiles.select("path").distinct().repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row for each task, not for each file.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = files.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return files.withColumn("_place", place).join(before, "_part").select(
        "path", F.pmod(F.col("_before") + F.col("_place"), F.lit(folds)).cast("int").alias("fold")
    )


def cross_validate(
    tiles: DataFrame,
    trees: tuple[int, ...] = (20, 50),
    depths: tuple[int, ...] = (4, 6),
    folds: int = 3,
    seed: int = 7,
) -> list[tuple[int, int, float | None]]:
    """Mean accuracy per ``(trees, depth)`` over folds given by the ``fold`` column; null with less than two folds."""
    if folds < 2:
        return [(t, d, None) for t in trees for d in depths]
    rf = RandomForestClassifier(seed=seed, featureSubsetStrategy="sqrt")
    grid = ParamGridBuilder().addGrid(rf.numTrees, list(trees)).addGrid(rf.maxDepth, list(depths)).build()
    cv = CrossValidator(
        estimator=rf,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=folds,
        foldCol="fold",
        seed=seed,
    )
    fitted = cv.fit(as_training_rows(tiles))
    out = []
    for pm, metric in zip(grid, fitted.avgMetrics):
        out.append((int(pm[rf.numTrees]), int(pm[rf.maxDepth]), float(metric)))
    return out
