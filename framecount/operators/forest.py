"""Random-forest tile classifier stored as a node table.

A model is the set of ``forest_nodes`` rows with one ``model`` name:
``(tree_id, node_id, feature_idx, threshold, left_id, right_id, probabilities)``.
Scoring follows the table's semantics: start at node 0 of every tree, go to
``left_id`` when ``features[feature_idx] <= threshold`` and to ``right_id``
otherwise, average the leaf class shares over the trees, and pick the class with
the highest mean, ties going to the lowest class index. Classes keep their
stored order ("0", "1", "2" cars); they are never re-ordered by frequency.

The model is a dimension: :func:`load_forest` reads and checks it once and lays
it out as flat arrays in one file, which Spark ships to every executor. Scoring is
then a function call in the stage that computes the features, with no join and no
Python, for a model of any size; each executor holds it once (about 44 bytes a node).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.functions.udfs import register_image_functions

DEFAULT_MODEL = "tiles-2024-02"
CLASS_NAMES = ["0", "1", "2"]
MODEL_INPUT_WIDTH = 96


@dataclass(frozen=True)
class Forest:
    """A loaded model: its file on the executors, class names and input width."""

    name: str
    file: str
    n_nodes: int
    classes: list[str] = field(default_factory=lambda: list(CLASS_NAMES))
    n_features: int = MODEL_INPUT_WIDTH

    def class_shares(self, tiles: Column) -> Column:
        """Per feature vector of ``tiles``, the mean over trees of the reached leaves' class shares."""
        return F.call_function("fc_class_shares", tiles, F.lit(self.file))

    @staticmethod
    def argmax(probs: Column) -> Column:
        """Index of the largest value of an array, ties to the lowest index."""
        return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")

    def predict_tiles(self, tiles: Column) -> Column:
        """One ``struct<label, label_index, probabilities, categories>`` per feature vector of ``tiles``."""
        names = F.array(*[F.lit(c) for c in self.classes])
        return F.transform(
            self.class_shares(tiles),
            lambda p: F.struct(
                F.element_at(names, self.argmax(p) + 1).alias("label"),
                self.argmax(p).alias("label_index"),
                p.alias("probabilities"),
                names.alias("categories"),
            ),
        )

    def label_indexes(self, tiles: Column) -> Column:
        """The predicted class index of every feature vector of ``tiles``."""
        return F.transform(self.class_shares(tiles), lambda p: self.argmax(p))

    def predict(self, feats: Column) -> Column:
        """``struct<label, label_index, probabilities, categories>`` for one feature vector."""
        return self.predict_tiles(F.array(feats))[0]

    def label_index(self, feats: Column) -> Column:
        return self.label_indexes(F.array(feats))[0]


def model_nodes(nodes: DataFrame, model: str) -> DataFrame:
    """The node rows of one model, stored copies removed."""
    return nodes.filter(F.col("model") == model).dropDuplicates(["model", "tree_id", "node_id"])


def model_names(nodes: DataFrame) -> list[str]:
    """Names of the models in a node table (a handful of rows)."""
    return sorted(r["model"] for r in nodes.select("model").distinct().collect())


def load_forest(nodes: DataFrame, model: str = DEFAULT_MODEL, n_features: int = MODEL_INPUT_WIDTH) -> Forest:
    """Check one model of a node table and ship it to the executors.

    Raises ``ValueError`` when the model has no nodes, a tree lacks node 0, a split
    names no feature below ``n_features``, no threshold or a missing child, the
    nodes form a cycle, or a leaf has not one share per class.
    """
    rows = (
        model_nodes(nodes, model)
        .select("tree_id", "node_id", "feature_idx", "threshold", "left_id", "right_id", "probabilities")
        .toArrow()
        .sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
    )
    n = rows.num_rows
    if not n:
        raise ValueError(f"model {model!r} has no nodes")

    def ints(name: str) -> np.ndarray:
        return rows[name].fill_null(-1).to_numpy().astype(np.int64)

    tree, node, feature = ints("tree_id"), ints("node_id"), ints("feature_idx")
    is_leaf = rows["feature_idx"].is_null().to_numpy()
    flat = np.zeros(
        n, [("feature", ">i4"), ("threshold", ">f8"), ("left", ">i4"), ("right", ">i4"), ("shares", ">f8", len(CLASS_NAMES))]
    )
    first = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
    roots = np.flatnonzero(node == 0)
    if len(roots) != len(first):
        raise ValueError(f"model {model!r} has a tree without node 0")

    splits = np.flatnonzero(~is_leaf)
    if ((feature[splits] < 0) | (feature[splits] >= n_features)).any():
        raise ValueError(f"model {model!r} has a split feature outside 0..{n_features - 1}")
    if rows["threshold"].is_null().to_numpy()[splits].any():
        raise ValueError(f"model {model!r} has a split without threshold")
    flat["feature"] = np.where(is_leaf, -1, feature)
    flat["threshold"] = rows["threshold"].fill_null(0.0).to_numpy()

    # Nodes are sorted by tree and id, so a child's row is found by binary search.
    tree_start = np.repeat(first, np.diff(np.r_[first, n]))
    width = int(node.max()) + 1
    position = tree_start * width + node
    for side in ("left", "right"):
        child = ints(f"{side}_id")[splits]
        at = np.searchsorted(position, tree_start[splits] * width + child)
        found = (child >= 0) & (child < width) & (at < n)
        found &= position[np.minimum(at, n - 1)] == tree_start[splits] * width + child
        if not found.all():
            raise ValueError(f"model {model!r} has a split whose {side} child does not exist")
        flat[side][splits] = at
    _refuse_cycles(model, flat, roots)

    leaves = rows["probabilities"].filter(rows["feature_idx"].is_null()).combine_chunks()
    sizes = leaves.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    if (sizes != len(CLASS_NAMES)).any() or leaves.flatten().null_count:
        raise ValueError(f"model {model!r} has a leaf without {len(CLASS_NAMES)} shares")
    flat["shares"][is_leaf] = leaves.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(CLASS_NAMES))

    header = np.r_[len(roots), n, len(CLASS_NAMES), roots].astype(">i4")
    return Forest(model, _ship(nodes.sparkSession, header, flat), n, n_features=n_features)


def _refuse_cycles(model: str, flat: np.ndarray, roots: np.ndarray) -> None:
    """Walk all trees level by level; more visits than nodes mean a node is reached twice."""
    visits, level = 0, roots
    while len(level):
        visits += len(level)
        if visits > len(flat):
            raise ValueError(f"model {model!r} reaches a node twice")
        level = level[flat["feature"][level] >= 0]
        level = np.r_[flat["left"][level], flat["right"][level]].astype(np.int64)


def _ship(spark: SparkSession, header: np.ndarray, flat: np.ndarray) -> str:
    """Hand the model to Spark's file distribution, once per content; returns the name executors know it by."""
    register_image_functions(spark)
    digest = hashlib.sha256(header.tobytes())
    digest.update(flat.tobytes())
    name = f"tree-model-{digest.hexdigest()[:24]}.bin"
    context = spark.sparkContext
    if not any(path.endswith(f"/{name}") for path in context.listFiles):
        path = os.path.join(tempfile.mkdtemp(prefix="framecount-model-"), name)
        with open(path, "wb") as out:
            out.write(header.tobytes())
            flat.tofile(out)
        context.addFile(path)
    return name


def classify_features(df: DataFrame, forest: Forest, features: str = "features") -> DataFrame:
    """Add ``prediction`` (label, label_index, probabilities, categories) to rows of tile features."""
    return df.withColumn("prediction", forest.predict(F.col(features)))


def check_forest(nodes: DataFrame, n_features: int = MODEL_INPUT_WIDTH, n_classes: int = len(CLASS_NAMES)) -> DataFrame:
    """Structure report per model: trees, nodes, leaves, depth, largest split feature and validity.

    A model is valid when every tree has node 0; each split names a feature in
    ``0..n_features-1``, a threshold and two children that are other nodes of the
    tree; every node is reached from node 0 exactly once; and every leaf holds
    ``n_classes`` shares in ``[0, 1]`` summing to 1 within 1e-9.

    Reachability is a breadth-first walk written as one join per tree level,
    so it runs distributed however large the node table is; the walk stops
    when a level is empty, or after as many levels as the largest tree has
    nodes (which only a cycle can reach).
    """
    n = nodes.dropDuplicates(["model", "tree_id", "node_id"])
    split = F.col("feature_idx").isNotNull()
    ids = n.select("model", "tree_id", F.col("node_id").alias("child"))
    edges = n.filter(split).select(
        "model", "tree_id", F.col("node_id").alias("parent"),
        F.explode(F.array("left_id", "right_id")).alias("child"),
    )
    known = edges.join(ids, ["model", "tree_id", "child"], "left_semi")
    limit = n.groupBy("model", "tree_id").count().agg(F.max("count")).first()[0] or 0
    frontier = n.filter(F.col("node_id") == 0).select("model", "tree_id", "node_id", F.lit(0).alias("depth"))
    visits = frontier
    level = 0
    while level <= limit:
        nxt = (
            frontier.join(known, (frontier["model"] == known["model"]) & (frontier["tree_id"] == known["tree_id"])
                          & (frontier["node_id"] == known["parent"]))
            .select(frontier["model"], frontier["tree_id"], known["child"].alias("node_id"),
                    (frontier["depth"] + 1).alias("depth"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        visits = visits.unionByName(nxt)
        frontier = nxt
        level += 1
    visits = visits.checkpoint()
    reached = visits.groupBy("model", "tree_id", "node_id").agg(
        F.count(F.lit(1)).alias("times"), F.max("depth").alias("depth")
    )
    total = F.aggregate(F.col("probabilities"), F.lit(0.0), lambda a, x: a + x)
    leaf_ok = (
        (F.size("probabilities") == n_classes)
        & F.forall("probabilities", lambda p: (p >= 0) & (p <= 1))
        & (F.abs(total - F.lit(1.0)) <= F.lit(1e-9))
    )
    child_ok = edges.join(ids, ["model", "tree_id", "child"], "left").groupBy("model", "tree_id", "parent").agg(
        F.min(F.when(F.col("child").isNotNull() & (F.col("child") != F.col("parent")), 1).otherwise(0)).alias("c_ok")
    )
    known_children = known.groupBy("model", "tree_id", "parent").agg(F.count(F.lit(1)).alias("n_known"))
    node_ok = (
        n.join(reached, ["model", "tree_id", "node_id"], "left")
        .join(known_children.withColumnRenamed("parent", "node_id"), ["model", "tree_id", "node_id"], "left")
        .join(child_ok.withColumnRenamed("parent", "node_id"), ["model", "tree_id", "node_id"], "left")
        .withColumn(
            "ok",
            F.coalesce(F.col("times") == 1, F.lit(False))
            & F.when(
                split,
                (F.col("feature_idx") >= 0) & (F.col("feature_idx") < n_features) & F.col("threshold").isNotNull()
                & F.col("left_id").isNotNull() & F.col("right_id").isNotNull()
                & F.coalesce(F.col("n_known") == 2, F.lit(False)) & F.coalesce(F.col("c_ok") == 1, F.lit(False)),
            ).otherwise(F.coalesce(leaf_ok, F.lit(False))),
        )
    )
    roots = n.filter(F.col("node_id") == 0).select("model", "tree_id").distinct().withColumn("has_root", F.lit(True))
    trees = n.select("model", "tree_id").distinct().join(roots, ["model", "tree_id"], "left")
    tree_ok = trees.groupBy("model").agg(F.min(F.coalesce(F.col("has_root"), F.lit(False)).cast("int")).alias("roots_ok"))
    per_model = node_ok.groupBy("model").agg(
        F.countDistinct("tree_id").alias("trees"),
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(~split, 1)).alias("leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.max("feature_idx").cast("int").alias("max_feature_idx"),
        F.min(F.col("ok").cast("int")).alias("nodes_ok"),
    )
    return per_model.join(tree_ok, "model").select(
        "model", "trees", "nodes", "leaves", "max_depth", "max_feature_idx",
        ((F.col("nodes_ok") == 1) & (F.col("roots_ok") == 1)).alias("valid"),
    )
