"""Tree-model scoring and the model structure check."""

import os

import pytest
from pyspark.sql import functions as F

from framecount.operators.forest import check_forest, load_forest

from pngkit import forest_label

NODE_SCHEMA = (
    "model string, tree_id int, node_id int, feature_idx int, threshold double, "
    "left_id int, right_id int, probabilities array<double>"
)

# Three one-split trees whose leaves are in eighths, so sums are exact and ties occur.
SMALL_FOREST = [
    ("m", 0, 0, 0, 0.5, 1, 2, None),
    ("m", 0, 1, None, None, None, None, [6 / 8, 1 / 8, 1 / 8]),
    ("m", 0, 2, None, None, None, None, [1 / 8, 4 / 8, 3 / 8]),
    ("m", 1, 0, 1, 0.5, 1, 2, None),
    ("m", 1, 1, None, None, None, None, [4 / 8, 3 / 8, 1 / 8]),
    ("m", 1, 2, None, None, None, None, [1 / 8, 2 / 8, 5 / 8]),
    ("m", 2, 0, 2, 0.5, 1, 2, None),
    ("m", 2, 1, None, None, None, None, [3 / 8, 4 / 8, 1 / 8]),
    ("m", 2, 2, None, None, None, None, [2 / 8, 3 / 8, 3 / 8]),
]


def _trees(rows):
    trees = {}
    for m, t, n, f, th, l, r, p in rows:
        trees.setdefault(t, {})[n] = {"feature_idx": f, "threshold": th, "left_id": l, "right_id": r, "probabilities": p}
    return trees


def test_predictions_match_plain_tree_walk(spark):
    nodes = spark.createDataFrame(SMALL_FOREST, NODE_SCHEMA)
    forest = load_forest(nodes, "m", n_features=3)
    vecs = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], "id int, f array<double>")
    got = df.select("id", forest.predict(F.col("f")).alias("p")).orderBy("id").collect()
    trees = _trees(SMALL_FOREST)
    for row, v in zip(got, vecs):
        assert row["p"]["label_index"] == forest_label(trees, v)
        assert row["p"]["label"] == str(row["p"]["label_index"])
        assert abs(sum(row["p"]["probabilities"]) - 1.0) < 1e-12
        assert row["p"]["categories"] == ["0", "1", "2"]
    # All features high: shares (1+1+2, 4+2+3, 3+5+3)/8 -> class 2; all low: (6+4+3) -> class 0.
    assert got[0]["p"]["label_index"] == 0 and got[-1]["p"]["label_index"] == 2


def test_ties_go_to_lowest_class(spark):
    rows = [("t", 0, 0, None, None, None, None, [0.4, 0.4, 0.2])]
    forest = load_forest(spark.createDataFrame(rows, NODE_SCHEMA), "t", n_features=1)
    df = spark.createDataFrame([([0.0],)], "f array<double>")
    assert df.select(forest.label_index(F.col("f"))).first()[0] == 0


def test_check_forest_flags_broken_models(spark):
    broken = [
        ("cycle", 0, 0, 0, 0.5, 1, 2, None),
        ("cycle", 0, 1, 0, 0.5, 0, 2, None),
        ("cycle", 0, 2, None, None, None, None, [1.0, 0.0, 0.0]),
        ("badleaf", 0, 0, None, None, None, None, [0.5, 0.4, 0.2]),
        ("nochild", 0, 0, 0, 0.5, 1, 9, None),
        ("nochild", 0, 1, None, None, None, None, [1.0, 0.0, 0.0]),
        ("wide", 0, 0, 96, 0.5, 1, 2, None),
        ("wide", 0, 1, None, None, None, None, [1.0, 0.0, 0.0]),
        ("wide", 0, 2, None, None, None, None, [0.0, 1.0, 0.0]),
    ]
    nodes = spark.createDataFrame(SMALL_FOREST + broken, NODE_SCHEMA)
    res = {r["model"]: r for r in check_forest(nodes).collect()}
    assert res["m"]["valid"] and res["m"]["max_depth"] == 1 and res["m"]["trees"] == 3 and res["m"]["leaves"] == 6
    for name in ("cycle", "badleaf", "nochild", "wide"):
        assert not res[name]["valid"], name


def test_stored_models(spark, data_root):
    good = spark.read.parquet(os.path.join(data_root, "sf0.01", "forest_nodes.parquet"))
    assert all(r["valid"] for r in check_forest(good).collect())
    damaged = spark.read.parquet(os.path.join(data_root, "odd", "forest_nodes.parquet"))
    res = {r["model"]: r["valid"] for r in check_forest(damaged).collect()}
    assert res["tiles-2024-02"] is False
    with pytest.raises(ValueError):
        load_forest(damaged, "tiles-2024-02")


@pytest.mark.parametrize(
    "nodes",
    [
        [(0, 0, 0.5, 1, 9, None), (1, None, None, None, None, [1.0, 0.0, 0.0])],
        [(0, 0, 0.5, 1, 1, None), (1, 0, 0.5, 0, 0, None)],
        [(0, 0, None, 1, 1, None), (1, None, None, None, None, [1.0, 0.0, 0.0])],
        [(0, None, None, None, None, [1.0, 0.0])],
        [(0, None, None, None, None, [1.0, None, 0.0])],
        [(1, None, None, None, None, [1.0, 0.0, 0.0])],
    ],
    ids=["missing child", "cycle", "no threshold", "short leaf", "null share", "no root"],
)
def test_damaged_models_are_refused(spark, nodes):
    table = spark.createDataFrame([("m", 0, *n) for n in nodes], NODE_SCHEMA)
    with pytest.raises(ValueError):
        load_forest(table, "m")


def test_model_of_half_a_million_nodes_scores_in_batch_and_stream(spark, scratch):
    """One full tree of depth 18: level k tests feature k, so the path spells the vector's bits."""
    depth = 18
    inner = (1 << depth) - 1
    node = F.col("id")
    leaf = node - inner
    one_hot = F.array(*[(leaf % 3 == c).cast("double") for c in range(3)])
    is_leaf = node >= inner
    nodes = spark.range(2 * inner + 1).select(
        F.lit("deep").alias("model"),
        F.lit(0).alias("tree_id"),
        node.cast("int").alias("node_id"),
        F.when(~is_leaf, F.floor(F.log2(node + 1)).cast("int")).alias("feature_idx"),
        F.when(~is_leaf, F.lit(0.5)).alias("threshold"),
        F.when(~is_leaf, (2 * node + 1).cast("int")).alias("left_id"),
        F.when(~is_leaf, (2 * node + 2).cast("int")).alias("right_id"),
        F.when(is_leaf, one_hot).alias("probabilities"),
    )
    forest = load_forest(nodes, "deep", n_features=depth)
    assert forest.n_nodes == 2 * inner + 1

    codes = [0, 1, 2, 77_777, inner]
    vectors = [(c, [float(c >> (depth - 1 - k) & 1) for k in range(depth)]) for c in codes]
    spark.createDataFrame(vectors, "code int, f array<double>").write.parquet(f"{scratch}/vectors")
    batch = spark.read.parquet(f"{scratch}/vectors")
    stream = spark.readStream.schema(batch.schema).parquet(f"{scratch}/vectors")
    query = (
        stream.select("code", forest.label_index(F.col("f")).alias("label"))
        .writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress")
        .trigger(availableNow=True).start(f"{scratch}/scored")
    )
    query.awaitTermination()
    expected = {c: c % 3 for c in codes}
    assert dict(batch.select("code", forest.label_index(F.col("f"))).collect()) == expected
    assert dict(spark.read.parquet(f"{scratch}/scored").collect()) == expected
