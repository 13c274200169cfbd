"""A trained forest exported to node rows scores exactly like the MLlib model."""

import random

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from framecount.operators import training
from framecount.operators.forest import check_forest, load_forest


def test_exported_nodes_predict_like_mllib(spark, scratch):
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        f = [rnd.random() / 255 for _ in range(96)]
        label = 0 if f[3] < 0.0015 else (1 if f[40] < 0.002 else 2)
        if rnd.random() < 0.1:
            label = rnd.randrange(3)
        rows.append((f, label))
    tiles = spark.createDataFrame(rows, "features array<double>, label int")
    model = training.train_forest(tiles, num_trees=12, max_depth=5)
    nodes = training.export_nodes(spark, model, f"{scratch}/model", "trained")
    assert check_forest(nodes).first()["valid"]
    forest = load_forest(nodes, "trained")
    scored = model.transform(tiles.withColumn("features_v", array_to_vector("features")).withColumnRenamed("features", "f").withColumnRenamed("features_v", "features"))
    ours = scored.select(F.col("prediction").cast("int").alias("mllib"), forest.label_index(F.col("f")).alias("nodes"))
    assert ours.filter(F.col("mllib") != F.col("nodes")).count() == 0
