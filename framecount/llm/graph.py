"""Connected components of a graph given as links, by Spark joins.

Each round links every node's neighbours to the smallest node around it, first those
above the node, then those below, until every node hangs on the smallest of its
component. The number of rounds grows with the logarithm of the component's size, and a
round's links are never more than those before it. Every step is stored, so a lost
executor costs one step at most, and both sides of a join are plain tables, which lets
Spark split a node with very many links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecount.llm import shared


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` (its component's smallest node) of every node in a link but the roots themselves.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Links to itself or to null count for nothing.
    """
    pairs = links.dropna().select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    now = shared.stored(pairs.filter("node <> root").distinct(), "components")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = shared.stored(both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "components")
        above = both.join(least, "node").filter(F.col("root") > F.col("node"))
        above = shared.stored(above.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(), "components")
        below = above.join(shared.stored(above.groupBy("node").agg(F.min("root").alias("least")), "components"), "node")
        moved = below.select("node", F.col("least").alias("root")).unionByName(
            below.select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        now = shared.stored(moved.filter("node <> root").distinct(), "components")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state
