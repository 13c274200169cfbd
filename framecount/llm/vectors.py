"""Near-duplicate embeddings by an exact range join on their angle.

Pivots divide the unit sphere into cells, each vector's home being the cell of its
nearest pivot. A cell's vectors are packed into blocks that know their centre and how far
they reach from it. By the triangle inequality, two blocks can only have links if their
centres are no further apart than both reaches and the link angle; all such pairs of
blocks are compared. They are read from the stored blocks for that, so that each vector is
stored and shuffled a fixed number of times, however many others it is compared with.
Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from framecount.llm import graph, linking, shared
from framecount.session import ship_package

BLOCK = 8192
CELL = 8192  # vectors to a cell, on average, while the pivots last
MOST_PIVOTS = 1024  # they are broadcast
TILE = 512  # compared at once, as its results fit a processor's cache


def _units(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(float)
    matrix /= np.abs(matrix).max(1, keepdims=True)  # squares of very large or small components stay in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _heads(units: np.ndarray) -> np.ndarray:
    """The first components and the length of the rest: products of these are never less than the cosine."""
    first = -(-3 * units.shape[1] // 8)
    return np.column_stack([units[:, :first], np.linalg.norm(units[:, first:], axis=1)]).astype("f4")


def _tiles(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The parts of two blocks that may have links, with where the cosine is at least ``least``."""
    left_heads, right_heads = _heads(left), _heads(right)
    for i in range(0, len(left), TILE):
        for j in range(0, len(right), TILE):
            rows, columns = slice(i, i + TILE), slice(j, j + TILE)
            linked = left_heads[rows] @ right_heads[columns].T >= least - 1e-5
            n = np.count_nonzero(linked)
            if n > linked.size // 50:
                linked = left[rows] @ right[columns].T >= least
            elif n:
                a, b = np.nonzero(linked)
                linked[a, b] = np.einsum("ij,ij->i", left[rows][a], right[columns][b]) >= least
            if n:
                yield rows, columns, linked


def link(spark: SparkSession, vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between vectors with a cosine of at least ``least`` (over 0).

    ``vectors`` has ``vec_id`` and ``embedding``. Returns for every row ``vec_id``,
    ``n_links`` (other vectors linked to it, copies included), ``component_id`` (smallest
    id it reaches by links) and ``kept`` (it has that id). Vectors that are null, empty,
    zero or hold a null or non-finite component link with nothing, and neither do vectors
    of different length or rows without an id. An id that stands for several
    different vectors gets one result for each of its rows, with the links of one vector.
    """
    ship_package(spark)
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType())
    kind = "f4" if single else "f8"  # single precision is kept as it is, at half the size
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    groups = usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    different = shared.stored(groups, "vector_links")
    sizes = {r[0]: r[1] for r in different.groupBy(F.size("v")).count().collect()}
    pivots = {}
    for length, n in sizes.items():
        chosen = different.filter(F.size("v") == length).orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, math.ceil(n / CELL)))
        pivots[length] = _units(np.array([r["v"] for r in chosen.select("v").collect()]))
    all_pivots = spark.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, lengths = batch["v"].flatten().to_numpy(), batch["v"].value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                found = values[starts[rows][:, None] + np.arange(length)]
                home = (_units(found) @ all_pivots.value[length].T).argmax(1)
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(at),
                        batch["copies"].take(at),
                        pa.array(np.full(len(rows), length), pa.int32()),
                        pa.array(home, pa.int32()),
                        pa.array([v.tobytes() for v in found], pa.binary()),
                    ],
                    ["id", "copies", "length", "cell", "v"],
                )

    placed = different.mapInArrow(place, "id long, copies long, length int, cell int, v binary")
    parts = placed.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    placed = placed.join(F.broadcast(parts), ["length", "cell"], "left").withColumn("part", part).drop("parts")

    def pack(block: pa.Table) -> pa.Table:
        found = b"".join(block["v"].to_pylist())
        units = _units(np.frombuffer(found, kind).reshape(block.num_rows, -1))
        centre = units.sum(0)
        centre = _units(centre[None])[0] if centre.any() else units[0]
        reach = math.acos(np.clip((units @ centre).min(), -1, 1))
        ids, copies = (block[c].to_numpy().tobytes() for c in ("id", "copies"))
        columns = {"ids": [ids], "copies": [copies], "vectors": [found], "centre": [centre.tolist()], "reach": [reach]}
        return pa.table(columns)

    packed = placed.groupBy("length", "cell", "part").applyInArrow(
        pack, "ids binary, copies binary, vectors binary, centre array<double>, reach double"
    )
    blocks = shared.stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector_links")
    left, right = (blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in ("left", "right"))
    # Null, and so no pair, for vectors of different length.
    cosine = F.aggregate(F.zip_with("left_centre", "right_centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.when(cosine > 1, 1.0).otherwise(cosine)))
    near = cosine.isNotNull() & (apart <= F.col("left_reach") + F.col("right_reach") + math.acos(min(1.0, least)) + 1e-6)
    pairs = left.join(right, (F.col("left_block") <= F.col("right_block")) & near)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (a, a_copies, a_units), (b, b_copies, b_units) = (
                    (
                        ids := np.frombuffer(batch[f"{side}_ids"][row].as_buffer(), np.int64),
                        np.frombuffer(batch[f"{side}_copies"][row].as_buffer(), np.int64),
                        _units(np.frombuffer(batch[f"{side}_vectors"][row].as_buffer(), kind).reshape(len(ids), -1)),
                    )
                    for side in ("left", "right")
                )
                linked = np.zeros((len(a), len(b)), bool)
                a_links, b_links = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                for i, j, found in _tiles(a_units, b_units, least):
                    linked[i, j] = found & (a[i][:, None] != b[j])
                    a_links[i] += linked[i, j] @ b_copies[j]
                    b_links[j] += a_copies[i] @ linked[i, j]
                i, j = np.flatnonzero(a_links), np.flatnonzero(b_links)
                if len(i):
                    roots = np.concatenate(linking.block_roots(linked[np.ix_(i, j)]))
                    if batch["left_block"][row] == batch["right_block"][row]:
                        b_links[:] = 0  # counted on the left
                    found = [np.concatenate([a[i], b[j]]), a[i][roots], np.concatenate([a_links[i], b_links[j]])]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b", "n"])

    columns = [f"{side}_{c}" for side in ("left", "right") for c in ("block", "ids", "copies", "vectors")]
    links = shared.stored(pairs.select(columns).mapInArrow(compare, "a long, b long, n long"), "vector_links")
    roots = graph.components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    same = [F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("k")]  # 128 bits stand for a vector here, which then need not move
    repeated = different.filter("copies > 1").select("id", "copies", *same)
    copied = repeated.join(usable.select("vec_id", *same), ["h", "k"]).groupBy("vec_id").agg(F.min("id").alias("id"), F.max("copies").alias("copies"))
    first = F.coalesce("id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(copied, "vec_id", "left")
        .select("vec_id", first.alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
        .join(counts, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vec_id",
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
            F.coalesce(F.col("vec_id") == F.coalesce("root", "id"), F.lit(True)).alias("kept"),
        )
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return link(spark, shared.table(spark, folder, "embeddings"))
