"""Which tiles people should label next: those least like anything labelled so far.

Tiles are picked one after another, each the farthest from all that is labelled or picked
already. A pick can only lower the distances of the others. So the farthest few candidates
are fetched and picked from until another tile could be farther than the best of them; only
then are the distances of all tiles brought up to date. Few passes over the tiles give
exactly the picks that one pass for each pick would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecount import session

KNOWN_BLOCK = 20_000  # known tiles that are compared with all candidates in one pass
FETCHED = 1_000  # farthest candidates that picks are made from before the next pass
TILE = "path string, tile_idx int, features array<double>, novelty double"


def nearest(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Distance of each vector to the nearest known one; exactly 0 for a copy of it."""
    if not len(known):
        return np.full(len(vectors), np.inf)
    middle = known.mean(axis=0)
    a, b = vectors - middle, known - middle
    near = np.argmin((b * b).sum(axis=1) - 2 * a @ b.T, axis=1)
    return np.sqrt(((vectors - known[near]) ** 2).sum(axis=1))


def _lower_novelty(tiles: DataFrame, known: np.ndarray) -> DataFrame:
    """Tiles with their distance to the nearest of some more known tiles, where it is lower than before."""
    shared = tiles.sparkSession.sparkContext.broadcast(known)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                vectors = np.array(part.column("features").to_pylist())
                novelty = np.minimum(part.column("novelty").to_numpy(), nearest(vectors, shared.value))
                yield part.set_column(3, "novelty", pa.array(novelty))

    return tiles.select("path", "tile_idx", "features", "novelty").mapInArrow(compare, TILE)


def _blocks(labelled: DataFrame) -> Iterator[np.ndarray]:
    block = []
    for row in labelled.select("features").toLocalIterator():
        block.append(row["features"])
        if len(block) == KNOWN_BLOCK:
            yield np.array(block)
            block = []
    if block:
        yield np.array(block)


def tiles_to_label(tiles: DataFrame, labelled: DataFrame, picks: int = 100, fetched: int = FETCHED) -> DataFrame:
    """Up to ``picks`` tiles to label: ``rank, path, tile_idx, novelty``, in order of picking.

    ``tiles`` has ``path, tile_idx, features``; those whose path and index are in ``labelled``
    are known already. ``novelty`` is the distance to the nearest known or picked tile when
    the tile was picked; ties go to the smaller path and index. Copies of known tiles are
    never picked. If nothing is known, the first tile in order is picked, with null novelty.
    """
    spark = tiles.sparkSession
    out = session.run_dir(spark, "tiles_to_label")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    session.ship_package(spark)
    marks = labelled.select("path", F.col("tile_idx").cast("int").alias("tile_idx"), F.lit(True).alias("known")).distinct()
    tiles = tiles.select("path", F.col("tile_idx").cast("int").alias("tile_idx"), "features")
    everything = stored(tiles.join(marks, ["path", "tile_idx"], "left"), "tiles")
    left = everything.filter("known is null").select("path", "tile_idx", "features", F.lit(float("inf")).alias("novelty"))
    step = 0
    for block in _blocks(everything.filter("known")):
        left = stored(_lower_novelty(left, block), f"distances-{step}")
        step += 1

    chosen: list[tuple] = []
    while len(chosen) < picks:
        rows = left.filter("novelty > 0").orderBy(F.desc("novelty"), "path", "tile_idx").limit(fetched).collect()
        if not rows:
            break
        # A tile that was not fetched is at most this novel, and comes later among equals.
        unseen = (-rows[-1]["novelty"], rows[-1]["path"], rows[-1]["tile_idx"]) if len(rows) == fetched else (0.0,)
        vectors, novelty = np.array([r["features"] for r in rows]), np.array([r["novelty"] for r in rows])
        new = []
        while len(chosen) < picks:
            best = min(range(len(rows)), key=lambda i: (-novelty[i], rows[i]["path"], rows[i]["tile_idx"]))
            if novelty[best] <= 0 or (-novelty[best], rows[best]["path"], rows[best]["tile_idx"]) > unseen:
                break
            far = float(novelty[best])
            chosen.append((len(chosen) + 1, rows[best]["path"], rows[best]["tile_idx"], far if np.isfinite(far) else None))
            new.append(vectors[best])
            novelty = np.minimum(novelty, nearest(vectors, vectors[best:best + 1]))
            if not np.isfinite(far):
                break  # the first known tile: all distances are new
        if len(chosen) < picks:
            left = stored(_lower_novelty(left, np.array(new)), f"distances-{step}")
            step += 1
    return stored(spark.createDataFrame(chosen, "rank int, path string, tile_idx int, novelty double"), "batch")
