"""Short codes for embeddings: product quantisation whose codebooks come from cover trees.

Vectors are cut into equal parts, and each part is replaced by the number of its nearest
codebook entry. Lloyd's rounds improve the entries. The part vectors of a block of rows
lie in one cover tree for each part position: every node covers a range of them within a
radius, and its children cover it with half of that. When a node's centre is so much
nearer to one entry than to any other that the triangle inequality settles the whole
node, its range is assigned at once and running sums give its total; only nodes in doubt
are opened, and only points in doubt are compared. Trees are built once, where their rows
are, and serve all rounds. All arithmetic is on whole numbers, so every run and every
partitioning gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import shared
from framecount.session import ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256  # steps to a unit
LARGEST = 1 << 24  # whole numbers are held within this, so that squared distances fit in a long
BLOCK = 1 << 20  # components of the vectors that share trees
LEAF = 24  # points of a node that is not divided further
COMMON = 1000  # a label is common if at least one row in so many has it
_NODE = np.dtype([("start", "<i4"), ("end", "<i4"), ("child", "<i4"), ("children", "<i4"), ("radius", "<f8")])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances, one row for each point and one column for each entry."""
    total = np.zeros((len(points), len(entries)), dtype=np.int64)
    for p, e in zip(points.T, entries.T):
        apart = p[:, None] - e
        total += apart * apart
    return total


@dataclass
class CoverTree:
    """``order`` lists the points so that every node is a range of it that starts with the node's centre."""

    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points), dtype=np.int32)
        away = np.sqrt(squared_distances(points, points[:1])[:, 0])  # of each point from its node's centre
        nodes = [(0, len(points), 0, 0, away.max())]
        at = 0
        while at < len(nodes):
            start, end, _, _, radius = nodes[at]
            if end - start > LEAF and radius > 0:
                nodes[at] = (start, end, len(nodes), cls._divide(points, order, away, nodes, start, end, radius / 2), radius)
            at += 1
        return cls(order, np.array(nodes, dtype=_NODE))

    @staticmethod
    def _divide(points, order, away, nodes, start: int, end: int, reach: float) -> int:
        """Give a node children within ``reach`` of their centres, which lie further apart; returns their number."""
        before = len(nodes)
        left, distance = order[start:end].copy(), away[start:end].copy()
        while len(left):
            near = distance <= reach
            stop = start + int(np.count_nonzero(near))
            order[start:stop], away[start:stop] = left[near], distance[near]
            nodes.append((start, stop, 0, 0, away[start:stop].max()))
            start, left = stop, left[~near]
            if len(left):
                distance = np.sqrt(squared_distances(points[left], points[left[:1]])[:, 0])
        return len(nodes) - before

    def assign(self, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of ``order`` (starts and ends) with the number of the entry nearest to all their points.

        ``points`` are in the tree's order. Of equally near entries the first counts.
        """
        level = self.nodes[:1]
        while len(level):
            away = np.sqrt(squared_distances(points[level["start"]], entries))
            nearest = away.argmin(1)
            best = away[np.arange(len(level)), nearest]
            away[np.arange(len(level)), nearest] = np.inf
            settled = (best + 2 * level["radius"]) * (1 + 1e-9) < away.min(1)
            yield level["start"][settled], level["end"][settled], nearest[settled]
            level = level[~settled]
            leaves = level[level["children"] == 0]
            if len(leaves):
                rows = _ranges(leaves["start"], leaves["end"] - leaves["start"])
                yield rows, rows + 1, squared_distances(points[rows], entries).argmin(1)
            level = level[level["children"] > 0]
            level = self.nodes[_ranges(level["child"], level["children"])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    firsts = np.cumsum(lengths) - lengths
    return np.repeat(starts - firsts, lengths) + np.arange(lengths.sum())


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, one row for each vector, padded with zeros to ``length``."""
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    padded = np.zeros((len(lengths), length))
    padded[np.arange(length) < lengths[:, None]] = values
    return np.clip(np.floor(padded * SCALE), -LARGEST, LARGEST).astype(np.int32)


@dataclass
class Codebooks:
    """``entries[part, entry]`` are the components of an entry as whole numbers."""

    entries: np.ndarray

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def vector(self, code: str) -> np.ndarray:
        """The vector that a code stands for: the middles of its entries' steps."""
        chosen = np.frombuffer(bytes.fromhex(code), np.uint8)
        return (self.entries[np.arange(len(chosen)), chosen].ravel() + 0.5) / SCALE


def _kept(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "label", "embedding").filter(finite)


def _planted(kept: DataFrame, length: int) -> DataFrame:
    """One row for each block of vectors: ids, labels, whole numbers, and a cover tree for each part position."""
    ship_package(kept.sparkSession)
    per_block = max(1, BLOCK // max(1, length))
    schema = kept.select(
        F.array("vec_id").alias("ids"), F.array("label").alias("labels"), F.lit(b"").alias("points"), F.lit(b"").alias("orders"), F.array(F.lit(b"")).alias("nodes")
    ).schema

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(block: pa.Table) -> pa.RecordBatch:
            block = block.combine_chunks()
            points = whole_numbers(block["embedding"].combine_chunks(), length)
            trees = [CoverTree.over(p) for p in np.split(points, PARTS, axis=1)]
            ids, labels = ([block[c].to_pylist()] for c in ("vec_id", "label"))
            fields = [pa.array(ids, pa.list_(block["vec_id"].type)), pa.array(labels, pa.list_(block["label"].type)), pa.array([points.tobytes()])]
            fields += [pa.array([np.stack([t.order for t in trees]).tobytes()]), pa.array([[t.nodes.tobytes() for t in trees]])]
            return pa.RecordBatch.from_arrays(fields, ["ids", "labels", "points", "orders", "nodes"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            while len(batch):
                room = per_block - sum(map(len, waiting))
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(map(len, waiting)) == per_block:
                    yield row(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield row(pa.Table.from_batches(waiting))

    return shared.stored(kept.mapInArrow(plant, schema), "vector_codes")


def _trees(block: dict, length: int) -> Iterator[tuple[CoverTree, np.ndarray]]:
    """The trees of a stored block, by part position, each with the part vectors in its order."""
    points = np.frombuffer(block["points"], np.int32).reshape(len(block["ids"]), length)
    orders = np.frombuffer(block["orders"], np.int32).reshape(PARTS, -1)
    for part, order, nodes in zip(np.split(points, PARTS, axis=1), orders, block["nodes"]):
        yield CoverTree(order, np.frombuffer(nodes, _NODE)), part[order].astype(np.int64)


def _improved(planted: DataFrame, books: Codebooks, length: int) -> Codebooks:
    """One of Lloyd's rounds: every entry becomes the mean of the parts nearest to it, rounded down."""
    _, entries, width = books.entries.shape
    sent = planted.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((PARTS, entries, width), np.int64), np.zeros((PARTS, entries), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for part, (tree, points) in enumerate(_trees(batch.slice(row, 1).to_pylist()[0], length)):
                    running = np.concatenate([np.zeros((1, width), np.int64), points.cumsum(0)])
                    for start, end, entry in tree.assign(points, sent.value.entries[part]):
                        np.add.at(totals[part], entry, running[end] - running[start])
                        np.add.at(counts[part], entry, end - start)
        place = np.arange(totals.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()), pa.array(np.repeat(counts.ravel(), width))], ["place", "total", "n"])

    sums = planted.mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    improved = books.entries.copy()
    for place, total, n in sums.filter("n > 0").collect():
        improved.flat[place] = total // n
    return Codebooks(improved)


def _coded(planted: DataFrame, books: Codebooks, length: int) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector."""
    sent = planted.sparkSession.sparkContext.broadcast(books)
    schema = planted.select(F.col("ids")[0].alias("vec_id"), F.col("labels")[0].alias("label"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                block = one.to_pylist()[0]
                codes, error = np.zeros((len(block["ids"]), PARTS), np.uint8), np.zeros(len(block["ids"]), np.int64)
                for part, (tree, points) in enumerate(_trees(block, length)):
                    book = sent.value.entries[part]
                    chosen = np.zeros(len(points), np.uint8)
                    for start, end, entry in tree.assign(points, book):
                        chosen[_ranges(start, end - start)] = np.repeat(entry, end - start)
                    codes[tree.order, part] = chosen
                    error[tree.order] += ((points - book[chosen]) ** 2).sum(1)
                texts = pa.array([c.tobytes().hex() for c in codes], pa.string())
                yield pa.RecordBatch.from_arrays([one["ids"].flatten(), one["labels"].flatten(), texts, pa.array(error)], ["vec_id", "label", "code", "error"])

    return planted.mapInArrow(code, schema)


def compress(vectors: DataFrame) -> tuple[DataFrame, Codebooks]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector of finite components, and the codebooks.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A code has two hex digits for
    each part; the error is the squared distance from the vector to what its code stands
    for, in steps of 1/256. Vectors that are null or hold a null or non-finite component
    are left out. Shorter vectors count as padded with zeros, as do all if their length
    is no multiple of the parts. Components beyond 65,536 count as that. The first
    codebooks are the parts of the vectors with the smallest ids; with fewer vectors than
    entries there are fewer entries. Rows that share an id are coded one by one.
    """
    kept = _kept(vectors)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = -(-longest // PARTS) * PARTS
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").toArrow()["embedding"].combine_chunks()
    books = Codebooks(np.stack(np.split(whole_numbers(first, length).astype(np.int64), PARTS, axis=1)))
    planted = _planted(kept, length)
    for _ in range(ROUNDS):
        books = _improved(planted, books, length)
    return shared.stored(_coded(planted, books, length), "vector_codes"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all rows of the same label together; null labels are one.

    It is null if the sum does not fit in a long. Only labels that at least one row in
    ``COMMON`` has are broadcast, so there are at most that many.
    """
    sums = shared.stored(coded.groupBy("label").agg(F.try_sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")), "vector_codes")
    rows = sums.agg(F.sum("n")).first()[0] or 0
    sums = sums.select(F.col("label").alias("of"), "label_error", (F.col("n") * COMMON >= rows).alias("common"))
    same = F.col("label").eqNullSafe(F.col("of"))
    often = coded.join(F.broadcast(sums.filter("common")), same, "left")
    seldom = often.filter("common is null").select(coded.columns).join(sums.filter("not common"), same)
    columns = [*coded.columns, "label_error"]
    return often.filter("common").select(columns).unionByName(seldom.select(columns))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error and that of its label, and a digest of the codebooks."""
    coded, books = compress(shared.table(spark, folder, "embeddings"))
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
