"""Jaccard similarity join of texts on their word n-grams, by MinHash banding.

Every text gets a MinHash signature of its set of word n-grams, cut into bands of a few
rows. Texts that share a band are candidates; how many bands and rows there are follows
from the recall wanted at the similarity threshold. The shuffle on band hashes carries no
text, only the names of texts. Many candidates are far below the threshold, as on pages
made from one template; a byte of each minimum tells them apart before any text is moved,
so that they do not chain whole groups together. Candidates that still hang together are
compared on their full n-gram sets, in blocks, so that a large group of near copies is
spread over tasks and yields counts and one link to a common root for each text instead
of all its pairs. Equal texts are joined once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import graph, linking, shared
from framecount.session import ship_package

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
ROWS = 6
BLOCK = 1024
SLAB = 4096
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))  # multipliers of a 64-bit finaliser


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """How many bands of ``rows`` rows find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The distinct hashed word n-grams of each text; a shorter text is one n-gram, one without words none."""
    words = [t.split() for t in texts]
    flat = np.array([w for ws in words for w in ws] + [b""], dtype=object)[:-1]
    hashes = pd.util.hash_array(flat, categorize=False)
    found, start = [], 0
    for ws in words:
        own = hashes[start : start + len(ws)]
        start += len(ws)
        grams = np.full(max(min(len(ws), 1), len(ws) - n + 1), len(ws) if len(ws) < n else n, dtype=np.uint64)
        for k in range(min(n, len(ws))):
            grams = _mixed(grams + own[k : k + len(grams)])
        found.append(np.unique(grams))
    return found


def signatures(grams: list[np.ndarray], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, one hash for each band, shared by texts that agree in all its minima, and a byte of each minimum."""
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    flat = np.concatenate(grams)
    starts = np.concatenate([[0], np.cumsum([len(g) for g in grams])[:-1]]).astype(int)
    minima = np.empty((bands * rows, len(grams)), dtype=np.uint64)
    for k, seed in enumerate(seeds):
        minima[k] = np.minimum.reduceat((flat ^ seed) * (seed | np.uint64(1)), starts)
    joined = np.zeros((bands, len(grams)), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)[:, None]
    for k in range(rows):
        joined = _mixed(joined + minima[k::rows])
    return joined.T, np.ascontiguousarray(minima.T.astype(np.uint8))


def _promising(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Where sketches agree as often as those of texts this similar do, less five standard errors."""
    length = left.shape[1]
    least = length * similarity - 5 * math.sqrt(length * similarity * (1 - similarity))
    step = max(1, (1 << 24) // (length * len(right)))
    parts = [(left[i : i + step, None] == right).sum(2, dtype=np.int16) for i in range(0, len(left), step)]
    return np.concatenate(parts) >= least


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Where two n-gram sets have at least this Jaccard similarity; counted over slabs of the n-grams in common use."""
    flat = np.concatenate([*left, *right])
    sizes = np.array([len(g) for g in left + right])
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, gram, used = np.unique(flat, return_inverse=True, return_counts=True)
    shared_by = np.cumsum(used > 1) - 1
    row, gram = row[used[gram] > 1], shared_by[gram[used[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, SLAB):
        part = slice(*np.searchsorted(gram, [start, start + SLAB]))
        has = np.zeros((len(sizes), min(SLAB, int(gram[-1]) + 1 - start)), dtype=np.float32)
        has[row[part], gram[part] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    union = sizes[: len(left), None] + sizes[len(left) :] - common.astype(float)
    return common / union >= similarity


def text_id(column: str = "text") -> Column:
    """The digest that names a text; a null counts as the empty text."""
    return F.unhex(F.md5(shared.whole_text(column)))


def _block_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Rows of groups of ``n`` members dealt out so that every two blocks ``i <= j`` of a group ``root`` meet once."""
    members = members.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "text_id", *columns)


def _sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """The rows of the two blocks that meet, and whether they are one block."""
    same = block["i"][0] == block["j"][0]
    first = block["block"].to_numpy() == block["i"][0].as_py()
    return np.flatnonzero(first), np.flatnonzero(first if same else ~first), same


def _classes(spark: SparkSession, docs: DataFrame, similarity: float, n: int, recall: float, rows: int) -> tuple[DataFrame, DataFrame]:
    """The signed rows of ``docs``, and its different texts.

    A text has its ``text_id``, the smallest ``id`` of its ``copies``, the ``root`` of the
    texts it hangs together with, and the number ``n`` of documents with another text linked to it.
    """
    ship_package(spark)
    bands = bands_for(similarity, recall, rows)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_id().alias("text_id"), shared.whole_text().cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                grams = ngram_hashes(part["text"].to_pylist(), n)
                some = [i for i, g in enumerate(grams) if len(g)]
                hashes, sketches = [None] * len(grams), [None] * len(grams)
                if some:
                    for i, h, sketch in zip(some, *signatures([grams[i] for i in some], bands, rows)):
                        hashes[i], sketches[i] = h.view(np.int64), sketch.tobytes()
                columns = [part["doc_id"], part["text_id"], pa.array(hashes, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "bands", "sketch"])

    signed = shared.stored(texts.mapInArrow(sign, f"doc_id {id_type}, text_id binary, bands array<long>, sketch binary"), "ngram_join")
    linkable = signed.filter("doc_id is not null and bands is not null")
    different = linkable.groupBy("text_id").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first(F.struct("bands", "sketch")).alias("signature"))
    different = shared.stored(different.select("text_id", "id", "copies", "signature.*"), "ngram_join")

    banded = different.select("text_id", F.explode("bands").alias("root"))
    crowded = banded.groupBy("root").agg(F.bit_xor(F.xxhash64("text_id")).alias("members"), F.min("text_id").alias("first"), F.count(F.lit(1)).alias("n"))
    crowded = crowded.filter("n > 1").groupBy("members", "first", "n").agg(F.min("root").alias("root"))  # the same texts often share many bands
    sketched = banded.join(crowded.select("root", "n"), "root").join(different.select("text_id", "sketch"), "text_id")

    def sift(block: pa.Table) -> pa.Table:
        a, b, _ = _sides(block)
        ids = np.array(block["text_id"].to_pylist(), dtype=object)
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        left, right = linking.block_roots(_promising(sketches[a], sketches[b], similarity)) if len(a) and len(b) else (a[:0], b[:0])
        nodes, roots = ids[np.concatenate([a[: len(left)], b[: len(right)]])], np.concatenate([left, right])
        return pa.table({"a": pa.array(nodes[roots >= 0], pa.binary()), "b": pa.array(ids[a][roots[roots >= 0]], pa.binary())})

    promising = _block_pairs(sketched, "sketch").groupBy("root", "i", "j").applyInArrow(sift, "a binary, b binary")
    candidates = graph.components(shared.stored(promising.filter("a <> b").distinct(), "ngram_join"))
    roots = candidates.select("root").distinct()
    members = candidates.unionByName(roots.withColumn("node", F.col("root"))).withColumnRenamed("node", "text_id")
    members = members.join(members.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root")
    members = members.join(different.select("text_id", "copies", F.col("id").alias("doc_id")), "text_id")
    with_text = texts.join(members, ["doc_id", "text_id"]).dropDuplicates(["text_id"])

    def compare(block: pa.Table) -> pa.Table:
        ids, copies = np.array(block["text_id"].to_pylist(), dtype=object), block["copies"].to_numpy()
        grams = ngram_hashes(block["text"].to_pylist(), n)
        a, b, same = _sides(block)
        if not len(b):
            return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        linked = _similar([grams[i] for i in a], [grams[i] for i in b], similarity)
        if same:
            np.fill_diagonal(linked, False)
        roots = np.concatenate(linking.block_roots(linked))
        counts = np.concatenate([linked @ copies[b], np.zeros(len(b), np.int64) if same else linked.T @ copies[a]])
        some = roots >= 0
        return pa.table(
            {
                "a": pa.array(ids[np.concatenate([a, b])][some], pa.binary()),
                "b": pa.array(ids[a][roots[some]], pa.binary()),
                "n": counts[some].astype(np.int64),
            }
        )

    compared = _block_pairs(with_text, "copies", "text").groupBy("root", "i", "j").applyInArrow(compare, "a binary, b binary, n long")
    links = shared.stored(compared, "ngram_join")
    classes = graph.components(links.select("a", "b")).select(F.col("node").alias("text_id"), "root")
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("n"))
    known = different.drop("bands", "sketch").join(classes, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    return signed, known.join(counts, "text_id", "left")


def join(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, n: int = WORDS, recall: float = RECALL, rows: int = ROWS) -> DataFrame:
    """Links between documents whose word ``n``-gram sets are at least this similar.

    Returns for every row of ``docs`` its ``doc_id``, ``class_id`` (smallest id it reaches
    by links) and ``n_links`` (other documents linked to it, copies included). Texts
    without words, null ones among them, link with nothing; neither do rows without an
    id. Rows that share an id count as documents of their own and share a class if their
    texts do.
    """
    signed, known = _classes(spark, docs, similarity, n, recall, rows)
    smallest = known.groupBy("root").agg(F.min("id").alias("class_id"))
    known = known.join(smallest, "root")
    known = known.select("text_id", "class_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    found = signed.filter("doc_id is not null and bands is not null").select("doc_id", "text_id").join(known, "text_id").select("doc_id", "class_id", "n_links")
    alone = signed.filter("doc_id is null or bands is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(alone)


def one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each class of similar texts: that of the smallest id, then text digest.

    An id may stand in several rows, with one text or with different ones. Rows without an
    id or without words are in no class and stay.
    """
    _, known = _classes(spark, docs, SIMILARITY, WORDS, RECALL, ROWS)
    first = known.groupBy("root").agg(F.min(F.struct("id", "text_id")).alias("first"))
    first = first.select(F.col("first.id").alias("doc_id"), F.col("first.text_id").alias("_text_id"))
    in_class = F.col("doc_id").isNotNull() & shared.whole_text().rlike(r"[^\x20\x09-\x0D]")
    chosen = docs.filter(in_class).withColumn("_text_id", text_id()).join(first, ["doc_id", "_text_id"], "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text_id"]).select(docs.columns).unionByName(docs.filter(~in_class))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return join(spark, shared.table(spark, folder, "documents"))
