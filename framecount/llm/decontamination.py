"""Benchmark passages in training documents: found, and cut out.

The word windows of the benchmark's items form a hash set that every worker holds. A scan
of the documents hashes each of their own windows and looks it up; a hit counts once the
words are compared. Documents are never shuffled. A benchmark too large to be held at
once is looked up part by part, each of at most ``MOST_WORDS`` words.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import shared
from framecount.session import ship_package

WINDOW = 10  # words
MOST_WORDS = 2_000_000  # of a benchmark, broadcast at once; some 40 bytes each
SLAB = 1 << 20  # bytes of a text whose words are handled together
_MIX, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
# Words are digits, letters and everything beyond ASCII; A-Z count as a-z.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_HITS = pa.struct(
    [("n_words", pa.int64()), ("ranges", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def normal_words(text: bytes) -> Iterator[list[bytes]]:
    """The normalised words of a UTF-8 text, in slabs; a slab grows until it ends between words."""
    start = 0
    while start < len(text):
        end = start + SLAB
        normal = text[start:end].translate(_NORMAL)
        while end < len(text) and not normal.endswith(b" "):
            cut = normal.rfind(b" ") + 1
            if cut:
                normal = normal[:cut]
            else:
                more = text[end : end + len(normal)].translate(_NORMAL)
                normal, end = normal + more, end + len(more)
        yield normal.split()
        start += len(normal)


def _joined(length: int, known: dict[int, np.ndarray]) -> np.ndarray:
    """The hashes of windows from those of two shorter ones each, the first as long as the largest power of two that fits."""
    if length not in known:
        first = 1 << (length - 1).bit_length() - 1
        rest = _joined(length - first, known)[first:]
        both = _joined(first, known)[: len(rest)] * _MIX + rest
        both ^= both >> _SHIFT
        known[length] = both
    return known[length]


def window_hashes(words: list[bytes], lengths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each window length that fits, in ascending order, the hashes of all windows of that many words."""
    if not words or not lengths:
        return
    known = {1: pd.util.hash_array(np.array(words, dtype=object), categorize=False)}
    for length in sorted(lengths):
        if length <= len(words):
            yield length, _joined(length, known)


class Windows:
    """The windows of some benchmark items: their hashes, and the words and the item behind each."""

    def __init__(self, pieces: list[tuple[str | None, list[bytes]]], window: int):
        self.items = [item for item, _ in pieces]
        self.words = b" ".join(b" ".join(words) for _, words in pieces)
        self.lengths = {min(len(words), window) for _, words in pieces}
        columns = [np.zeros((4, 0), dtype=np.uint64)]
        at = 0
        for n, (_, words) in enumerate(pieces):
            length = min(len(words), window)
            starts = np.cumsum([at] + [len(w) + 1 for w in words], dtype=np.uint64)
            (_, hashes), = window_hashes(words, {length})
            columns.append(np.stack([hashes, np.full(len(hashes), n, dtype=np.uint64), starts[:-length], starts[length:] - np.uint64(1)]))
            at = int(starts[-1])
        columns = np.concatenate(columns, axis=1)
        self.hashes, self.item, self.start, self.end = columns[:, np.argsort(columns[0], kind="stable")]
        bits = max(16, (4 * len(self.hashes)).bit_length())
        self.first_bits = np.uint64(64 - bits)
        self.may_hold = np.zeros(1 << bits, dtype=bool)  # by a hash's first bits, to rule most windows out at once
        self.may_hold[self.hashes >> self.first_bits] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where these hashes are any of the windows' own."""
        maybe = np.flatnonzero(self.may_hold[hashes >> self.first_bits])
        some = hashes[maybe]
        return maybe[self.hashes.take(np.searchsorted(self.hashes, some), mode="clip") == some]

    def items_with(self, words: bytes, hashed: np.uint64) -> frozenset:
        """The items that have a window of exactly these words."""
        low, high = np.searchsorted(self.hashes, hashed, "left"), np.searchsorted(self.hashes, hashed, "right")
        same = (i for i in range(low, high) if self.words[int(self.start[i]) : int(self.end[i])] == words)
        return frozenset(int(self.item[i]) for i in same)

    def finder(self):
        """A function from a text to its number of words, its ranges of words inside windows, and the items found."""
        known: dict[bytes, frozenset] = shared.WordCache(lambda key: self.items_with(key[8:], np.frombuffer(key[:8], np.uint64)[0]), 100_000, 4096)
        longest = max(self.lengths, default=1)

        def find(text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
            n, ranges, found, words = 0, [], set(), []
            for more in normal_words(text):
                words = words[max(0, len(words) - longest + 1) :] + more
                n += len(more)
                for length, hashes in window_hashes(words, self.lengths):
                    for i in self.places(hashes).tolist():
                        key = hashes[i].tobytes() + b" ".join(words[i : i + length])
                        if known[key]:
                            found.add(key)
                            first = n - len(words) + i
                            if ranges and ranges[-1][0] <= first <= ranges[-1][1]:
                                first = ranges.pop()[0]
                            ranges.append((first, n - len(words) + i + length))
            items = {self.items[i] for key in found for i in known[key]}
            return n, ranges, sorted(items - {None})

        return find


def _pieces(text: bytes, window: int) -> Iterator[list[bytes]]:
    """An item's words in pieces that hold each of its windows once; an item shorter than a window is one piece."""
    words, whole = [], True
    for more in normal_words(text):
        words = words + more
        if len(words) >= window:
            yield words
            words, whole = words[len(words) - window + 1 :], False
    if whole and words:
        yield words


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, most: int = MOST_WORDS) -> Iterator[Windows]:
    """The windows of all items (``item_id``, ``text``) in parts of bounded size; one empty part if there are none."""
    pieces, n, parts = [], 0, 0
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), shared.whole_text().cast("binary").alias("text"))
    for row in items.toLocalIterator():
        for words in _pieces(bytes(row["text"]), window):
            if pieces and n + len(words) > most:
                yield Windows(pieces, window)
                pieces, n, parts = [], 0, parts + 1
            pieces.append((row["item_id"], words))
            n += len(words)
    if pieces or not parts:
        yield Windows(pieces, window)


def _hits(spark: SparkSession, windows: Windows, text: Column) -> Column:
    ship_package(spark)
    everywhere = spark.sparkContext.broadcast(windows)

    @F.arrow_udf("struct<n_words: long, ranges: array<struct<first: long, end: long>>, items: array<string>>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = everywhere.value.finder()
        for texts in batches:
            found = (find(t.as_py()) for t in texts)
            yield pa.array([{"n_words": n, "ranges": [{"first": a, "end": b} for a, b in r], "items": i} for n, r, i in found], _HITS)

    return hits(text)


def search(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most: int = MOST_WORDS) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, its ``text`` as bytes, and what the benchmark has of it.

    ``hits`` has ``n_words``, the ``ranges`` of words inside a benchmark window (from the
    first word's number to after the last's; they may overlap) and the ``items`` found. An
    item of fewer words than a window is one window; items without words are never found,
    and one without an id marks words but is not named. A null text has no words.
    """
    found = docs.select(F.struct(*docs.columns).alias("doc"), shared.whole_text().cast("binary").alias("text"))
    for n, windows in enumerate(benchmark_windows(benchmark, window, most)):
        hits = _hits(docs.sparkSession, windows, F.col("text"))
        if n == 0:
            found = found.withColumn("hits", hits)
            continue
        both = shared.stored(found, "decontamination").withColumn("more", hits)
        merged = F.struct(
            F.col("hits.n_words").alias("n_words"),
            F.concat("hits.ranges", "more.ranges").alias("ranges"),
            F.array_union("hits.items", "more.items").alias("items"),
        )
        found = both.select("doc", "text", merged.alias("hits"))
    return found


def words_hit(ranges: Column) -> Column:
    """How many words lie in at least one of the ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(so_far: Column, r: Column) -> Column:
        new = F.greatest(r["end"] - F.greatest(r["first"], so_far["end"]), F.lit(0).cast("long"))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["end"], r["end"]).alias("end"))

    return F.aggregate(F.array_sort(ranges), start, add, lambda total: total["n"])


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without these ranges of its words, and without what stands between the words of a range."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    kept, at = [], 0
    for first, end in sorted(ranges):
        if words[end - 1][1] > at:
            kept.append(text[at : max(at, words[first][0])])
            at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the passages that the benchmark has too, or without the documents that have any.

    Rows without such a passage stay as they are, null and empty texts among them.
    """
    found = search(docs, benchmark)
    if whole_documents:
        return found.filter(F.size("hits.ranges") == 0).select("doc.*")

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = ([(r["first"], r["end"]) for r in rows] for rows in ranges.to_pylist())
        return pa.array([without_ranges(t, r) if r else None for t, r in zip(texts.to_pylist(), pairs)], pa.binary())

    text = F.coalesce(cut("text", "hits.ranges").cast("string"), F.col("doc.text"))
    return found.withColumn("cut", text).select(*(F.col("cut").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words in benchmark windows) and the ``items`` found, of every row."""
    found = search(docs.select("doc_id", "text"), benchmark)
    return found.select("doc.doc_id", "hits.n_words", words_hit(F.col("hits.ranges")).alias("n_hit"), "hits.items")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the benchmark has too, with a digest of the items found in it."""
    found = overlaps(shared.table(spark, folder, "documents"), shared.table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
