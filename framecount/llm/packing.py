"""Best-two-fit packing of tokenised documents into sequences of a fixed length.

Documents of equal length are interchangeable for packing, so the plan is made on
the histogram of lengths, which has at most one row per length however large the
corpus is. A sequence is filled greedily with the longest documents that fit; then
its shortest document is replaced by two unpacked ones if they fit the gap more
tightly. The finished pattern is repeated as often as the histogram allows. Each
document finds its place from its rank among the documents of its length, counted
in salted groups so that one common length does not end in one task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framecount.llm import shared

CAPACITY = 4096
END_ID = 1
COMBINING = "\u0300"  # Unicode's first combining mark; text of earlier characters is in composed form already

# Byte-level vocabularies write every byte as a visible character: its own, or the next one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(zip([*_VISIBLE, *(b for b in range(256) if b not in _VISIBLE)], [*_VISIBLE, *range(256, 324)]))


class WordEncoder:
    """Ids of white-space-separated words, as the tokenizer gives them inside any text.

    Its split pattern never matches white space, and its normalisation does not reach
    across it, so the ids of a text are those of its words in a row.
    """

    def __init__(self, content: bytes):
        tokenizer = Tokenizer.from_str(content.decode())
        self.normalize = tokenizer.normalizer.normalize_str
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.split = regex.compile(json.loads(content)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.pieces = shared.WordCache(self._piece)
        self.words = shared.WordCache(self._word)

    def _piece(self, piece: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.tokenize(piece)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isprintable() and (text.isascii() or max(text) < COMBINING):  # normalising is lower-casing
            pieces = self.split(text.lower())
            if not text.isascii():
                pieces = [p.encode().decode("latin-1").translate(BYTE_CHARACTERS) for p in pieces]
        else:
            pieces = [piece for piece, _ in self.pre_tokenize(self.normalize(text))]
        return b"".join([self.pieces[p] for p in pieces])

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's ids, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty
    text is the end id alone. Repeated rows are separate documents.
    """
    words = shared.WorkerFile(spark, tokenizer_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = words.load(WordEncoder).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, starts, ids = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                whole = encode(text) + end
                for start in range(0, len(whole), 4 * capacity):
                    rows.append(row)
                    starts.append(start // 4)
                    ids.append(whole[start : start + 4 * capacity])
            at = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array([s // capacity for s in starts], pa.int32()),
                    at,
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = docs.select("doc_id", shared.whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _longest(available: int, most: int) -> int:
    """The longest available length up to ``most``, or 0; ``available`` has a bit for each length."""
    return (available & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 and available & ((1 << (most + 1)) - 1) else 0


def _fill(left: dict[int, int], available: int, capacity: int) -> Counter:
    """The lengths of one sequence: greedy, then the shortest swapped for a tighter pair."""
    chosen, gap = Counter(), capacity
    while length := _longest(available, gap):
        n = min(left[length], gap // length)
        chosen[length] = n
        gap -= n * length
        if n == left[length]:
            available &= ~(1 << length)
        else:
            gap_next = _longest(available, min(gap, length - 1))
            if not gap_next:
                break
    if not gap:
        return chosen
    shortest = min(chosen)
    room, best = gap + shortest, (shortest, 0, 0)
    first = _longest(available, room - 1)
    while first and 2 * first >= best[0]:
        spare = available if left[first] - chosen[first] > 1 else available & ~(1 << first)
        second = _longest(spare, min(first, room - first))
        if second and first + second > best[0]:
            best = (first + second, first, second)
            if best[0] == room:
                break
        first = _longest(available, first - 1)
    if best[1]:
        chosen[shortest] -= 1
        chosen.update(best[1:])
    return +chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the documents of each length go, given how many there are.

    Rows of (length, first rank, documents per sequence, first sequence, offset in the
    sequence), sorted: ranks from the first on fill consecutive sequences.
    """
    left, used, sequence, rows = dict(counts), Counter(), 0, []
    available = sum(1 << length for length in left)
    while available:
        chosen = _fill(left, available, capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                available &= ~(1 << length)
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in one of as few sequences as can be found.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read
    more than once, so pass a stored table.
    """
    shared.ship_package(spark)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.sparkContext.broadcast(plan(counts, capacity))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = places.value
        keys = rows[:, 0] * (1 << 48) + rows[:, 1]
        _, first, n, sequence, offset = rows[np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1].T
        behind = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + behind // n, "offset": offset + behind % n * length.to_numpy()})

    in_group = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_rank", in_group).join(groups.withColumn("_before", earlier).drop("_n"), ["length", "_salt"])
    return ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )


def packed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every piece of every document with its checksum and its place in a training sequence."""
    pieces = token_pieces(spark, docs, shared.tokenizer_file("word_bpe_49k.json"))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(spark, shared.stored(slim, "packing"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of at most 4096 tokens."""
    return packed_documents(spark, shared.table(spark, folder, "documents"))
