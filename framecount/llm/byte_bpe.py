"""Byte-level BPE encoding and decoding of texts of any length.

BPE merges never cross the boundaries that a tokenizer's split pattern sets
(pre-tokens), so a long text can be encoded in parts if the parts begin and end
on such boundaries. Long texts are cut into overlapping chunks that are
pre-tokenised in parallel. A scan that starts inside a pre-token soon finds the
same boundaries as the scan of the chunk before it; from the first boundary both
share, they agree for good. Texts are cut there, and the pieces are encoded in
parallel and joined again. Where two scans share no boundary in the overlap (one
run of letters or white space longer than it), the rest of the text is encoded as
one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from framecount.llm import shared

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)
LONGEST_CALL = 100_000  # the encoder's own pattern matcher runs out of stack on far longer white space


def _encoding(content: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_bytes(content: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    if len(text) <= LONGEST_CALL:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
    pieces = (encoding._encode_single_piece(m.group().encode()) for m in _SPLIT.finditer(text))
    return b"".join(np.array(ids, dtype="<u4").tobytes() for ids in pieces)


def _boundaries(text: str, low: int, high: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries below ``low`` and from ``high`` on; after white space a cut would change the split."""
    cuts = [m.end() for m in _SPLIT.finditer(text)]
    if cuts and cuts[-1] == len(text):
        cuts.pop()
    cuts = [c for c in cuts if (c < low or c >= high) and not text[c - 1].isspace()]
    return [c for c in cuts if c < low], [c for c in cuts if c >= high]


def encode(spark: SparkSession, docs: DataFrame, ranks_file: str, chunk: int = 1 << 15, overlap: int = 1 << 10) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers).

    One row per row of ``docs``, repeated ones included. A null text is encoded as
    the empty text, which has no ids. Other columns of ``docs`` are ignored.
    """
    ranks = shared.WorkerFile(spark, ranks_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", shared.whole_text().alias("text"))

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ranks.load(_encoding)
        for batch in batches:
            ids = pa.array([encode_text(encoding, t) for t in batch["text"].to_pylist()], pa.binary())
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), ids], [*kept, "ids"])

    def cut_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc in frame.itertuples(index=False):
                starts = range(0, len(doc.text), chunk)
                for first in range(0, len(starts), 64):
                    part = starts[first : first + 64]
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.Series([doc.doc_id] * len(part), dtype=object),
                            "digest": doc.digest,
                            "copies": doc.copies,
                            "start": list(part),
                            "text": [doc.text[s : s + chunk + overlap] for s in part],
                        }
                    )

    def scan_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_boundaries(t, overlap, chunk) for t in frame["text"]]
            frame["head"] = [[c + s for c in head] for (head, _), s in zip(found, frame["start"])]
            frame["tail"] = [[c + s for c in tail] for (_, tail), s in zip(found, frame["start"])]
            yield frame

    short = docs.filter(F.length("text") <= chunk).mapInArrow(encode_rows, f"doc_id {id_type}, ids binary")
    long = docs.filter(F.length("text") > chunk).groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    long = long.withColumn("digest", F.sha2("text", 256))
    schema = f"doc_id {id_type}, digest string, copies long, start long, text string"
    scanned = (
        long.mapInPandas(cut_chunks, schema)
        .repartition("doc_id", "digest", "start")
        .mapInPandas(scan_chunks, f"{schema}, head array<long>, tail array<long>")
    )
    text_rows = Window.partitionBy("doc_id", "digest")
    in_order = text_rows.orderBy("start")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    last = F.lead("start").over(in_order).isNull()
    pieces = (
        scanned.withColumns({"cut": cut, "last": last})
        .withColumn("open", F.min(F.when(F.col("cut").isNull() & ~F.col("last"), F.col("start"))).over(text_rows))
        .withColumn("open", F.coalesce("open", F.lit((1 << 63) - 1)))
        .withColumn("from", F.when(F.col("start") > F.col("open"), F.col("start")).otherwise(F.coalesce(F.lag("cut").over(in_order), "start")))
        .withColumn("to", F.when((F.col("start") >= F.col("open")) | F.col("last"), F.col("start") + chunk).otherwise(F.col("cut")))
        .withColumn("part", F.expr("substring(text, int(from - start + 1), int(to - from))"))
        .groupBy("doc_id", "digest", "copies", F.least("start", "open").alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
        .withColumn("text", F.array_join("parts.part", ""))
        .drop("parts")
        .mapInArrow(encode_rows, f"doc_id {id_type}, digest string, copies long, piece long, ids binary")
    )
    joined = (
        pieces.groupBy("doc_id", "digest", "copies")
        .agg(F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("hex")))).alias("parts"))
        .select("doc_id", F.unhex(F.array_join("parts.hex", "")).alias("ids"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    return short.unionByName(joined.drop("copy"))


def decode(spark: SparkSession, encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes that its ``ids`` stand for. Null ids decode to no bytes."""
    ranks = shared.WorkerFile(spark, ranks_file)

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = ranks.load(_token_bytes).__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode_rows, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    ranks_file = shared.tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode(spark, shared.table(spark, folder, "documents"), ranks_file)
    return decode(spark, encoded, ranks_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
