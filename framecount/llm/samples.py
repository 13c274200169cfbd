"""Labelled documents to fit classifiers on: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecount.llm import shared


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def _label_of_each(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``label``: rows without either are left out; an id with several labels takes the highest."""
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    return rows.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text`` and ``label`` of every document whose id has a label.

    Few documents may have one, and texts are large. So a table of bits, eight for each label,
    first tells most of the others apart where they are read; only what it lets through is joined.
    """
    known = shared.stored(_label_of_each(labels, label), "labels")
    slots = known.count() // 8 + 1
    mark = F.xxhash64(F.col("doc_id").cast("string"))
    slot, bit = F.pmod(mark, F.lit(slots)).alias("slot"), F.pmod(F.shiftrightunsigned(mark, 40), F.lit(64)).cast("int").alias("bit")
    marks = known.select(slot, bit).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    texts = docs.select("doc_id", shared.whole_text().cast("binary").alias("text"), slot, bit)
    likely = texts.join(F.broadcast(marks), "slot").filter(F.getbit("bits", "bit") == 1)
    return likely.select("doc_id", "text").join(known, "doc_id").select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``at_most`` labelled ids, chosen by the hash of the id.

    The same ids are chosen on every run, and at most ``at_most`` label rows are broadcast.
    """
    chosen = _label_of_each(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    return docs.select("doc_id", shared.whole_text().cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
