"""From raw documents to packed training sequences.

Toxic documents go first, then those of low quality, then all but one of each group of
near copies; what remains is packed. Every stage's result is written to the shared work
folder and read back, so a later stage neither repeats nor depends on an earlier one's
tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import grading, ngrams, packing, shared, toxicity

LEAST_TOP_GRADE = 0.5  # probability of the top grade from which a document is kept


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the scorer learns from the labels table."""
    model = toxicity.train(docs, shared.table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score_column(spark, model, F.col("text"))["score"] < toxicity.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that probably have the top quality grade; all of them if the ratings know one grade only."""
    model = grading.train(docs, shared.table(spark, sf_dir, "labels"))
    if not len(model.thresholds):
        return docs
    return docs.filter(F.element_at(grading.grade_column(spark, model, F.col("text"))["p_above"], -1) >= LEAST_TOP_GRADE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows whose texts near-duplicate links connect, one with the smallest id; rows without an id or words stay."""
    return ngrams.one_of_each(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.packed_documents(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop toxic documents", drop_toxic),
    ("keep good documents", keep_good),
    ("keep one of each group of near copies", keep_one_of_each),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = shared.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = shared.stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
