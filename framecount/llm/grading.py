"""Ordinal quality grading: a cumulative-link regression on hashed text features.

One set of weights gives a text a latent quality; ordered thresholds on it separate the
grades, so a model of many grades needs only one threshold more for each. Features are
words and word shapes hashed to a fixed number of weights, averaged over the text. A
word's weight is therefore looked up once for all its occurrences.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import samples, shared
from framecount.session import ship_package

BUCKETS = 1 << 16
REPEAT = BUCKETS  # feature: share of words equal to the word before
SAMPLE = 8_000

_SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)


def word_features(word: bytes) -> tuple[int, int]:
    """Buckets of a word and of its shape: kind of its first character and of its last three."""
    shape = word.translate(_SHAPE)
    return zlib.crc32(word.lower()) % BUCKETS, zlib.crc32(shape[:1] + b"~" + shape[-3:]) % BUCKETS


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their shares of its words."""
    words = text.split()
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        for bucket in word_features(word):
            counts[bucket] += n
    counts[REPEAT] += sum(map(operator.eq, words, words[1:]))
    return np.array([*counts], dtype="<u4"), np.array([*counts.values()], dtype="<f4") / max(1, len(words))


@dataclass
class GradeModel:
    weights: np.ndarray  # one for each feature
    thresholds: np.ndarray  # ascending, one fewer than grades
    grades: np.ndarray  # ascending

    def scorer(self):
        """A function from a text to its latent quality."""
        weights = self.weights

        def weight(word: bytes) -> float:
            return float(sum(weights[b] for b in word_features(word)))

        by_word = shared.WordCache(weight)

        def score(text: bytes) -> float:
            words = text.split()
            repeats = sum(map(operator.eq, words, words[1:]))
            return (sum(map(by_word.__getitem__, words)) + repeats * float(weights[REPEAT])) / max(1, len(words))

        return score


def fit(rows: list[tuple[bytes, bytes, int]], rounds: int = 150, rate: float = 0.5, decay: float = 1e-6) -> GradeModel:
    """Fit by gradient ascent on the likelihood of cumulative logits.

    ``rows`` holds feature numbers, their shares and the grade. Without two different
    grades the model gives every text the one grade there is (0 if there is none).
    """
    grades = np.unique([grade for *_, grade in rows]).astype(int)
    if len(grades) < 2:
        return GradeModel(np.zeros(BUCKETS + 1), np.zeros(0), grades if len(grades) else np.zeros(1, int))
    index = [np.frombuffer(i, "<u4") for i, *_ in rows]
    row = np.repeat(np.arange(len(rows)), [len(i) for i in index])
    index, value = np.concatenate(index), np.concatenate([np.frombuffer(v, "<f4") for _, v, _ in rows]).astype(float)
    above = np.array([grade for *_, grade in rows])[:, None] >= grades[1:]
    share = above.mean(0).clip(1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(BUCKETS + 1), np.log((1 - share) / share)
    speed = np.zeros(BUCKETS + 1 + len(thresholds))
    for _ in range(rounds):
        latent = np.bincount(row, value * weights[index], len(rows))
        error = above - 1 / (1 + np.exp(thresholds - latent[:, None]))
        slope = np.bincount(index, value * error.sum(1)[row], BUCKETS + 1) / len(rows) - decay * weights
        step = np.concatenate([slope, -error.mean(0)])
        speed += step**2
        step *= rate / np.sqrt(speed + 1e-12)
        weights += step[: BUCKETS + 1]
        thresholds = np.sort(thresholds + step[BUCKETS + 1 :])
    return GradeModel(weights, thresholds, grades)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> GradeModel:
    """Fit a grade model on at most ``sample`` rated documents; only their hashed features leave the executors."""
    ship_package(docs.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [features(t) for t in batch["text"].to_pylist()]
            columns = [pa.array([p[k].tobytes() for p in pairs], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch["label"]], ["features", "shares", "label"])

    rated = samples.labelled_sample(docs, labels, label, sample)
    rows = rated.mapInArrow(extract, "features binary, shares binary, label int").collect()
    return fit(sorted((bytes(r[0]), bytes(r[1]), r[2]) for r in rows))


def grade_column(spark: SparkSession, model: GradeModel, text: Column) -> Column:
    """A struct of ``expected_grade`` and ``p_above`` for a text column.

    ``p_above`` holds, for each grade but the lowest, the probability of it or a higher
    one. A null or empty text has no features and gets the grades' base rates.
    """
    ship_package(spark)
    shared_model = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_above array<double>")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared_model.value
        score = m.scorer()
        for texts in batches:
            latent = np.array([score((t or "").encode()) for t in texts], dtype=float)
            above = 1 / (1 + np.exp(m.thresholds - latent[:, None]))
            expected = m.grades[0] + (above * np.diff(m.grades)).sum(1)
            yield pd.DataFrame({"expected_grade": expected, "p_above": list(above)})

    return rate(text)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``p_above`` of every row."""
    found = grade_column(docs.sparkSession, model, F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and the probability of the top grade.

    If the labels hold a single grade it is certain for every document; without labels that grade is 0.
    """
    docs = shared.table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, shared.table(spark, folder, "labels"))
    return grade(docs, model).select("doc_id", "expected_grade", F.coalesce(F.try_element_at("p_above", F.lit(-1)), F.lit(1.0)).alias("p_top"))
