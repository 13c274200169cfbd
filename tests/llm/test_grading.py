"""Ordinal grading: held-out accuracy, three ordered grades, and odd inputs."""

import random

import pytest
from pyspark.sql import functions as F

from framecount.llm import grading, samples, shared


def test_held_out_accuracy(spark, sf01):
    docs, labels = shared.table(spark, sf01, "documents"), shared.table(spark, sf01, "labels")
    held_out = samples.remainder(F.col("doc_id"), 3) == 1
    model = grading.train(docs, labels.filter(~held_out))
    rows = grading.grade(docs, model).join(labels.filter(held_out), "doc_id").select("quality", "expected_grade").collect()
    assert sum((r.expected_grade >= 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows) > 50


def test_three_grades_stay_in_order():
    rng = random.Random(3)
    kinds = {0: "##!! $$", 2: "plain words", 5: "Fine sentences, indeed."}  # grades need not be 0, 1, 2
    rows = []
    for grade in [0, 2, 5] * 60:
        text = " ".join(rng.choices(kinds[grade].split(), k=20) + rng.choices("and or the".split(), k=10)).encode()
        rows.append((*(a.tobytes() for a in grading.features(text)), grade))
    model = grading.fit(rows)
    assert list(model.grades) == [0, 2, 5] and model.thresholds[0] <= model.thresholds[1]
    latent = [model.scorer()((kinds[g] + " and").encode()) for g in (0, 2, 5)]
    assert latent == sorted(latent)


@pytest.mark.parametrize("grades", [[], [1, 1], [None]])
def test_job_with_one_grade_or_none(spark, tmp_path, grades):
    spark.createDataFrame([(0, "some words"), (1, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(grades)), "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = grading.graded_documents(spark, str(tmp_path)).collect()
    assert [(r.expected_grade, r.p_top) for r in rows] == [(1.0 if 1 in grades else 0.0, 1.0)] * 2


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (1, None, None)], "doc_id long, text string, expected_grade double")
    for labels in ([], [(1, None)], [(1, 1), (1, 1)], [(None, 0), (1, 1)]):
        model = grading.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = grading.grade(docs, model).collect()
        assert len(rows) == 3 and all(r.expected_grade == model.grades[0] for r in rows)
    assert grading.grade(docs.limit(0), model).count() == 0
