"""Embedding links against brute force."""

import os

import numpy as np

from framecount.llm import shared, vectors
from framecount.session import work_dir


def _brute(rows, least=0.95):
    ok = {i: k for k, (i, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    linked = {i: set() for i, _ in rows}
    for i, a in ok.items():
        for j, b in ok.items():
            x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
            if i != j and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                linked[i].add(j)
    root = {i: i for i, _ in rows}
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in linked[i])]) for i in root}
    return {i: (len(linked[i]), root[i], root[i] == i) for i in root}


def _result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_equals_brute_force_over_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 30)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 6))
    found = [(centres[rng.integers(40)] + rng.normal(size=6) * rng.choice([0.05, 0.3])).tolist() for _ in range(260)]
    found += [found[3], found[3], [2 * x for x in found[3]], None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(found)), found)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, copies string, id int")
    assert _result(vectors.link(spark, df)) == _brute(rows)
    assert vectors.link(spark, df.limit(0)).count() == 0


def test_equals_brute_force_on_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in shared.table(spark, sf001, "embeddings").collect()]
    assert _result(vectors.linked_embeddings(spark, sf001)) == _brute(rows)


def test_one_row_for_each_row_of_a_repeated_id(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0])]
    found = vectors.link(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(r.vec_id for r in found) == [3, 3, 5, 5]


def _stored_bytes(spark):
    top = work_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(top) for f in names)


def test_stores_each_vector_a_fixed_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 100)
    monkeypatch.setattr(vectors, "BLOCK", 100)
    found = np.random.default_rng(2).normal(size=(3000, 64))  # no two cells are far apart
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "vec_id long, embedding array<double>")
    before = _stored_bytes(spark)
    assert vectors.link(spark, df).filter("n_links > 0").count() == 0
    assert _stored_bytes(spark) - before < 4 * found.nbytes
