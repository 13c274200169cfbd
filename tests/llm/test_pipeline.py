"""The corpus pipeline: each stage's decisions on the documents and on odd rows."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from framecount.llm import shared


def test_stages_on_documents(spark, sf01):
    labels = {r.doc_id: r for r in shared.table(spark, sf01, "labels").collect()}
    docs = shared.table(spark, sf01, "documents")
    columns = docs.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = shared.stored(stage(spark, docs, sf01), "pipeline_test")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i, r in labels.items() if not r.toxic}
    assert len(clean - kept[0]) <= 0.01 * len(clean)
    good = {i for i in kept[0] & labels.keys() if labels[i].quality}
    assert len(good - kept[1]) <= 0.02 * len(good)
    assert not {i for i in kept[1] & labels.keys() if not labels[i].quality} or len(kept[1]) < len(kept[0])
    assert len(kept[2]) < len(kept[1])
    packed = corpus_pipeline.pack(spark, docs, sf01)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept[2]


@pytest.mark.parametrize("rows", [[], [(1, None, "a", 0.5), (1, None, "a", 0.5), (None, "Some text here.", None, None), (2, "", "b", 1.0)]])
def test_odd_rows(spark, sf001, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string, score double")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns and found.count() == len(rows)
    assert corpus_pipeline.pack(spark, docs, sf001).count() == len(rows)


def test_one_row_of_each_group_stays_whatever_its_ids(spark, sf001):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (2, b, "x"), (1, c, "x"), (3, c + " end", "x"), (3, None, "x"), (3, None, "x"), (None, a, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == [(0, a), (1, a), (1, c), (2, b), (3, ""), (3, "")]
