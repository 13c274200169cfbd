"""Packing: ids against the tokenizer, gapless sequences, and few of them."""

import math
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from framecount.llm import packing, shared


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(shared.tokenizer_file("word_bpe_49k.json"))
    t.encode_special_tokens = True
    return t


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _check_places(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_word_ids_equal_the_tokenizers_for_every_latin_character(tokenizer):
    with open(shared.tokenizer_file("word_bpe_49k.json"), "rb") as f:
        encoder = packing.WordEncoder(f.read())
    text = " ".join(f"a{chr(c)}B {chr(c)}{chr(c)}! 1{chr(c)}" for c in range(33, 0x320))
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == _ids(tokenizer, text)[:-1]


def test_odd_texts(spark, tokenizer):
    texts = [None, "", " \n", "It's 3.50€ — ÀÉÎ café café", "a\x1cb \x85c　d\x00e", "<|endoftext|> x", "word " * 3000, "ΣΑΣ İstanbul ß", "y" * 5000, "don't DON'T"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(6, texts[6], None), (None, "null id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    pieces = packing.token_pieces(spark, docs, shared.tokenizer_file("word_bpe_49k.json"), capacity=100).collect()
    got = {}
    for p in sorted(pieces, key=lambda p: p["piece"]):
        assert p["start"] == 100 * p["piece"] and len(p["ids"]) == 4 * p["length"]
        got.setdefault(p["doc_id"], []).append(np.frombuffer(p["ids"], "<u4").tolist())
    for i, t in enumerate(texts):
        if i != 6:
            assert sum(got[i], []) == _ids(tokenizer, t), t
    assert sum(map(len, got[6])) == 2 * len(_ids(tokenizer, texts[6]))


def test_plan_uses_every_document_once():
    rng = random.Random(5)
    counts = {rng.randint(1, 400): rng.randint(1, 50) for _ in range(200)} | {100: 100_000}
    total = sum(length * n for length, n in counts.items())
    filled, seen = {}, {length: 0 for length in counts}
    rows = packing.plan(counts, 400).tolist()
    for k, (length, first, n, sequence, offset) in enumerate(rows):
        assert first == seen[length]
        until = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else counts[length]
        seen[length] = until
        for s in range(sequence, sequence + (until - first) // n):
            filled[s] = filled.get(s, 0) + n * length
    assert seen == counts and max(filled.values()) <= 400 and sum(filled.values()) == total
    assert len(filled) <= math.ceil(1.01 * total / 400)


def test_query_on_documents(spark, sf001, tokenizer):
    docs = {d.doc_id: d.text for d in shared.table(spark, sf001, "documents").collect()}
    rows = packing.packed_sequences(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(docs)
    n = _check_places(rows, 4096)
    assert n <= math.ceil(sum(r["length"] for r in rows) / 4096) + 1
    for r in rows:
        ids = np.array(_ids(tokenizer, docs[r.doc_id]), "<u4")[r.start : r.start + r["length"]]
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32


def test_empty_table(spark):
    assert packing.packed_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
