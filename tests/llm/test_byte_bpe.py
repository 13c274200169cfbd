"""Chunked byte-level BPE against the whole-text encoder, and the round trip."""

import base64
import hashlib

import numpy as np
import pytest
import tiktoken

from framecount.llm import byte_bpe, shared

TEXTS = [
    None,
    "",
    " ",
    "plain words, and more words.",
    "Grüße, 世界!   　x\r\n\r\n  it's we'll 1234567 <|endoftext|>",
    "word " * 400,
    "It's  a   test\n\n\n of white space   runs, " * 30,
    "x" * 900,  # no boundary in any overlap
    "abc " * 50 + "y" * 300 + " tail words here" * 20,
    " \n" * 300 + "end",
    "ab, cd; " * 100 + "   ",
]


@pytest.fixture(scope="module")
def encoding():
    lines = open(shared.tokenizer_file("byte_bpe_50k.tiktoken"), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_whole_text_encoder(spark, encoding):
    rows = [(i, t, "extra", b"ids") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "extra", None), (None, TEXTS[6], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, ids binary")
    path = shared.tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(spark, docs, path, chunk=100, overlap=30)
    got = sorted(((r.doc_id if r.doc_id is not None else -1, bytes(r.ids), bytes(r.decoded)) for r in byte_bpe.decode(spark, encoded, path).collect()))
    want = sorted(
        (i if i is not None else -1, np.array(encoding.encode_ordinary(t or ""), dtype="<u4").tobytes(), (t or "").encode()) for i, t, *_ in rows
    )
    assert got == want


def test_very_long_white_space(encoding):
    text = "a" + "\n" * 1_000_000 + "b"
    ids = np.frombuffer(byte_bpe.encode_text(encoding, text), dtype="<u4")
    assert encoding.decode_bytes(ids.tolist()) == text.encode()


def test_query_digests(spark, sf001, encoding):
    docs = shared.table(spark, sf001, "documents").collect()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.token_digests(spark, sf001).collect()}
    assert len(got) == len(docs)
    for d in docs:
        ids = np.array(encoding.encode_ordinary(d.text or ""), dtype="<u4")
        assert got[d.doc_id] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((d.text or "").encode()).hexdigest())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(spark, docs, shared.tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
