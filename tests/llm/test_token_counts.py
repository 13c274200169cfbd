"""Token counts against the tokenizers library's own unigram search."""

import random

from tokenizers import Tokenizer, models, normalizers

from framecount.llm import shared, token_counts


def _tokenizer():
    with open(shared.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = token_counts.vocabulary(f.read())
    vocab = [("<unk>", 0.0), *pieces, *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    t = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=True))
    t.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return t


def test_equals_tokenizer(spark, sf001):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abethino  ,.ñé漢\U0001f9ff\x07\n7") for _ in range(rng.randint(1, 80))) for _ in range(400)]
    texts += ["  lead", "trail  ", " ", "    ", "z" * 3000] + [d.text for d in shared.table(spark, sf001, "documents").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark, docs, shared.tokenizer_file("piece_bpe_32k.model")).collect()}
    tokenizer = _tokenizer()
    wrong = [(t[:60], got[i], len(tokenizer.encode(t).ids)) for i, t in enumerate(texts) if got[i] != len(tokenizer.encode(t).ids)]
    assert not wrong, (len(wrong), wrong[:5])


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "two words")], "doc_id long, text string")
    rows = token_counts.count_tokens(spark, docs, shared.tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens > 0) for r in rows) == [(0, False), (1, False), (1, False), (2, True)]
    assert token_counts.count_tokens(spark, docs.limit(0), shared.tokenizer_file("piece_bpe_32k.model")).count() == 0
