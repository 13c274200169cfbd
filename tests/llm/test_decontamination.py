"""Benchmark passages in documents, against a search of every window in every text."""

import hashlib
import random
import re

import pytest

from framecount.llm import decontamination, shared

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs, items, window=10):
    """Per document: words, hit words and the ids of items found."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    found = []
    for text in docs:
        words, hit, ids = words_of(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (w := tuple(words[i : i + length])) in windows:
                    hit.update(range(i, i + length))
                    ids |= windows[w]
        found.append((len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return found


@pytest.fixture(scope="module")
def made_up():
    """Texts made up for the test from few different words, so that windows recur, overlap and nearly match."""
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices("abc", k=draw.choice([0, 1, 3, 9, 10, 11, 14])))) for i in range(12)]
    items = [(i, t) for i, t in items if len(t) != 1] + [(3, "x y, Z"), (None, "no id here"), (99, None), (98, "?!")]
    docs = ["-".join(draw.choices("aBC", k=draw.randrange(60))) for _ in range(150)]
    return [*docs, None, "", "X (y) z x y z", "no ID here", "né É x y é", "x" * 5000], items


@pytest.mark.parametrize("most", [2_000_000, 25])
def test_equals_plain_search(spark, made_up, most):
    docs, items = made_up
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").coalesce(2)
    found = decontamination.search(table, spark.createDataFrame(items, "item_id long, text string").coalesce(1), most=most)
    rows = found.select("doc.doc_id", "hits.n_words", decontamination.words_hit(found.hits.ranges), "hits.items").collect()
    got = [(r[1], r[2], sorted(r[3])) for r in sorted(rows, key=lambda r: r[0])]
    assert got == plain_search(docs, items)
    assert any(n for _, n, _ in got) and not all(n for _, n, _ in got)


def test_slabs_change_nothing(made_up, monkeypatch):
    docs, items = made_up
    pieces = [(str(i), p) for i, t in items for p in decontamination._pieces((t or "").encode(), 10)]
    find = decontamination.Windows(pieces, 10).finder()
    whole = [find((d or "").encode()) for d in docs]
    monkeypatch.setattr(decontamination, "SLAB", 16)

    def covered(found):
        return found[0], {w for a, b in found[1] for w in range(a, b)}, found[2]

    assert [covered(find((d or "").encode())) for d in docs] == list(map(covered, whole))
    assert decontamination.Windows([(str(i), p) for i, t in items for p in decontamination._pieces((t or "").encode(), 10)], 10).finder()(b"x, y; z")[2] == ["3"]


def test_only_windows_of_equal_hash_are_compared(monkeypatch):
    """Most windows of a text share a hash's first bits with some window of a large benchmark; few are worth a look at the words."""
    draw = random.Random(7)
    words = [f"w{i}".encode() for i in range(500)]
    items = [(str(i), draw.choices(words, k=draw.choice([4, 50]))) for i in range(300)]
    windows = decontamination.Windows(items, 10)
    compared = []
    same = decontamination.Windows.items_with
    monkeypatch.setattr(decontamination.Windows, "items_with", lambda self, w, h: compared.append(w) or same(self, w, h))
    clean = draw.choices(words, k=20_000)
    assert windows.finder()(b" ".join(clean)) == (20_000, [], []) and not compared
    passage = next((i, w[5:17]) for i, w in items if len(w) == 50)
    assert windows.finder()(b" ".join([*clean[:100], *passage[1], *clean[100:]])) == (20_012, [(100, 112)], [passage[0]])
    assert compared == [b" ".join(passage[1][i:i + 10]) for i in range(3)]


def test_window_hashes_tell_all_windows_apart():
    words = [b"a", b"b", b"a", b"a", b"b", b"b", b"a", b"c"] * 3
    found = dict(decontamination.window_hashes(words, {1, 2, 3, 5, 7, 10, 24, 25}))
    assert list(found) == [1, 2, 3, 5, 7, 10, 24]
    for length, hashes in found.items():
        own = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        assert len(hashes) == len(own) and len(set(zip(own, hashes.tolist()))) == len(set(own)) == len(set(hashes.tolist()))


def test_removal(spark):
    item = "one two three four five six seven eight nine ten eleven"
    # Made up for the test: a passage inside a text, one with a last word changed, and rows without text.
    rows = [(1, f"Before; {item.upper()}! After.", "a"), (2, "one two three four five six seven eight nine TEN", "b"), (3, item[:40], "c"), (4, None, None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.remove(docs, benchmark).collect()] == [(1, "Before; ! After.", "a"), (2, "", "b"), *rows[2:]]
    assert [tuple(r) for r in decontamination.remove(docs, benchmark, whole_documents=True).collect()] == rows[2:]
    assert [tuple(r) for r in decontamination.remove(docs, benchmark.limit(0)).collect()] == rows
    assert decontamination.overlaps(docs.limit(0), benchmark).count() == 0


def test_documents_table(spark, sf01):
    docs = shared.table(spark, sf01, "documents").select("doc_id", "text").collect()
    items = [tuple(r) for r in shared.table(spark, sf01, "benchmark").select("item_id", "text").collect()]
    expected = dict(zip((r.doc_id for r in docs), plain_search([r.text for r in docs], items)))
    rows = decontamination.benchmark_overlaps(spark, sf01).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, ids = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(ids), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
