"""Vector codes against a plain quantiser that compares every part with every entry."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from framecount.llm import shared, vector_codes


def plain_codes(rows):
    """Code, error and label error by id, and the digest of the codebooks."""
    kept = {i: ([int(np.floor(256 * np.float64(x))) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    ids = sorted(kept)
    points = np.array([kept[i][0] for i in ids], dtype=np.int64).reshape(len(ids), 16, -1)
    books = points[:64].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(16)], axis=1)

    for _ in range(2):
        chosen = nearest()
        for p in range(16):
            for e in set(chosen[:, p]):
                members = points[chosen[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)
    chosen = nearest()
    errors = [int(sum(((points[n, p] - books[p, chosen[n, p]]) ** 2).sum() for p in range(16))) for n in range(len(ids))]
    by_label = Counter()
    for i, error in zip(ids, errors):
        by_label[kept[i][1]] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in chosen[n]), errors[n], by_label[kept[i][1]], digest) for n, i in enumerate(ids)}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_embeddings_table(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = [tuple(r) for r in shared.table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert {r[0]: tuple(r[1:]) for r in vector_codes.embedding_codes(spark, folder).collect()} == plain_codes(rows)


def test_blocks_leaves_and_ties(spark, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3, 4, (900, 32)) / 256  # few different parts, so that many distances are equal
    vectors[300:600] = vectors[5]
    rows = [(i, v.tolist(), None if i % 3 else i % 7) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    monkeypatch.setattr(vector_codes, "BLOCK", 32 * 150)
    monkeypatch.setattr(vector_codes, "COMMON", 4)
    coded, books = vector_codes.compress(table)
    found = {r.vec_id: (r.code, r.error, r.label_error, books.sha256()) for r in vector_codes.with_label_error(coded).collect()}
    assert found == plain_codes(rows)


def test_tree_invariants_and_settled_nodes():
    points = np.random.default_rng(1).normal(0, 30, (3000, 4)).round().astype(np.int64)
    points[::2] = points[::2] // 8 + 200  # a tight group far from most entries
    tree = vector_codes.CoverTree.over(points)
    assert sorted(tree.order) == list(range(len(points)))
    ordered = points[tree.order]
    for start, end, child, children, radius in tree.nodes.tolist():
        assert np.sqrt(((ordered[start:end] - ordered[start]) ** 2).sum(1)).max() <= radius
        inner = tree.nodes[child : child + children]
        if children:
            assert inner["start"][0] == start and inner["end"][-1] == end and (inner["radius"] <= radius / 2).all()
    entries = np.concatenate([points[1::2][:63], points[:1]])
    chosen, ranges = np.full(len(points), -1), 0
    for start, end, entry in tree.assign(ordered, entries):
        ranges += len(start)
        for a, b, e in zip(start, end, entry):
            chosen[a:b] = e
    assert (chosen == ((ordered[:, None] - entries) ** 2).sum(2).argmin(1)).all()
    assert ranges < 0.6 * len(points)


def test_odd_rows(spark):
    inf = float("inf")
    rows = [(1, None, 1, "a"), (2, [], 1, "b"), (3, [0.5, None], 1, "c"), (4, [inf], None, "d"), (5, [1e30, -1.0], None, "e"), (5, [0.25], None, None), (None, [0.25] * 20, 2, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    coded, books = vector_codes.compress(table)
    found = vector_codes.with_label_error(coded).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (2, 0), (5, 0), (5, 0)]
    assert books.entries.shape == (16, 4, 2) and books.vector(next(r.code for r in found if r.vec_id is None))[:2].round(2).tolist() == [0.25, 0.25]
    assert vector_codes.with_label_error(vector_codes.compress(table.limit(0))[0]).count() == 0
