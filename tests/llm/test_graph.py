"""Components and block roots against a plain search."""

import random

import numpy as np

from framecount.llm import graph, linking


def _plain(links):
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {n: r for n, r in root.items() if n != r}


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(110)] + [(7, 7), (500, 1), (500, 2)]
    rows = links + [(None, 3), (4, None), links[0]]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == _plain(links)
    assert graph.components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_block_roots():
    rng = np.random.default_rng(1)
    linked = rng.random((40, 50)) < 0.02
    left, right = linking.block_roots(linked)
    want = _plain([(int(i), int(1000 + j)) for i, j in zip(*np.nonzero(linked))])
    for i in range(40):
        assert left[i] == (want.get(i, i) if linked[i].any() else -1)
    for j in range(50):
        assert right[j] == want.get(1000 + j, -1)
