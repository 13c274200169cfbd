"""Local link structure of a block of compared rows."""

from __future__ import annotations

import numpy as np


def block_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between left and right rows: each one's root, a left row's number, or -1 without links.

    Rows that links connect inside the block share a root, so one link to the root for
    each row says as much about connections as all pairs.
    """
    left, right = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(1)):
        if left[start] >= 0:
            continue
        rows = np.array([start])
        left[start] = start
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(0) & (right < 0))
            right[columns] = start
            rows = np.flatnonzero(linked[:, columns].any(1) & (left < 0)) if len(columns) else columns
            left[rows] = start
    return left, right
