"""An R-tree over count vectors, joined with itself by a bound on set overlap.

A set's elements are hashed into groups, and its vector counts them per group. Two sets cannot share
more elements than the sum of the smaller count of each group. For two boxes of vectors, the same sum over
their upper corners bounds every pair inside, so whole subtrees are skipped at once.
"""

from __future__ import annotations

import numpy as np

GROUPS = 256
LEAF = 24


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashed elements fall into each group."""
    return np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype("<u4")


class CountTree:
    """Points packed by repeated halving along the coordinate of the widest spread."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        self.rows = np.arange(len(points)) if rows is None else rows
        mine = points[self.rows]
        self.top = mine.max(axis=0)
        self.least = int(mine.sum(axis=1).min())
        self.children: list[CountTree] = []
        if len(self.rows) > LEAF:
            axis = int((self.top - mine.min(axis=0)).argmax())
            order = self.rows[np.argsort(mine[:, axis], kind="stable")]
            half = len(order) // 2
            self.children = [CountTree(points, order[:half]), CountTree(points, order[half:])]


def overlap_pairs(points: np.ndarray, percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs ``(i, j, bound)`` of points whose sets may reach ``percent`` Jaccard similarity.

    No pair that does reach it is missing: similarity >= p/100 means that
    (100 + p) * shared >= p * (size of one + size of the other). With ``side``, one truth value for each point, only
    points of different sides are paired.
    """
    points = points.astype(np.int64)
    sizes = points.sum(axis=1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if side is None:
        root = CountTree(points)
        todo = [(root, root)]
    else:
        halves = np.flatnonzero(side), np.flatnonzero(~side)
        todo = [(CountTree(points, halves[0]), CountTree(points, halves[1]))] if all(map(len, halves)) else []
    while todo:
        x, y = todo.pop()
        if (100 + percent) * int(np.minimum(x.top, y.top).sum()) < percent * (x.least + y.least):
            continue
        if x.children or y.children:
            if x is y:
                a, b = x.children
                todo += [(a, a), (a, b), (b, b)]
            elif len(x.rows) >= len(y.rows):
                todo += [(c, y) for c in x.children]
            else:
                todo += [(x, c) for c in y.children]
            continue
        shared = np.minimum(points[x.rows][:, None, :], points[y.rows][None, :, :]).sum(axis=2)
        fits = (100 + percent) * shared >= percent * (sizes[x.rows][:, None] + sizes[y.rows][None, :])
        i, j = np.nonzero(np.triu(fits, 1) if x is y else fits)
        found.append((x.rows[i], y.rows[j], shared[i, j]))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none
    i, j, shared = (np.concatenate(part) for part in zip(*found))
    return np.minimum(i, j), np.maximum(i, j), shared
