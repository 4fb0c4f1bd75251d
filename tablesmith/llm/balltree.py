"""Exact search for the largest inner products among sparse vectors, with a tree of balls."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

LEAF_VECTORS = 256


@dataclass
class SparseRows:
    """Rows of a sparse matrix of whole numbers: row ``i`` owns the entries ``starts[i]`` to ``starts[i + 1]``.

    Every row has at least one entry.
    """

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.append(0, np.cumsum(sizes))
        entries = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(starts, self.columns[entries], self.values[entries])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector; exact when both hold integers."""
        return np.add.reduceat(self.values * dense[self.columns], self.starts[:-1])


@dataclass
class Ball:
    """A subtree: all its vectors lie within ``radius`` of the centroid."""

    columns: np.ndarray
    centroid: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)
    ids: np.ndarray | None = None
    rows: SparseRows | None = None


def _ball(rows: SparseRows, scratch: np.ndarray) -> tuple[Ball, np.ndarray]:
    """The ball around ``rows``, and each row's squared distance from its centre."""
    sums = np.bincount(rows.columns, weights=rows.values)
    columns = np.flatnonzero(sums)
    centroid = sums[columns] / len(rows)
    scratch[columns] = centroid
    squares = np.add.reduceat(np.square(rows.values, dtype=np.float64), rows.starts[:-1])
    away = np.maximum(0, squares - 2 * rows.times(scratch) + centroid @ centroid)
    scratch[columns] = 0
    # Rounding must never make the ball too small: the slack exceeds the error of the terms above.
    slack = 1e-9 * (squares.max() + centroid @ centroid)
    return Ball(columns, centroid, float(np.sqrt(away.max() + slack))), away


def build(rows: SparseRows, ids: np.ndarray, n_columns: int) -> Ball:
    """Split the vectors in halves along the line between two far ones, down to ``LEAF_VECTORS``."""
    scratch = np.zeros(n_columns)

    def grown(rows: SparseRows, ids: np.ndarray) -> Ball:
        ball, away = _ball(rows, scratch)
        if len(rows) <= LEAF_VECTORS or away.max() <= 0:
            ball.ids, ball.rows = ids, rows
            return ball
        one = rows.take(np.array([away.argmax()]))
        scratch[one.columns] = one.values
        towards = rows.times(scratch)
        other = rows.take(np.array([towards.argmin()]))
        np.subtract.at(scratch, other.columns, other.values)
        order = np.argsort(rows.times(scratch), kind="stable")
        scratch[one.columns] = scratch[other.columns] = 0
        for half in np.array_split(order, 2):
            ball.children.append(grown(rows.take(half), ids[half]))
        return ball

    return grown(rows, ids)


def search(tree: Ball, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``k`` best of ``best`` and of the tree's vectors, as (minus the product, id), best first.

    ``query`` is a dense vector of whole numbers that are not negative; vectors whose product is 0 are not returned.
    Subtrees are opened in the order of their upper bounds, and the search ends
    when no bound reaches the last of ``k`` products found.
    """
    length = float(np.sqrt(np.square(query, dtype=np.float64).sum()))

    def bound(ball: Ball) -> float:
        # An upper bound, rounded up by more than its floating-point error.
        return (query[ball.columns] @ ball.centroid + length * ball.radius) * (1 + 1e-9) + 1

    queue, order = [(-bound(tree), 0, tree)], 0
    while queue:
        upper, _, ball = heapq.heappop(queue)
        lowest = -best[-1][0] if len(best) == k else 1
        if -upper < lowest:
            break
        if ball.rows is None:
            for child in ball.children:
                order += 1
                heapq.heappush(queue, (-bound(child), order, child))
            continue
        products = ball.rows.times(query)
        found = np.flatnonzero(products >= lowest)
        if len(found) > k:  # all that tie with the k-th stay, so that the smaller ids can win
            found = found[products[found] >= np.partition(products[found], -k)[-k]]
        best = sorted([*best, *zip((-products[found]).tolist(), ball.ids[found].tolist(), strict=True)])[:k]
    return best
