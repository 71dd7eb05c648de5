"""Exact nearest-neighbor search with a geometric near-neighbor access tree (Brin, 1995).

Each node has a few split points, and every other entry is assigned to the partition of the nearest
one. The node stores the range of distances from every split point to every partition. By the
triangle inequality, a query's distance to one split point bounds its distance to all partitions.

All distances are integers. Ranges are rounded outwards, a partition is pruned only if it is
strictly farther than the current best entry, and candidates are compared by squared distance.
"""

from typing import NamedTuple

import numpy as np


class _Node(NamedTuple):
    """A tree node. Distances from split i to partition j span ``low[i, j]`` to ``high[i, j]``.

    Partition j includes split point j.
    """

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list["_Node | None"]


class NearestNeighbors(NamedTuple):
    """Per-query results: nearest entry, its squared distance, and number of distances computed."""

    entry: np.ndarray
    squared: np.ndarray
    measured: np.ndarray


class Gnat:
    """A tree over the rows of a non-empty integer matrix, with ``degree`` split points per node."""

    def __init__(self, entries: np.ndarray, degree: int = 4) -> None:
        self._entries, self._degree = entries, degree
        self._root = self._build(np.arange(len(entries)))

    def nearest(self, queries: np.ndarray) -> NearestNeighbors:
        """Find the nearest entry for each row of ``queries``, breaking ties by lowest index."""
        num_queries = len(queries)
        initial_sq_dists = np.full(num_queries, np.iinfo(np.int64).max)
        best = NearestNeighbors(
            np.zeros(num_queries, np.int64),
            initial_sq_dists,
            np.zeros(num_queries, np.int64),
        )
        self._search(self._root, queries, np.arange(num_queries), best)
        return best

    def _build(self, entry_idx: np.ndarray) -> _Node | None:
        if not len(entry_idx):
            return None
        points = self._entries[entry_idx]
        split_idx = []
        sq_dists = []
        min_sq_dists = np.full(len(entry_idx), np.iinfo(np.int64).max)
        for _ in range(min(self._degree, len(entry_idx))):
            split_idx.append(min_sq_dists.argmax())
            sq_dists.append(_squared_distances(points, points[split_idx[-1]]))
            min_sq_dists = np.minimum(min_sq_dists, sq_dists[-1])
            min_sq_dists[split_idx] = -1

        partitions = range(len(split_idx))
        labels = np.argmin(sq_dists, axis=0)
        labels[split_idx] = partitions
        dist_floor, dist_ceil = _integer_sqrt_bounds(np.array(sq_dists))
        low = np.column_stack(
            [dist_floor[:, labels == partition].min(axis=1) for partition in partitions]
        )
        high = np.column_stack(
            [dist_ceil[:, labels == partition].max(axis=1) for partition in partitions]
        )
        labels[split_idx] = -1
        children = [
            self._build(entry_idx[labels == partition]) for partition in partitions
        ]
        return _Node(entry_idx[split_idx], low, high, children)

    def _search(
        self, node: _Node, queries: np.ndarray, rows: np.ndarray, best: NearestNeighbors
    ) -> None:
        lower_bounds = np.zeros((len(rows), len(node.splits)), np.int64)

        def may_contain_nearest(partition: int) -> np.ndarray:
            return lower_bounds[:, partition] ** 2 <= best.squared[rows]

        for partition, split in enumerate(node.splits):
            is_active = may_contain_nearest(partition)
            dist_floor, dist_ceil = _integer_sqrt_bounds(
                self._measure(split, queries, rows[is_active], best)[:, None]
            )
            split_bounds = np.maximum(
                dist_floor - node.high[partition], node.low[partition] - dist_ceil
            )
            lower_bounds[is_active] = np.maximum(lower_bounds[is_active], split_bounds)

        # Visit each query's partition with the smallest lower bound first, as it may prune the rest.
        closest_partition = lower_bounds.argmin(axis=1)
        for is_first_pass in (True, False):
            for partition, child in enumerate(node.children):
                child_rows = rows[
                    ((closest_partition == partition) == is_first_pass)
                    & may_contain_nearest(partition)
                ]
                if child and len(child_rows):
                    self._search(child, queries, child_rows, best)

    def _measure(
        self, entry: int, queries: np.ndarray, rows: np.ndarray, best: NearestNeighbors
    ) -> np.ndarray:
        """Return squared distances from ``queries[rows]`` to ``entry``, updating ``best``."""
        sq_dists = _squared_distances(queries[rows], self._entries[entry])
        best_sq_dists = best.squared[rows]
        is_better = (sq_dists < best_sq_dists) | (
            (sq_dists == best_sq_dists) & (entry < best.entry[rows])
        )
        best.entry[rows[is_better]], best.squared[rows[is_better]] = (
            entry,
            sq_dists[is_better],
        )
        best.measured[rows] += 1
        return sq_dists


def _squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.einsum("ij,ij->i", differences, differences)


def _integer_sqrt_bounds(squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor and ceiling of each square root, correcting off-by-one float errors."""
    root = np.sqrt(squared).astype(np.int64)
    root -= root**2 > squared
    root += (root + 1) ** 2 <= squared
    return root, root + (root**2 < squared)
