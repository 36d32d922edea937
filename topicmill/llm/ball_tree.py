"""Exact maximum inner product search over sparse vectors using a ball tree (Ram and Gray, 2012).

A node's scores are bounded by the inner product of the query and the centroid, plus the query norm
times the radius. For sparse queries, a second bound uses the maximum offset from the centroid in
each of the query's dimensions. The search uses the tighter of the two bounds.

Bounds and scores use integer arithmetic. Distances are measured from the rounded centroids, and
both square roots are rounded up, so a bound never underestimates a score.
"""

from __future__ import annotations

import math
from collections import deque
from typing import NamedTuple

import numpy as np

from topicmill.llm.batches import lengths_to_offsets

LEAF_SIZE = 16
# Expand the highest-bound nodes in batches to amortize NumPy call overhead.
NODE_BATCH_SIZE = 48
POWER_ITERATIONS = 2


class SparseRows(NamedTuple):
    """Sparse non-negative integer vectors in a CSR-like layout. Each vector has at least one entry."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values for each vector."""
        return np.add.reduceat(entry_values, lengths_to_offsets(self.lengths)[:-1])

    def select(self, row_mask: np.ndarray) -> tuple[SparseRows, np.ndarray]:
        """Return the selected vectors with unused columns dropped, and the original indices of the used columns."""
        entry_mask = np.repeat(row_mask, self.lengths)
        columns = self.columns[entry_mask]
        is_used = np.bincount(columns) > 0
        reindexed = (np.cumsum(is_used) - 1).take(columns)
        return SparseRows(
            self.lengths[row_mask], reindexed, self.values[entry_mask]
        ), np.flatnonzero(is_used)


class SearchResult(NamedTuple):
    """The top-k rows by descending score, and the number of vectors scored during the search."""

    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


def _ceil_sqrt(value: int) -> int:
    return math.isqrt(value - 1) + 1 if value else 0


def _split_on_principal_axis(vectors: SparseRows, farthest_row: int) -> np.ndarray:
    """Return a median split mask along the principal axis, estimated by power iteration from ``farthest_row``."""
    projection = (np.arange(len(vectors.lengths)) == farthest_row).astype(float)
    for _ in range(POWER_ITERATIONS):
        axis = np.bincount(
            vectors.columns,
            vectors.values * np.repeat(projection - projection.mean(), vectors.lengths),
        )
        projection = vectors.sums(vectors.values * axis.take(vectors.columns))
    return np.argsort(np.argsort(projection, kind="stable")) >= len(projection) // 2


class BallTree:
    """A ball tree with nodes numbered in breadth-first order. Each node covers a contiguous range of positions."""

    def __init__(self, vectors: SparseRows, n_columns: int):
        n_rows = len(vectors.lengths)
        self._n_columns = n_columns
        self._row_at = np.zeros(n_rows, np.int64)
        nodes = []
        keys = []
        centroids = []
        max_offsets = []
        queue = deque([(0, np.arange(n_rows), *vectors.select(np.ones(n_rows, bool)))])
        while queue:
            start, rows, subset, columns = queue.popleft()
            centroid = np.bincount(subset.columns, subset.values).astype(
                np.int64
            ) // len(rows)
            column_max = np.zeros_like(centroid)
            np.maximum.at(column_max, subset.columns, subset.values)
            sq_dists = (
                subset.sums(
                    subset.values * (subset.values - 2 * centroid.take(subset.columns))
                )
                + centroid @ centroid
            )
            keys.append(len(nodes) * n_columns + columns)
            centroids.append(centroid)
            max_offsets.append(column_max - centroid)
            first_child = (
                len(nodes) + len(queue) + 1
                if len(rows) > LEAF_SIZE and sq_dists.any()
                else 0
            )
            nodes.append(
                (start, start + len(rows), _ceil_sqrt(int(sq_dists.max())), first_child)
            )
            if not first_child:
                self._row_at[start : start + len(rows)] = rows
                continue
            is_right = _split_on_principal_axis(subset, sq_dists.argmax())
            for child_start, child_mask in (
                (start, ~is_right),
                (start + len(rows) // 2, is_right),
            ):
                child_vectors, used_columns = subset.select(child_mask)
                queue.append(
                    (
                        child_start,
                        rows[child_mask],
                        child_vectors,
                        columns[used_columns],
                    )
                )

        self._first, self._end, self._radius, self._first_child = np.array(nodes).T
        self._keys, self._centroids, self._reaches = map(
            np.concatenate, (keys, centroids, max_offsets)
        )
        cells = vectors.columns * n_rows + np.repeat(
            np.argsort(self._row_at), vectors.lengths
        )
        order = np.argsort(cells)
        self._cells = cells[order]
        self._values = vectors.values[order]

    def _bounds(
        self, nodes: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        lookup_keys = nodes[:, None] * self._n_columns + columns
        idx = np.minimum(np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1)
        matched_weights = (self._keys[idx] == lookup_keys) * weights
        radius_bound = _ceil_sqrt(int(weights @ weights)) * self._radius[nodes]
        offset_bound = (self._reaches[idx] * matched_weights).sum(axis=1)
        return (self._centroids[idx] * matched_weights).sum(axis=1) + np.minimum(
            radius_bound, offset_bound
        )

    def _score(
        self, leaves: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return exact scores for the positions covered by ``leaves``, and 0 elsewhere."""
        n_rows = len(self._row_at)
        boundary_keys = (
            columns[:, None] * n_rows + boundary[leaves]
            for boundary in (self._first, self._end)
        )
        starts, ends = map(self._cells.searchsorted, boundary_keys)
        sizes = ends - starts
        entries = np.repeat(ends.ravel() - np.cumsum(sizes), sizes.ravel()) + np.arange(
            sizes.sum()
        )
        scores = np.zeros(n_rows, np.int64)
        np.add.at(
            scores,
            self._cells[entries] % n_rows,
            self._values[entries] * np.repeat(weights, sizes.sum(axis=1)),
        )
        return scores

    def search(
        self, columns: np.ndarray, weights: np.ndarray, k: int, floor: int = 1
    ) -> SearchResult:
        """Return the top ``k`` vectors scoring at least ``floor`` (must be positive). Ties go to the lower row index."""
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        n_scored = 0
        frontier = np.zeros(1, np.int64)
        bounds = self._bounds(frontier, columns, weights)
        while n_candidates := np.count_nonzero(bounds >= floor):
            best_first = np.argsort(-bounds)[:n_candidates]
            expanded = np.sort(frontier[best_first[:NODE_BATCH_SIZE]])
            deferred = best_first[NODE_BATCH_SIZE:]
            first_children = self._first_child[expanded]
            if len(leaves := expanded[first_children == 0]):
                leaf_scores = self._score(leaves, columns, weights)
                rows = np.append(rows, self._row_at[leaf_scores >= floor])
                scores = np.append(scores, leaf_scores[leaf_scores >= floor])
                top_k = np.lexsort((rows, -scores))[:k]
                rows, scores = rows[top_k], scores[top_k]
                floor = scores[-1] if len(top_k) == k else floor
                n_scored += int((self._end[leaves] - self._first[leaves]).sum())
            children = (first_children[first_children > 0, None] + (0, 1)).ravel()
            frontier = np.append(frontier[deferred], children)
            bounds = np.append(
                bounds[deferred], self._bounds(children, columns, weights)
            )
        return SearchResult(rows, scores, n_scored)
