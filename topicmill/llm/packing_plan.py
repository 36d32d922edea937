"""Plan which chunk lengths are packed into the same sequence, using only the length histogram.

This is non-negative least squares histogram packing (Krell et al., 2021). The cost is independent of
the number of chunks. Memory is quadratic and time is cubic in the window size: about 20 MB
and a few seconds at 1,024 tokens.
"""

from __future__ import annotations

import math
import operator
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-9
# Rank-one updates to the inverse are applied in batches of this size, as one matrix product.
UPDATE_BATCH_SIZE = 48


class Layout(NamedTuple):
    """A group of ``repeats`` sequences that each hold one chunk per entry in ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


class PlacementRun(NamedTuple):
    """The placement of chunks of one length, from ``first_rank`` up to the next run of that length.

    Each consecutive sequence holds ``per_sequence`` adjacent chunks. ``position`` is the first chunk's
    global token position, ``sequence_id * window + offset``.
    """

    first_rank: int
    position: int
    per_sequence: int


def find_exact_fit_combinations(is_present: np.ndarray) -> np.ndarray:
    """Return all triples of sizes flagged in ``is_present`` that sum to its last index. Size 0 means no chunk."""
    capacity = len(is_present) - 1
    small, middle = (
        grid.ravel()
        for grid in np.meshgrid(
            np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1)
        )
    )
    triples = np.column_stack([capacity - small - middle, middle, small])
    triples = triples[(triples[:, 0] >= middle) & (middle >= small)]
    return triples[(is_present[triples] | (triples == 0)).all(axis=1)]


class _IncrementalInverse:
    """The inverse of a symmetric matrix, updated as rows are added and removed. Unused slots are all zeros."""

    def __init__(self, n_slots: int):
        self._matrix = np.zeros((n_slots, n_slots))
        self._vectors = np.zeros((UPDATE_BATCH_SIZE, n_slots))
        self._scales = np.zeros(UPDATE_BATCH_SIZE)
        self._n_pending = 0

    def times(self, sparse_vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_vector)
        pending_weights = self._scales * (
            self._vectors[:, nonzero] @ sparse_vector[nonzero]
        )
        return (
            sparse_vector[nonzero] @ self._matrix[nonzero]
            + pending_weights @ self._vectors
        )

    def add_square(self, vector: np.ndarray, scale: float) -> None:
        if self._n_pending == UPDATE_BATCH_SIZE:
            self._matrix += (self._vectors.T * self._scales) @ self._vectors
            self._scales[:] = self._n_pending = 0
        self._vectors[self._n_pending], self._scales[self._n_pending] = vector, scale
        self._n_pending += 1

    def remove(self, slot: int) -> np.ndarray:
        """Free a slot and return the change in the solution per unit of that slot's coefficient."""
        row = self.times(np.arange(len(self._matrix)) == slot)
        self.add_square(row, -1 / row[slot])
        self._matrix[slot] = self._matrix[:, slot] = self._vectors[:, slot] = 0
        return -row / row[slot]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimise the squared error against ``histogram``.

    This is Lawson and Hanson's active set method. It uses fewer combinations than there are sizes, so
    the rounding error is small. Each active combination occupies a slot in the inverse Gram matrix.
    """
    scale = max(1.0, float(histogram.max()))
    n_sizes = len(histogram)
    scaled_histogram = histogram / scale
    sizes_by_position = np.ascontiguousarray(combinations.T)
    active = np.full(n_sizes, -1)
    sizes = np.zeros((n_sizes, combinations.shape[1]), int)
    counts = np.zeros(n_sizes)
    inverse = _IncrementalInverse(n_sizes)
    error = math.inf
    while len(combinations):
        residual = scaled_histogram - _count_used_chunks(sizes, counts, n_sizes)
        gains = reduce(operator.iadd, map(residual.take, sizes_by_position))
        best = int(gains.argmax())
        column = _count_used_chunks(combinations[[best]], np.ones(1), n_sizes)
        gram_column = column[sizes].sum(axis=1)
        update_vector = inverse.times(gram_column)
        schur_complement = column @ column - gram_column @ update_vector
        if (
            min(gains[best], schur_complement) < TOLERANCE
            or residual @ residual >= error
        ):
            break
        error, slot = residual @ residual, active.argmin()
        active[slot], sizes[slot], update_vector[slot] = best, combinations[best], -1
        inverse.add_square(update_vector, 1 / schur_complement)
        candidate = counts - update_vector * (gains[best] / schur_complement)
        while (candidate < 0).any():
            steps = np.divide(
                counts,
                counts - candidate,
                out=np.full(n_sizes, np.inf),
                where=candidate < 0,
            )
            slot = steps.argmin()
            counts = np.maximum(counts + steps[slot] * (candidate - counts), 0)
            candidate += candidate[slot] * inverse.remove(slot)
            active[slot], sizes[slot], counts[slot], candidate[slot] = -1, 0, 0, 0
        counts = candidate
    return np.bincount(
        active[active >= 0], counts[active >= 0] * scale, len(combinations)
    )


def _count_used_chunks(
    combinations: np.ndarray, counts: np.ndarray, n_sizes: int
) -> np.ndarray:
    used_counts = np.bincount(
        combinations.ravel(), np.repeat(counts, combinations.shape[1]), n_sizes
    )
    used_counts[0] = 0
    return used_counts


def least_squares_layouts(remaining: Counter[int], window: int) -> list[Layout]:
    """Return layouts that fill the window, with repeats from the rounded solution, capped by the ``remaining`` chunks.

    The chunks used are subtracted from ``remaining`` in place.
    """
    histogram = np.array([remaining[length] for length in range(window + 1)], float)
    combinations = find_exact_fit_combinations(histogram > 0)
    solution = solve_repeat_counts(combinations, histogram)
    layouts = []
    for index in sorted(np.flatnonzero(solution), key=lambda index: -solution[index]):
        length_counts = Counter(filter(None, combinations[index].tolist()))
        if repeats := min(
            round(solution[index]),
            *(remaining[length] // copies for length, copies in length_counts.items()),
        ):
            remaining.subtract(
                {length: copies * repeats for length, copies in length_counts.items()}
            )
            layouts.append(Layout(tuple(length_counts.elements()), repeats))
    return layouts


def best_fit_layouts(remaining: Mapping[int, int], window: int) -> list[Layout]:
    """Pack chunks with best-fit decreasing bin packing. Sequences with the same layout are filled together."""
    by_free_space: dict[int, list[Layout]] = defaultdict(list)
    for length, n_chunks in sorted(remaining.items(), reverse=True):
        while n_chunks:
            free_space = min(
                (
                    space
                    for space, layouts in by_free_space.items()
                    if layouts and space >= length
                ),
                default=window,
            )
            layout = (
                by_free_space[free_space].pop()
                if free_space < window
                else Layout((), n_chunks)
            )
            copies = min(free_space // length, n_chunks)
            repeats = min(layout.repeats, n_chunks // copies)
            by_free_space[free_space - copies * length].append(
                Layout(layout.lengths + (length,) * copies, repeats)
            )
            if layout.lengths and repeats < layout.repeats:
                by_free_space[free_space].append(
                    Layout(layout.lengths, layout.repeats - repeats)
                )
            n_chunks -= copies * repeats
    return [layout for layouts in by_free_space.values() for layout in layouts]


def plan_runs(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> dict[int, list[PlacementRun]]:
    """Return the placement runs for every chunk in ``histogram``, keyed by length.

    While padding exceeds the fraction ``max_padding`` of all sequences, the emptiest layout is dropped.
    Its chunks are concatenated after the others, where a chunk may cross a sequence boundary.
    """
    remaining = Counter(histogram)
    layouts = least_squares_layouts(remaining, window)
    layouts += best_fit_layouts(remaining, window)
    layouts.sort(key=lambda layout: -sum(layout.lengths))

    padding_budget = max_padding * window * sum(layout.repeats for layout in layouts)
    runs: dict[int, list[PlacementRun]] = defaultdict(list)
    placed_counts: Counter[int] = Counter()
    n_sequences = 0
    for lengths, repeats in layouts:
        if padding := window - sum(lengths):
            repeats = min(repeats, int(padding_budget // padding))
            padding_budget -= padding * repeats
        if not repeats:
            break
        position = n_sequences * window
        for length, copies in Counter(lengths).items():
            runs[length].append(PlacementRun(placed_counts[length], position, copies))
            placed_counts[length] += copies * repeats
            position += copies * length
        n_sequences += repeats

    position = n_sequences * window
    for length, n_chunks in sorted((Counter(histogram) - placed_counts).items()):
        runs[length].append(PlacementRun(placed_counts[length], position, n_chunks))
        position += n_chunks * length
    return runs
