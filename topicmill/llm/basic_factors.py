"""Find all maximal repetitions (runs) using the dictionary of basic factors (Karp, Miller and Rosenberg, 1972).

The dictionary assigns an id to every factor (substring) of power-of-two length, so that equal factors
share an id. A run whose period is between such a length and twice that length starts with a factor
that recurs one period later. A factor's occurrences within twice its length form at most three
arithmetic progressions, each yielding at most two candidate periods. Verified candidates are extended
using the same ids. The algorithm takes O(n log n) steps and sorts O(n log n) keys, regardless of how
repetitive the sequence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np


class Runs(NamedTuple):
    """Maximal periodic substrings spanning at least two full periods, sorted by start and period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _iter_factor_levels(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each level's factor length, factor ids, and repeated-factor positions sorted by id and position.

    A factor that occurs only once or extends past the end gets a unique negative id. No longer
    factor containing it can repeat, so iteration stops after a few levels on typical text.
    """
    keys, positions = symbols, np.arange(len(symbols))
    for level in count():
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        positions = positions[order[is_repeated]]
        if not len(positions):
            return
        factor_ids = -1 - np.arange(len(symbols) + 1, dtype=np.int32)
        factor_ids[positions] = np.cumsum(is_boundary[:-1][is_repeated])
        yield 2**level, factor_ids, positions
        positions = positions[factor_ids[positions + 2**level] > 0]
        keys = (
            factor_ids[positions].astype(np.int64) << 32
            | factor_ids[positions + 2**level]
        )


def _iter_candidate_runs(
    length: int, factor_ids: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate starts and periods covering every run with a period in ``[length, 2 * length)``.

    Occurrences at most ``length / 2`` apart form an arithmetic progression inside a substring with a
    shorter period. That periodicity breaks at the same offset in a run's first and second periods, so
    both start the same number of occurrences before the end of their progressions. If the run ends
    before the break, its second period starts at the later progression's first occurrence.
    """
    # Pack the factor id into the high bits so that one subtraction checks for both equal ids and nearby positions.
    keys = factor_ids[positions].astype(np.int64) << 33 | positions
    is_boundary = np.diff(keys, prepend=0) > length // 2
    progression = np.cumsum(is_boundary) - 1
    first_idx = np.flatnonzero(is_boundary)
    last_idx = np.append(first_idx[1:], len(keys)) - 1
    first_keys = np.append(keys[first_idx], np.iinfo(np.int64).max)
    idx = np.arange(len(keys))
    next_prog = progression + 1
    while (is_near := first_keys[next_prog] - keys[idx] < 2 * length).any():
        idx, next_prog = idx[is_near], next_prog[is_near]
        aligned = np.maximum(
            last_idx[next_prog] - (last_idx[progression[idx]] - idx),
            first_idx[next_prog],
        )
        for successor, is_new in (
            (first_idx[next_prog], True),
            (aligned, aligned > first_idx[next_prog]),
        ):
            period = positions[successor] - positions[idx]
            is_candidate = is_new & (period >= length) & (period < 2 * length)
            yield positions[idx[is_candidate]], period[is_candidate]
        next_prog = next_prog + 1


def find_runs(symbols: np.ndarray, min_length: int = 2) -> Runs:
    """Find runs of at least ``min_length`` in a sequence of non-negative integers, each with its smallest period."""
    ids_by_level = []
    squares = [np.zeros((2, 0), np.int64)]
    for length, factor_ids, positions in _iter_factor_levels(symbols):
        ids_by_level.append(factor_ids)
        for start, period in _iter_candidate_runs(length, factor_ids, positions):
            is_run_start = (
                ids_by_level[0][start - 1] != ids_by_level[0][start + period - 1]
            )
            is_square = factor_ids[start + period - length] == factor_ids.take(
                start + 2 * period - length, mode="clip"
            )
            squares.append(np.stack([start, period])[:, is_run_start & is_square])

    start, period = np.concatenate(squares, axis=1)
    end = start + 2 * period
    for level, factor_ids in reversed(list(enumerate(ids_by_level))):
        end += (factor_ids[end - period] == factor_ids[end]) * 2**level

    # Multiples of a run's period produce the same span, so deduplicate and keep the smallest period.
    order = np.lexsort((period, end, start))
    distinct = order[
        (np.diff(start[order], prepend=-1) != 0)
        | (np.diff(end[order], prepend=-1) != 0)
    ]
    selected = distinct[end[distinct] - start[distinct] >= min_length]
    return Runs(start[selected], end[selected] - start[selected], period[selected])
