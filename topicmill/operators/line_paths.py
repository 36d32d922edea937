"""Per-task sequence alignment for realigning a label file: find the best path through one block of lines.

A block is a matrix with one row per article and one column per label line. Each cell holds the evidence,
in nats, that the two match. Gap penalties reflect how rare gaps are, in the same unit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from topicmill.functions.labels import TOPIC_MARKER

# A misalignment is expected once every few hundred lines, and a long gap is only slightly rarer than a short one.
MISALIGNMENT_COST = 6.5
GAP_EXTENSION_COST = 0.05
GAP_OPEN_COST = MISALIGNMENT_COST - GAP_EXTENSION_COST
MIN_DUPLICATE_LINE_COST = 1.0
# Errors in a topic and a finer-grained code are correlated, so their evidence is not fully additive.
EVIDENCE_WEIGHT = 0.75


def _is_topic(code: str) -> bool:
    return TOPIC_MARKER.lower() in code


def evidence_matrix(
    predictions: Sequence[Sequence[Mapping]], code_lists: Sequence[Sequence[str]]
) -> np.ndarray:
    """Score each article's predicted codes against each label line's codes.

    A line with no topics is not evidence against a predicted topic, and likewise for finer-grained codes.
    """
    line_mask_by_code = defaultdict(lambda: np.zeros(len(code_lists), bool))
    line_mask_by_code_type = defaultdict(lambda: np.zeros(len(code_lists), bool))
    for column, codes in enumerate(code_lists):
        for code in codes:
            line_mask_by_code[code][column] = line_mask_by_code_type[_is_topic(code)][
                column
            ] = True
    evidence = np.zeros((len(predictions), len(code_lists)))
    for row, article_predictions in zip(evidence, predictions):
        for prediction in article_predictions:
            evidence_if_absent = (
                prediction["if_absent"]
                * line_mask_by_code_type[_is_topic(prediction["code"])]
            )
            row += np.where(
                line_mask_by_code[prediction["code"]],
                prediction["if_present"],
                evidence_if_absent,
            )
    evidence *= EVIDENCE_WEIGHT
    return evidence


def compute_skip_costs(line_hashes: Sequence[int]) -> np.ndarray:
    """Return the cost of skipping each line. A duplicate of the previous line is cheaper to skip, unless that line is common."""
    hash_counts = Counter(line_hashes)
    frequencies = np.array([hash_counts[line_hash] for line_hash in line_hashes]) / len(
        line_hashes
    )
    is_duplicate = np.append(False, np.equal(line_hashes[1:], line_hashes[:-1]))
    return np.where(
        is_duplicate,
        np.maximum(MISALIGNMENT_COST + np.log(frequencies), MIN_DUPLICATE_LINE_COST),
        MISALIGNMENT_COST,
    )


def best_diagonal_segments(
    evidence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each diagonal, return the maximum evidence sum of a contiguous segment, and the row and column of its midpoint."""
    n_rows, n_columns = evidence.shape
    if n_rows > n_columns:
        max_sums, columns, rows = best_diagonal_segments(evidence.T)
        return max_sums, rows, columns
    running_sums, max_sums = np.zeros((2, n_rows + n_columns - 1))
    start_rows, mid_rows = np.zeros((2, len(running_sums)), int)
    for row, row_evidence in enumerate(evidence):
        diagonals = slice(n_rows - 1 - row, n_rows - 1 - row + n_columns)
        start_rows[diagonals] = np.where(
            running_sums[diagonals] > 0, start_rows[diagonals], row
        )
        running_sums[diagonals] = np.maximum(running_sums[diagonals], 0) + row_evidence
        mid_rows[diagonals] = np.where(
            running_sums[diagonals] > max_sums[diagonals],
            (start_rows[diagonals] + row) // 2,
            mid_rows[diagonals],
        )
        max_sums[diagonals] = np.maximum(max_sums[diagonals], running_sums[diagonals])
    return max_sums, mid_rows, mid_rows + np.arange(len(running_sums)) - (n_rows - 1)


class _RowScores(NamedTuple):
    """The best path scores from the top-left corner to the grid points ``above`` and ``below`` one row.

    :param unpaired: the same as ``below``, restricted to paths that leave the row unmatched in a gap.
    :param gap_began: the first row of that gap where it scores higher than a match, and -1 elsewhere.
    """

    above: np.ndarray
    below: np.ndarray
    unpaired: np.ndarray
    gap_began: np.ndarray


def _cumulative_skip_costs(skip_costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost of skipping all lines before each grid point, both individually and by extending an open gap."""
    return np.append(0.0, np.cumsum(skip_costs)), GAP_EXTENSION_COST * np.arange(
        len(skip_costs) + 1
    )


def _iter_row_scores(
    evidence: np.ndarray, skip_costs: np.ndarray
) -> Iterator[_RowScores]:
    cum_skip_costs, cum_extension_costs = _cumulative_skip_costs(skip_costs)
    unpaired = np.full(len(cum_skip_costs), -np.inf)
    gap_start_rows = np.zeros(len(cum_skip_costs), np.int32)
    below = np.append(0.0, unpaired[1:])
    for row, row_evidence in enumerate(evidence):
        above = np.maximum(
            np.maximum.accumulate(below + cum_skip_costs) - cum_skip_costs,
            np.maximum.accumulate(below + cum_extension_costs)
            - cum_extension_costs
            - GAP_OPEN_COST,
        )
        gap_start_rows[above - GAP_OPEN_COST > unpaired] = row
        unpaired = np.maximum(unpaired, above - GAP_OPEN_COST) - GAP_EXTENSION_COST
        paired = np.append(-np.inf, above[:-1] + row_evidence)
        below = np.maximum(paired, unpaired)
        yield _RowScores(
            above, below, unpaired, np.where(paired >= unpaired, -1, gap_start_rows)
        )


def best_path(
    evidence: np.ndarray, skip_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matched rows and columns of the best global alignment, with affine gap costs (Gotoh, 1982)."""
    cum_skip_costs, cum_extension_costs = _cumulative_skip_costs(skip_costs)
    traceback_table = [
        (scores.below, scores.gap_began)
        for scores in _iter_row_scores(evidence, skip_costs)
    ]
    pairs, (row, column) = [], evidence.shape
    while row:
        (row_scores, gap_start_rows), prefix = traceback_table[row - 1], slice(
            column + 1
        )
        gap_costs = (
            GAP_OPEN_COST + cum_extension_costs[column] - cum_extension_costs[prefix]
        )
        column = int(
            np.argmax(
                row_scores[prefix]
                - np.minimum(cum_skip_costs[column] - cum_skip_costs[prefix], gap_costs)
            )
        )
        if gap_start_rows[column] >= 0:
            row = gap_start_rows[column]
        else:
            row, column = row - 1, column - 1
            pairs.append((row, column))
    return tuple(np.array(pairs[::-1], int).reshape(-1, 2).T)


def compute_path_margins(
    evidence: np.ndarray,
    skip_costs: np.ndarray,
    line_hashes: np.ndarray,
    path: Mapping[int, int],
) -> np.ndarray:
    """For each row of the best ``path``, return its margin over the best path that matches the row to a different line or none.

    ``line_hashes`` identify the label lines; a line with identical text does not count as an alternative.
    The best score through any cell is the sum of the best forward and backward scores at that cell.
    """
    backward_pass = _iter_row_scores(evidence[::-1, ::-1], skip_costs[::-1])
    backward_scores = [
        (scores.above[::-1], scores.unpaired[::-1]) for scores in backward_pass
    ]
    margins = []
    for row, scores in enumerate(_iter_row_scores(evidence, skip_costs)):
        backward_below, backward_unpaired = backward_scores.pop()
        if row in path:
            match_scores = scores.above[:-1] + evidence[row] + backward_below[1:]
            # Both passes include the cost of opening the gap and of this row, so add it back once.
            unmatched_score = (
                scores.unpaired + backward_unpaired
            ).max() + MISALIGNMENT_COST
            margins.append(
                match_scores[path[row]]
                - match_scores[line_hashes != line_hashes[path[row]]].max(
                    initial=unmatched_score
                )
            )
    return np.array(margins)
