"""Tests that sequence packing places every token exactly once, with little padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.shuffles import get_shuffled_columns
from topicmill.llm import packing, packing_plan


def test_repeat_counts_satisfy_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 1000, 40)).astype(
        float
    )
    combinations = packing_plan.find_exact_fit_combinations(histogram > 0)
    matrix = np.array(
        [np.bincount(sizes, minlength=41)[1:] for sizes in combinations]
    ).T
    counts = packing_plan.solve_repeat_counts(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ counts)
    assert set(combinations.sum(axis=1)) == {40}
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[counts > 0]).max() < 1e-4
    )


def test_least_squares_packs_tighter_than_greedy_best_fit():
    histogram = {4: 600, 3: 1200}
    assert packing_plan.least_squares_layouts(Counter(histogram), 10) == [
        ((4, 3, 3), 600)
    ]
    assert (
        sum(layout.repeats for layout in packing_plan.best_fit_layouts(histogram, 10))
        == 700
    )


def test_large_window_is_solved_using_observed_lengths():
    histogram = Counter({401: 600, 311: 600, 312: 600, 1023: 5, 1: 5})
    assert packing_plan.least_squares_layouts(histogram, 1024) == [
        ((401, 312, 311), 600),
        ((1023, 1), 5),
    ]


@pytest.mark.parametrize("window", [1, 7, 64, 1024, 1500])
@pytest.mark.parametrize("max_padding", [0, 0.005, 1])
def test_plan_assigns_non_overlapping_spans(window, max_padding):
    rng = random.Random(window)
    histogram = Counter(
        min(window, 1 + int(rng.expovariate(2 / window))) for _ in range(1500)
    )
    spans = []
    for length, runs in packing_plan.plan_runs(histogram, window, max_padding).items():
        for rank in range(histogram[length]):
            run = max(run for run in runs if run.first_rank <= rank)
            sequence_index, slot = divmod(rank - run.first_rank, run.per_sequence)
            spans.append(
                (
                    start := run.position + sequence_index * window + slot * length,
                    start + length,
                )
            )
    spans.sort()
    assert len(spans) == 1500
    assert all(
        start in (end, -(-end // window) * window)
        for (_, end), (start, _) in zip([(0, 0), *spans], spans)
    )
    assert (
        spans[-1][1] - sum(end - start for start, end in spans)
        <= 1.1 * max_padding * spans[-1][1]
    )
    assert max_padding < 1 or all(
        start // window == (end - 1) // window for start, end in spans
    )


def test_packs_all_tokens_of_edge_case_rows_regardless_of_partitioning(
    spark, tokenizer_file, plain_ids, setting
):
    rows, window = make_edge_case_rows(), 256
    pieces = packing.pack(documents(spark, rows), tokenizer_file, window, 0).collect()
    token_counts = Counter(
        (row.doc_id, row.doc_tokens, row.start + n, token)
        for row in pieces
        for n, token in enumerate(np.frombuffer(row.ids, "<u4"))
    )
    expected_ids = [
        (doc_id, np.frombuffer(plain_ids(text, 0), "<u4")) for doc_id, text, *_ in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), n, token)
        for doc_id, ids in expected_ids
        for n, token in enumerate(ids)
    )

    sequences = defaultdict(dict)
    for row in sorted(pieces, key=lambda row: row.offset):
        sequences[row.sequence_id][row.offset] = row.length
    assert sorted(sequences) == list(range(len(sequences)))
    for lengths in sequences.values():
        *offsets, end = accumulate(lengths.values(), initial=0)
        assert offsets == list(lengths) and end <= window
    assert (
        sum(sum(lengths.values()) for lengths in sequences.values())
        == token_counts.total()
    )
    assert token_counts.total() > 0.99 * window * len(sequences)

    with setting("spark.sql.shuffle.partitions", 5):
        assert_rows_equal(
            packing.pack(
                documents(spark, rows[::-1]).coalesce(2), tokenizer_file, window, 0
            ),
            pieces,
        )


def test_splits_poorly_fitting_documents_and_pads_sequences(
    spark, tokenizer_file, plain_ids
):
    docs = documents(spark, [(7, "a b c d e")] * 3)
    pieces_df = packing.pack(docs, tokenizer_file, 10, 0)
    assert "ids" not in get_shuffled_columns(pieces_df)
    sequences_df = packing.assemble_sequences(pieces_df, 10, pad_id=9)
    token_stream = plain_ids("a b c d e", 0) * 3 + plain_ids("", 9, 9)
    assert_rows_equal(
        sequences_df,
        [
            (0, token_stream[:40], [7, 7], [6, 4]),
            (1, token_stream[40:], [7, 7], [2, 6]),
        ],
    )


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert_rows_equal(packing.pack(documents(spark, []), tokenizer_file, 1024, 0), [])
