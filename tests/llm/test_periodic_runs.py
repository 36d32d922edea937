"""Tests for periodic runs against a brute-force search over every period. The repetitive texts are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import collapse_word_runs, find_runs_brute_force
from tests.plan_checks import get_physical_plan
from topicmill.llm.basic_factors import find_runs
from topicmill.llm.periodic_runs import collapse_runs


def found(symbols, min_length=2):
    return list(
        zip(
            *(
                field.tolist()
                for field in find_runs(np.array(symbols, np.int64), min_length)
            )
        )
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return [rng.randrange(3)]
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    repeated = unit * rng.randint(1, 9)
    return (
        repeated[rng.randrange(len(unit)) :][: rng.randint(1, 150)]
        + unit[: rng.randrange(len(unit))]
    )


def test_matches_brute_force_on_all_short_binary_sequences():
    for symbols in (
        symbols for length in range(11) for symbols in product((0, 1), repeat=length)
    ):
        assert found(symbols) == find_runs_brute_force(symbols, 2)


def test_matches_brute_force_on_nested_repeats():
    rng = random.Random(0)
    for _ in range(400):
        symbols = generate_nested_repeats(rng, 5) + generate_nested_repeats(rng, 4)
        assert found(symbols) == find_runs_brute_force(symbols, 2)


def test_matches_brute_force_on_sequences_with_many_runs():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    for symbols in (
        fibonacci,
        [n.bit_count() % 2 for n in range(700)],
        ([0, 1] * 70 + [1, 0] * 70) * 2,
    ):
        assert found(symbols, 12) == find_runs_brute_force(symbols, 12)


@pytest.mark.parametrize("period", [1, 3, 70_001])
def test_finds_very_long_run(period):
    assert found(np.arange(200_000) % period) == [(0, 200_000, period)]


def test_removes_only_repeats_and_preserves_whitespace(spark):
    texts = [
        "Intro:\n" + "buy now\tcheap\n" * 4 + "buy\n\nEnd ",
        "ha " * 11,
        "ha " * 11,
        "Ha " + "ha " * 12,
    ]
    collapsed_df = collapse_runs(
        documents(spark, enumerate(texts)).select("doc_id", "text")
    )
    expected = [
        (0, "Intro:\nbuy now\tcheap\n\nEnd ", [(1, 13, 3)]),
        (1, texts[1], []),
        (2, texts[2], []),
    ]
    assert_rows_equal(collapsed_df, [*expected, (3, "Ha ha ", [(1, 12, 1)])])
    assert "Exchange" not in get_physical_plan(collapsed_df)


def test_collapses_overlapping_runs_in_many_documents(spark):
    rng = random.Random(1)
    word_lists = [
        [
            ["a", "é", "bb"][symbol]
            for symbol in generate_nested_repeats(rng, 4)
            + generate_nested_repeats(rng, 4)
        ]
        for _ in range(150)
    ]
    docs = documents(spark, enumerate(map(" ".join, word_lists))).select(
        "doc_id", "text"
    )
    runs = [find_runs_brute_force(words, 6) for words in word_lists]
    expected = [
        (n, " ".join(collapse_word_runs(words, runs[n])), runs[n])
        for n, words in enumerate(word_lists)
    ]
    assert_rows_equal(collapse_runs(docs, min_words=6), expected)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_case_rows_pass_through_unchanged(spark, rows):
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS runs", "2 AS other_0", "3 AS is_null"
    )
    assert_rows_equal(
        collapse_runs(docs),
        [(*row, 2, 3, []) for row in with_conflicting_columns(rows)],
    )
