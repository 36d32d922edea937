"""Tests for ranked search against brute-force scoring of every document. All texts are synthetic."""

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from topicmill.llm import queries, queries_sql
from topicmill.llm.ball_tree import BallTree, SparseRows
from topicmill.llm.lexical_search import rank_documents


def build_ball_tree(matrix):
    return BallTree(
        SparseRows((matrix > 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]),
        matrix.shape[1],
    )


@pytest.mark.parametrize(
    ("n_columns", "density", "largest"),
    [(2, 1, 10**6), (3, 1, 3), (40, 0.1, 2), (300, 0.03, 10**6)],
)
def test_ball_tree_returns_top_k_inner_products_with_ties_in_row_order(
    n_columns, density, largest
):
    rng = np.random.default_rng(n_columns)
    matrix = rng.integers(1, largest + 1, (3000, n_columns)) * (
        rng.random((3000, n_columns)) < density
    )
    matrix = matrix[matrix.any(axis=1)]
    tree = build_ball_tree(matrix)
    for k in (1, 7, 50, 5000):
        columns = np.sort(rng.permutation(n_columns)[:5])
        weights = rng.integers(0, 9, len(columns))
        scores = matrix[:, columns] @ weights
        top_k_rows = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        hits = tree.search(columns, weights, k)
        assert (hits.rows.tolist(), hits.scores.tolist()) == (
            top_k_rows.tolist(),
            scores[top_k_rows].tolist(),
        )


def test_radius_bound_prunes_when_per_dimension_bounds_cannot():
    rng = np.random.default_rng(0)
    spikes = 3000 * np.eye(60, dtype=int)[rng.integers(60, size=10_000)]
    matrix = rng.integers(1, 1000, (200, 60)).repeat(50, axis=0) + spikes
    matrix[:50] += 700
    assert (
        build_ball_tree(matrix).search(np.arange(60), np.ones(60, int), 10).n_scored
        < len(matrix) / 4
    )


def asked(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_ranking_matches_brute_force_with_edge_cases_and_duplicates(spark, block_bytes):
    rows = make_edge_case_rows() + [
        (n, generate_text(n if n % 3 else 53, 80)) for n in range(1000, 1400)
    ]
    searches = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, generate_text(50, 8)),
        (20, generate_text(53, 9)),
        (21, "Bade"),
        (21, "vivi, none"),
    ]
    ranking_df = rank_documents(
        documents(spark, rows), asked(spark, searches * 2), 5, block_bytes=block_bytes
    )
    assert_rows_equal(ranking_df, plain.ranking(rows, searches, 5))


@pytest.mark.parametrize(
    ("rows", "searches"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_input_returns_no_rows(spark, rows, searches):
    assert_rows_equal(
        rank_documents(documents(spark, rows), asked(spark, searches), 5), []
    )


def test_ranked_documents_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.ranked_documents(spark, sample_dir),
        queries_sql.RANKED_DOCUMENTS,
        sample_dir,
    )
