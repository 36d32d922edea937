"""Tests for learning the code hierarchy and adding ancestor codes to label lines, using synthetic codes."""

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from topicmill.operators.hierarchy import add_ancestor_codes, learn_hierarchy
from topicmill.plans import labels, labels_sql
from topicmill.sources.tables import frame_from_rows


def make_label_lines_df(spark, lines):
    return frame_from_rows(spark, enumerate(lines), "line_no bigint, label_line string")


def test_parent_is_most_specific_code_that_nearly_always_cooccurs(spark):
    lines = ["C1,C11,CCAT"] * 9 + [" C11\t"] + ["CCAT, C1,C1"] * 5 + ["CCAT,C2"] * 4
    lines += ["X,CCAT"] * 8 + ["X,GCAT"] + ["ECAT,CCAT"] * 6 + ["A,B"] * 5 + [None, ""]
    hierarchy = learn_hierarchy(make_label_lines_df(spark, lines))
    assert_rows_equal(
        hierarchy.frame,
        [("C11", 10, "C1", 0.9, ["C1", "CCAT"]), ("C1", 14, "CCAT", 1.0, ["CCAT"])],
    )

    completed_df = add_ancestor_codes(
        make_label_lines_df(
            spark, [" C11\t", "C11,CCAT", " C1, CCAT ", "c11", "", None]
        ),
        hierarchy,
    )
    updated_rows = [(0, "C11,C1,CCAT", ["C1", "CCAT"]), (1, "C11,CCAT,C1", ["C1"])]
    assert_rows_equal(
        completed_df,
        [
            *updated_rows,
            (2, " C1, CCAT ", []),
            (3, "c11", []),
            (4, "", []),
            (5, None, []),
        ],
    )


def test_deep_hierarchy_resolves_to_root_when_too_large_to_broadcast(
    spark, tight_memory
):
    chain = ["ZCAT", *(f"Z{depth}" for depth in range(1, 14))]
    lines = make_label_lines_df(
        spark, [",".join(chain[: depth + 1]) for depth in range(len(chain))]
    )
    expected = [
        (code, chain[:depth][::-1]) for depth, code in enumerate(chain) if depth
    ]
    assert_rows_equal(
        learn_hierarchy(lines, min_lines=1).frame.select("code", "ancestors"), expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_label_lines_df(spark, [])
    assert_rows_equal(add_ancestor_codes(empty_df, learn_hierarchy(empty_df)), [])


@pytest.mark.parametrize("name", ["code_hierarchy", "completed_label_file"])
def test_matches_sql_on_sample_archive(spark, sample_dir, name):
    assert_matches_sql(
        getattr(labels, name)(spark, sample_dir),
        getattr(labels_sql, name.upper()),
        sample_dir,
    )
