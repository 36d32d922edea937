"""Tests for joining documents to a table of per-row decisions that is too large to broadcast."""

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.shuffles import get_shuffled_columns
from topicmill.llm import pinned
from topicmill.llm.rows import join_by_row_key, row_key
from topicmill.sources.scratch import store

ROWS = make_edge_case_rows() + [(n, f"text {n}") for n in range(1000, 1300)]


@pytest.mark.parametrize("is_pinned", [True, False])
def test_pinning_preserves_join_results_and_avoids_shuffling_text(
    spark, tight_memory, monkeypatch, is_pinned
):
    monkeypatch.setattr(pinned, "CHUNK_BITS", 5)
    docs = documents(spark, ROWS)
    decisions_df = store(
        docs.where("doc_id % 3 = 0")
        .select(row_key(), docs.doc_id.cast("string").alias("size"))
        .distinct()
    )
    filtered_df = (pinned.pin(docs) if is_pinned else docs).where(
        "NOT (doc_id <=> 1002)"
    )
    rows = [row for row in with_conflicting_columns(ROWS) if row[0] != 1002]
    left_join_rows = [
        (row, str(row[0]) if row[0] is not None and row[0] % 3 == 0 else None)
        for row in rows
    ]
    for how, expected in [
        ("left", left_join_rows),
        ("left_semi", [(row,) for row, size in left_join_rows if size]),
        ("left_anti", [(row,) for row, size in left_join_rows if not size]),
    ]:
        joined_df = join_by_row_key(filtered_df, row_key(), decisions_df, how).drop(
            "row_key"
        )
        assert_rows_equal(joined_df, expected)
        assert get_shuffled_columns(joined_df).isdisjoint({"doc", "text"}) == is_pinned
    assert not [
        table for table in spark.sql("SHOW TABLES").collect() if not table.isTemporary
    ]
