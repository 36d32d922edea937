"""Tests that results stay correct when tasks fail midway and are retried, as after an executor loss."""

import pytest
from pyspark import TaskContext

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text
from topicmill.llm import packing, simhash, token_files

ROWS = [(n, generate_text(n % 25, 30 + 7 * (n % 25))) for n in range(40)]


@pytest.fixture
def docs(spark, monkeypatch):
    """Return documents, with `mapInArrow` patched so each task's first attempt fails after one output batch."""
    df = documents(spark, ROWS)
    original_map_in_arrow = type(df).mapInArrow

    def flaky_map_in_arrow(input_df, function, schema):
        def fail_on_first_attempt(batches):
            for batch in function(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("This failure is made up for the test.")

        return original_map_in_arrow(input_df, fail_on_first_attempt, schema)

    monkeypatch.setattr(type(df), "mapInArrow", flaky_map_in_arrow)
    return df


def test_files_from_failed_attempts_are_not_read(
    spark, docs, tmp_path, tokenizer_file, plain_ids
):
    token_files.write_token_files(docs, str(tmp_path), tokenizer_file, end_id=2)
    stored_rows = token_files.read_token_files(spark, str(tmp_path)).collect()
    sorted_rows = sorted(stored_rows, key=lambda row: row.start)
    assert [(row.doc_id, row.ids) for row in sorted_rows] == [
        (doc_id, plain_ids(text, 2)) for doc_id, text in ROWS
    ]
    (version_dir,) = tmp_path.glob("v*")
    assert (
        len(list(version_dir.glob("*.tokens")))
        == 2 * spark.read.parquet(str(version_dir / "manifest")).count()
    )


def test_every_token_is_packed_once(docs, tokenizer_file, plain_ids):
    pieces = sorted(packing.pack(docs, tokenizer_file, 64, end_id=0).collect())
    assert b"".join(row.ids for row in pieces) == b"".join(
        plain_ids(text, 0) for _, text in ROWS
    )


def test_every_near_duplicate_is_counted_once(docs):
    result_df = simhash.find_near_duplicates(docs).select(
        "doc_id", "component_id", "component_size"
    )
    assert_rows_equal(
        result_df, [(n, n % 25, 2 if n % 25 < 15 else 1) for n in range(40)]
    )
