"""Tests for token ID blocks and token files: lossless round trips and the binary block layout."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows
from topicmill.llm import token_files
from topicmill.llm.frame_blocks import decode_blocks, encode_blocks


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.integers(1, 700), st.integers(0, 32), st.sampled_from([0.1, 50, 90, 100]))
def test_blocks_round_trip_at_any_bit_width(n_ids, bit_width, percentile):
    rng = np.random.default_rng(n_ids)
    ids = np.where(
        rng.random(n_ids) < 0.03,
        rng.integers(0, 2**32, n_ids),
        rng.integers(0, 2**bit_width, n_ids),
    )
    assert (
        decode_blocks(*encode_blocks(ids, percentile))[:n_ids].tolist() == ids.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = np.array([1000, 1001] * 64)
    ids[4] = 1000 + 2 * 300
    header = bytes([0xE8, 3, 0, 0, 1, 1, 2])
    low_bits = bytes([0b10101010] * 16)
    exception = bytes([4, 44, 1])
    assert encode_blocks(ids, 90)[0].tobytes() == header + low_bits + exception


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, tokenizer_file, plain_ids, setting
):
    output_dir = tmp_path / "token files"
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4), setting(
        "spark.sql.adaptive.enabled", False
    ):
        token_files.write_token_files(
            documents(spark, make_edge_case_rows()),
            str(output_dir),
            tokenizer_file,
            2,
            file_tokens=2000,
        )
    files = sorted(output_dir.glob("v*/*.tokens"))
    # Simulate a partial file left behind by a failed task.
    files[0].with_name("000000-0000-lost.tokens").write_bytes(b"half a file")

    rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in rows],
        [(doc_id, plain_ids(text, 2)) for doc_id, text, *_ in make_edge_case_rows()],
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert len(files) >= 3
    with token_files.open_token_file(files[0].as_uri()) as file:
        assert (
            file.tokens(100, 700).tobytes()
            == b"".join(row.ids for row in rows)[400:2800]
        )


def test_truncated_file_is_rejected(tmp_path):
    (tmp_path / "cut.tokens").write_bytes(b"half a file")
    with pytest.raises(ValueError, match="complete"), token_files.open_token_file(
        str(tmp_path / "cut.tokens")
    ):
        pass


def test_empty_input_produces_empty_dataset(spark, tmp_path, tokenizer_file):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file, 2
    )
    assert_rows_equal(token_files.read_token_files(spark, str(tmp_path)), [])
