"""Tests for reading and writing line-delimited text files."""

import gzip

import pytest
from pyspark.sql.functions import xxhash64

from tests.comparison import assert_rows_equal, read_part_file_lines
from tests.plan_checks import get_physical_plan
from topicmill.sources import lines
from topicmill.sources.tables import frame_from_rows


@pytest.mark.parametrize("split_bytes", [700, 2**20])
def test_line_numbers_follow_file_order_regardless_of_split_size(
    spark, setting, tmp_path, split_bytes
):
    expected = []
    for name, n_lines in [("a.txt", 5), ("b c.txt", 900), ("d.txt", 0), ("e.txt", 200)]:
        content = [
            "" if line_no % 7 == 0 else f"{name} {line_no % 50}"
            for line_no in range(n_lines)
        ]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in content))
        expected += content
    with setting("spark.sql.files.maxPartitionBytes", split_bytes), setting(
        "spark.sql.files.openCostInBytes", 1
    ):
        indexed_lines = lines.read_indexed_lines(spark, str(tmp_path))
        assert indexed_lines.n_lines == len(expected)
        assert_rows_equal(indexed_lines.frame, enumerate(expected))
        blank_lines = [(line_no,) for line_no, line in enumerate(expected) if not line]
        assert_rows_equal(
            indexed_lines.frame.where("text = ''").select("line_no"), blank_lines
        )


def test_line_numbers_are_stable_when_parallelism_changes_between_passes(
    spark, setting, tmp_path
):
    expected = [f"line {line_no}" for line_no in range(500)]
    (tmp_path / "a.txt").write_text("\n".join(expected))
    with setting("spark.sql.files.openCostInBytes", 1):
        with setting("spark.sql.leafNodeDefaultParallelism", 7):
            indexed_lines = lines.read_indexed_lines(spark, str(tmp_path))
        with setting("spark.sql.leafNodeDefaultParallelism", 2):
            assert_rows_equal(indexed_lines.frame, enumerate(expected))


def test_handles_too_many_splits_to_broadcast(spark, setting, tight_memory, tmp_path):
    expected = [f"line {line_no}" for line_no in range(500)]
    (tmp_path / "a.txt").write_text("\n".join(expected))
    with setting("spark.sql.files.maxPartitionBytes", 100):
        indexed_df = lines.read_indexed_lines(spark, str(tmp_path)).frame
    assert "Broadcast" not in get_physical_plan(indexed_df)
    assert_rows_equal(indexed_df, enumerate(expected))


def test_handles_crlf_gzip_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "1.txt").write_bytes(b" a\t\r\n\r\nb")
    (tmp_path / "2.txt.gz").write_bytes(gzip.compress(b"c\n"))
    assert_rows_equal(
        lines.read_indexed_lines(spark, str(tmp_path), strip=True).frame,
        enumerate(["a", "", "b", "c"]),
    )


def test_part_files_sort_numerically_beyond_five_digits(spark, tmp_path):
    (tmp_path / "part-99999-x.txt").write_text("first\n")
    (tmp_path / "part-100000-x.txt").write_text("second\n")
    assert_rows_equal(
        lines.read_indexed_lines(spark, str(tmp_path)).frame,
        [(0, "first"), (1, "second")],
    )


def test_part_file_round_trip_preserves_order_and_content(spark, tmp_path):
    texts = [f"{lines.BYTE_ORDER_MARK}line {line_no}" for line_no in range(60)]
    df = frame_from_rows(spark, enumerate(texts), "doc_id bigint, text string").orderBy(
        xxhash64("doc_id")
    )
    lines.write_lines(df, "text", str(tmp_path / "out"), ["doc_id"], n_parts=4)
    assert len(list((tmp_path / "out").glob("part-*"))) == 4
    assert_rows_equal(
        lines.read_indexed_lines(spark, str(tmp_path / "out")).frame, enumerate(texts)
    )


def test_predictions_are_written_in_lower_case_without_ids(spark, tmp_path):
    rows = [(2**40, "ECAT"), (-1, "Ccat"), (5, None), (7, "two\nlines")]
    lines.write_predictions(
        frame_from_rows(spark, rows, "doc_id bigint, prediction string"),
        str(tmp_path / "out"),
    )
    assert read_part_file_lines(tmp_path / "out") == ["ccat", "", "two lines", "ecat"]


def test_stop_words_are_trimmed_only_when_trim_is_enabled(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("the\nthe\n\n \nsent \netc.\n")
    assert_rows_equal(
        lines.read_stop_words(spark, str(path)), zip(["the", "the", "sent ", "etc."])
    )
    assert_rows_equal(
        lines.read_stop_words(spark, str(path), trim=True),
        zip(["the", "the", "sent", "etc."]),
    )
