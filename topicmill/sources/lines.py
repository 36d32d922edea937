"""Readers and writers for headerless UTF-8 files with one record per line.

Articles, labels and predictions have no ids in this format and are aligned by line number.
A path can also be a directory of part files, which are ordered by file name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    startswith,
    when,
    xxhash64,
)

from topicmill.functions.expressions import ColumnOrName
from topicmill.functions.labels import format_labels
from topicmill.functions.text import ascii_lower, replace_line_breaks, strip_whitespace
from topicmill.session import get_broadcast_threshold
from topicmill.sources import versions
from topicmill.sources.scratch import ROW_OVERHEAD_BYTES
from topicmill.sources.tables import frame_from_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# monotonically_increasing_id() is the partition id times this value, plus the row's index in the partition.
IDS_PER_PARTITION = 2**33

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class IndexedLines:
    """A file's lines as ``(line_no, text)``, with the line count and the number of non-empty scan tasks."""

    frame: DataFrame
    n_lines: int
    n_tasks: int


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("text string").text(
        versions.resolve_input_path(spark, path)
    )


def _text_column(strip: bool) -> Column:
    return strip_whitespace("text").alias("text") if strip else col("text")


def read_lines(spark: SparkSession, path: str, strip: bool = False) -> DataFrame:
    """Read one ``text`` row per line, including blank lines, optionally stripping surrounding ASCII whitespace."""
    return _scan(spark, path).select(_text_column(strip))


def _file_sort_key(path: str) -> str:
    """Return a key that sorts files by name, handling Spark part numbers longer than five digits."""
    return re.sub(r"(?<=/part-)\d{5,}(?=-)", lambda match: match[0].zfill(12), path)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose file scans have deterministic split boundaries.

    Spark recomputes input splits for every action from the cores currently available, so losing an
    executor would otherwise change the boundaries.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    n_splits = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    session.conf.set(
        MIN_PARTITION_NUM_KEY, spark.conf.get(MIN_PARTITION_NUM_KEY, None) or n_splits
    )
    return session


def read_lines_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``text`` with a unique ``scan_id`` and the ``file_path`` and start offset of its input split.

    Ids are consecutive within a split and stable across actions.
    """
    lines = _scan(_with_fixed_splits(spark), path).select(
        "text",
        monotonically_increasing_id().alias("scan_id"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    # A union inherits the session of its left side, so everything except the scan uses the caller's config.
    return frame_from_rows(spark, [], lines.schema.toDDL()).union(lines)


def read_indexed_lines(
    spark: SparkSession, path: str, strip: bool = False
) -> IndexedLines:
    """Read lines with zero-based line numbers in file order, without a global sort.

    A first pass counts the lines in each input split. A line's number is its index within its split
    plus the line count of all preceding splits. Only the counts are collected to the driver, one row
    per entry of the split list that Spark already holds in memory.
    """
    lines = read_lines_with_ids(spark, path).withColumns(
        {
            "task": expr(f"scan_id DIV {IDS_PER_PARTITION}"),
            "split": xxhash64("file_path", "file_block_start"),
        }
    )
    split_stats = lines.groupBy(*lines.drop("text", "scan_id").columns).agg(
        F.min("scan_id").alias("first_id"), count("*").alias("n_lines")
    )

    offsets, n_lines = [], 0
    for split in sorted(
        split_stats.collect(),
        key=lambda row: (_file_sort_key(row.file_path), row.file_block_start),
    ):
        offsets.append((split.task, split.split, n_lines - split.first_id))
        n_lines += split.n_lines

    offsets_df = frame_from_rows(
        spark, offsets, "task bigint, split bigint, shift bigint"
    )
    can_broadcast = len(offsets) * (
        ROW_OVERHEAD_BYTES + 8 * len(offsets_df.columns)
    ) <= get_broadcast_threshold(spark)
    joined_df = lines.join(
        broadcast(offsets_df) if can_broadcast else offsets_df, ["task", "split"]
    )
    indexed_df = joined_df.select(
        expr("scan_id + shift AS line_no"), _text_column(strip)
    )
    return IndexedLines(indexed_df, n_lines, len({task for task, _, _ in offsets}))


def read_stop_words(spark: SparkSession, path: str, trim: bool = False) -> DataFrame:
    """Read the non-blank lines of a word list into a ``term`` column.

    Unless ``trim`` is set, entries are kept verbatim, so one with surrounding whitespace matches no token.
    """
    return (
        read_lines(spark, path, strip=trim)
        .where(strip_whitespace("text") != "")
        .toDF("term")
    )


def write_lines(
    df: DataFrame,
    line_col: ColumnOrName,
    path: str,
    order_by: Sequence[ColumnOrName] = (),
    n_parts: int | None = None,
) -> None:
    """Write one line per row to a new directory. Nulls become blank lines and line breaks become spaces.

    With ``order_by``, rows are range-partitioned and sorted, so the part files in name order are globally sorted.
    Spark chooses the number of partitions unless ``n_parts`` is given.
    """
    if order_by:
        partitioned_df = (
            df.repartitionByRange(n_parts, *order_by)
            if n_parts
            else df.repartitionByRange(*order_by)
        )
        df = partitioned_df.sortWithinPartitions(*order_by)
    # Readers strip a leading BOM from each file, so prepend an extra one if the first line starts with a BOM.
    is_first_line = monotonically_increasing_id() % IDS_PER_PARTITION == 0
    extra_bom = when(
        is_first_line & startswith(line_col, lit(BYTE_ORDER_MARK)), BYTE_ORDER_MARK
    ).otherwise("")
    df.select(concat(extra_bom, replace_line_breaks(line_col))).write.text(path)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``(doc_id, prediction)`` as one lowercase prediction per line, ordered by id but omitting the ids."""
    write_lines(predictions, ascii_lower("prediction"), path, order_by=["doc_id"])


def write_label_lines(labels: DataFrame, path: str) -> None:
    """Write ``(line_no, labels)`` as comma-separated lines in order, with a placeholder for an empty list."""
    write_lines(labels, format_labels("labels"), path, order_by=["line_no"])


def write_word_list(terms: DataFrame, path: str) -> None:
    """Write one distinct ``term`` per line, in alphabetical order."""
    write_lines(
        terms.select(replace_line_breaks("term").alias("term")).distinct(),
        "term",
        path,
        order_by=["term"],
    )
