"""Exact deduplication using a 128-bit content hash, verified by byte comparison.

Only hashes and ids are shuffled for grouping. Texts that share a hash are then fetched with
:func:`~topicmill.llm.rows.join_by_row_key` and deduplicated within each task before being shuffled
for comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    struct,
    unhex,
)

from topicmill.llm.pinned import address_columns
from topicmill.llm.rows import join_by_row_key, filter_by_verdicts, row_key
from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import SizedFrame, materialize, store

TextTransform = Callable[[Column], Column]

WHITESPACE = " \t\n\v\f\r"


def as_written(text: Column) -> Column:
    """Return the text unchanged (no normalization)."""
    return text


def without_white_space(text: Column) -> Column:
    """Normalize the text by removing all ASCII whitespace."""
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return text


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. MD5 is fast, and byte comparison guards against crafted collisions."""
    return unhex(md5(content))


def find_duplicates(
    docs: DataFrame,
    normalize: TextTransform = as_written,
    priority: TextTransform | None = None,
    content_hash: TextTransform = md5_bytes,
    describe: Callable[[Column], Sequence[Column]] = lambda content: (),
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, row_key`` for each row of ``docs (doc_id, text)``.

    Texts are duplicates if ``normalize`` produces the same bytes; null is treated as an empty string.
    The canonical row of a group has the highest ``priority``, with ties broken by smallest id, nulls
    last. Exactly one row per group is marked ``kept``, even if rows are fully identical. ``describe``
    adds columns computed from the normalized bytes. Other columns are ignored, and empty input produces
    empty output. Normalizing and hashing a very long text holds several copies of it in memory.
    """

    def normalize_to_bytes(text: str) -> Column:
        return normalize(coalesce(col(text), lit(""))).cast("binary")

    priority_col = priority(coalesce(col("text"), lit(""))) if priority else lit(0)
    hashed_df = docs.select(
        "doc_id",
        row_key(),
        priority_col.alias("preference"),
        normalize_to_bytes("text").alias("content"),
    )
    hashed_df = hashed_df.select(
        "*", content_hash(col("content")).alias("group"), *describe(col("content"))
    )
    extra_columns = hashed_df.columns[hashed_df.columns.index("group") + 1 :]
    rows_df, groups = _select_canonical_rows(hashed_df)

    candidate_keys = store(
        lookup_join(rows_df, groups.select("group"), ["group"], "left_semi")
        .select("row_key")
        .distinct()
    )
    candidates_df = join_by_row_key(
        docs.select("doc_id", "text", *address_columns(docs)),
        row_key(),
        candidate_keys,
        "left_semi",
    )
    collisions = _find_hash_collisions(
        candidates_df.select(normalize_to_bytes("doc.text").alias("content")),
        content_hash,
    )
    if collisions.n_rows:
        rows_df, groups = _select_canonical_rows(
            _resolve_hash_collisions(hashed_df, collisions)
        )

    return lookup_join(rows_df, groups, ["group"], "left").selectExpr(
        "doc_id",
        "IF(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "keeper IS NULL OR keeper.row_no = row_no AS kept",
        *extra_columns,
        "row_key",
    )


def _select_canonical_rows(hashed_df: DataFrame) -> tuple[DataFrame, SizedFrame]:
    """Return the rows without their content, and the size and canonical row of each duplicate group.

    Row numbers only break ties between identical rows. They are materialized to stay stable across reads.
    """
    rows_df = materialize(
        hashed_df.drop("content").withColumn("row_no", monotonically_increasing_id())
    )
    canonical_row = expr(
        "min(struct(-preference AS rank, doc_id IS NULL AS unnamed, doc_id, row_key, row_no)) AS keeper"
    )
    groups_df = (
        rows_df.groupBy("group")
        .agg(count("*").alias("group_size"), canonical_row)
        .where("group_size > 1")
    )
    return rows_df, store(
        groups_df.withColumn("keeper", struct("keeper.doc_id", "keeper.row_no"))
    )


def _find_hash_collisions(
    contents_df: DataFrame, content_hash: TextTransform
) -> SizedFrame:
    """Return the hashes shared by more than one distinct byte sequence."""
    grouped_by_hash = contents_df.distinct().groupBy(
        content_hash(col("content")).alias("group")
    )
    return store(
        grouped_by_hash.agg(count("*").alias("n_variants")).where("n_variants > 1")
    )


def _resolve_hash_collisions(hashed_df: DataFrame, collisions: SizedFrame) -> DataFrame:
    """Append the content bytes to the group key for rows with colliding hashes."""
    flagged_df = lookup_join(hashed_df, collisions, ["group"], "left")
    group_key = expr("IF(n_variants IS NULL, group, concat(group, content))")
    return flagged_df.withColumn("group", group_key).drop("n_variants")


def drop_copies(
    docs: DataFrame,
    normalize: TextTransform = as_written,
    priority: TextTransform | None = None,
) -> DataFrame:
    """Deduplicate ``docs``, returning all columns of the rows that :func:`find_duplicates` marks as ``kept``."""
    return filter_by_verdicts(
        docs,
        row_key(),
        find_duplicates(docs, normalize, priority).where("group_size > 1"),
    )
