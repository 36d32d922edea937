"""Helpers for computing verdicts on narrow tables and joining them back to documents, to avoid shuffling texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from topicmill.functions.expressions import ColumnOrName
from topicmill.llm import pinned
from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import top_per_group
from topicmill.session import get_broadcast_threshold
from topicmill.sources.scratch import ROW_OVERHEAD_BYTES, SizedFrame, store


def row_key(*columns: str) -> Column:
    """Build a join key from hashes of the id, the text and any extra ``columns``. Ids may be null or duplicated."""
    content_cols = [F.col(name) for name in ("text", *columns)]
    content_hash = xxhash64(*content_cols, *(col.isNull() for col in content_cols))
    return struct(
        xxhash64("doc_id").alias("id_hash"), content_hash.alias("content_hash")
    ).alias("row_key")


def unit_hash(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def join_by_row_key(
    docs: DataFrame, key: Column, lookup: SizedFrame, how: str
) -> DataFrame:
    """Join documents to a table with one row per ``row_key``; ``how`` is ``left``, ``left_semi`` or ``left_anti``.

    If ``lookup`` is too large to broadcast, :mod:`~topicmill.llm.pinned` documents are joined by address
    without shuffling them. Other documents are shuffled, after a Bloom prefilter in the case of a semi-join.
    Each document is returned as the struct ``doc`` to avoid column name collisions with ``lookup``.
    """
    address_cols = pinned.address_columns(docs)
    doc_struct = struct("*").dropFields(*address_cols) if address_cols else struct("*")
    keyed_df = docs.select(doc_struct.alias("doc"), key, *address_cols)
    broadcast_threshold = get_broadcast_threshold(docs.sparkSession)
    if lookup.n_bytes <= broadcast_threshold:
        return keyed_df.drop(*address_cols).join(
            broadcast(lookup.frame), "row_key", how
        )
    if not address_cols:
        candidates_df = (
            _bloom_prefilter(keyed_df, lookup, broadcast_threshold)
            if how == "left_semi"
            else keyed_df
        )
        return candidates_df.join(lookup.frame.hint("merge"), "row_key", how)

    flagged_lookup = lookup.select(
        *(lookup.frame.columns if how == "left" else ["row_key"]), is_found="true"
    )
    matches_df = lookup_join(
        keyed_df.select(pinned.ADDRESS, "row_key"), flagged_lookup, ["row_key"]
    ).drop("row_key")
    predicate = {
        "left": "true",
        "left_semi": "is_found",
        "left_anti": "is_found IS NULL",
    }[how]
    return (
        pinned.attach_by_address(keyed_df, matches_df).where(predicate).drop("is_found")
    )


def _bloom_prefilter(
    keyed_df: DataFrame, lookup: SizedFrame, n_bytes: int
) -> DataFrame:
    """Return the rows that pass a blocked Bloom filter of the lookup keys. Each key sets three bits in one word."""
    word_index = pmod(xxhash64("row_key"), max(1, n_bytes // (ROW_OVERHEAD_BYTES + 16)))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(row_key, {salt}) & 63))" for salt in range(3)
        )
    )
    bloom_df = lookup.frame.groupBy(word_index.alias("number")).agg(
        bit_or(bitmask).alias("word")
    )
    might_contain = (word_index == F.col("number")) & (
        bitmask.bitwiseAND(F.col("word")) == bitmask
    )
    return keyed_df.join(broadcast(bloom_df), might_contain, "left_semi")


def filter_by_verdicts(docs: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``verdicts (row_key, kept)``. Keys with mixed verdicts keep exactly one row."""
    per_key_df = verdicts.groupBy("row_key").agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept")
    )
    rejected_keys = store(
        per_key_df.where("NOT all_kept").drop("all_kept"),
        n_repeated="count_if(one_kept)",
    )
    result_df = join_by_row_key(docs, key, rejected_keys, "left_anti").select("doc")
    if rejected_keys.totals["n_repeated"]:
        duplicates_df = join_by_row_key(
            docs, key, rejected_keys.where("one_kept"), "left_semi"
        )
        result_df = result_df.union(
            top_per_group(
                duplicates_df, ["row_key"], [xxhash64(to_json("doc"))], 1, "rank"
            ).select("doc")
        )
    return result_df.select("doc.*")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_by: Sequence[str],
    block_col: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group, ordered by ``block_col`` and then ``order_by``.

    Sums are computed within blocks and then over the block totals, so no task has to process more than one
    block of a group at a time. ``df`` is read twice and should be materialized.
    """
    keys = [*group_by, block_col]
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*group_by)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offset = (F.sum("total").over(block_window) - F.col("total")).alias(
        "before_block"
    )
    offsets_df = (
        df.groupBy(*keys).agg(F.sum(weight).alias("total")).select(*keys, block_offset)
    )
    local_sums_df = df.withColumn(
        output_col, coalesce(F.sum(weight).over(row_window), lit(0))
    )
    return (
        local_sums_df.join(offsets_df, keys)
        .withColumn(output_col, F.col(output_col) + F.col("before_block"))
        .drop("before_block")
    )
