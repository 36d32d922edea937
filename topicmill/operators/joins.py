"""Skew-aware joins against a lookup table that may or may not fit in memory.

Word frequencies are so skewed that a plain shuffle join on the word sends a large share of the
corpus to a few tasks, and vocabularies grow too large to broadcast unconditionally. Keys are identified
by their hash, which also handles null keys; a collision only causes another key to be treated as frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    lit,
    try_divide,
    xxhash64,
)

from topicmill.session import get_broadcast_threshold, get_shuffle_partitions
from topicmill.sources.scratch import ROW_OVERHEAD_BYTES, SizedFrame, materialize, store

# A key is considered skewed, and is salted, if it has more than this fraction of an average task's rows.
CROWDED_SHARE = 0.5
# The Bloom filter has one 64-bit block for about this many keys, and each key sets this many bits in its block.
KEYS_PER_CELL = 4
BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, table: SizedFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``table``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
    return LookupTable(table, keys).join(df, how)


def join_distinct(df: DataFrame, table: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a ``df`` with unique keys to ``table``. ``df`` is never copied, and is shuffled only for a large table."""
    can_broadcast = table.n_bytes <= get_broadcast_threshold(df.sparkSession)
    return df.join(
        table.frame.hint("broadcast" if can_broadcast else "merge"), list(keys)
    )


def bloom_prefilter(df: DataFrame, table: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys are in ``table``, plus some false positives, to reduce the shuffle in an exact join.

    Only a blocked Bloom filter (Putze et al., 2007) is broadcast. Its size is capped at
    :func:`get_broadcast_threshold`, beyond which a larger table only raises the false positive rate.
    """
    n_blocks = max(
        1,
        min(
            table.n_rows // KEYS_PER_CELL,
            get_broadcast_threshold(df.sparkSession) // (ROW_OVERHEAD_BYTES + 16),
        ),
    )
    key_hash = xxhash64(
        *(col(name).cast(dtype) for name, dtype in df.select(*keys).dtypes)
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {58 - 6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    block_index = expr(f"pmod(key_hash, {n_blocks}L)")
    hashes_by_block = table.frame.select(key_hash.alias("key_hash")).groupBy(
        block_index.alias("sieve_cell")
    )
    bloom_filter_df = materialize(
        hashes_by_block.agg(expr(f"bit_or({bitmask_expr}) AS sieve_bits"))
    )
    might_contain = (block_index == col("sieve_cell")) & expr(
        f"(({bitmask_expr}) & ~sieve_bits) = 0"
    )
    return (
        df.withColumn("key_hash", key_hash)
        .join(broadcast(bloom_filter_df), might_contain)
        .select(df.columns)
    )


class LookupTable:
    """A lookup table that picks its join strategy from its measured size. All strategies give the same result.

    A table within :func:`get_broadcast_threshold` is broadcast. A larger one uses a shuffle join, with
    skewed keys salted across several tasks. If it has :class:`~topicmill.sources.scratch.JoinHints`,
    as a model does from its own counts, the hot entries are broadcast and only the remaining rows are
    shuffled; the hot keys are chosen once. Otherwise, key frequencies are counted from the input. The
    input is never materialized, so it is computed twice and must be deterministic.
    """

    def __init__(self, table: SizedFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        self._key_hash = xxhash64(*keys)
        self._limit = get_broadcast_threshold(table.frame.sparkSession)
        self._demand = (
            table.demand
            if table.demand and set(keys) <= set(table.demand.uses.columns)
            else None
        )
        if self._demand and table.n_bytes > self._limit:
            key_counts_df = self._demand.uses.select(
                self._key_hash.alias("key_hash"), "uses"
            )
            self._hot_keys, self._hot_entries, self._crowded = self._prepare(
                key_counts_df
            )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table, as in :func:`lookup_join`."""
        lookup_df, keys = self._table.frame, self._keys
        if self._table.n_bytes <= self._limit:
            return df.join(broadcast(lookup_df), keys, how)
        if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
            raise TypeError(
                f"The join keys {keys} must have the same types on both sides."
            )
        if not self._demand:
            key_counts_df = df.groupBy(self._key_hash.alias("key_hash")).agg(
                count("*").alias("uses")
            )
            return self._shuffle_join(df, how, _find_skewed_keys(key_counts_df))

        is_hot = self._key_hash == col("key_hash")
        hot_df, cold_df = (
            df.join(self._hot_keys, is_hot, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        return hot_df.join(self._hot_entries, keys, how).unionByName(
            self._join_cold(cold_df, how)
        )

    def join_condensed(
        self, df: DataFrame, pre_aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Left-join rows that will be aggregated afterwards, computing ``df`` only once.

        If the table is split into hot and cold keys, ``pre_aggregate`` receives all rows, flagged with
        ``is_hot`` and joined to the hot entries, and may combine the hot rows. Its output is small, so
        it is materialized before the cold rows are joined.
        """
        if not self._demand or self._table.n_bytes <= self._limit:
            return self.join(df, "left")
        flagged_df = df.join(self._hot_keys, self._key_hash == col("key_hash"), "left")
        flagged_df = flagged_df.withColumn("is_hot", isnotnull("key_hash")).drop(
            "key_hash"
        )
        aggregated_df = materialize(
            pre_aggregate(flagged_df.join(self._hot_entries, self._keys, "left"))
        )
        cold_df = aggregated_df.where("NOT is_hot").select(
            *(name for name in aggregated_df.columns if name in df.columns)
        )
        return (
            aggregated_df.where("is_hot")
            .drop("is_hot")
            .unionByName(self._join_cold(cold_df, "left"))
        )

    def _prepare(
        self, key_counts_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, SizedFrame]:
        """Return the hottest keys whose entries fit the broadcast threshold, those entries, and the remaining skewed keys."""
        table = self._table
        key_counts_df = key_counts_df.withColumn(
            "level", expr("floor(4 * log2(1 + uses))")
        )
        # There are four levels per doubling of frequency, so at most a few hundred rows are collected.
        histogram = sorted(
            key_counts_df.where("level IS NOT NULL").groupBy("level").count().collect(),
            reverse=True,
        )
        n_keys_at_or_above = dict(
            zip(
                (level for level, _ in histogram),
                accumulate(n_keys for _, n_keys in histogram),
            )
        )
        max_hot_keys = self._limit / (
            table.n_bytes / table.n_rows + ROW_OVERHEAD_BYTES + 8
        )
        while True:
            min_hot_level = min(
                (
                    level
                    for level, n_keys in n_keys_at_or_above.items()
                    if n_keys <= max_hot_keys
                ),
                default=None,
            )
            is_hot = (
                lit(False) if min_hot_level is None else col("level") >= min_hot_level
            )
            hot_keys_df = broadcast(
                store(key_counts_df.where(is_hot).select("key_hash")).frame
            )
            hot_entries = store(
                table.frame.join(
                    hot_keys_df, self._key_hash == col("key_hash"), "left_semi"
                )
            )
            if hot_entries.n_bytes <= self._limit:
                return (
                    hot_keys_df,
                    broadcast(hot_entries.frame),
                    _find_skewed_keys(key_counts_df.where(~is_hot)),
                )
            max_hot_keys = n_keys_at_or_above[min_hot_level] / 2

    def _join_cold(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows with cold keys. For a small batch, filter the table to the batch's keys to avoid shuffling the table."""
        batch_keys = (
            store(df.select(self._keys).distinct())
            if self._demand.in_small_batches
            else None
        )
        if batch_keys and batch_keys.n_bytes <= self._limit:
            filtered_table = store(
                self._table.frame.join(
                    broadcast(batch_keys.frame), self._keys, "left_semi"
                )
            )
            return lookup_join(df, filtered_table, self._keys, how)
        return self._shuffle_join(df, how, self._crowded)

    def _shuffle_join(
        self, df: DataFrame, how: str, skewed_keys: SizedFrame
    ) -> DataFrame:
        """Sort-merge join, salting skewed keys by a hash of the row and replicating their entries for each salt."""
        if not skewed_keys.n_rows:
            return df.join(self._table.frame.hint("merge"), self._keys, how)

        def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = side_df.join(
                broadcast(skewed_keys.frame), self._key_hash == col("key_hash"), "left"
            )
            return joined_df.withColumn("key_part", expr(salt_expr)).drop(
                "key_hash", "key_parts"
            )

        hashable_cols = ", ".join(
            f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype
        )
        salted_df = add_salt(
            df, f"pmod(xxhash64({hashable_cols}), coalesce(key_parts, 1))"
        )
        replicated_df = add_salt(
            self._table.frame, "explode(sequence(0L, coalesce(key_parts, 1) - 1))"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, "key_part"], how
        ).drop("key_part")


def _find_skewed_keys(key_counts_df: DataFrame) -> SizedFrame:
    """Return each skewed ``key_hash`` and its number of salts, ``key_parts``. There are at most two such keys per shuffle partition."""
    rows_per_salt = (
        key_counts_df.agg(F.sum("uses")).scalar()
        * CROWDED_SHARE
        / get_shuffle_partitions(key_counts_df.sparkSession)
    )
    n_salts = ceil(try_divide("uses", rows_per_salt)).alias("key_parts")
    return store(key_counts_df.select("key_hash", n_salts).where("key_parts > 1"))
