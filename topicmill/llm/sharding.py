"""Split records into equal-sized shards by key, using sample-based range partitioning.

A size-weighted sample of keys gives the boundaries of many ranges per shard. Exact range sizes
are then computed, and oversized ranges are resampled and split again. Each range is sorted by
one task, so neither a shard nor a hot key has to fit in a single task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    lit,
    lpad,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from topicmill.llm.rows import unit_hash
from topicmill.sources.scratch import store
from topicmill.sources.versions import new_version

RANGES_PER_SHARD = 32
RANGE_BYTES = 128 * 2**20
# These two cap the sample collected to the driver at about a million keys, regardless of table size.
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 16
# A range is oversized if, excluding its largest record, it exceeds this multiple of the target size.
OVERFULL = 2.0
# Sorts before every hex digit, so a key sorts before any longer key that it is a prefix of.
SEPARATOR = "-"


def assign_shards(
    records: DataFrame, n_shards: int, key: Column, size: Column
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the consecutive position within the shard) to records with a ``doc_id``.

    Shards and slots are ordered by ``key``: integers by value, other types by their bytes as a string,
    nulls first, with ties broken by a hash of the id. Records with equal keys share a shard unless their
    combined size exceeds a range (at most 1/32 of a shard). A shard's total ``size`` deviates from the
    mean by no more than the largest record or equal-key group.

    A null size or one below 1 counts as 1. Duplicate rows each get their own slot. Records are never
    split, so a shard may be empty if there are few records or one is larger than a whole shard. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = records.select(
        struct("*").alias("record"),
        concat(
            _hex_sort_key(records, key), lit(SEPARATOR), F.hex(xxhash64("doc_id"))
        ).alias("place"),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
    )
    sort_key_stats = store(
        keyed.groupBy("place").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_records")
        ),
        total="coalesce(sum(size), 0)",
    )
    total_size = max(1, sort_key_stats.totals["total"])
    n_ranges = min(
        MAX_RANGES,
        max(n_shards * RANGES_PER_SHARD, math.ceil(total_size / RANGE_BYTES)),
    )
    splitters, range_stats = choose_splitters(
        sort_key_stats.frame, total_size / n_ranges
    )
    return _assign_ranges_to_shards(
        keyed, sort_key_stats.frame, splitters, range_stats, n_shards
    )


def _hex_sort_key(records: DataFrame, key: Column) -> Column:
    """Encode the key as an order-preserving hex string."""
    if isinstance(records.select(key).schema[0].dataType, IntegralType):
        hex_key = lpad(F.hex(key.cast("bigint").bitwiseXOR(lit(-(2**63)))), 16, "0")
    else:
        hex_key = concat(lit("0"), F.hex(key.cast("string")))
    return coalesce(hex_key, lit(""))


def _array_literal(values: Iterable[object], kind: str) -> Column:
    """Build a large array literal, sent as one string and split once during constant folding."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{kind}>"
    )


def find_range_index(splitters: Sequence[str]) -> Column:
    """Count the sorted ``splitters`` less than or equal to the ``place`` column, using binary search."""
    steps = _array_literal(
        (2**power for power in reversed(range(len(splitters).bit_length()))), "int"
    )
    bounds = _array_literal(splitters, "string")

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step - 1) <= col("place"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), search_step)


def choose_splitters(
    sort_key_stats: DataFrame, range_size: float
) -> tuple[list[str], list[Row]]:
    """Return splitters that leave no range of ``sort_key_stats (place, size, n_records)`` oversized, and per-range totals.

    The whole table starts as one oversized range. Each iteration resamples the ranges that are still oversized.
    """
    sample_weight = range_size / SAMPLES_PER_RANGE
    splitters: list[str] = []
    keys_to_sample = sort_key_stats.withColumn("range", lit(0))
    for attempt in count():
        sample = keys_to_sample.where(
            unit_hash("place", lit(attempt)) * sample_weight < col("size")
        )
        sampled_rows = sorted(
            sample.select(
                "range", "place", greatest("size", lit(sample_weight))
            ).collect()
        )
        for _, rows in groupby(sampled_rows, key=lambda row: row[0]):
            splitters += _quantile_boundaries([row[1:] for row in rows], range_size)
        splitters = sorted(set(splitters))
        with_range = sort_key_stats.withColumn("range", find_range_index(splitters))
        agg_exprs = (
            F.sum("size").alias("size"),
            F.sum("n_records").alias("n_records"),
            F.max("size").alias("largest"),
        )
        range_stats = sorted(with_range.groupBy("range").agg(*agg_exprs).collect())
        oversized_ranges = [
            row.range
            for row in range_stats
            if row.size - row.largest > OVERFULL * range_size
        ]
        if not oversized_ranges:
            return splitters, range_stats
        keys_to_sample = with_range.where(col("range").isin(oversized_ranges))


def _quantile_boundaries(
    sample: Sequence[tuple[str, float]], range_size: float
) -> list[str]:
    """Split a sorted, weighted sample at each multiple of ``range_size``. Only keys above that size can span ranges."""
    key_weights: Counter[str] = Counter()
    for sort_key, weight in sample:
        key_weights[sort_key.partition(SEPARATOR)[0]] += weight
    boundaries = []
    cumulative_weight = 0.0
    next_quantile = range_size
    for sort_key, weight in sample:
        if cumulative_weight >= next_quantile:
            key = sort_key.partition(SEPARATOR)[0]
            boundaries.append(
                sort_key if key_weights[key] > range_size else key + SEPARATOR
            )
            next_quantile = (cumulative_weight // range_size + 1) * range_size
        cumulative_weight += weight
    return boundaries


def _assign_ranges_to_shards(
    keyed: DataFrame,
    sort_key_stats: DataFrame,
    splitters: list[str],
    range_stats: list[Row],
    n_shards: int,
) -> DataFrame:
    """Assign ranges to shards in order, splitting any range that crosses a shard boundary."""
    sizes, n_records = ([0] * (len(splitters) + 1) for _ in range(2))
    for row in range_stats:
        sizes[row.range], n_records[row.range] = row.size, row.n_records
    size_offsets, record_offsets = (
        list(accumulate(values, initial=0)) for values in (sizes, n_records)
    )
    total_size = max(1, size_offsets[-1])

    # A unit is never split across shards: all records of a key or, for a hot key that spans ranges, of one ``place`` value.
    hot_keys = sorted(
        {
            splitter.partition(SEPARATOR)[0]
            for splitter in splitters
            if not splitter.endswith(SEPARATOR)
        }
    )
    key = substring_index("place", SEPARATOR, 1)
    range_cols = {
        "range": find_range_index(splitters),
        "unit": when(key.isin(hot_keys), col("place")).otherwise(key),
    }
    unit_window = Window.partitionBy("range").orderBy("unit")
    rank_window = (
        Window.partitionBy("range")
        .orderBy("unit", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unit_end = _array_literal(size_offsets, "bigint")[col("range")] + F.sum(
        "size"
    ).over(unit_window)
    unit_midpoint = unit_end - F.sum("size").over(unit_window.rangeBetween(0, 0)) / 2
    rank = (
        _array_literal(record_offsets, "bigint")[col("range")]
        + F.sum("n_records").over(rank_window)
        - col("n_records")
    )
    shard_cols = {
        "shard": floor(unit_midpoint * n_shards / total_size).cast("int"),
        "rank": rank,
    }

    def shard_at(offset: int) -> int:
        return offset * n_shards // total_size

    split_ranges = {
        row.range
        for row in range_stats
        if shard_at(size_offsets[row.range]) != shard_at(size_offsets[row.range + 1])
    }
    split_range_keys = (
        sort_key_stats.withColumns(range_cols)
        .where(col("range").isin(sorted(split_ranges)))
        .withColumns(shard_cols)
    )
    records_per_shard = Counter(
        dict(split_range_keys.groupBy("shard").sum("n_records").collect())
    )
    for row in range_stats:
        if row.range not in split_ranges:
            records_per_shard[shard_at(size_offsets[row.range])] += row.n_records
    shard_offsets = _array_literal(
        accumulate((records_per_shard[shard] for shard in range(n_shards)), initial=0),
        "bigint",
    )

    sharded = keyed.withColumns(range_cols | {"n_records": lit(1)}).withColumns(
        shard_cols
    )
    column_names = [
        name
        for name in keyed.schema["record"].dataType.names
        if name.lower() not in ("shard", "slot")
    ]
    slot = (col("rank") - shard_offsets[col("shard")]).alias("slot")
    return sharded.select(
        *(col("record")[name].alias(name) for name in column_names), "shard", slot
    )


def write_shards(sharded: DataFrame, output: str) -> str:
    """Write the result of :func:`assign_shards` as a new version of ``output`` and return that version's path.

    Each shard is a ``shard=N`` partition directory whose files, sorted by name, hold its records in slot order.
    """
    with new_version(sharded.sparkSession, output) as version_path:
        sorted_records = sharded.repartitionByRange(
            "shard", "slot"
        ).sortWithinPartitions("shard", "slot")
        sorted_records.write.partitionBy("shard").parquet(version_path)
    return version_path
