"""Join narrow values of any row count to a wide table without shuffling the wide rows.

The task that writes a row assigns it a unique address. A contiguous range of addresses forms a chunk,
and the table is bucketed by chunk, so writing it needs no shuffle. Values are then collected into one
array per chunk and shuffled to that chunk's bucket, where each row looks up its value by offset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from topicmill.session import changed_settings, get_shuffle_partitions
from topicmill.sources.scratch import new_scratch_path

ADDRESS = "topicmill_address"
CHUNK = "topicmill_chunk"
_VALUES = "topicmill_values"

CHUNK_BITS = 17
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
# Concurrent file writers let a task skip sorting its rows by bucket before writing.
_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def _chunk_id() -> Column:
    return shiftright(ADDRESS, CHUNK_BITS).alias(CHUNK)


def _chunk_offset() -> Column:
    return col(ADDRESS).bitwiseAND(2**CHUNK_BITS - 1).cast("int").alias("place")


def pin(frame: DataFrame) -> DataFrame:
    """Write a bucketed copy to scratch storage and return it with the :func:`address_columns` added.

    Spark only reads bucketing metadata from a catalog, so the table is registered until it has been loaded.
    """
    spark = frame.sparkSession
    table_name = f"topicmill_{uuid.uuid4().hex}"
    addressed_df = frame.withColumn(ADDRESS, monotonically_increasing_id()).withColumn(
        CHUNK, _chunk_id()
    )
    with changed_settings(spark, _WITHOUT_SORTING):
        writer = addressed_df.write.bucketBy(
            min(get_shuffle_partitions(spark), MAX_BUCKETS), CHUNK
        )
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark, "pinned")
        )
    pinned_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return pinned_df


def address_columns(frame: DataFrame) -> list[str]:
    """Return the columns that :func:`attach_by_address` requires, or an empty list if the table is not pinned."""
    return [ADDRESS, CHUNK] if {ADDRESS, CHUNK} <= set(frame.columns) else []


def drop_address_columns(frame: DataFrame) -> DataFrame:
    """Drop the address columns, if present."""
    return frame.drop(*address_columns(frame))


def attach_by_address(pinned_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Left join ``values_df`` to ``pinned_df`` by address and drop the address columns.

    ``values_df`` must have at most one row per address. Unmatched rows get nulls. Only the values are shuffled.
    """
    entry = struct(
        _chunk_offset(), struct(*values_df.drop(ADDRESS).columns).alias("value")
    )
    entries_df = values_df.groupBy(_chunk_id()).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    offsets = "sequence(coalesce(get(entries, n - 1).place + 1, 0), entry.place)"
    padded = f"transform(entries, (entry, n) -> transform({offsets}, at -> if(at = entry.place, entry.value, NULL)))"
    arrays_df = entries_df.selectExpr(CHUNK, f"flatten({padded}) AS {_VALUES}")
    joined_df = pinned_df.join(arrays_df.hint("shuffle_hash"), CHUNK, "left")
    # A generator stays directly above the join in the plan, so no later projection copies a chunk's array per row.
    return joined_df.select("*", inline(array(get(_VALUES, _chunk_offset())))).drop(
        ADDRESS, CHUNK, _VALUES
    )
