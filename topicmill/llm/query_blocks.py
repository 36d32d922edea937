"""Split queries into size-bounded blocks and search each block against all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from topicmill.operators.ordering import number_rows
from topicmill.sources.scratch import (
    SizedFrame,
    materialize,
    measure_size,
    new_scratch_path,
    store,
    temporary_tables,
)
from topicmill.sources.tables import frame_from_rows

# Default size limit for the queries that the driver and each task hold in memory at once.
BLOCK_BYTES = 16 * 2**20
# Leave headroom so that few blocks need to be split again when query sizes vary.
TARGET_FILL_RATIO = 0.9


def _split_query_ranges(
    numbered_df: DataFrame, start: int, end: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Recursively split the queries in ``[start, end)`` until each block fits in ``block_bytes`` or has one query."""
    block = measure_size(
        numbered_df.where(f"number >= {start} AND number < {end}").drop("number")
    )
    if block.n_bytes <= block_bytes or block.n_rows == 1:
        yield block.frame
        return
    step = max(1, int(TARGET_FILL_RATIO * block.n_rows * block_bytes / block.n_bytes))
    for block_start in range(start, end, step):
        yield from _split_query_ranges(
            numbered_df, block_start, min(block_start + step, end), block_bytes
        )


def _iter_query_blocks(
    queries: SizedFrame, block_bytes: int, cluster_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield query blocks. Input that spans several blocks is written sorted, so reading one block skips the rest."""
    if queries.n_bytes > block_bytes:
        numbered_df = materialize(
            number_rows(queries.frame, [*cluster_by, "query_id"], "number")
        )
        yield from _split_query_ranges(numbered_df, 0, queries.n_rows, block_bytes)
    elif queries.n_rows:
        yield queries.frame


def run_queries_in_blocks(
    queries: DataFrame,
    search_fn: Callable[[pa.Table], DataFrame],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``search_fn`` to each block of ``queries`` and return the combined, materialized results.

    ``queries`` must have one row per ``query_id``. Queries with the same ``cluster_by`` values go in the
    same block or in consecutive blocks. Temporary tables are cleaned up after each block.
    """
    spark = queries.sparkSession
    output_dir = new_scratch_path(spark, "answers")
    part_paths = []
    for block in _iter_query_blocks(store(queries), block_bytes, cluster_by):
        part_paths.append(f"{output_dir}/{len(part_paths)}")
        with temporary_tables(spark):
            search_fn(block.toArrow()).write.parquet(part_paths[-1])
    return (
        spark.read.schema(schema).parquet(*part_paths)
        if part_paths
        else frame_from_rows(spark, [], schema)
    )
