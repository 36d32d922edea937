"""Row numbering, top-k and ordered pair counts that never move a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from topicmill.functions.expressions import ColumnOrName, sql_list
from topicmill.functions.times import round_down
from topicmill.sources.lines import IDS_PER_PARTITION
from topicmill.sources.scratch import materialize


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 0
) -> DataFrame:
    """Add a consecutive row number ordered by ``order_by``, which should have no ties.

    Each task sorts and numbers one range partition; only the partition sizes are collected. Range
    boundaries are sampled, so the data is materialized to give both later reads the same partitioning.
    """
    return _make_ids_consecutive(
        materialize(_assign_range_partitioned_ids(rows, order_by, name)), name, start
    )


@contextmanager
def numbered_in_order(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 0
) -> Iterator[DataFrame]:
    """Like :func:`number_rows`, but preserve partition order within the context, so a write needs no second sort.

    The range partitions are cached. A lost partition is recomputed with the same boundaries.
    """
    with_ids = _assign_range_partitioned_ids(rows, order_by, name).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield _make_ids_consecutive(with_ids, name, start)
    finally:
        with_ids.unpersist()


def _assign_range_partitioned_ids(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    range_partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    return range_partitioned.withColumn(name, monotonically_increasing_id())


def _make_ids_consecutive(with_ids: DataFrame, name: str, start: int) -> DataFrame:
    partition_sql = f"CAST({name} DIV {IDS_PER_PARTITION} AS int)"
    sizes = dict(with_ids.groupBy(expr(partition_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=start,
    )
    return with_ids.withColumn(
        name,
        expr(
            f"array({sql_list(offsets)})[{partition_sql}] + {name} % {IDS_PER_PARTITION}"
        ),
    )


def top_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. The limit comes first, so the window sees at most ``k`` rows."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most
    ``k`` rows from each task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).where(
        f"{rank_col} <= {k}"
    )


def count_ordered_pairs(
    events: DataFrame, group_cols: Sequence[str], span: int
) -> DataFrame:
    """Count the ordered pairs of a ``low`` and a ``high`` event without a self-join.

    ``events`` has the group columns, an integer ``position`` and the weights ``low`` and ``high``;
    a pair counts as the product of its weights. Positions are bucketed into spans, and cumulative
    sums are computed within spans and then across them, so a skewed group is spread over many tasks.

    Returns one row per group and ``span_start``, with the span's sums of ``low`` and ``high``. For
    the span's high events, ``n_ordered`` counts the pairs whose low event is at or below their
    position, and ``n_tied`` counts those at the same position.
    """
    within_span = (
        Window.partitionBy(*group_cols, "span_start")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_spans = (
        Window.partitionBy(*group_cols)
        .orderBy("span_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [F.sum("low").alias("low"), F.sum("high").alias("high")]
    # Cast to decimal because the products overflow a bigint once a group has a few billion events.
    high = col("high").cast("decimal(18, 0)")
    return (
        events.groupBy(*group_cols, "position")
        .agg(*sums)
        .withColumn("span_start", round_down(col("position"), span))
        .withColumn("low_so_far", F.sum("low").over(within_span))
        .groupBy(*group_cols, "span_start")
        .agg(
            *sums,
            F.sum(high * col("low_so_far")).alias("n_ordered"),
            F.sum(high * col("low")).alias("n_tied"),
        )
        .withColumn(
            "n_ordered",
            col("n_ordered")
            + high * coalesce(F.sum("low").over(preceding_spans), lit(0)),
        )
    )
