"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, outlives lost executors and is measured on its way out, which tells
later joins whether it can be broadcast. Everything goes below one folder that this module creates
for the running application and that is removed when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from topicmill.sources import filesystem

# Per-row overhead in a hash table, excluding column data.
ROW_OVERHEAD_BYTES = 32

_application_folders: dict[tuple[str, str], str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicmill-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return the application's scratch directory, which is created on first use and deleted on exit."""
    root = get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = f"{root}/topicmill-{uuid.uuid4().hex}"
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[key] = folder
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    return f"{_temporary_folder.get() or application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for output that must persist after the application exits."""
    return f"{get_shared_root(spark)}/topicmill-outputs/{name}-{uuid.uuid4().hex[:12]}"


class _ScratchScope:
    """Context manager that redirects scratch tables created inside the block to a new directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "step")

    def __enter__(self) -> None:
        self._token = _temporary_folder.set(self._path)

    def __exit__(self, *exc_info: object) -> None:
        _temporary_folder.reset(self._token)

    def remove(self) -> None:
        filesystem.delete_owned_folder(self._spark, self._path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they don't accumulate in long-running jobs."""
    scope = _ScratchScope(spark)
    try:
        with scope:
            yield
    finally:
        scope.remove()


class IterationScratch:
    """Scratch space for a loop in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: _ScratchScope | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope one iteration, and delete the previous iteration's tables if it succeeds."""
        scope = _ScratchScope(self._spark)
        with scope:
            yield
        if self._previous:
            self._previous.remove()
        self._previous = scope


@dataclass(frozen=True)
class JoinHints:
    """Hints about the rows that will be joined to a table. They affect only the query plan, not the result.

    :param uses: the join key columns, plus a ``uses`` column with the estimated number of lookups per key.
    :param in_small_batches: whether the table will be joined repeatedly to small batches of rows.
    """

    uses: DataFrame
    in_small_batches: bool = False


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to rescan, with upper bounds on its in-memory size."""

    frame: DataFrame
    n_rows: int
    column_bytes: Mapping[str, int]
    totals: Mapping[str, Any]
    demand: JoinHints | None = None

    @property
    def n_bytes(self) -> int:
        """Estimated memory required as the build side of a hash join."""
        return self.n_rows * ROW_OVERHEAD_BYTES + sum(self.column_bytes.values())

    def in_demand(self, hints: JoinHints | str) -> SizedFrame:
        """Return a copy with join hints, which can be given as a SQL expression for each key's lookup count."""
        if isinstance(hints, str):
            hints = JoinHints(self.frame.selectExpr("*", f"{hints} AS uses"))
        return replace(self, demand=hints)

    def where(self, condition: Column | str) -> SizedFrame:
        """Filter rows. The existing size estimates remain valid upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: str, **numbers: str) -> SizedFrame:
        """Select columns, and add numeric columns computed from SQL expressions."""
        frame = self.frame.selectExpr(
            *columns, *(f"{sql} AS {name}" for name, sql in numbers.items())
        )
        sizes = {name: self.column_bytes[name] for name in columns} | dict.fromkeys(
            numbers, 8 * self.n_rows
        )
        return replace(self, frame=frame, column_bytes=sizes)

    def union(self, other: SizedFrame) -> SizedFrame:
        """Union two tables with the same columns, summing their size estimates."""
        sizes = {
            name: size + other.column_bytes[name]
            for name, size in self.column_bytes.items()
        }
        return SizedFrame(
            self.frame.unionByName(other.frame), self.n_rows + other.n_rows, sizes, {}
        )


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in bytes within a row, including padding."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size = _value_size_sql("item", data_type.elementType)
        if isinstance(data_type.elementType, StringType):
            total_size = (
                f"16L * array_size({expr}) + octet_length(concat_ws('', {expr}))"
            )
        elif "item" in item_size:
            total_size = f"aggregate({expr}, 0L, (n, item) -> n + {item_size})"
        else:
            total_size = f"({item_size}) * array_size({expr})"
        return f"32L + coalesce({total_size}, 0)"
    if isinstance(data_type, MapType):
        keys_size = _value_size_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_value_size_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    return "8L"


def _build_stats_columns(
    frame: DataFrame, agg_exprs: Mapping[str, str]
) -> list[Column]:
    sizes = ", ".join(
        f"coalesce(sum({_value_size_sql(f'`{field.name}`', field.dataType)}), 0)"
        for field in frame.schema
    )
    stats_exprs = {"n_rows": "count(1)", "column_bytes": f"array({sizes})", **agg_exprs}
    return [F.expr(f"{sql} AS {name}") for name, sql in stats_exprs.items()]


def _to_sized_frame(frame: DataFrame, stats: dict[str, Any]) -> SizedFrame:
    n_rows = stats.pop("n_rows")
    sizes = stats.pop("column_bytes")
    return SizedFrame(frame, n_rows, dict(zip(frame.columns, sizes)), stats)


def measure_size(frame: DataFrame, **agg_exprs: str) -> SizedFrame:
    """Compute size statistics and any SQL aggregates in one pass over a materialized or cached DataFrame."""
    return _to_sized_frame(
        frame, frame.agg(*_build_stats_columns(frame, agg_exprs)).first().asDict()
    )


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet, to a scratch path unless a new ``path`` is given, and read it back."""
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, path: str | None = None, **agg_exprs: str) -> SizedFrame:
    """Like :func:`materialize`, but also collect size statistics and any SQL aggregates during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, *_build_stats_columns(frame, agg_exprs)), path
    )
    return _to_sized_frame(materialized_df, dict(observation.get))
