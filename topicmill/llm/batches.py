"""Helpers for applying Python functions to Arrow batches in slices sized independently of the partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topicmill.shipping import RecordBatchIterator, map_batches

SLICE_BYTES = 2 * 2**20


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace a binary column with the ``output_ddl`` columns, computed by applying ``func`` to each slice."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])

    def process_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])],
                schema.names,
            )

    return map_batches(df, process_batches, schema)


def map_texts(
    df: DataFrame, func: Callable[[bytes], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns by applying ``func`` to each text's bytes (empty if null)."""
    types = [to_arrow_type(field.dataType) for field in StructType.fromDDL(output_ddl)]

    def process_slice(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*map(func, texts.to_pylist())), types)
        ]

    return map_column(
        df.withColumn("text", text_bytes()), "text", process_slice, output_ddl
    )


def spans(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` item ranges totalling at most ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, end
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> RecordBatchIterator:
    """Split batches into slices containing about :data:`SLICE_BYTES` of the given binary column."""
    for batch in batches:
        for start, end in spans(flatten(batch[column])[1], SLICE_BYTES):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy NumPy view of a binary array without nulls, and each value's offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and offsets. This is the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
