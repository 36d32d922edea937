"""Distribute this package to executors, for operators that run NumPy code inside tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.session import changed_settings
from topicmill.sources import filesystem
from topicmill.sources.scratch import application_folder

RecordBatchIterator = Iterator[pa.RecordBatch]

SMALL_BATCH_BYTES = 2**20

_applications_with_library: set[str] = set()
# Operators can be called from multiple threads, and the zip file must be added only once.
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and make it importable on the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _applications_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for module_path in sorted(package_dir.rglob("*.py")):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{application_folder(spark)}/{package_dir.name}-modules.zip"
        filesystem.write_note(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _applications_with_library.add(sc.applicationId)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to :data:`SMALL_BATCH_BYTES` plus at most one row, for tasks that run within the context.

    A worker needs several times its batch size in memory, and Spark's default limits assume narrow rows.
    """
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SMALL_BATCH_BYTES}
    )


def map_batches(
    frame: DataFrame,
    function: Callable[[RecordBatchIterator], RecordBatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, first making this package importable on the executors."""
    distribute_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)
