"""The archive's Parquet tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.sources import filesystem

ARTICLES_SCHEMA = "doc_id bigint, bureau string, text string"
LABELS_SCHEMA = "doc_id bigint, label_line string"
WORD_LIST_SCHEMA = "term string"

SCHEMAS = {
    "train_docs": ARTICLES_SCHEMA,
    "test_docs": ARTICLES_SCHEMA,
    "train_labels": LABELS_SCHEMA,
    "test_labels": LABELS_SCHEMA,
    "saved_predictions": "doc_id bigint, prediction string",
    "article_feed": (
        "message_id bigint, doc_id bigint, bureau string, published_at timestamp, received_at timestamp, text string"
    ),
    "label_feed": "message_id bigint, doc_id bigint, coded_at timestamp, received_at timestamp, label_line string",
    "stop_words": WORD_LIST_SCHEMA,
    "custom_stop_words": WORD_LIST_SCHEMA,
    "watch_terms": WORD_LIST_SCHEMA,
    "search_queries": "query_id bigint, query_text string",
    "documents": "doc_id bigint, text string, lang string",
}

# Thresholds in on-disk bytes per core: a small table never has a split for every core, and a large one always does.
SMALL_TABLE_BYTES = 4 * 2**20
LARGE_TABLE_BYTES = 2**30


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table under ``folder``. It can be a single file or a directory of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def validate_table_schemas(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> None:
    """Validate stored tables against their declared schemas, reporting all mismatches in one error."""
    errors = []
    for name in table_names:
        path = get_table_path(folder, name)
        if not filesystem.exists(spark, path):
            errors.append(f"{name} is missing")
            continue
        actual_types = dict(spark.read.parquet(path).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            if actual_types.get(field.name) != expected_type:
                errors.append(
                    f"{name}.{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def count_busy_tasks(spark: SparkSession, folder: str, name: str) -> int:
    """Estimate the number of non-empty tasks in a table scan. A Parquet row group is never split across tasks."""
    n_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = (
        filesystem.get_total_bytes(spark, get_table_path(folder, name)) / n_cores
    )
    if bytes_per_core < SMALL_TABLE_BYTES:
        return 1
    if bytes_per_core > LARGE_TABLE_BYTES:
        return n_cores
    return (
        read_table(spark, folder, name).select(spark_partition_id()).distinct().count()
    )


def repartition_if_underparallelized(df: DataFrame, n_busy_tasks: int) -> DataFrame:
    """Repartition by ``doc_id`` before tokenization, but only if the scan would leave many cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, "doc_id") if n_busy_tasks < 0.75 * n_cores else df


def frame_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows via Arrow, so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def corpus_from_rows(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text, label)`` corpus from in-memory records, in which the label is optional."""
    return frame_from_rows(spark, records, "doc_id bigint, text string, label string")
