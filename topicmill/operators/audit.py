"""Data quality checks on articles and their labels, to run before training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    col,
    explode,
    when,
)

from topicmill.functions.expressions import string_array
from topicmill.functions.labels import KNOWN_TOPICS, topic_codes
from topicmill.functions.text import has_words, strip_whitespace


def audit_alignment(texts: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Return one ``(doc_id, problem)`` row per failed check. Only flags are joined, never the texts."""
    articles = texts.select("doc_id", has_words("text").alias("has_words"))
    labels = label_lines.select(
        "doc_id", topic_codes(strip_whitespace("label_line")).alias("codes")
    )
    n_codes = array_size("codes")
    checks = {
        "missing_label": col("codes").isNull(),
        "no_words": ~col("has_words"),
        "orphan_label": col("has_words").isNull(),
        "no_topic": n_codes == 0,
        "repeated_topic": n_codes > array_size(array_distinct("codes")),
        "unknown_topic": array_size(array_except("codes", string_array(KNOWN_TOPICS)))
        > 0,
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return articles.join(labels, "doc_id", "full").select(
        "doc_id", explode(failed_checks).alias("problem")
    )
