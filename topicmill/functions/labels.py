"""Parsing lines of comma-separated codes, such as ``C15,CCAT,MCAT``. A null line is an empty one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    size,
    split,
    transform,
    when,
)

from topicmill.functions.expressions import ColumnOrName
from topicmill.functions.text import ascii_lower, null_to_empty, strip_whitespace

# Label taxonomy: the substring that identifies a topic code, and the four standard topics
# (corporate, economics, government, markets).
TOPIC_MARKER = "CAT"
KNOWN_TOPICS = ("CCAT", "ECAT", "GCAT", "MCAT")

# Placeholder in cleaned label files for an article without topics, and the marker readers use to detect it.
NO_TOPICS_LINE = "empty list"
NO_TOPICS_MARKER = "empty"

# Prediction outcomes: correct, incorrect, or skipped because the article has no topic.
RIGHT, WRONG, SKIPPED = "T", "F", "S"


def split_labels(line: ColumnOrName) -> Column:
    """Split a line on commas without trimming the items."""
    return split(null_to_empty(line), ",")


def select_labels(
    labels: ColumnOrName, marker: str = TOPIC_MARKER, lower: bool = True
) -> Column:
    """Keep the codes that contain ``marker`` (case-sensitive), preserving order and duplicates."""
    selected = F.filter(labels, lambda code: code.contains(marker))
    return transform(selected, ascii_lower) if lower else selected


def format_labels(labels: ColumnOrName) -> Column:
    """Join codes into a comma-separated line, or return a placeholder if there are none."""
    return when(size(labels) > 0, array_join(labels, ",")).otherwise(NO_TOPICS_LINE)


def topic_codes(line: ColumnOrName) -> Column:
    """Extract a line's topic codes, preserving case and whitespace."""
    return select_labels(split_labels(line), lower=False)


def topics(line: ColumnOrName) -> Column:
    """Extract a line's topics, lowercased but not trimmed. These are the ground truth for evaluation."""
    return select_labels(split_labels(line))


def training_topics(line: ColumnOrName) -> Column:
    """Extract the training labels by trimming the line and applying :func:`topics`."""
    return topics(strip_whitespace(line))


def fine_codes(line: ColumnOrName) -> Column:
    """Extract the lowercased subtopic codes from the trimmed line."""
    codes = split_labels(strip_whitespace(line))
    return transform(
        F.filter(codes, lambda code: (code != "") & ~code.contains(TOPIC_MARKER)),
        ascii_lower,
    )


def distinct_codes(line: ColumnOrName) -> Column:
    """Extract a line's topic and subtopic codes, trimmed, lowercased and deduplicated."""
    codes = transform(split_labels(ascii_lower(line)), strip_whitespace)
    return array_remove(array_distinct(codes), "")


def prediction_verdict(true_topics: Column, prediction: Column) -> Column:
    """Evaluate a prediction without normalising it. A match with any true topic is correct; null is incorrect."""
    return (
        when(size(true_topics) == 0, SKIPPED)
        .when(array_contains(true_topics, prediction), RIGHT)
        .otherwise(WRONG)
    )
