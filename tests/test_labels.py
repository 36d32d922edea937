"""Tests for label parsing, prediction verdicts and training instances."""

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal
from topicmill.functions import labels
from topicmill.operators import evaluation
from topicmill.operators.labels import (
    attach_labels,
    explode_labels,
    explode_labels_outer,
    join_label_pairs,
)
from topicmill.operators.words import to_documents
from topicmill.sources.tables import frame_from_rows

CASES = [
    ("C15,CCAT,MCAT", "mcat", ["ccat", "mcat"], "T"),
    ("C15,CCAT", "gcat", ["ccat"], "F"),
    ("CCAT", "CCAT", ["ccat"], "F"),
    ("CCAT,CCAT", "ccat", ["ccat", "ccat"], "T"),
    ("CATTLE", "cattle", ["cattle"], "T"),
    ("C15, CCAT", "ccat", [" ccat"], "F"),
    ("CCAT", None, ["ccat"], "F"),
    ("E11,E12", "ecat", [], "S"),
    ("ccat", "ccat", [], "S"),
    (None, None, [], "S"),
]


@pytest.fixture
def lines(spark):
    rows = [
        (doc_id, line, prediction)
        for doc_id, (line, prediction, _, _) in enumerate(CASES)
    ]
    return frame_from_rows(
        spark, rows, "doc_id bigint, label_line string, prediction string"
    )


def test_topics_and_verdicts(lines):
    evaluated_df = evaluation.judge(lines, lines.select("doc_id", "prediction"))
    assert_rows_equal(
        evaluated_df.select("label_line", "prediction", "true_topics", "verdict"), CASES
    )
    assert_rows_equal(
        evaluation.verdict_counts(evaluated_df), [("T", 3), ("F", 4), ("S", 3)]
    )
    assert_rows_equal(evaluation.accuracy(evaluated_df), [(3, 4, 3, 3 / 7)])
    assert_rows_equal(
        evaluation.accuracy(evaluated_df.where("verdict = 'S'")), [(0, 0, 3, None)]
    )


def test_topic_marker_is_configurable(lines):
    selected = labels.select_labels(
        labels.split_labels("label_line"), marker="E1", lower=False
    )
    assert lines.where("doc_id = 7").select(selected).first()[0] == ["E11", "E12"]


def test_unlabelled_line_is_dropped_or_gets_placeholder(lines):
    codes_df = lines.where("doc_id IN (3, 7)").select(
        "doc_id", labels.topic_codes("label_line").alias("labels")
    )
    round_trip_df = codes_df.withColumn(
        "labels", labels.split_labels(labels.format_labels("labels"))
    )
    assert_rows_equal(
        codes_df.select(labels.format_labels("labels")),
        [("CCAT,CCAT",), ("empty list",)],
    )
    assert_rows_equal(explode_labels(codes_df), [(3, "CCAT"), (3, "CCAT")])
    assert_rows_equal(
        explode_labels_outer(codes_df), [(3, "CCAT"), (3, "CCAT"), (7, None)]
    )
    assert_rows_equal(
        explode_labels_outer(round_trip_df), [(3, "CCAT"), (3, "CCAT"), (7, None)]
    )


def test_joining_label_lists_or_pairs_gives_same_instances(spark, lines):
    texts = spark.range(12).select(
        col("id").alias("doc_id"), lit("Some text").alias("text")
    )
    instances_df = attach_labels(
        texts, lines.select("doc_id", labels.topics("label_line").alias("labels"))
    )
    pairs_df = explode_labels(
        lines.select("doc_id", labels.topic_codes("label_line").alias("labels"))
    )
    assert instances_df.count() == sum(len(case[2]) for case in CASES)
    assert_rows_equal(instances_df, join_label_pairs(to_documents(texts), pairs_df))
