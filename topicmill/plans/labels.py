"""Queries that clean and reshape editor-assigned labels, join them to articles and validate both."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.labels import topic_codes
from topicmill.jobs import line_files
from topicmill.jobs.export import export_column
from topicmill.jobs.repair import complete_labels
from topicmill.jobs.tables import audit_inputs, publish_table
from topicmill.operators import label_review
from topicmill.operators.hierarchy import learn_hierarchy
from topicmill.operators.labels import (
    code_cooccurrence,
    explode_labels,
    join_label_pairs,
)
from topicmill.operators.stop_lists import merge_stop_words
from topicmill.operators.words import WordList, remove_stop_words_from_text
from topicmill.sources.lines import read_indexed_lines
from topicmill.sources.scratch import new_scratch_path, new_output_path

MIN_CONTRADICTION = 0.99

logger = logging.getLogger(__name__)


def _export_label_file(spark: SparkSession, tables_dir: str) -> str:
    return export_column(
        Archive(spark, tables_dir),
        "train_labels",
        "label_line",
        new_scratch_path(spark, "labels"),
    )


def _write_cleaned_label_file(spark: SparkSession, tables_dir: str) -> str:
    cleaned = line_files.clean_labels(
        spark,
        _export_label_file(spark, tables_dir),
        new_scratch_path(spark, "cleaned-labels"),
    )
    logger.info("Cleaned %d label lines into %s", cleaned.n_lines, cleaned.folder)
    return cleaned.folder


def clean_label_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the training label file to keep only topic codes and return the cleaned lines."""
    return read_indexed_lines(
        spark, _write_cleaned_label_file(spark, tables_dir)
    ).frame.toDF("line_no", "cleaned_line")


def label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one (line number, label) row per topic code in the training label file."""
    return line_files.read_label_pairs(spark, _export_label_file(spark, tables_dir))


def label_pairs_with_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return (line number, label) rows from the cleaned training label file; lines without topics get a null label."""
    return line_files.read_cleaned_label_pairs(
        spark, _write_cleaned_label_file(spark, tables_dir)
    )


def prepare_training_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per training article and topic, with standard and custom stop words removed from the text."""
    archive = Archive(spark, tables_dir)
    stop_list = WordList(
        merge_stop_words(
            archive.table("stop_words"), archive.table("custom_stop_words")
        )
    )
    cleaned_docs = remove_stop_words_from_text(archive.texts("train_docs"), stop_list)
    instances = join_label_pairs(
        cleaned_docs, explode_labels(archive.label_lists(topic_codes))
    )
    return instances.selectExpr("doc_id", "label AS topic", "clean_text")


def label_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often each pair of codes co-occurs on a training article, to show where classes overlap."""
    return code_cooccurrence(Archive(spark, tables_dir).table("train_labels"))


def code_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the code hierarchy from the training labels and return the ancestors of each child code."""
    return learn_hierarchy(Archive(spark, tables_dir).table("train_labels")).frame


def completed_label_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines of the training label file with missing ancestor codes added."""
    completed = complete_labels(
        spark,
        _export_label_file(spark, tables_dir),
        new_scratch_path(spark, "completed-labels"),
    )
    return read_indexed_lines(spark, completed.lines).frame.toDF(
        "line_no", "completed_line"
    )


def doubtful_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish for relabelling the training articles whose topics contradict a confident leave-one-out prediction."""
    suspect_labels = label_review.doubtful_labels(
        Archive(spark, tables_dir).labelled_documents(), MIN_CONTRADICTION
    )
    review_df = suspect_labels.selectExpr(
        "doc_id", "labels AS topics", "prediction AS suggested_topic", "confidence"
    )
    return publish_table(review_df, new_output_path(spark, "doubtful-labels"))


def input_alignment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report data quality issues by training or test ID: unmatched records, articles with no words and invalid labels."""
    return audit_inputs(Archive(spark, tables_dir), new_scratch_path(spark, "audit"))
