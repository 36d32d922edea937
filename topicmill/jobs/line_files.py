"""Jobs for headerless line files, where the line number is the only join key between files.

Each job writes a new version of its output and returns that version's folder. Any input can be plain
files or the output of another job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from topicmill.functions.labels import (
    split_labels,
    topic_codes,
    topics,
    training_topics,
)
from topicmill.jobs.models import load_model
from topicmill.operators import bayes
from topicmill.operators.counts import frequency_order, word_counts
from topicmill.operators.evaluation import judge
from topicmill.operators.labels import explode_labels, explode_labels_outer
from topicmill.operators.ordering import numbered_in_order
from topicmill.operators.stop_lists import (
    suggest_stop_words,
    merge_stop_words,
    load_standard_stop_words,
)
from topicmill.operators.words import WordList, to_documents
from topicmill.session import run_concurrently
from topicmill.sources import lines
from topicmill.sources.lines import IndexedLines, read_indexed_lines, read_stop_words
from topicmill.sources.scratch import materialize, store
from topicmill.sources.tables import repartition_if_underparallelized
from topicmill.sources.versions import new_version, resolve_input_path

WORD_REPORT_SCHEMA = "word_rank bigint, term string, term_count bigint"


class MisalignedFilesError(ValueError):
    """Raised when two files that should be aligned line by line have different line counts."""


@dataclass(frozen=True)
class LineWriteResult:
    """A job's output folder and the number of lines written."""

    folder: str
    n_lines: int


def _to_articles_df(articles: IndexedLines) -> DataFrame:
    return repartition_if_underparallelized(
        articles.frame.toDF("doc_id", "text"), articles.n_tasks
    )


def _read_files_concurrently(spark: SparkSession, *paths: str) -> list[IndexedLines]:
    return run_concurrently(
        spark, *(partial(read_indexed_lines, spark, path) for path in paths)
    )


def _to_validated_label_lines(
    labels: IndexedLines, articles: IndexedLines, labels_path: str, articles_path: str
) -> DataFrame:
    """Return a label file as ``(doc_id, label_line)``, after validating its line count against the article file."""
    if articles.n_lines != labels.n_lines:
        raise MisalignedFilesError(
            f"{articles_path} has {articles.n_lines} lines but {labels_path} has {labels.n_lines}; "
            "articles would be trained under the wrong topics"
        )
    return labels.frame.toDF("doc_id", "label_line")


def read_articles(spark: SparkSession, articles_path: str) -> DataFrame:
    """Read an article file as ``(doc_id, text)``, using the line number as the id."""
    return _to_articles_df(read_indexed_lines(spark, articles_path))


def read_labelled_articles(
    spark: SparkSession, articles_path: str, labels_path: str
) -> DataFrame:
    """Read an article file and its label file as ``(doc_id, text, label)``, with one row per article and topic."""
    articles, labels = _read_files_concurrently(spark, articles_path, labels_path)
    label_lists_df = _to_validated_label_lines(
        labels, articles, labels_path, articles_path
    ).select("doc_id", topics("label_line").alias("labels"))
    return explode_labels(_to_articles_df(articles).join(label_lists_df, "doc_id"))


def classify_files(
    spark: SparkSession,
    train_path: str,
    labels_path: str,
    test_path: str,
    stop_words_path: str,
    output_path: str,
) -> LineWriteResult:
    """Train on an article file and its label file, then write one predicted topic per line of the test file."""
    train, labels, test = _read_files_concurrently(
        spark, train_path, labels_path, test_path
    )
    label_lines_df = _to_validated_label_lines(labels, train, labels_path, train_path)
    label_lists_df = label_lines_df.select(
        "doc_id", training_topics("label_line").alias("labels")
    )
    stop_list = WordList(read_stop_words(spark, stop_words_path))
    predictions_df = bayes.classify(
        _to_articles_df(train), label_lists_df, _to_articles_df(test), stop_list
    )
    return _write_predictions(predictions_df, output_path)


def predict_file(
    spark: SparkSession, model_path: str, articles_path: str, output_path: str
) -> LineWriteResult:
    """Load a saved model and write one predicted topic per line of an article file."""
    model = load_model(spark, model_path)
    articles = read_indexed_lines(spark, articles_path)
    return _write_predictions(model.predict(_to_articles_df(articles)), output_path)


def _write_predictions(predictions_df: DataFrame, output_path: str) -> LineWriteResult:
    # Materialise before sorting: the sort samples its input, which would score every article twice.
    materialized = store(predictions_df)
    with new_version(predictions_df.sparkSession, output_path) as folder:
        lines.write_predictions(materialized.frame, folder)
    return LineWriteResult(folder, materialized.n_rows)


def read_documents(
    spark: SparkSession, articles_path: str, stop_words_path: str | None = None
) -> DataFrame:
    """Read an article file as ``(doc_id, words)``, using the line number as the id."""
    stop_list = (
        WordList(read_stop_words(spark, stop_words_path)) if stop_words_path else None
    )
    return to_documents(read_articles(spark, articles_path), stop_list)


def evaluate_predictions(
    spark: SparkSession, labels_path: str, predictions_path: str
) -> DataFrame:
    """Return the ``verdict`` for each ``line_no`` of a prediction file. Extra lines in either file are dropped."""
    labels, predictions = _read_files_concurrently(spark, labels_path, predictions_path)
    return judge(
        labels.frame.toDF("line_no", "label_line"),
        predictions.frame.toDF("line_no", "prediction"),
        "line_no",
    )


def clean_labels(
    spark: SparkSession, labels_path: str, output_path: str
) -> LineWriteResult:
    """Rewrite a label file with only its topic codes, preserving line numbers."""
    labels = read_indexed_lines(spark, labels_path)
    with new_version(spark, output_path) as folder:
        lines.write_label_lines(
            labels.frame.select("line_no", topic_codes("text").alias("labels")), folder
        )
    return LineWriteResult(folder, labels.n_lines)


def read_label_pairs(spark: SparkSession, labels_path: str) -> DataFrame:
    """Read a raw label file as ``(line_no, label)``, with one row per topic code."""
    label_lists_df = read_indexed_lines(spark, labels_path).frame.select(
        "line_no", topic_codes("text").alias("labels")
    )
    return explode_labels(label_lists_df)


def read_cleaned_label_pairs(spark: SparkSession, labels_path: str) -> DataFrame:
    """Read a cleaned label file as one ``(line_no, label)`` row per label. Unlabelled articles get a null label."""
    label_lists_df = read_indexed_lines(spark, labels_path).frame.select(
        "line_no", split_labels("text").alias("labels")
    )
    return explode_labels_outer(label_lists_df)


def _read_unnumbered_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read articles with unique ids instead of line numbers, which avoids an extra pass to count the lines."""
    texts_df = lines.read_lines_with_ids(spark, path).selectExpr(
        "scan_id AS doc_id", "text"
    )
    return repartition_if_underparallelized(texts_df, texts_df.rdd.getNumPartitions())


def report_word_frequencies(
    spark: SparkSession, articles_path: str, stop_words_path: str, output_path: str
) -> str:
    """Write the rank, word and count of every non-stop word, tab-separated and sorted by rank."""
    stop_list = WordList(read_stop_words(spark, stop_words_path))
    counts_df = word_counts(
        to_documents(
            _read_unnumbered_articles(spark, articles_path),
            stop_list,
            join_hyphens=True,
        )
    )
    with numbered_in_order(
        counts_df, frequency_order(), "word_rank", 1
    ) as ranked_df, new_version(spark, output_path) as folder:
        lines.write_lines(
            ranked_df, concat_ws("\t", "word_rank", "term", "term_count"), folder
        )
    return folder


def read_word_frequencies(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a report written by :func:`report_word_frequencies`."""
    return spark.read.csv(
        resolve_input_path(spark, report_path), schema=WORD_REPORT_SCHEMA, sep="\t"
    )


def write_stop_list(terms_df: DataFrame, output_path: str) -> str:
    """Write a stop list, deduplicated by ``term``."""
    with new_version(terms_df.sparkSession, output_path) as folder:
        lines.write_word_list(terms_df, folder)
    return folder


def merge_stop_files(
    spark: SparkSession, standard_path: str | None, custom_path: str, output_path: str
) -> DataFrame:
    """Write the union of a standard stop list (default: Spark's English) and a custom one; return each entry's origin."""
    standard_df = (
        read_stop_words(spark, standard_path)
        if standard_path
        else load_standard_stop_words(spark)
    )
    merged_df = merge_stop_words(standard_df, read_stop_words(spark, custom_path))
    write_stop_list(merged_df, output_path)
    return merged_df


def enrich_stop_list(
    texts_df: DataFrame, stop_words_df: DataFrame, k: int, output_path: str
) -> DataFrame:
    """Write the stop list extended with the ``k`` most frequent non-stop words in the texts, and return the additions."""
    suggestions_df = materialize(
        suggest_stop_words(to_documents(texts_df, join_hyphens=True), stop_words_df, k)
    )
    write_stop_list(
        stop_words_df.select("term").union(suggestions_df.select("term")), output_path
    )
    return suggestions_df


def enrich_stop_file(
    spark: SparkSession,
    articles_path: str,
    stop_words_path: str,
    k: int,
    output_path: str,
) -> DataFrame:
    """Run :func:`enrich_stop_list` on an article file and a stop list file."""
    return enrich_stop_list(
        _read_unnumbered_articles(spark, articles_path),
        read_stop_words(spark, stop_words_path),
        k,
        output_path,
    )
