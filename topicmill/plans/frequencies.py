"""Queries for exact and approximate word frequencies and the stop lists derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.jobs import line_files
from topicmill.jobs.export import export_column, export_word_list
from topicmill.operators import counts, sketches, usage
from topicmill.operators.stop_lists import audit_stop_list
from topicmill.operators.words import to_documents
from topicmill.session import run_concurrently
from topicmill.sources.scratch import new_scratch_path

N_PROPOSED_STOP_WORDS = 100
MIN_PAIR_COUNT = 5
LENGTH_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def word_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the words in the training article file by descending frequency, excluding stop words."""
    archive = Archive(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "word-report")
    articles_path, stop_words_path = run_concurrently(
        spark,
        lambda: export_column(
            archive, "train_docs", "text", scratch_dir, in_order=False
        ),
        lambda: export_word_list(archive, "stop_words", scratch_dir),
    )
    report = line_files.report_word_frequencies(
        spark, articles_path, stop_words_path, f"{scratch_dir}/report"
    )
    return line_files.read_word_frequencies(spark, report)


def zipf_law_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit Zipf's law to the training set's word frequencies and return the fit statistics."""
    docs = to_documents(
        Archive(spark, tables_dir).texts("train_docs"), join_hyphens=True
    )
    return counts.fit_zipf_law(counts.word_counts(docs))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return vocabulary size by percentage of training articles, to forecast the size of a larger model."""
    return counts.vocabulary_growth(Archive(spark, tables_dir).documents("train_docs"))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return bigrams that occur in the training set more often than expected by chance, as candidate features."""
    archive = Archive(spark, tables_dir)
    return usage.find_collocations(
        to_documents(archive.texts("train_docs")),
        archive.table("stop_words"),
        MIN_PAIR_COUNT,
    )


def zipf_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most frequent words missing from the stop list. Also writes the enriched stop list."""
    archive = Archive(spark, tables_dir)
    return line_files.enrich_stop_list(
        archive.texts("train_docs"),
        archive.table("stop_words"),
        N_PROPOSED_STOP_WORDS,
        new_scratch_path(spark, "stop-list"),
    )


def merged_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the union of the standard and custom stop list files, with the source of each entry."""
    archive = Archive(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "stop-lists")
    standard_path, custom_path = (
        export_word_list(archive, table, scratch_dir)
        for table in ("stop_words", "custom_stop_words")
    )
    return line_files.merge_stop_files(
        spark, standard_path, custom_path, f"{scratch_dir}/merged"
    )


def stop_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many training tokens each stop list entry removes, and whether it is duplicated or can never match."""
    archive = Archive(spark, tables_dir)
    return audit_stop_list(
        to_documents(archive.texts("train_docs")), archive.table("stop_words")
    )


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct words per bureau and overall, to size a model before training it."""
    return sketches.estimate_vocabulary(
        Archive(spark, tables_dir).documents("train_docs", "bureau"), "bureau"
    )


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stop word candidates (words above 0.05% of all tokens) without counting the full vocabulary."""
    archive = Archive(spark, tables_dir)
    docs = to_documents(
        archive.texts("train_docs"), archive.stop_list, join_hyphens=True
    )
    return sketches.frequent_words(docs, min_share=0.0005, max_error=0.0001)


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate quantiles of training instance length, in words, for each topic."""
    quantiles = sketches.compute_length_quantiles(
        Archive(spark, tables_dir).instances(), LENGTH_QUANTILES
    )
    return quantiles.withColumnRenamed("label", "topic")
