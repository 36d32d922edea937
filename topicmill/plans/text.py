"""Text processing queries: normalization, tokenization, document lengths, vocabularies and count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.archive import Archive
from topicmill.functions import text
from topicmill.jobs.export import export_column
from topicmill.operators import counts
from topicmill.operators.labels import explode_labels
from topicmill.operators.words import term_counts_with_length, to_documents
from topicmill.sources.lines import read_indexed_lines
from topicmill.sources.scratch import measure_size, new_scratch_path

N_DENSE_FEATURES = 200

# A corpus export writes one line file per TABLE_BYTES_PER_FILE of the source table, and at least MIN_CORPUS_FILES.
TABLE_BYTES_PER_FILE = 2**24
MIN_CORPUS_FILES = 8


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the training articles to multiple line files, then read them back as trimmed, numbered lines."""
    archive = Archive(spark, tables_dir)
    n_files = max(
        MIN_CORPUS_FILES, archive.stored_bytes("train_docs") // TABLE_BYTES_PER_FILE
    )
    corpus_path = export_column(
        archive, "train_docs", "text", new_scratch_path(spark, "corpus"), n_files
    )
    return read_indexed_lines(spark, corpus_path, strip=True).frame


def normalized_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each training article in the four normalized forms that other jobs use."""
    return (
        Archive(spark, tables_dir)
        .texts("train_docs")
        .select(
            "doc_id",
            text.normalize_text("text").alias("cleaned_text"),
            text.canonical_text("text").alias("canonical_text"),
            text.normalize_text_join_hyphens("text").alias("hyphenless_text"),
            text.collapse_whitespace("text").alias("spaced_text"),
        )
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each test article's tokens: unfiltered, filtered for training, and filtered for scoring."""
    archive = Archive(spark, tables_dir)
    docs_df = to_documents(archive.texts("test_docs")).withColumn(
        "tokens", col("words")
    )
    return archive.stop_list.remove_from(docs_df).select(
        "doc_id",
        "tokens",
        col("words").alias("training_tokens"),
        text.filter_scoring_tokens("words").alias("scoring_tokens"),
    )


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the length of each training article before and after cleaning."""
    archive = Archive(spark, tables_dir)
    return counts.measure_lengths(archive.texts("train_docs"), archive.stop_list)


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training set as a bag of words: one row per article and term, with term count and document length."""
    postings_df = term_counts_with_length(
        Archive(spark, tables_dir).documents("train_docs")
    )
    return postings_df.select("doc_id", "term", "term_count", "doc_len")


def vocabulary_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign consecutive, deterministic ids to the terms in the training vocabulary, in alphabetical order."""
    return counts.vocabulary_index(Archive(spark, tables_dir).documents("train_docs"))


def sparse_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each test article as a sparse vector of term ids and counts over the training vocabulary."""
    archive = Archive(spark, tables_dir)
    vocabulary = measure_size(counts.vocabulary_index(archive.documents("train_docs")))
    return counts.sparse_vectors(archive.documents("test_docs"), vocabulary)


def dense_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each training instance as a dense count vector over the corpus's most frequent terms."""
    archive = Archive(spark, tables_dir)
    features = counts.most_frequent_words(
        archive.documents("train_docs"), N_DENSE_FEATURES
    )
    vectors_df = counts.count_vectors(archive.labelled_documents(), features)
    return explode_labels(vectors_df).selectExpr("doc_id", "label AS topic", "counts")


def watch_term_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the whole-word occurrences of each watch term in each training article that contains it."""
    archive = Archive(spark, tables_dir)
    matches_df = counts.count_listed_terms(
        to_documents(archive.texts("train_docs")), archive.table("watch_terms")
    )
    return matches_df.withColumnRenamed("term_count", "n_occurrences")
