"""TF-IDF queries: term weights, keyword extraction and ranked search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.jobs.export import export_column
from topicmill.jobs.line_files import read_articles
from topicmill.jobs.tables import write_tfidf
from topicmill.operators import tfidf
from topicmill.operators.words import to_documents
from topicmill.sources.scratch import new_scratch_path, new_output_path

N_KEYWORDS = 5
N_HITS = 10


def document_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per training article, with its length and relative term frequencies."""
    return tfidf.term_frequency_map(Archive(spark, tables_dir).documents("train_docs"))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the document frequency and IDF of every term in the training articles, including stop words."""
    return tfidf.inverse_document_frequency(
        to_documents(Archive(spark, tables_dir).texts("train_docs"))
    )


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the sparse TF-IDF matrix of the training articles."""
    return write_tfidf(
        Archive(spark, tables_dir).documents("train_docs"),
        new_scratch_path(spark, "tfidf"),
    )


def raw_token_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the training article file's raw tokens, preserving case, digits and punctuation."""
    articles_path = export_column(
        Archive(spark, tables_dir),
        "train_docs",
        "text",
        new_scratch_path(spark, "articles"),
    )
    weights_df = write_tfidf(
        read_articles(spark, articles_path),
        new_output_path(spark, "raw-tfidf"),
        raw_tokens=True,
    )
    return weights_df.withColumnRenamed("doc_id", "line_no")


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the top TF-IDF keywords for each test article, using the training set's document frequencies."""
    archive = Archive(spark, tables_dir)
    return tfidf.keywords(
        archive.documents("test_docs"), archive.documents("train_docs"), N_KEYWORDS
    )


def tfidf_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top training articles for each saved search, ranked by TF-IDF score."""
    archive = Archive(spark, tables_dir)
    searches_df = archive.table("search_queries").withColumnRenamed(
        "query_text", "text"
    )
    queries_df = to_documents(searches_df, archive.stop_list, key="query_id")
    return tfidf.search(archive.documents("train_docs"), queries_df, N_HITS)
