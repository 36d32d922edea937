"""Search queries: phrase search over the archive and spelling suggestions for out-of-vocabulary words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.text import MIN_SCORED_LENGTH, canonical_text
from topicmill.jobs.indexes import buckets_for, load_position_index, save_position_index
from topicmill.operators.corrections import propose_corrections
from topicmill.operators.counts import word_counts
from topicmill.operators.excerpts import best_passages, concordance
from topicmill.operators.phrases import PositionIndex, search_phrases
from topicmill.operators.search_repair import suggest_search_words
from topicmill.operators.segmentation import split_words
from topicmill.operators.spelling import suggest_spellings
from topicmill.operators.words import to_documents
from topicmill.sources.scratch import new_scratch_path

N_EXCERPTS = 10


def _build_and_reload_index(archive: Archive) -> PositionIndex:
    index_path = new_scratch_path(archive.spark, "position-index")
    save_position_index(
        archive.texts("train_docs"),
        index_path,
        buckets_for(archive.stored_bytes("train_docs")),
    )
    return load_position_index(archive.spark, index_path)


def _load_saved_searches(archive: Archive) -> DataFrame:
    return to_documents(archive.table("search_queries").toDF("query_id", "text"))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each saved search's phrase and proximity matches in the training articles, using a positional index."""
    archive = Archive(spark, tables_dir)
    return search_phrases(
        _build_and_reload_index(archive), _load_saved_searches(archive)
    )


def search_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each saved search's top training articles by phrase and proximity match, with original-text excerpts."""
    archive = Archive(spark, tables_dir)
    return best_passages(
        _build_and_reload_index(archive),
        _load_saved_searches(archive),
        archive.table("train_docs"),
        N_EXCERPTS,
    )


def watch_term_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every occurrence of each watch term or phrase in the training articles, with its surrounding context."""
    archive = Archive(spark, tables_dir)
    watch_terms_df = (
        archive.table("watch_terms")
        .select(canonical_text("term").alias("text"))
        .distinct()
    )
    queries_df = to_documents(watch_terms_df.selectExpr("text AS query_id", "text"))
    concordance_df = concordance(
        _build_and_reload_index(archive), queries_df, archive.texts("train_docs")
    )
    return concordance_df.withColumnRenamed("query_id", "term")


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a spelling for each out-of-vocabulary word in a saved search, using its other words as context."""
    archive = Archive(spark, tables_dir)
    return suggest_search_words(
        _build_and_reload_index(archive), _load_saved_searches(archive)
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the closest known spelling of each test word that is missing from the classifier's vocabulary."""
    archive = Archive(spark, tables_dir)
    train_counts_df = word_counts(
        archive.labelled_documents().where("size(labels) > 0")
    )
    test_counts_df = word_counts(archive.documents("test_docs")).where(
        f"length(term) >= {MIN_SCORED_LENGTH}"
    )
    return suggest_spellings(test_counts_df, train_counts_df).withColumnRenamed(
        "term_count", "n_occurrences"
    )


def split_joined_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most likely segmentation of each out-of-vocabulary test word, as cleaning can concatenate words."""
    archive = Archive(spark, tables_dir)
    test_counts_df, train_counts_df = (
        word_counts(to_documents(archive.texts(table)))
        for table in ("test_docs", "train_docs")
    )
    return split_words(test_counts_df, train_counts_df).withColumnRenamed(
        "term_count", "n_occurrences"
    )


def contextual_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each out-of-vocabulary test word as a typo, a concatenation or a new word, using adjacent words."""
    archive = Archive(spark, tables_dir)
    return propose_corrections(
        *(to_documents(archive.texts(table)) for table in ("test_docs", "train_docs"))
    )
