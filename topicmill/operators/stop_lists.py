"""Stop list maintenance: merge lists, suggest additions from a corpus and audit their effect."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from topicmill.functions.text import canonical_text
from topicmill.operators.counts import (
    count_listed_terms,
    rank_words,
    word_and_document_counts,
)
from topicmill.sources.scratch import store
from topicmill.sources.tables import WORD_LIST_SCHEMA, frame_from_rows


def load_standard_stop_words(
    spark: SparkSession, language: str = "english"
) -> DataFrame:
    """Load Spark's default stop words, normalised like document text so that ``don't`` matches as ``dont``."""
    entries = frame_from_rows(
        spark, zip(StopWordsRemover.loadDefaultStopWords(language)), WORD_LIST_SCHEMA
    )
    return entries.select(canonical_text("term").alias("term"))


def merge_stop_words(standard: DataFrame, custom: DataFrame) -> DataFrame:
    """Union two stop lists and deduplicate by ``term``, adding the flags ``in_standard`` and ``in_custom``."""
    entries = standard.selectExpr("term", "true AS is_standard").union(
        custom.selectExpr("term", "false")
    )
    return entries.groupBy("term").agg(
        expr("bool_or(is_standard) AS in_standard"),
        expr("bool_or(NOT is_standard) AS in_custom"),
    )


def suggest_stop_words(docs: DataFrame, stop_words: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words that aren't already in ``stop_words``.

    By Zipf's law, a few words account for much of a text. ``docs`` should still contain their stop
    words, since ``word_share`` is relative to the total word count.
    """
    counts = store(word_and_document_counts(docs), n_words="sum(term_count)")
    suggestions = rank_words(counts.frame.join(stop_words, "term", "left_anti"), k)
    share = col("term_count") / lit(counts.totals["n_words"])
    return suggestions.select(
        "word_rank", "term", "term_count", share.alias("word_share"), "doc_freq"
    )


def audit_stop_list(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Report each distinct entry's ``n_lines``, whether it ``can_match``, and how many words and documents it affects."""
    removed_counts = count_listed_terms(
        docs.select("doc_id", "words"), entries
    ).selectExpr("term", "0 AS line", "term_count")
    return (
        removed_counts.unionByName(
            entries.selectExpr("term", "1 AS line"), allowMissingColumns=True
        )
        .groupBy("term")
        .agg(
            expr("sum(line) AS n_lines"),
            col("term").rlike(r"\A[a-z]+\z").alias("can_match"),
            expr("coalesce(sum(term_count), 0) AS n_removed"),
            expr("count(term_count) AS n_docs"),
        )
    )
