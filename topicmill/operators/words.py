"""Tokenisation, word list filtering and the row formats that the other operators use.

*Documents* have one row per text, with a ``words`` array. *Postings* have one row per document and
word, with a ``term`` column. All other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    explode_outer,
    expr,
    posexplode_outer,
    size,
)

from topicmill.functions.text import (
    bag_of_words,
    clean_words,
    remove_stop_words,
    retain_words,
)
from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import store

# A word list within these limits is inlined into the query plan as a set; a larger one is joined.
MAX_INLINE_ENTRIES = 10_000
MAX_INLINE_ENTRY_BYTES = 256

DOCS_PER_CACHED_PARTITION = 50_000


class WordList:
    """A list of words to remove or retain. Entries match exactly: they are neither trimmed nor lower-cased."""

    def __init__(
        self, entries: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        self.entries = entries.select("term")
        self._max_inline_entries = max_inline_entries

    @cached_property
    def _inline_terms(self) -> frozenset[str] | None:
        short_or_null = self.entries.selectExpr(
            f"if(octet_length(term) <= {MAX_INLINE_ENTRY_BYTES}, term, NULL)"
        )
        terms = [row[0] for row in short_or_null.take(self._max_inline_entries + 1)]
        return (
            frozenset(terms)
            if len(terms) <= self._max_inline_entries and None not in terms
            else None
        )

    def remove_from(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Remove the listed words from ``words``, preserving order and duplicates. ``key`` is the unique row key."""
        if self._inline_terms is None:
            return self._filter_by_join(docs, key, "left_anti")
        return docs.withColumn("words", remove_stop_words("words", self._inline_terms))

    def retain_in(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Keep only the listed words in ``words``, preserving order and duplicates. ``key`` is the unique row key."""
        if self._inline_terms is None:
            return self._filter_by_join(docs, key, "left_semi")
        return docs.withColumn("words", retain_words("words", self._inline_terms))

    def _filter_by_join(self, docs: DataFrame, key: str, how: str) -> DataFrame:
        postings = docs.select(key, posexplode_outer("words").alias("position", "term"))
        filtered_words = (
            lookup_join(postings, store(self.entries.distinct()), ["term"], how)
            .where("term IS NOT NULL")
            .groupBy(key)
            .agg(expr("sort_array(collect_list(struct(position, term))).term AS words"))
        )
        return (
            docs.drop("words")
            .join(filtered_words, key, "left")
            .withColumn("words", expr("coalesce(words, array())"))
        )


def to_documents(
    texts: DataFrame,
    stop_list: WordList | None = None,
    join_hyphens: bool = False,
    key: str = "doc_id",
) -> DataFrame:
    """Replace ``text`` with its cleaned ``words``, optionally removing stop words. ``key`` is the unique row key."""
    docs = texts.withColumn("words", clean_words("text", join_hyphens)).drop("text")
    return stop_list.remove_from(docs, key) if stop_list else docs


def remove_stop_words_from_text(texts: DataFrame, stop_list: WordList) -> DataFrame:
    """Replace ``text`` with ``clean_text``: its cleaned words, excluding stop words, joined by single spaces."""
    return (
        to_documents(texts, stop_list)
        .withColumn("clean_text", array_join("words", " "))
        .drop("words")
    )


def explode_words(docs: DataFrame, keep_wordless: bool = False) -> DataFrame:
    """Return one posting per word occurrence. With ``keep_wordless``, an empty document yields one null ``term``."""
    # A plain explode makes Spark add a size filter, which would tokenise every text a second time.
    postings = docs.withColumn("term", explode_outer("words")).drop("words")
    return postings if keep_wordless else postings.where("term IS NOT NULL")


def build_instance_postings(docs: DataFrame) -> DataFrame:
    """Return one posting per word occurrence, plus a null-``term`` sentinel row per document for counting documents."""
    return docs.withColumn("term", expr("explode(concat(words, array(NULL)))")).drop(
        "words"
    )


def explode_distinct_terms(docs: DataFrame) -> DataFrame:
    """Return one posting per document and distinct word."""
    return explode_words(docs.withColumn("words", array_distinct("words")))


def document_term_counts(docs: DataFrame, keep_wordless: bool = False) -> DataFrame:
    """Return one posting per document and distinct word, with its ``term_count``. Requires no shuffle."""
    postings = (
        docs.withColumn("words", bag_of_words("words"))
        .selectExpr("*", "inline_outer(words)")
        .drop("words")
    )
    return postings if keep_wordless else postings.where("term IS NOT NULL")


def term_counts_with_length(docs: DataFrame, keep_wordless: bool = False) -> DataFrame:
    """Return :func:`document_term_counts` with each document's word count added as ``doc_len``."""
    return document_term_counts(
        docs.withColumn("doc_len", size("words").cast("bigint")), keep_wordless
    )


@contextmanager
def cached_postings(
    docs: DataFrame, to_postings: Callable[[DataFrame], DataFrame], n_docs: int
) -> Iterator[DataFrame]:
    """Cache postings for an iterative job, partitioned by ``doc_id`` so that aggregations and joins on it need no shuffle.

    The postings are unpersisted on exit, so write results inside the ``with`` block. Spark recomputes
    any cached partitions that are lost with an executor.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    partitioning = (max(parallelism, n_docs // DOCS_PER_CACHED_PARTITION), "doc_id")
    # Documents are cheaper to shuffle than postings. Spark skips the second shuffle if the partitioning is preserved.
    postings = (
        to_postings(docs.repartition(*partitioning))
        .repartition(*partitioning)
        .sortWithinPartitions("doc_id")
        .persist()
    )
    try:
        yield postings
    finally:
        postings.unpersist()
