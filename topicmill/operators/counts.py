"""Word counts, vocabularies and count vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    size,
    transform,
    try_element_at,
)

from topicmill.functions.expressions import let, string_array
from topicmill.functions.text import (
    bag_of_words,
    document_length,
    retain_words,
    tokenize,
)
from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import number_rows, top_rows
from topicmill.operators.words import (
    WordList,
    explode_distinct_terms,
    document_term_counts,
    build_instance_postings,
    to_documents,
    explode_words,
)
from topicmill.sources.scratch import SizedFrame


def count_instances(df: DataFrame) -> DataFrame:
    """Return the row count as a single row with ``n_instances``."""
    return df.agg(count("*").alias("n_instances"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """Return each distinct ``term`` in the documents."""
    return explode_words(docs.select("words")).distinct()


def vocabulary_size(docs: DataFrame) -> DataFrame:
    """Return the exact number of distinct words as a single row with ``vocab_size``."""
    return count_instances(vocabulary(docs)).toDF("vocab_size")


def vocabulary_index(docs: DataFrame) -> DataFrame:
    """Assign each distinct ``term`` a 0-based ``term_id`` in alphabetical order."""
    return number_rows(vocabulary(docs), ["term"], "term_id")


def word_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` as ``term_count``."""
    return explode_words(docs).groupBy("term").agg(count("*").alias("term_count"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """Count the documents that contain each ``term`` as ``doc_freq``."""
    return (
        explode_distinct_terms(docs).groupBy("term").agg(count("*").alias("doc_freq"))
    )


def word_and_document_counts(docs: DataFrame) -> DataFrame:
    """Compute :func:`word_counts` and :func:`document_frequency` in one pass."""
    postings = document_term_counts(docs.select("words"))
    return postings.groupBy("term").agg(
        F.sum("term_count").alias("term_count"), count("*").alias("doc_freq")
    )


def frequency_order() -> list[Column]:
    """Return the sort order for ranking words: ``term_count`` descending, then ``term`` ascending."""
    return [desc("term_count"), asc("term")]


def rank_words(counts: DataFrame, k: int | None = None) -> DataFrame:
    """Add a 1-based ``word_rank`` by descending ``term_count``, then by term; optionally keep the top ``k``."""
    order = frequency_order()
    if k is None:
        return number_rows(counts, order, "word_rank", start=1)
    return top_rows(counts, order, k, "word_rank").withColumn(
        "word_rank", col("word_rank").cast("bigint")
    )


def most_frequent_words(docs: DataFrame, k: int) -> list[str]:
    """Return the ``k`` most frequent words, in rank order."""
    return [
        row.term
        for row in word_counts(docs).orderBy(desc("term_count"), "term").take(k)
    ]


def fit_zipf_law(counts: DataFrame) -> DataFrame:
    """Return a single row with the least-squares fit of ``ln(count)`` on ``ln(rank)``; Zipf's law predicts slope -1.

    The regression columns are null unless there are at least two distinct counts.
    """
    regression_funcs = {
        "slope": "regr_slope",
        "intercept": "regr_intercept",
        "r_squared": "regr_r2",
    }
    return rank_words(counts).selectExpr(
        "coalesce(sum(term_count), 0) AS n_words",
        "count(*) AS n_terms",
        "count_if(term_count = 1) AS n_once",
        *(
            f"if(min(term_count) < max(term_count), {function}(ln(term_count), ln(word_rank)), NULL) AS {name}"
            for name, function in regression_funcs.items()
        ),
    )


def vocabulary_growth(docs: DataFrame) -> DataFrame:
    """Return the cumulative word count and vocabulary size at each ``doc_percent`` up to 100 (Heaps' law curve).

    Documents are bucketed by ``doc_id`` modulo 100. A single pass finds the first bucket in which each word occurs.
    """
    bucketed = docs.selectExpr(
        "int(pmod(doc_id, 100)) + 1 AS step", "size(words) AS doc_len", "words"
    )
    # A null term marks a document-level row; those rows are grouped by step to sum each step's document lengths.
    first_occurrences = (
        build_instance_postings(bucketed)
        .groupBy("term", expr("if(term IS NULL, step, NULL)"))
        .agg(
            F.min("step").alias("step"),
            expr("sum(if(term IS NULL, doc_len, 0)) AS n_words"),
        )
    )
    return (
        first_occurrences.groupBy("step")
        .agg(F.sum("n_words").alias("n_words"), count("term").alias("n_terms"))
        .selectExpr("*", "explode(sequence(step, 100)) AS doc_percent")
        .groupBy("doc_percent")
        .agg(F.sum("n_words").alias("n_words"), F.sum("n_terms").alias("n_terms"))
    )


def measure_lengths(texts: DataFrame, stop_list: WordList) -> DataFrame:
    """Replace ``text`` with counts of its space-separated fields, raw tokens, cleaned words and distinct words."""
    with_raw_counts = texts.withColumns(
        {
            "n_fields": document_length("text"),
            "n_tokens": size(tokenize("text")).cast("bigint"),
        }
    )
    return (
        to_documents(with_raw_counts, stop_list)
        .selectExpr(
            "*",
            "bigint(size(words)) AS n_words",
            "bigint(size(array_distinct(words))) AS n_terms",
        )
        .drop("words")
    )


def count_listed_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one posting per document and listed ``term`` that occurs in it, with its ``term_count``."""
    return document_term_counts(WordList(terms).retain_in(docs))


def count_vectors(docs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``words`` with ``counts``, a dense vector with the count of each feature word."""
    counts = let(
        map_from_entries(bag_of_words(retain_words("words", features))),
        lambda bag: transform(
            string_array(features),
            lambda term: coalesce(try_element_at(bag, term), lit(0)),
        ),
    )
    return docs.withColumn("counts", counts).drop("words")


def sparse_vectors(docs: DataFrame, index: SizedFrame) -> DataFrame:
    """Encode documents over a :func:`vocabulary_index` as ascending ``term_ids`` with their ``term_counts``.

    ``doc_len`` counts all of a document's words, and ``n_unknown`` counts the out-of-vocabulary ones.
    """
    postings = lookup_join(
        document_term_counts(docs, keep_wordless=True), index, ["term"], "left"
    )
    return (
        postings.groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(if(term_id IS NULL, NULL, struct(term_id, term_count)))) AS known"
            ),
            expr("coalesce(sum(term_count), 0) AS doc_len"),
            expr("coalesce(sum(if(term_id IS NULL, term_count, 0)), 0) AS n_unknown"),
        )
        .selectExpr(
            "doc_id",
            "known.term_id AS term_ids",
            "known.term_count AS term_counts",
            "doc_len",
            "n_unknown",
        )
    )
