"""Reshape multi-label annotations and join them to articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    explode_outer,
    sort_array,
    when,
)

from topicmill.functions.labels import NO_TOPICS_MARKER, split_labels
from topicmill.functions.text import ascii_lower
from topicmill.operators.joins import lookup_join
from topicmill.operators.words import WordList, to_documents
from topicmill.sources.scratch import store


def explode_labels(labelled_df: DataFrame) -> DataFrame:
    """Return one ``label`` row per element of ``labels``. Duplicates are kept, and an empty list produces no row."""
    return labelled_df.withColumn("label", explode("labels")).drop("labels")


def explode_labels_outer(labelled_df: DataFrame) -> DataFrame:
    """Like :func:`explode_labels`, but an empty list or a cleaned file's placeholder produces a null ``label``."""
    exploded_df = labelled_df.withColumn("label", explode_outer("labels")).drop(
        "labels"
    )
    return exploded_df.withColumn(
        "label", when(~col("label").contains(NO_TOPICS_MARKER), col("label"))
    )


def attach_labels(
    texts_df: DataFrame, label_lists_df: DataFrame, stop_words: WordList | None = None
) -> DataFrame:
    """Build ``(doc_id, words, label)`` training instances, one for each of an article's ``labels``.

    Articles without labels and labels without an article are dropped. The join runs before tokenisation
    because raw text is cheaper to shuffle than tokens; each article is tokenised once for all its labels.
    """
    return explode_labels(
        to_documents(texts_df.join(label_lists_df, "doc_id"), stop_words)
    )


def join_label_pairs(docs_df: DataFrame, label_pairs_df: DataFrame) -> DataFrame:
    """Join documents to already exploded ``(doc_id, label)`` pairs, lower-casing the label."""
    return docs_df.join(
        label_pairs_df.select("doc_id", ascii_lower("label").alias("label")), "doc_id"
    )


def code_cooccurrence(label_lines_df: DataFrame) -> DataFrame:
    """Return joint and individual line counts and the Jaccard index for each pair of codes that share a ``label_line``.

    Lines with the same set of codes are aggregated first, so pairs are generated once per
    distinct set and never across lines.
    """
    codes = sort_array(array_remove(array_distinct(split_labels("label_line")), ""))
    code_sets_df = label_lines_df.groupBy(codes.alias("codes")).count()
    # Pair each code with itself too, to get the per-code line counts in the same pass.
    pair_counts = store(
        code_sets_df.selectExpr("*", "posexplode(codes) AS (position, code_a)")
        .selectExpr(
            "count",
            "code_a",
            "explode(slice(codes, position + 1, size(codes))) AS code_b",
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("n_both"))
    )
    code_counts = pair_counts.where("code_a = code_b")
    with_count_a_df = lookup_join(
        pair_counts.frame.where("code_a < code_b"),
        code_counts.select("code_a", n_a="n_both"),
        ["code_a"],
    )
    with_counts_df = lookup_join(
        with_count_a_df, code_counts.select("code_b", n_b="n_both"), ["code_b"]
    )
    return with_counts_df.selectExpr(
        "code_a",
        "code_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )
