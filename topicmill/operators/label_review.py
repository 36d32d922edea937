"""Select articles for editorial review: likely label errors, and the most informative samples for active learning."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    expr,
    lit,
    sort_array,
)

from topicmill.functions.expressions import rounding_key
from topicmill.functions.scores import confidence, margin
from topicmill.functions.text import MIN_SCORED_LENGTH
from topicmill.operators import bayes
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.joins import lookup_join
from topicmill.operators.labels import explode_labels
from topicmill.operators.linear import aggregate_classes_to_literal
from topicmill.operators.ordering import number_rows
from topicmill.operators.words import document_term_counts
from topicmill.sources.scratch import (
    materialize,
    new_scratch_path,
    store,
    temporary_tables,
)

CONFIDENCE_DECIMALS = 9
MARGIN_DECIMALS = 6


def score_leave_one_out(docs_df: DataFrame, model: NaiveBayes) -> DataFrame:
    """Score each ``(doc_id, labels, words)`` training document as if the model had been trained without it.

    The model is not retrained: the document's own contribution is subtracted from each count and total.
    A document gets no scores if leaving it out would empty the vocabulary.
    """
    own_instances_expr = "size(filter(labels, own -> own = {}))".format
    is_scored = f"length(term) >= {MIN_SCORED_LENGTH}"
    # Attribute term-level values to the term's first class only, so that they are not double-counted after the explode.
    sum_once_expr = "sum(if(position = 0 AND {}, {}, 0)) AS {}".format
    doc_stats_df = (
        lookup_join(
            document_term_counts(docs_df, keep_wordless=True),
            model.words,
            ["term"],
            "left",
        )
        .selectExpr(
            "*", f"{bayes.TOTAL_COUNT} = term_count * size(labels) AS is_unique"
        )
        .selectExpr("*", "posexplode_outer(counts) AS (position, label, n)")
        .groupBy("doc_id", "labels", "label")
        .agg(
            expr(
                f"sum(if({is_scored}, term_count * ln(1 + n - term_count * {own_instances_expr('label')}), 0)) AS gain"
            ),
            expr(sum_once_expr("true", "term_count", "n_words")),
            expr(sum_once_expr(is_scored, "term_count", "length")),
            expr(sum_once_expr("is_unique", "1", "n_unique")),
        )
        .groupBy("doc_id", "labels")
        .agg(
            expr(
                "map_from_entries(collect_list(if(label IS NULL, NULL, struct(label, gain)))) AS gains"
            ),
            *(F.sum(name).alias(name) for name in ("n_words", "length", "n_unique")),
        )
    )
    n_held_out = own_instances_expr("class.label")
    vocab_size = "(class.vocab_size - n_unique)"
    score_expr = f"""ln((class.n_docs - {n_held_out}) / (class.n_instances - size(labels))) + coalesce(gains[class.label], 0)
        - length * ln(class.n_tokens - {n_held_out} * n_words + {vocab_size})"""
    remaining_classes = (
        f"filter(classes, class -> class.n_docs > {n_held_out} AND {vocab_size} > 0)"
    )
    return doc_stats_df.withColumn(
        "classes",
        aggregate_classes_to_literal(model.classes, "collect_list(struct(*))"),
    ).selectExpr(
        "doc_id",
        "labels",
        "length",
        f"transform({remaining_classes}, class -> struct(class.label, {score_expr} AS score)) scores",
    )


def doubtful_labels(docs_df: DataFrame, min_confidence: float) -> DataFrame:
    """Find the ``(doc_id, labels, words)`` documents whose labels a leave-one-out model confidently contradicts.

    The result has the distinct ``labels``, that model's ``prediction`` and its ``confidence``.
    """
    docs_df = materialize(docs_df).where("size(labels) > 0")
    scored_df = score_leave_one_out(docs_df, bayes.fit(explode_labels(docs_df)))
    is_confident = F.round("confidence", CONFIDENCE_DECIMALS) >= min_confidence
    predictions_df = bayes.predict_from_scores(
        scored_df,
        confidence=confidence("scores"),
        labels=sort_array(array_distinct("labels")),
    )
    return predictions_df.where(
        ~array_contains("labels", col("prediction")) & is_confident
    )


def sample_by_uncertainty(
    docs_df: DataFrame, n_steps: int, sample_divisor: int
) -> DataFrame:
    """Select materialized ``(doc_id, labels, words)`` documents for labelling by margin sampling, each with its ``step``.

    Each step selects ``1 / sample_divisor`` of all documents: those with the smallest margin between their
    top two scores under a model trained on earlier selections, with ties broken by smallest id. A document's
    labels are used only once it is selected. Only ids are passed between steps, to avoid moving the words.
    """
    spark = docs_df.sparkSession
    batch_size = math.ceil(docs_df.count() / sample_divisor)
    selected_batches = [docs_df.withColumn("step", lit(0)).limit(0)]
    for step in range(1, n_steps + 1):
        batch_path = new_scratch_path(spark, "picks")
        with temporary_tables(spark):
            selected_df = reduce(DataFrame.unionByName, selected_batches)
            candidates_df = lookup_join(
                docs_df.select("doc_id", "words"),
                store(selected_df.select("doc_id")),
                ["doc_id"],
                "left_anti",
            )
            ranked_df = number_rows(
                _compute_margins(candidates_df, selected_df), ["gap", "doc_id"], "place"
            )
            batch_ids = store(
                ranked_df.where(col("place") < batch_size).select("doc_id")
            )
            batch_df = lookup_join(docs_df, batch_ids, ["doc_id"], "left_semi")
            selected_batches.append(
                materialize(batch_df.withColumn("step", lit(step)), batch_path)
            )
    return reduce(DataFrame.unionByName, selected_batches)


def _compute_margins(candidates_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return each candidate's rounded score margin, or 0 for all candidates if the selected documents have no words."""
    model = bayes.fit(explode_labels(selected_df))
    if model.table.n_rows <= 1:
        return candidates_df.selectExpr("doc_id", "0 AS gap")
    rounded_margin = rounding_key(margin("scores"), MARGIN_DECIMALS).alias("gap")
    return materialize(
        bayes.score_documents(candidates_df, model).select("doc_id", rounded_margin)
    )
