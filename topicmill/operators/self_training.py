"""Semi-supervised naive Bayes by expectation maximisation (Nigam, McCallum, Thrun and Mitchell, 2000)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, expr, inline

from topicmill.functions.expressions import sql_literal
from topicmill.functions.scores import posteriors
from topicmill.functions.text import MIN_SCORED_LENGTH, bag_of_words
from topicmill.operators.bayes import NaiveBayes, class_stats, score_documents
from topicmill.operators.words import cached_postings
from topicmill.sources.scratch import IterationScratch, materialize, store


def _build_postings(docs: DataFrame) -> DataFrame:
    """Build postings with ``term_count`` for training and ``value`` for scoring. A null term counts the document."""
    doc_sentinel = expr("struct(string(NULL) AS term, 1L AS term_count)")
    term_counts = docs.select(
        "doc_id", inline(array_append(bag_of_words("words"), doc_sentinel))
    )
    return term_counts.selectExpr(
        "*", f"if(length(term) >= {MIN_SCORED_LENGTH}, term_count, 0) AS value"
    )


def _labelled_counts(
    model: NaiveBayes, postings: DataFrame, labels: dict[int, str]
) -> tuple[DataFrame, int]:
    """Return the model's counts as ``count_i``, and the number of rows saved by collapsing terms not in ``postings``.

    Those terms are never looked up and only affect the class totals, so they are summed into one empty-term row.
    """
    used_terms = postings.selectExpr("term", "true AS is_used").distinct()
    collapsed = store(
        model.table.frame.join(used_terms, "term", "left")
        .groupBy(expr("if(is_used OR term IS NULL, term, '') AS term"))
        .agg(
            *(
                expr(f"double(sum(counts[{label}])) AS count_{i}")
                for i, label in labels.items()
            )
        )
    )
    return collapsed.frame, model.table.n_rows - collapsed.n_rows


def self_train(
    model: NaiveBayes, unlabelled: DataFrame, n_iterations: int
) -> DataFrame:
    """Retrain the model on unlabelled documents for ``n_iterations``, then score them.

    Each iteration adds every document to the original training counts of each class, weighted by its
    posterior under the previous model. The labelled documents aren't reread, since their counts never
    change, and each model is materialized so that lineage doesn't grow across iterations.
    """
    labels = dict(enumerate(map(sql_literal, model.scorer.labels)))
    if not labels:
        return score_documents(unlabelled, model)
    counts_map = expr(
        f"map({', '.join(f'{labels[i]}, coalesce(sum(count_{i}), 0)' for i in labels)}) AS counts"
    )

    scratch = IterationScratch(unlabelled.sparkSession)
    with cached_postings(unlabelled, _build_postings, unlabelled.count()) as postings:
        labelled_counts, n_collapsed = _labelled_counts(model, postings, labels)
        for _ in range(n_iterations):
            with scratch.step():
                class_probs = model.scorer.score(postings, ["doc_id"]).select(
                    "doc_id", posteriors("scores").alias("shares")
                )
                expected_counts = postings.join(
                    class_probs.hint("merge"), "doc_id"
                ).selectExpr(
                    "term", *(f"term_count * shares[{i}] AS count_{i}" for i in labels)
                )
                table = store(
                    labelled_counts.unionByName(expected_counts)
                    .groupBy("term")
                    .agg(counts_map)
                )
            model = NaiveBayes(
                table,
                class_stats(table.frame).withColumn(
                    "vocab_size", col("vocab_size") + n_collapsed
                ),
            )
        return materialize(model.scorer.score(postings, ["doc_id"]))
