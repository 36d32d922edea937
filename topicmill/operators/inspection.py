"""Model inspection: top words per topic, prediction explanations and out-of-vocabulary rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr

from topicmill.functions.expressions import rounding_key
from topicmill.functions.scores import rank_scores
from topicmill.functions.text import MIN_SCORED_LENGTH, filter_scoring_tokens
from topicmill.operators import bayes
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.classifiers import ALL_DOCUMENTS_LABEL, fit_one_vs_rest
from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import top_per_group
from topicmill.operators.words import build_instance_postings
from topicmill.sources.scratch import SizedFrame, materialize, store


def _top_words_per_group(
    df: DataFrame, group_col: str, score_col: str, decimals: int, k: int
) -> DataFrame:
    return top_per_group(
        df,
        [group_col],
        [rounding_key(col(score_col), decimals).desc(), "term"],
        k,
        "word_rank",
    )


def top_words_by_log_ratio(model: NaiveBayes, k: int) -> DataFrame:
    """Return each class's top ``k`` scored words by ``log_ratio``, the log-likelihood ratio against all other classes."""
    term_counts_df = model.words.frame.where(
        f"length(term) >= {MIN_SCORED_LENGTH}"
    ).selectExpr("term", f"{bayes.TOTAL_COUNT} AS total_count", "counts")
    class_table = store(model.classes, all_tokens="coalesce(sum(n_tokens), 0)")
    class_likelihood = "(term_count + 1) / (n_tokens + vocab_size)"
    rest_likelihood = f"(total_count - term_count + 1) / ({class_table.totals['all_tokens']} - n_tokens + vocab_size)"
    ratios_df = lookup_join(
        term_counts_df.selectExpr("*", "explode(counts) AS (label, term_count)"),
        class_table,
        ["label"],
    ).selectExpr(
        "label",
        "term",
        "term_count",
        f"ln({class_likelihood}) - ln({rest_likelihood}) AS log_ratio",
    )
    return _top_words_per_group(ratios_df, "label", "log_ratio", decimals=9, k=k)


def chi_square_words(docs_df: DataFrame, k: int) -> DataFrame:
    """Return each label's top ``k`` positively associated words by ``chi_square``.

    ``docs_df`` has columns ``(labels, words)``. Each document counts once, and ``n_docs`` is the number
    of documents with both the label and the word.
    """
    model, label_totals_df = fit_one_vs_rest(
        docs_df.withColumn("words", array_distinct("words"))
    )
    term_counts_df = model.words.frame.selectExpr(
        "term",
        f"counts['{ALL_DOCUMENTS_LABEL}'] AS with_word",
        "explode(counts) AS (label, n_both)",
    )
    # Use decimals to get the sign exactly: the products can overflow a bigint and lose precision as a double.
    excess_expr = "CAST(n_both AS decimal(18)) * all_docs - CAST(with_word AS decimal(18)) * n_docs"
    marginal_product = (
        "double(with_word) * (all_docs - with_word) * n_docs * (all_docs - n_docs)"
    )
    associated_df = (
        lookup_join(term_counts_df, store(label_totals_df), ["label"])
        .selectExpr("*", f"double({excess_expr}) AS excess")
        .where("excess > 0")
        .selectExpr(
            "label",
            "term",
            f"all_docs * excess * excess / ({marginal_product}) AS chi_square",
            "n_both AS n_docs",
        )
    )
    return _top_words_per_group(associated_df, "label", "chi_square", decimals=6, k=k)


def explain_predictions(docs_df: DataFrame, model: NaiveBayes, k: int) -> DataFrame:
    """Return each document's ``k`` words that most favour its ``prediction`` over the ``runner_up``.

    A word's ``contribution`` is its count times its log-likelihood ratio between the two classes.
    """
    postings_df = materialize(bayes.scoring_postings(docs_df.select("doc_id", "words")))
    top_two_df = (
        model.scorer.score(postings_df)
        .where("size(scores) > 1")
        .select("doc_id", rank_scores("scores").alias("ranking"))
        .selectExpr(
            "doc_id", "ranking[0].label AS prediction", "ranking[1].label AS runner_up"
        )
    )
    label_cols = ("prediction", "runner_up")
    denominators = bayes.likelihood_denominators(model)
    top_two_df = top_two_df.withColumns(
        {f"{name}_divisor": denominators[col(name)] for name in label_cols}
    )

    prediction_likelihood, runner_up_likelihood = (
        f"((coalesce(counts[{name}], 0) + 1) / {name}_divisor)" for name in label_cols
    )
    contributions_df = (
        lookup_join(
            postings_df.join(materialize(top_two_df), "doc_id"),
            model.words,
            ["term"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "prediction",
            "runner_up",
            "term",
            f"value * ln({prediction_likelihood} / {runner_up_likelihood}) AS contribution",
        )
        .where("contribution > 0")
    )
    return _top_words_per_group(
        contributions_df, "doc_id", "contribution", decimals=9, k=k
    )


def unseen_word_rates(
    docs_df: DataFrame, vocabulary: SizedFrame, group_col: str
) -> DataFrame:
    """Return document counts, scored word counts and out-of-vocabulary counts and rates per ``group_col``."""
    postings_df = build_instance_postings(
        docs_df.select(group_col, filter_scoring_tokens("words").alias("words"))
    )
    # A group's in-vocabulary words are aggregated into a single row, so only the unseen terms are shuffled.
    unseen_term_counts_df = (
        lookup_join(
            postings_df, vocabulary.select("term", is_known="1"), ["term"], "left"
        )
        .groupBy(group_col, expr("if(is_known IS NULL, term, NULL) AS unseen_term"))
        .agg(expr("count_if(term IS NULL) AS n_docs"), expr("count(term) AS n_words"))
    )
    return (
        unseen_term_counts_df.groupBy(group_col)
        .agg(
            expr("sum(n_docs) AS n_docs"),
            expr("sum(n_words) AS n_scored"),
            expr("sum(if(unseen_term IS NULL, 0, n_words)) AS n_unseen"),
            expr("count(unseen_term) AS n_unseen_terms"),
        )
        .selectExpr("*", "try_divide(n_unseen, n_scored) AS unseen_rate")
    )
