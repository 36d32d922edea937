"""Word usage statistics: collocations and vocabulary drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from topicmill.functions.expressions import rounding_key
from topicmill.operators.counts import word_and_document_counts, word_counts
from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import top_per_group
from topicmill.operators.words import build_instance_postings
from topicmill.session import run_concurrently
from topicmill.sources.scratch import SizedFrame, materialize, store

CONTRIBUTION_DECIMALS = 9


def _exact_product_sql(left: str, right: str | int) -> str:
    """Return SQL that multiplies two counts as decimals; a bigint could overflow and a double lose precision."""
    return f"CAST({left} AS decimal(18)) * CAST({right} AS decimal(18))"


def find_collocations(
    docs: DataFrame, stop_words: DataFrame, min_count: int
) -> DataFrame:
    """Return bigrams that occur more often than chance as ``first_term, second_term, pair_count, n_docs, npmi``.

    ``docs`` must still contain their stop words. Bigrams with a stop word count towards the totals but
    are excluded from the result. ``npmi`` is the normalised pointwise mutual information (Bouma, 2009).
    """
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, position) -> concat(words[position], ' ', word)) AS words"
    bigram_counts = store(
        word_and_document_counts(
            docs.selectExpr("explode(array(words)) AS words").selectExpr(bigrams_sql)
        ).selectExpr(
            "substring_index(term, ' ', 1) AS first_term",
            "substring_index(term, ' ', -1) AS second_term",
            "term_count AS pair_count",
            "doc_freq AS n_docs",
        ),
        total="coalesce(sum(pair_count), 0)",
    )
    stop_terms = store(stop_words.select("term").distinct())

    def compute_marginals(side: str) -> SizedFrame:
        marginals = bigram_counts.frame.groupBy(col(f"{side}_term").alias("term")).agg(
            F.sum("pair_count").alias(f"n_{side}")
        )
        return store(
            lookup_join(marginals, stop_terms, ["term"], "left_anti").withColumnRenamed(
                "term", f"{side}_term"
            )
        )

    first_marginals, second_marginals = run_concurrently(
        docs.sparkSession,
        lambda: compute_marginals("first"),
        lambda: compute_marginals("second"),
    )
    frequent_bigrams = bigram_counts.frame.where(col("pair_count") >= min_count)
    total = bigram_counts.totals["total"]
    observed = _exact_product_sql("pair_count", total)
    expected = _exact_product_sql("n_first", "n_second")
    npmi_sql = f"least(log1p(double({observed} - {expected}) / double({expected})) / ln({total} / pair_count), 1) AS npmi"
    with_marginals = lookup_join(
        lookup_join(frequent_bigrams, first_marginals, ["first_term"]),
        second_marginals,
        ["second_term"],
    )
    return with_marginals.where(f"{observed} > {expected}").selectExpr(
        *frequent_bigrams.columns, npmi_sql
    )


def compute_vocabulary_drift(
    docs: DataFrame, baseline: DataFrame, period_col: str, k: int
) -> DataFrame:
    """Return ``n_docs``, ``n_words``, the ``divergence`` from the baseline and the top ``k`` ``rising_terms`` per period.

    ``divergence`` is the Jensen-Shannon divergence in bits, or null if either side has no words. A word
    absent from a period contributes half its baseline share, so only the period's own words are joined.
    """
    postings = build_instance_postings(docs.select(period_col, "words"))
    period_counts, baseline_counts = run_concurrently(
        docs.sparkSession,
        lambda: materialize(
            postings.groupBy(period_col, "term").agg(count("*").alias("n"))
        ),
        lambda: store(word_counts(baseline), total="coalesce(sum(term_count), 0)"),
    )
    total_aggs = expr("sum(if(term IS NULL, n, 0)) AS n_docs"), expr(
        "sum(if(term IS NULL, 0, n)) AS n_words"
    )
    period_totals = store(period_counts.groupBy(period_col).agg(*total_aggs))
    baseline_total = baseline_counts.totals["total"]
    contributions = (
        lookup_join(
            lookup_join(
                period_counts.where(f"term IS NOT NULL AND {baseline_total} > 0"),
                baseline_counts,
                ["term"],
                "left",
            ),
            period_totals,
            [period_col],
        )
        .withColumn("term_count", expr("coalesce(term_count, 0)"))
        .selectExpr(
            "*", "n / n_words AS p", f"try_divide(term_count, {baseline_total}) AS q"
        )
        .selectExpr(
            "*",
            "(p * log2(2 * p / (p + q)) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2 AS contribution",
        )
    )
    divergence_sql = f"sum(contribution) + try_divide({baseline_total} - sum(term_count), {baseline_total}) / 2"
    divergences = contributions.groupBy(period_col).agg(
        expr(f"greatest(least({divergence_sql}, 1), 0) AS divergence")
    )

    rising_terms = contributions.where(
        f"{_exact_product_sql('n', baseline_total)} > {_exact_product_sql('term_count', 'n_words')}"
    )
    sort_order = [
        rounding_key(col("contribution"), CONTRIBUTION_DECIMALS).desc(),
        "term",
    ]
    rising_terms_agg = expr(
        "sort_array(collect_list(struct(place, term))).term AS rising_terms"
    )
    top_rising_terms = (
        top_per_group(rising_terms, [period_col], sort_order, k, "place")
        .groupBy(period_col)
        .agg(rising_terms_agg)
    )
    report = period_totals.frame.join(divergences, period_col, "left").join(
        top_rising_terms, period_col, "left"
    )
    return report.withColumn("rising_terms", expr("coalesce(rising_terms, array())"))
