"""A naive Bayes model that uses feature hashing to bound its size and stores no words.

Words are hashed to 64-bit fingerprints. The most discriminative ones get a dedicated counter, and the
rest are bucketed into shared counters. A shared counter holds the mean of its words' counts, not their sum,
and the class totals and vocabulary size remain those of the full model. Collisions therefore add noise to
weak features but never outweigh strong ones, however large the vocabulary grows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from topicmill.functions.expressions import rounding_key
from topicmill.operators import bayes
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import number_rows
from topicmill.operators.tfidf import fingerprinted
from topicmill.sources.scratch import store

# When the vocabulary exceeds the counter budget, one in this many counters is shared.
SHARED_COUNTER_RATIO = 16


@dataclass(frozen=True)
class HashedModel:
    """A model whose terms are fingerprints or, for shared counters, bucket ids in ``range(n_shared)``."""

    counters: NaiveBayes
    n_shared: int


def fit_hashed(instances: DataFrame, n_counters: int) -> HashedModel:
    """Train on ``(label, words)`` with at most ``n_counters`` per class, including one for the instance count."""
    full_model = bayes.fit(fingerprinted(instances))
    if full_model.table.n_rows <= n_counters:
        return HashedModel(full_model, 0)

    n_shared = max(1, n_counters // SHARED_COUNTER_RATIO)
    ranked = number_rows(
        _with_g_statistic(full_model),
        [desc("information"), "term"],
        "word_rank",
        start=1,
    )
    has_dedicated_counter = col("word_rank") < n_counters - n_shared
    shared = (
        ranked.where(~has_dedicated_counter)
        .selectExpr(
            f"pmod(term, {n_shared}) AS term",
            "posexplode(counts) AS (position, label, n)",
        )
        .groupBy("term", "label")
        .agg(F.sum("n").alias("n"), expr("count_if(position = 0) AS n_words"))
        .groupBy("term")
        .agg(
            expr("map_from_entries(collect_list(struct(label, n))) AS sums"),
            F.sum("n_words").alias("n_words"),
        )
        .selectExpr(
            "term", "transform_values(sums, (label, n) -> n / n_words) AS counts"
        )
    )
    dedicated = (
        ranked.where(has_dedicated_counter)
        .select("term", "counts")
        .union(full_model.table.frame.where("term IS NULL"))
    )
    counters = store(
        dedicated.selectExpr("term", "CAST(counts AS map<string, double>)").union(
            shared
        )
    )
    return HashedModel(NaiveBayes(counters, full_model.classes), n_shared)


def _with_g_statistic(model: NaiveBayes) -> DataFrame:
    """Return the model's words with their G statistic, comparing class counts to those expected from class sizes."""
    summand_sql = (
        "class.value * ln(class.value / total / (divisors[class.key] / all_divisors))"
    )
    g_statistic = expr(
        f"aggregate(map_entries(counts), 0D, (so_far, class) -> so_far + {summand_sql})"
    )
    total_cols = {
        "total": expr(bayes.TOTAL_COUNT),
        "divisors": bayes.likelihood_denominators(model),
        "all_divisors": lit(
            model.classes.selectExpr("sum(n_tokens + vocab_size)").first()[0]
        ),
    }
    rounded_statistic = rounding_key(g_statistic, 6).alias("information")
    return model.words.frame.withColumns(total_cols).select(
        "term", "counts", rounded_statistic
    )


def predict_hashed(docs: DataFrame, model: HashedModel) -> DataFrame:
    """Replace each document's ``words`` with its ``prediction``."""
    postings = bayes.scoring_postings(docs).withColumn(
        "term", expr("if(term IS NULL, NULL, xxhash64(term))")
    )
    if model.n_shared:
        flagged_postings = lookup_join(
            postings, model.counters.words.select("term", is_own="1"), ["term"], "left"
        )
        counter_key = expr(f"if(is_own = 1, term, pmod(term, {model.n_shared}))")
        postings = flagged_postings.withColumn("term", counter_key).drop("is_own")
    return bayes.predict_from_scores(
        replace(model.counters, needs_words=False).scorer.score(postings)
    )
