"""Multinomial naive Bayes with additive smoothing and unsmoothed priors.

A class's score for a document is ``ln(prior)`` plus ``ln((n + 1) / (T + V))`` for each scored word,
where *n* is the word's count in the class, *T* the class's total word count and *V* the vocabulary
size across all classes. Unseen words are scored too, with *n* = 0. An article with several topics
counts as a full training instance of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, explode, expr, isnull

from topicmill.functions.scores import best_label
from topicmill.functions.text import MIN_SCORED_LENGTH, filter_scoring_tokens
from topicmill.operators.joins import lookup_join
from topicmill.operators.labels import attach_labels
from topicmill.operators.linear import (
    LinearScorer,
    group_by_term,
    aggregate_classes_to_literal,
)
from topicmill.operators.words import (
    WordList,
    document_term_counts,
    build_instance_postings,
    to_documents,
)
from topicmill.sources.scratch import SizedFrame, measure_size, store

# SQL expression that sums a row's counts map over all classes.
TOTAL_COUNT = "aggregate(map_values(counts), 0L, (total, n) -> total + n)"
_TOTAL_WEIGHT = (
    "aggregate(map_values(counts), 0D, (total, n) -> total + coalesce(n, 0))"
)


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model, or one model for each value of the non-null ``keys`` columns.

    :param table: one row per vocabulary ``term`` with ``counts``, a map from class to occurrences,
        plus one row with a null term that holds the instance counts.
    :param classes: one row per ``label`` with its instance count ``n_docs``, its token count ``n_tokens``,
        and the model's ``n_instances`` and ``vocab_size``.
    :param alpha: the smoothing strength, or the name of the key column that holds it.
    :param needs_words: if true, a model with an empty vocabulary produces no scores. If false, it gives
        documents without scored words their log priors, and all others null scores.
    """

    table: SizedFrame
    classes: DataFrame
    keys: Sequence[str] = ()
    alpha: float | str = 1.0
    needs_words: bool = True

    @property
    def words(self) -> SizedFrame:
        """The vocabulary rows of the table. Training frequency is used to estimate lookup frequency."""
        return self.table.in_demand(self.table.demand or _TOTAL_WEIGHT).where(
            "term IS NOT NULL"
        )

    @property
    def tally(self) -> DataFrame:
        """The model's counts in the additive format of :func:`class_term_counts`."""
        return explode_counts(self.table.frame, self.keys)

    @property
    def term_counts(self) -> DataFrame:
        """``(label, term, term_count)`` for the terms observed in each class."""
        return self.tally.where("term IS NOT NULL")

    @cached_property
    def scorer(self) -> LinearScorer:
        """The model expressed as a linear scorer."""
        alpha = f"double({self.alpha})"
        offsets = self.classes.where(
            "vocab_size > 0" if self.needs_words else "true"
        ).selectExpr(
            *self.keys,
            "label",
            "ln(n_docs / n_instances) AS intercept",
            f"ln(try_divide({alpha}, n_tokens + {alpha} * vocab_size)) AS per_word",
        )
        if isinstance(self.alpha, str):
            return LinearScorer(
                self.words,
                "counts[{label}]",
                offsets,
                self.keys,
                f"ln(1 + {{weight}} / {alpha})",
            )
        return LinearScorer(
            self.words, f"ln(1 + counts[{{label}}] / {alpha})", offsets, self.keys
        )


def explode_counts(counts_by_term: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode each ``term``'s ``counts`` map into ``(label, term, term_count)`` rows."""
    exploded = counts_by_term.selectExpr(
        *keys, "term", "explode(counts) AS (label, term_count)"
    )
    return exploded.select(*keys, "label", "term", "term_count")


def class_term_counts(
    postings: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Aggregate instance postings into ``(label, term, term_count)``; null-term rows hold the instance counts.

    This table fully determines the model, and the counts of two corpora sum to those of their union.
    Grouping by both class and term avoids skew from a dominant class.
    """
    count_expr = F.sum(weight) if weight else count("*")
    return postings.groupBy(*keys, "label", "term").agg(count_expr.alias("term_count"))


def class_stats(counts_by_term: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarise counts grouped by term into one row per class, including ``n_instances`` and ``vocab_size``."""
    per_class = (
        counts_by_term.selectExpr(
            *keys,
            "term IS NOT NULL AS is_word",
            "posexplode(counts) AS (position, label, n)",
        )
        .groupBy(*keys, "label")
        .agg(
            expr("sum(if(is_word, 0, n)) AS n_docs"),
            expr("sum(if(is_word, n, 0)) AS n_tokens"),
            expr("count_if(is_word) AS n_terms"),
            # Count each term only under its first class to get the vocabulary size without a distinct count.
            expr("count_if(is_word AND position = 0) AS n_credited"),
        )
    )
    return with_model_sizes(per_class, keys)


def with_model_sizes(per_class: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``n_instances``, and replace ``n_credited``, a class's share of the vocabulary, with its sum ``vocab_size``."""
    # Labels are never null; the constant partition key only avoids Spark's warning about this small window.
    model_window = Window.partitionBy(*keys, isnull("label"))
    sizes = {
        "n_instances": F.sum("n_docs").over(model_window),
        "vocab_size": F.sum("n_credited").over(model_window),
    }
    return per_class.withColumns(sizes).drop("n_credited")


def update_class_stats(
    classes: DataFrame, affected_counts: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Update ``classes`` with signed count ``deltas``; ``affected_counts`` holds the current counts of those terms."""
    combined_counts = affected_counts.selectExpr(
        "label", "term", "term_count AS before", "0L AS change"
    ).union(deltas.selectExpr("label", "term", "0L", "term_count"))
    term_window = "OVER (PARTITION BY term)"
    vocab_delta = f"int(sum(before + change) {term_window} > 0) - int(sum(before) {term_window} > 0)"
    stat_deltas = (
        combined_counts.repartition("term")
        .groupBy("term", "label")
        .agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
        .selectExpr(
            "label",
            "if(term IS NULL, change, 0) AS n_docs",
            "if(term IS NULL, 0, change) AS n_tokens",
            "if(term IS NULL, 0, int(before + change > 0) - int(before > 0)) AS n_terms",
            f"if(term IS NOT NULL AND label = min(label) {term_window}, {vocab_delta}, 0) AS n_credited",
        )
    )
    is_first = "label = min(label) OVER (PARTITION BY isnull(label))"
    current_stats = classes.selectExpr(
        "*", f"if({is_first}, vocab_size, 0) AS n_credited"
    ).select(stat_deltas.columns)
    totals = (
        current_stats.union(stat_deltas)
        .groupBy("label")
        .agg(*(F.sum(c).alias(c) for c in stat_deltas.columns[1:]))
    )
    return with_model_sizes(totals).where("n_docs > 0")


def count_instance_terms(instances: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`class_term_counts` for ``(label, words)`` instances."""
    return class_term_counts(build_instance_postings(instances), keys)


def fit_from_counts(
    counts: DataFrame,
    keys: Sequence[str] = (),
    alpha: float = 1.0,
    path: str | None = None,
) -> NaiveBayes:
    """Build a model from class-term counts. Its table is written to ``path`` if given, otherwise to scratch storage."""
    stored = store(group_by_term(counts, "term_count", "counts", keys), path)
    return NaiveBayes(stored, class_stats(stored.frame, keys), tuple(keys), alpha)


def fit(instances: DataFrame, keys: Sequence[str] = ()) -> NaiveBayes:
    """Train on ``(label, words)`` instances in one pass; with ``keys``, train one model per group."""
    return fit_from_counts(count_instance_terms(instances, keys), keys)


def class_priors(model: NaiveBayes) -> DataFrame:
    """Return the model's classes with their ``prior``, the fraction of all instances in each."""
    return model.classes.selectExpr("*", "n_docs / n_instances AS prior")


def likelihood_denominators(model: NaiveBayes) -> Column:
    """Return a literal map from each class to its likelihood denominator, *T* + *V* for add-one smoothing."""
    entry = f"struct(label, n_tokens + double({model.alpha}) * vocab_size)"
    return aggregate_classes_to_literal(
        model.classes, f"map_from_entries(collect_list({entry}))"
    )


def _expand_class_likelihoods(df: DataFrame, model: NaiveBayes) -> DataFrame:
    """Expand each row's ``counts`` into one row per class, with its ``term_count`` and smoothed ``prob``."""
    return (
        df.withColumn("divisors", likelihood_denominators(model))
        .selectExpr("*", "explode(divisors) AS (label, divisor)")
        .selectExpr("*", "coalesce(counts[label], 0) AS term_count")
        .selectExpr(
            "*", f"try_divide(term_count + double({model.alpha}), divisor) AS prob"
        )
        .drop("counts", "divisors", "divisor")
    )


def term_likelihoods(model: NaiveBayes) -> DataFrame:
    """Return ``(label, term, term_count, prob)`` for every class and vocabulary term, including zero counts."""
    return _expand_class_likelihoods(model.words.frame, model).select(
        "label", "term", "term_count", "prob"
    )


def lookup_class_counts(postings: DataFrame, model: NaiveBayes) -> DataFrame:
    """Expand each posting to one row per ``label``, with the term's ``class_count`` (0 if unseen) and ``prob``."""
    joined = lookup_join(
        postings.withColumnRenamed("term_count", "own_count"),
        model.words,
        ["term"],
        "left",
    )
    expanded = _expand_class_likelihoods(joined, model).withColumnRenamed(
        "term_count", "class_count"
    )
    return expanded.withColumnRenamed("own_count", "term_count")


def scoring_postings(docs: DataFrame, min_length: int = MIN_SCORED_LENGTH) -> DataFrame:
    """Return each document's distinct terms that are long enough to be scored, with their count as ``value``.

    A document with no such terms keeps one posting, with a null term.
    """
    filtered = docs.withColumn("words", filter_scoring_tokens("words", min_length))
    return document_term_counts(filtered, keep_wordless=True).withColumnRenamed(
        "term_count", "value"
    )


def score_documents(
    docs: DataFrame, model: NaiveBayes, min_length: int = MIN_SCORED_LENGTH
) -> DataFrame:
    """Replace each document's ``words`` with its log ``scores`` and ``length``, the number of words scored.

    The scores aren't normalised. A document without scored words gets the log priors.
    """
    return model.scorer.score(scoring_postings(docs, min_length))


def score_from_likelihoods(
    docs: DataFrame, priors: DataFrame, likelihoods: DataFrame
) -> DataFrame:
    """Score all words of each document from stored :func:`class_priors` and :func:`term_likelihoods`."""
    classes = measure_size(priors.where("vocab_size > 0")).select(
        "label", intercept="ln(prior)", per_word="-ln(n_tokens + vocab_size)"
    )
    # A term with a zero count in a class has the same likelihood as an unseen term, which per_word already covers.
    gains = lookup_join(
        likelihoods.where("term_count > 0"), classes, ["label"]
    ).selectExpr("label", "term", "ln(prob) - per_word AS gain")
    scorer = LinearScorer(
        store(group_by_term(gains, "gain", "gains")), "gains[{label}]", classes.frame
    )
    return scorer.score(scoring_postings(docs, min_length=1))


def predict(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Replace each document's ``words`` with its ``prediction``. An empty vocabulary yields no predictions."""
    return predict_from_scores(score_documents(docs, model))


def predict_from_scores(scored: DataFrame, **extra_columns: Column) -> DataFrame:
    """Replace ``scores`` with the ``prediction`` and any derived ``extra_columns``. Unscored documents are dropped."""
    # Exploding at most one label drops those rows; a filter would make Spark compute the scores twice.
    prediction = explode(array_compact(array(best_label("scores"))))
    return (
        scored.withColumn("prediction", prediction)
        .withColumns(extra_columns)
        .drop("scores", "length")
    )


def classify(
    train: DataFrame,
    label_lists: DataFrame,
    test: DataFrame,
    stop_list: WordList | None = None,
) -> DataFrame:
    """Clean, train and predict: from raw ``(doc_id, text)`` and ``(doc_id, labels)`` to ``(doc_id, prediction)``."""
    model = fit(attach_labels(train, label_lists, stop_list))
    return predict(to_documents(test.select("doc_id", "text"), stop_list), model)
