"""Column functions for a document's class scores, given as ``array<struct<label, score>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    exp,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from topicmill.functions.expressions import ColumnOrName, let, rounding_key

# Scores that are equal to this many decimals are tied; ties are broken by ascending label.
TIE_DECIMALS = 9


def _to_sortable_entries(scores: ColumnOrName, decimals: int) -> Column:
    return transform(
        scores,
        lambda entry: struct(
            rounding_key(-entry["score"], decimals).alias("place"),
            entry["label"].alias("label"),
            entry["score"].alias("score"),
        ),
    )


def rank_scores(scores: ColumnOrName, decimals: int = TIE_DECIMALS) -> Column:
    """Sort the entries by descending score."""
    return sort_array(_to_sortable_entries(scores, decimals))


def best(scores: ColumnOrName, decimals: int = TIE_DECIMALS) -> Column:
    """Return the highest-scoring entry with its ``label`` and ``score``, or null if the array is empty."""
    return array_min(_to_sortable_entries(scores, decimals))


def best_label(scores: ColumnOrName, decimals: int = TIE_DECIMALS) -> Column:
    """Return the label of the highest-scoring entry, or null if the array is empty."""
    return best(scores, decimals)["label"]


def margin(scores: ColumnOrName) -> Column:
    """Return the difference between the top two scores, or 0 if there are fewer than two."""
    sorted_scores = sort_array(
        transform(scores, lambda entry: entry["score"]), asc=False
    )
    return let(
        sorted_scores,
        lambda values: coalesce(get(values, 0) - get(values, 1), lit(0.0)),
    )


def posteriors(scores: ColumnOrName) -> Column:
    """Convert log scores to an array of probabilities in the same order (softmax).

    The maximum score is subtracted first, so that underflow on long documents can't result in 0 / 0.
    """
    log_scores = transform(scores, lambda entry: entry["score"])
    exp_scores = let(
        array_max(log_scores),
        lambda max_score: transform(log_scores, lambda x: exp(x - max_score)),
    )

    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda divisor: transform(weights, lambda weight: weight / divisor)
        )

    return let(exp_scores, normalize)


def confidence(scores: ColumnOrName) -> Column:
    """Return the posterior probability of the highest-scoring entry."""
    return array_max(posteriors(scores))
