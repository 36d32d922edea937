"""Evaluate predictions against editor-assigned codes, where an article can have several true topics.

A prediction is correct if it matches any of them. Articles without a topic are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
)

from topicmill.functions.expressions import rounding_key
from topicmill.functions.labels import RIGHT, SKIPPED, WRONG, prediction_verdict, topics
from topicmill.operators.ordering import count_ordered_pairs
from topicmill.sources.tables import frame_from_rows

# Margins that are equal to this many decimal places are ranked as ties.
MARGIN_DECIMALS = 6


def align_predictions(
    truth: DataFrame, predictions: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Inner join predictions to the ground truth on ``key`` and parse ``true_topics`` from ``label_line``."""
    return predictions.join(truth.select(key, "label_line"), key).withColumn(
        "true_topics", topics("label_line")
    )


def judge(truth: DataFrame, predictions: DataFrame, key: str = "doc_id") -> DataFrame:
    """Apply :func:`align_predictions` and add a ``verdict`` for each ``prediction``."""
    aligned = align_predictions(truth, predictions, key)
    return aligned.withColumn(
        "verdict", prediction_verdict(col("true_topics"), col("prediction"))
    )


def count_verdict(verdict: str) -> Column:
    """Return an aggregate expression that counts the rows with the given verdict."""
    return expr(f"count_if(verdict = '{verdict}')")


def _drop_skipped(df: DataFrame) -> DataFrame:
    return df.where("size(true_topics) > 0")


def verdict_counts(evaluated: DataFrame) -> DataFrame:
    """Return ``(verdict, n_docs)`` for each verdict that occurs."""
    return evaluated.groupBy("verdict").agg(count("*").alias("n_docs"))


def accuracy(evaluated: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the three verdict counts and the accuracy over non-skipped rows, overall or by ``group_cols``."""
    verdict_by_column = {"n_true": RIGHT, "n_false": WRONG, "n_skipped": SKIPPED}
    counts = evaluated.groupBy(*group_cols).agg(
        *(
            count_verdict(verdict).alias(name)
            for name, verdict in verdict_by_column.items()
        )
    )
    return counts.selectExpr("*", "try_divide(n_true, n_true + n_false) AS accuracy")


def confusion(evaluated: DataFrame) -> DataFrame:
    """Count documents per ``true_topic`` and ``prediction``. ``n_wrong`` excludes matches with any true topic."""
    return (
        evaluated.withColumn("true_topic", explode(array_distinct("true_topics")))
        .groupBy("true_topic", "prediction")
        .agg(count("*").alias("n_docs"), count_verdict(WRONG).alias("n_wrong"))
    )


def precision_recall(evaluated: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each true or predicted topic of the non-skipped documents."""
    return (
        _drop_skipped(evaluated)
        .selectExpr(
            "*",
            "explode(array_union(true_topics, array_compact(array(prediction)))) AS topic",
        )
        .groupBy("topic")
        .agg(
            expr("count_if(array_contains(true_topics, topic)) AS n_actual"),
            expr("count_if(prediction = topic) AS n_predicted"),
            expr(f"count_if(prediction = topic AND verdict = '{RIGHT}') AS n_right"),
        )
        .selectExpr(
            "*",
            "try_divide(n_right, n_predicted) AS topic_precision",
            "try_divide(n_right, n_actual) AS topic_recall",
            "try_divide(2 * n_right, n_actual + n_predicted) AS f1",
        )
    )


def compare_classifiers(evaluated: DataFrame, baseline: DataFrame) -> DataFrame:
    """Run McNemar's test on new, ``evaluated`` predictions and saved ``baseline`` ones for the same documents.

    A ``chi_square`` above 3.84 means that their accuracies differ at the 5% significance level.
    """
    paired = _drop_skipped(evaluated).join(
        baseline.selectExpr("doc_id", "prediction AS saved_prediction"), "doc_id"
    )
    outcomes = paired.select(
        (col("verdict") == RIGHT).alias("new"),
        (
            prediction_verdict(col("true_topics"), col("saved_prediction")) == RIGHT
        ).alias("saved"),
    )
    return outcomes.selectExpr(
        "count_if(new AND saved) AS n_both",
        "count_if(new AND NOT saved) AS n_new_only",
        "count_if(saved AND NOT new) AS n_saved_only",
        "count_if(NOT (new OR saved)) AS n_neither",
    ).selectExpr(
        "*",
        "try_divide(pow(n_new_only - n_saved_only, 2), n_new_only + n_saved_only) AS chi_square",
    )


def reliability_curve(evaluated: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute accuracy and mean ``confidence`` for each equal-width confidence ``bin``."""
    rounded_confidence = col("confidence").cast("decimal(10, 9)")
    return (
        _drop_skipped(evaluated)
        .groupBy(
            least(floor(rounded_confidence * n_bins), lit(n_bins - 1))
            .cast("int")
            .alias("bin")
        )
        .agg(
            count("*").alias("n_judged"),
            count_verdict(RIGHT).alias("n_right"),
            avg("confidence").alias("mean"),
        )
        .selectExpr(
            "bin",
            "n_judged",
            "n_right",
            "n_right / n_judged AS accuracy",
            "mean AS mean_confidence",
        )
    )


def accuracy_above_margins(
    evaluated: DataFrame, min_margins: Sequence[float]
) -> DataFrame:
    """Compute the ``coverage`` and accuracy of predictions with a ``margin`` at or above each ``min_margin``."""
    meets_threshold = f"round(margin, {MARGIN_DECIMALS}) >= {{}}".format
    stack_args = ", ".join(
        f"double({threshold}), count_if({meets_threshold(threshold)}), count_if({meets_threshold(threshold)} AND verdict = '{RIGHT}')"
        for threshold in min_margins
    )
    return (
        _drop_skipped(evaluated)
        .selectExpr(
            f"stack({len(min_margins)}, {stack_args}) AS (min_margin, n_accepted, n_right)",
            "count(*) AS n_judged",
        )
        .selectExpr(
            "*",
            "try_divide(n_accepted, n_judged) AS coverage",
            "try_divide(n_right, n_accepted) AS accuracy",
        )
        .drop("n_judged")
    )


def ranking_auc(aligned: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per ``topic``: the probability that a positive has a larger margin than a negative.

    ``aligned`` must have ``scores`` and ``true_topics``. A margin is the topic's score minus the best
    other score, and ties count as half. The result has a row for each of the model's ``labels``.
    """
    margins = (
        _drop_skipped(aligned)
        .selectExpr(
            "true_topics",
            "scores",
            "slice(sort_array(scores.score, false), 1, 2) AS top",
        )
        .selectExpr("true_topics", "top", "inline(scores) AS (topic, score)")
        .selectExpr(
            "topic",
            "coalesce(score - get(top, if(score = top[0], 1, 0)), 0) AS margin",
            "int(array_contains(true_topics, topic)) AS high",
        )
    )
    events = margins.withColumns(
        {
            "low": 1 - col("high"),
            "position": rounding_key(col("margin"), MARGIN_DECIMALS).cast("bigint"),
        }
    )
    all_topics = frame_from_rows(aligned.sparkSession, zip(labels), "topic string")
    auc = (
        "try_divide(n_wins, double(n_positive) * n_negative)"
        if len(labels) > 1
        else "double(NULL)"
    )
    return (
        count_ordered_pairs(events, ["topic"], span=10**MARGIN_DECIMALS)
        .unionByName(all_topics, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            expr("coalesce(sum(high), 0) AS n_positive"),
            expr("coalesce(sum(low), 0) AS n_negative"),
            expr("double(sum(n_ordered)) - double(sum(n_tied)) / 2 AS n_wins"),
        )
        .selectExpr("topic", "n_positive", "n_negative", f"{auc} AS auc")
    )
