"""Daily accuracy of streaming predictions, evaluated against the labels that editors assign later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from topicmill.functions.labels import topics
from topicmill.functions.scores import best_label
from topicmill.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_day
from topicmill.jobs.models import SavedModel
from topicmill.operators.ordering import count_ordered_pairs
from topicmill.streaming.feeds import deduplicate_messages
from topicmill.streaming.running_table import MergeOnReadTable, make_sum_merger

# A row is a label event if true_topics is set, and a prediction otherwise. `at` is the event time.
MESSAGES_SCHEMA = (
    "doc_id bigint, at timestamp, prediction string, true_topics array<string>"
)
ACCURACY_COUNTS_SCHEMA = (
    "publication_day date, n_true bigint, n_false bigint, n_skipped bigint"
)

# Sentinel keys for matching predictions to label events. Real topics are lowercase, so these can't collide.
_ANY_TOPIC, _NO_TOPIC = "ANY", "NONE"


def timed_messages(
    articles: DataFrame, labels: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Union and deduplicate both feeds for :class:`StreamingAccuracy`, dropping articles with no publication time."""
    common_cols = ("message_id", "doc_id")
    article_events = articles.selectExpr(
        *common_cols, "true AS is_article", "published_at AS at", "text"
    ).where("at IS NOT NULL")
    label_events = labels.selectExpr(
        *common_cols, "false AS is_article", "coded_at AS at", "label_line"
    )
    messages = article_events.unionByName(label_events, allowMissingColumns=True)
    return deduplicate_messages(messages, ["is_article", "message_id"], forget_after)


def count_prediction_outcomes(messages: DataFrame, window_hours: int) -> DataFrame:
    """Count outcomes per publication day, pairing each prediction with its article's label events in the next window.

    Only messages with the same ``sign`` are paired, and each pair is weighted by that sign. The pairs are never
    materialized, since their number is quadratic for a frequently corrected and relabeled article. Instead, a
    sweep line is used: each label event opens an interval of publication times, and each prediction counts
    the open intervals.
    """

    def make_event(position: Column, open_delta: int = 0, n_probes: int = 0) -> Column:
        return struct(
            position.alias("position"),
            lit(open_delta).alias("low"),
            lit(n_probes).alias("high"),
        )

    event_time = unix_micros("at")
    is_prediction = col("true_topics").isNull()
    interval = array(
        make_event(event_time - window_hours * MICROS_PER_HOUR, open_delta=1),
        make_event(event_time + 1, open_delta=-1),
    )
    match_keys = (
        when(is_prediction, array(lit(_ANY_TOPIC), lit(_NO_TOPIC), "prediction"))
        .when(size("true_topics") == 0, array(lit(_NO_TOPIC)))
        .otherwise(array_union("true_topics", array(lit(_ANY_TOPIC))))
    )
    group_cols = ["sign", "doc_id", "topic"]
    events = messages.withColumn("topic", explode(match_keys)).select(
        *group_cols,
        inline(
            when(is_prediction, array(make_event(event_time, n_probes=1))).otherwise(
                interval
            )
        ),
    )

    def count_pairs(condition: str) -> Column:
        return expr(f"bigint(sum(if({condition}, sign * n_ordered, 0)))")

    n_true = count_pairs(f"topic NOT IN ('{_ANY_TOPIC}', '{_NO_TOPIC}')")
    return (
        count_ordered_pairs(events, group_cols, span=MICROS_PER_MINUTE)
        .where("n_ordered > 0")
        .groupBy(utc_day(timestamp_micros("span_start")).alias("publication_day"))
        .agg(
            n_true.alias("n_true"),
            (count_pairs(f"topic = '{_ANY_TOPIC}'") - n_true).alias("n_false"),
            count_pairs(f"topic = '{_NO_TOPIC}'").alias("n_skipped"),
        )
    )


class StreamingAccuracy:
    """Maintains daily counts of correct, incorrect and skipped pairs of a prediction and a later label event.

    Either side of a pair can arrive arbitrarily late, so predictions and label events are stored in a table,
    without the article text, rather than in the state of a stream-stream join.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SavedModel,
        window_hours: int = 72,
    ):
        self._model = model.for_small_batches()
        self._window_hours = window_hours
        self._messages = MergeOnReadTable(spark, f"{folder}/messages", MESSAGES_SCHEMA)
        self._tallies = MergeOnReadTable(
            spark,
            f"{folder}/daily",
            ACCURACY_COUNTS_SCHEMA,
            make_sum_merger("publication_day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the daily counts with the new pairs from a micro-batch of :func:`timed_messages`."""
        scored = self._model.score(
            batch.where("is_article").select("message_id", "doc_id", "at", "text"),
            "message_id",
        )
        predictions = scored.select(
            "doc_id", "at", best_label("scores").alias("prediction")
        )
        label_events = batch.where("NOT is_article").select(
            "doc_id", "at", topics("label_line").alias("true_topics")
        )
        new_messages = self._messages.apply(
            batch_id, predictions.unionByName(label_events, allowMissingColumns=True)
        )

        # For the affected articles, new pairs = all pairs (sign 1) minus pairs among prior messages (sign -1).
        prior_messages = self._messages.read_affected(
            batch_id, new_messages
        ).selectExpr("*", "explode(array(1, -1)) AS sign")
        signed_messages = new_messages.frame.selectExpr("*", "1 AS sign").unionByName(
            prior_messages
        )
        self._tallies.apply(
            batch_id, count_prediction_outcomes(signed_messages, self._window_hours)
        )

    def read(self) -> DataFrame:
        """Return the current counts as ``(publication_day, n_true, n_false, n_skipped)``."""
        return self._tallies.read()
