"""Streaming jobs for the article feed. Each writes its output under one directory and exposes it through ``read``.

All jobs except :class:`NewTermMonitor` require deduplicated input; see
:func:`topicmill.streaming.feeds.deduplicate_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from topicmill.functions.text import MIN_SCORED_LENGTH
from topicmill.functions.times import MICROS_PER_HOUR, utc_hour
from topicmill.jobs.models import SavedModel
from topicmill.operators.counts import word_and_document_counts
from topicmill.operators.joins import LookupTable
from topicmill.operators.words import WordList, explode_distinct_terms, to_documents
from topicmill.session import run_concurrently
from topicmill.sources.scratch import JoinHints, store
from topicmill.sources.tables import SCHEMAS
from topicmill.streaming.running_table import MergeOnReadTable, make_sum_merger


class StreamingPredictions:
    """Appends ``(message_id, doc_id, prediction)`` for every message, including corrections."""

    def __init__(self, spark: SparkSession, output_dir: str, model: SavedModel):
        self._model = model.for_small_batches()
        self._table = MergeOnReadTable(
            spark, output_dir, "message_id bigint, doc_id bigint, prediction string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Classify a batch of messages."""
        self._table.apply(
            batch_id,
            self._model.predict(
                batch_df.select("message_id", "doc_id", "text"), "message_id"
            ),
        )

    def read(self) -> DataFrame:
        """Return all predictions so far."""
        return self._table.read()


class TopicVolume:
    """Counts messages by publication hour and predicted topic.

    Messages with no publication time, or received more than ``max_delay_hours`` after it, are quarantined.
    The check uses only the message's own timestamps, not a watermark, so a replay gives the same counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: SavedModel,
        max_delay_hours: int = 24,
    ):
        self._model = model.for_small_batches()
        self._max_delay = max_delay_hours * MICROS_PER_HOUR
        schema = "hour_start timestamp, prediction string, n_messages bigint"
        self._counts = MergeOnReadTable(
            spark,
            f"{output_dir}/hourly",
            schema,
            make_sum_merger("hour_start", "prediction"),
        )
        self._set_aside = MergeOnReadTable(
            spark, f"{output_dir}/set_aside", SCHEMAS["article_feed"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count the on-time messages in a batch and quarantine the rest."""
        on_time = expr(
            f"coalesce(unix_micros(received_at) - unix_micros(published_at) <= {self._max_delay}, false)"
        )
        on_time_df = batch_df.where(on_time).select(
            "message_id", utc_hour("published_at").alias("hour_start"), "text"
        )
        counts_df = (
            self._model.predict(on_time_df, "message_id")
            .groupBy("hour_start", "prediction")
            .count()
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._counts.apply(
                batch_id, counts_df.withColumnRenamed("count", "n_messages")
            ),
            lambda: self._set_aside.apply(batch_id, batch_df.where(~on_time)),
        )

    def read(self) -> DataFrame:
        """Return the running counts as ``(hour_start, prediction, n_messages)``."""
        return self._counts.read()

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined messages that were excluded from the counts."""
        return self._set_aside.read()


class WordCounts:
    """Tracks each term's total count and the number of messages containing it. Hyphenated words are not split."""

    def __init__(self, spark: SparkSession, output_dir: str, stop_list: WordList):
        self._stop_list = stop_list
        schema = "term string, term_count bigint, n_messages bigint"
        self._table = MergeOnReadTable(
            spark, output_dir, schema, make_sum_merger("term")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count the terms in a batch of messages."""
        docs = to_documents(
            batch_df.select("message_id", "text"),
            self._stop_list,
            join_hyphens=True,
            key="message_id",
        )
        self._table.apply(
            batch_id,
            word_and_document_counts(docs).withColumnRenamed("doc_freq", "n_messages"),
        )

    def read(self) -> DataFrame:
        """Return the running counts as ``(term, term_count, n_messages)``."""
        return self._table.read()


def _aggregate_first_seen(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("term")
        .agg(
            expr("min(struct(first_seen, first_doc_id)) AS first"),
            expr("sum(n_docs) AS n_docs"),
        )
        .select("term", "first.*", "n_docs")
    )


class NewTermMonitor:
    """Tracks out-of-vocabulary terms: those long enough to be scored but missing from ``vocab``.

    A large number of them means the model needs retraining. The monitor records which articles contain
    each new term, so corrections and redeliveries are not double-counted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, vocab: DataFrame):
        vocab = store(vocab.groupBy("term").agg(count("*").alias("uses")))
        self._known = LookupTable(
            vocab.in_demand(JoinHints(vocab.frame, in_small_batches=True)).select(
                "term"
            ),
            ["term"],
        )
        self._uses = MergeOnReadTable(
            spark,
            f"{output_dir}/uses",
            "term string, doc_id bigint, first_seen timestamp",
        )
        schema = "term string, first_seen timestamp, first_doc_id bigint, n_docs bigint"
        self._terms = MergeOnReadTable(
            spark, f"{output_dir}/terms", schema, _aggregate_first_seen
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the out-of-vocabulary terms in a batch of messages."""
        docs = to_documents(batch_df.select("doc_id", "received_at", "text"))
        terms_df = explode_distinct_terms(docs).where(
            f"length(term) >= {MIN_SCORED_LENGTH}"
        )
        oov_df = self._known.join(terms_df, "left_anti")
        keys = ["term", "doc_id"]
        term_docs = self._uses.apply(
            batch_id,
            oov_df.groupBy(*keys).agg(F.min("received_at").alias("first_seen")),
        )

        seen_df = (
            self._uses.read_affected(batch_id, term_docs)
            .select(*keys, lit(0).alias("n_docs"))
            .distinct()
        )
        occurrences_df = term_docs.frame.join(seen_df, keys, "left").selectExpr(
            "term",
            "first_seen",
            "doc_id AS first_doc_id",
            "coalesce(n_docs, 1) AS n_docs",
        )
        self._terms.apply(batch_id, _aggregate_first_seen(occurrences_df))

    def read(self) -> DataFrame:
        """Return each new ``term`` with the time and article of its first arrival, and its document frequency."""
        return self._terms.read()
