"""The latest version and labels of each feed article, and a model updated incrementally from them.

An article's latest message is the one with the greatest ``published_at`` (nulls are oldest), with ties broken
by the greatest ``message_id``. Its latest labels (``coding``) are selected the same way using ``coded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from topicmill.functions.labels import training_topics
from topicmill.jobs.models import load_model, load_version, save_model, update_model
from topicmill.operators import bayes
from topicmill.operators.labels import explode_labels
from topicmill.operators.words import WordList, build_instance_postings, to_documents
from topicmill.sources.versions import list_committed_versions
from topicmill.streaming.running_table import MergeOnReadTable

# The ordering fields come first in each struct, so max() selects the latest version.
VERSIONS_SCHEMA = """
    doc_id bigint,
    article struct<published_at: timestamp, message_id: bigint, bureau: string, text: string>,
    coding struct<coded_at: timestamp, message_id: bigint, label_line: string>
"""


def combine_feeds(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Union both feeds, batch or streaming, as ``(doc_id, received_at)`` plus an ``article`` or ``coding`` struct."""
    common_cols = ("doc_id", "received_at")
    return articles.selectExpr(
        *common_cols, "struct(published_at, message_id, bureau, text) AS article"
    ).unionByName(
        labels.selectExpr(
            *common_cols, "struct(coded_at, message_id, label_line) AS coding"
        ),
        allowMissingColumns=True,
    )


def newest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest ``article`` and ``coding`` per ``doc_id``, using partial aggregation before the shuffle."""
    return messages.groupBy("doc_id").agg(
        F.max("article").alias("article"), F.max("coding").alias("coding")
    )


def get_latest_articles(articles: DataFrame) -> DataFrame:
    """Return ``(doc_id, published_at, text)`` for the latest message of each article in a stored article feed."""
    latest_df = articles.groupBy("doc_id").agg(
        expr("max(struct(published_at, message_id, text)) AS article")
    )
    return latest_df.select("doc_id", "article.published_at", "article.text")


def flatten_latest_versions(latest_df: DataFrame) -> DataFrame:
    """Flatten the output of :func:`newest_versions`, dropping labels whose article has not arrived yet."""
    return latest_df.where("article IS NOT NULL").select(
        "doc_id",
        "article.message_id",
        "article.bureau",
        "article.published_at",
        "article.text",
        "coding.label_line",
    )


class CorpusTable:
    """A persistent table of the latest articles and labels, upserted from micro-batches of :func:`combine_feeds`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(spark, folder, VERSIONS_SCHEMA, newest_versions)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has already been applied."""
        return self._table.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert new, corrected and relabeled articles. An older version never overwrites a newer one."""
        self._table.apply(batch_id, newest_versions(batch))

    def apply_and_compare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch as in :meth:`apply`, and return the ``old`` and ``new`` state of each changed article."""
        updates = self._table.apply(batch_id, newest_versions(batch))
        existing_df = self._table.read_affected(batch_id, updates)
        new_state_expr = "struct(greatest(article, old.article) AS article, greatest(coding, old.coding) AS coding) AS new"
        return (
            updates.frame.join(
                existing_df.selectExpr("doc_id", "struct(article, coding) AS old"),
                "doc_id",
                "left",
            )
            .selectExpr("doc_id", "old", new_state_expr)
            .where("NOT old <=> new")
        )

    def read(self) -> DataFrame:
        """Return the latest articles and labels, flattened by :func:`flatten_latest_versions`."""
        return flatten_latest_versions(self._table.read())


class ModelUpdater:
    """Incrementally updates a saved model so that it matches a full retrain on the latest articles.

    For each changed article, the old counts are subtracted and the new counts added, so a batch
    tokenizes and writes only what changed. Batch *n* updates model version *n* to version *n* + 1.
    Version 0 is the initial model, such as one trained on the archive, and its stop list is reused.
    Without an initial model, counts start at zero and ``stop_list`` is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: str,
        corpus_path: str,
        stop_list: WordList | None = None,
    ):
        self._spark = spark
        self._model = model
        self._corpus = CorpusTable(spark, corpus_path)
        self._saved = list_committed_versions(spark, model)
        self._stop_list = (
            load_version(spark, self._saved[max(self._saved)]).stop_list
            if self._saved
            else stop_list
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Save the next model version from a micro-batch of :func:`combine_feeds`."""
        version_paths = self._saved
        if batch_id + 1 in version_paths:
            if not self._corpus.has(batch_id):
                raise ValueError(
                    f"{version_paths[batch_id + 1]} was saved by another job; give this one a folder of its own."
                )
            return
        signed_changes = (
            self._corpus.apply_and_compare(batch, batch_id)
            .selectExpr("doc_id", "stack(2, -1L, old, 1L, new) AS (sign, state)")
            .where("state.article IS NOT NULL AND state.coding IS NOT NULL")
            .select(
                struct("doc_id", "sign").alias("state_id"),
                col("sign").alias("term_count"),
                "state.article.text",
                training_topics("state.coding.label_line").alias("labels"),
            )
        )
        instances = explode_labels(
            to_documents(signed_changes, self._stop_list, key="state_id")
        )
        count_deltas = build_instance_postings(instances).drop("state_id")
        if batch_id > 0 or batch_id in version_paths:
            version_paths[batch_id + 1] = update_model(
                version_paths[batch_id], count_deltas, batch_id + 1
            )
        else:
            term_counts = bayes.class_term_counts(count_deltas, weight="term_count")
            version_paths[1] = save_model(term_counts, self._stop_list, self._model, 1)

    def read(self) -> DataFrame:
        """Return the saved model's classes and their priors."""
        return bayes.class_priors(load_model(self._spark, self._model).model)
