"""Incremental position index updates from the article feed, so phrase searches use each article's latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from topicmill.jobs.indexes import (
    MIN_BUCKETS,
    load_position_index,
    save_position_index,
    update_position_index,
)
from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import materialize, store
from topicmill.sources.versions import list_committed_versions
from topicmill.streaming.running_table import MergeOnReadTable

# The maximum ``stamp`` identifies the latest article version, as in :mod:`topicmill.streaming.corpus`.
ARTICLE_VERSIONS_SCHEMA = (
    "doc_id bigint, stamp struct<published_at: timestamp, message_id: bigint>"
)


def _get_latest_article_versions(stamps: DataFrame) -> DataFrame:
    return stamps.groupBy("doc_id").agg(F.max("stamp").alias("stamp"))


class StreamingIndexUpdater:
    """Incrementally updates the saved ``index`` to match a full rebuild from the current articles.

    The table at ``stamps`` tracks the indexed version of each article, without its text. Each batch
    upserts only new articles and newer versions, removing the postings they supersede, so duplicate
    and stale messages have no effect. Batch *n* commits version *n* of the index atomically, so
    searches never see a partial batch.
    """

    def __init__(
        self, spark: SparkSession, index: str, stamps: str, n_buckets: int = MIN_BUCKETS
    ):
        self._spark = spark
        self._index = index
        self._n_buckets = n_buckets
        self._stamps = MergeOnReadTable(
            spark, stamps, ARTICLE_VERSIONS_SCHEMA, _get_latest_article_versions
        )
        self._saved = list_committed_versions(spark, index)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Save the next version of the index from a batch of the article feed."""
        versions = self._saved
        if batch_id in versions:
            if not self._stamps.has(batch_id):
                raise ValueError(
                    f"{versions[batch_id]} was saved by another job; give this one a folder of its own."
                )
            return
        latest_expr = expr(
            "max(struct(struct(published_at, message_id) AS stamp, text)) AS newest"
        )
        latest_df = materialize(
            batch_df.groupBy("doc_id").agg(latest_expr).select("doc_id", "newest.*")
        )
        indexed = store(
            self._stamps.read_affected(
                batch_id, self._stamps.apply(batch_id, latest_df.drop("text"))
            )
        )
        joined_df = lookup_join(
            latest_df.withColumnRenamed("stamp", "new_stamp"),
            indexed,
            ["doc_id"],
            "left",
        )
        upserts_df = joined_df.where("stamp IS NULL OR new_stamp > stamp")
        if batch_id == 0:
            versions[0] = save_position_index(
                upserts_df, self._index, self._n_buckets, 0
            )
        else:
            replaced_df = upserts_df.where("stamp IS NOT NULL")
            versions[batch_id] = update_position_index(
                versions[batch_id - 1], upserts_df, replaced_df, batch_id
            )

    def read(self) -> DataFrame:
        """Return the postings for the latest version of each article."""
        return load_position_index(self._spark, self._index).postings
