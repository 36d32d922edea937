"""Streaming readers for the article and label feeds, and helpers to run jobs on them.

Feeds can deliver duplicate, late and out-of-order messages. No job here uses an event-time watermark,
because late messages must not be dropped; results don't depend on message order or batch boundaries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from topicmill.archive import Archive
from topicmill.session import changed_settings, get_shuffle_partitions
from topicmill.sources import filesystem
from topicmill.sources.scratch import temporary_tables
from topicmill.sources.tables import SCHEMAS
from topicmill.sources.versions import list_committed_versions, new_version

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

MIN_TASK_BYTES = 2**18
MAX_TASK_BYTES = 2**26


class FeedJob(Protocol):
    """A job that incrementally updates its output with each micro-batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    def read(self) -> DataFrame:
        """Return the output as of the latest batch."""


def read_feed(
    spark: SparkSession, feed: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the ``article_feed`` or ``label_feed`` schema."""
    reader = spark.readStream.schema(SCHEMAS[feed])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def estimate_tasks_per_batch(archive: Archive, feed: str, n_batches: int) -> int:
    """Estimate the task count per batch of an archived feed: one per core, subject to the task size limits."""
    batch_bytes = archive.stored_bytes(feed) / n_batches
    parallelism = min(
        archive.spark.sparkContext.defaultParallelism,
        math.ceil(batch_bytes / MIN_TASK_BYTES),
    )
    return max(1, parallelism, math.ceil(batch_bytes / MAX_TASK_BYTES))


def replay_feed(
    archive: Archive, feed: str, staging_dir: str, n_batches: int
) -> DataFrame:
    """Replay an archived feed in ``n_batches``, range-partitioned by arrival time into a new ``staging_dir``."""
    files_per_batch = estimate_tasks_per_batch(archive, feed, n_batches)
    n_files = n_batches * files_per_batch
    archive.table(feed).repartitionByRange(
        n_files, "received_at", "message_id"
    ).write.parquet(staging_dir)
    return read_feed(archive.spark, feed, staging_dir, files_per_batch)


def deduplicate_messages(
    stream_df: DataFrame,
    keys: Sequence[str] = ("message_id",),
    forget_after: str | None = None,
) -> DataFrame:
    """Deduplicate messages on ``keys``. By default, the state store retains one key per message indefinitely.

    If the redelivery window is known, set ``forget_after`` (e.g. ``"30 days"``) to bound the state. It is
    measured in processing time from when a message was first read, so late messages are still never dropped.
    """
    if forget_after is None:
        return stream_df.dropDuplicates(list(keys))
    watermarked_df = stream_df.withColumn("read_at", current_timestamp()).withWatermark(
        "read_at", forget_after
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("read_at")


def start_feed_query(
    stream_df: DataFrame,
    job: FeedJob,
    checkpoint: str,
    interval: str | None = None,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs ``job`` on each micro-batch, resuming from ``checkpoint`` if it exists.

    The query triggers every ``interval``, e.g. ``"1 minute"``. Without an interval, it processes all
    available data and stops. Spark never changes the number of state partitions, so use
    ``n_partitions`` to size them for the feed when the query first starts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state only if the batch is fully consumed, so force a read even if the job skips it.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            with temporary_tables(batch_df.sparkSession):
                job.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    conf_overrides = {
        # State can outgrow the heap, so default to RocksDB unless the session configures another provider.
        STATE_STORE_PROVIDER_KEY: spark.conf.get(
            STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE
        ),
        "spark.sql.shuffle.partitions": n_partitions or get_shuffle_partitions(spark),
    }
    with changed_settings(spark, conf_overrides):
        return writer.start()


def split_into_arrival_batches(
    messages_df: DataFrame, path: str, n_batches: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split stored messages by ``received_at``, yielding ``(batch_id, batch_df)`` pairs.

    Batch boundaries are persisted under ``path``, so a restarted job gets the same batches.
    Messages received after the last saved boundary are split into ``n_batches`` new batches of equal duration.
    """
    spark = messages_df.sparkSession
    versions = list_committed_versions(spark, path)
    bounds = (
        json.loads(
            filesystem.read_metadata_file(spark, f"{versions[max(versions)]}/cuts.json")
        )
        if versions
        else []
    )

    def received_after(micros: int) -> Column:
        return col("received_at") > timestamp_micros(lit(micros))

    pending_df = (
        messages_df.where(received_after(bounds[-1])) if bounds else messages_df
    )
    min_ts, max_ts = pending_df.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    if min_ts is not None:
        bounds += [
            min_ts + (max_ts - min_ts) * step // n_batches
            for step in range(1, n_batches + 1)
        ]
        with new_version(spark, path) as version_dir:
            filesystem.write_note(spark, f"{version_dir}/cuts.json", json.dumps(bounds))

    for batch_id, upper_bound in enumerate(bounds):
        batch_df = messages_df.where(~received_after(upper_bound))
        yield batch_id, (
            batch_df.where(received_after(bounds[batch_id - 1]))
            if batch_id
            else batch_df
        )


def backfill(messages_df: DataFrame, job: FeedJob, path: str, n_batches: int) -> None:
    """Run ``job`` on each batch from :func:`split_into_arrival_batches`. The job skips completed batches."""
    for batch_id, batch_df in split_into_arrival_batches(messages_df, path, n_batches):
        with temporary_tables(messages_df.sparkSession):
            job.apply(batch_df, batch_id)


def replay_in_order(
    archive: Archive, feed: str, job: FeedJob, staging_dir: str, n_batches: int
) -> None:
    """Replay an archived feed through ``job`` in strict arrival order, using files in a new ``staging_dir``.

    The file source orders files by modification time, so each batch is written only after the previous one is read.
    """
    n_tasks = estimate_tasks_per_batch(archive, feed, n_batches)
    for _, batch_df in split_into_arrival_batches(
        archive.table(feed), f"{staging_dir}/cuts", n_batches
    ):
        batch_df.write.mode("append").parquet(f"{staging_dir}/inbox")
        stream_df = read_feed(archive.spark, feed, f"{staging_dir}/inbox")
        start_feed_query(
            stream_df, job, f"{staging_dir}/checkpoint", n_partitions=n_tasks
        ).awaitTermination()
