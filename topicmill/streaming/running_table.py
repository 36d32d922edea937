"""A merge-on-read output table on plain Parquet, with exactly-once micro-batch updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, xxhash64
from pyspark.sql.types import StructType

from topicmill.operators.joins import lookup_join
from topicmill.sources import filesystem
from topicmill.sources.scratch import SizedFrame, measure_size, store
from topicmill.sources.tables import frame_from_rows
from topicmill.sources.versions import list_committed_versions, new_version

Transform = Callable[[DataFrame], DataFrame]

MIN_BATCHES_PER_SNAPSHOT = 16


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is. This is the merge function for append-only tables."""
    return rows


def make_sum_merger(*keys: str) -> Transform:
    """Return a merge function for counter tables that groups by ``keys`` and sums all other columns."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
    )


class MergeOnReadTable:
    """A table stored as per-batch changes, which are combined by ``merge`` at read time.

    Each batch writes only its own changes, keyed by batch ID, so retries are idempotent. Once the changes
    outgrow the latest snapshot, they are compacted into a new one, which keeps reads fast and the total data
    rewritten proportional to the input. Assumes a single writer, which lists committed versions only at startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Transform = unchanged,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._has_ids = "doc_id" in StructType.fromDDL(schema).names
        self._changes = list_committed_versions(self._spark, f"{self._folder}/changes")
        self._snapshots = list_committed_versions(
            self._spark, f"{self._folder}/snapshots"
        )

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has been committed."""
        return batch_id in self._changes

    def apply(self, batch_id: int, changes_df: DataFrame) -> SizedFrame:
        """Write a batch's changes unless already committed, and return the stored changes."""
        agg_exprs = {"last_id": "max(doc_id)"} if self._has_ids else {}
        if self.has(batch_id):
            return measure_size(self._scan([self._changes[batch_id]]), **agg_exprs)
        with new_version(
            self._spark, f"{self._folder}/changes", batch_id
        ) as version_dir:
            stored_changes = store(changes_df, version_dir, **agg_exprs)
        self._changes[batch_id] = version_dir
        if (batch_id + 1) % MIN_BATCHES_PER_SNAPSHOT == 0:
            self._snapshot_if_due(batch_id)
        return stored_changes

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state prior to batch ``before``.

        Versions are listed again on each call because the writer may be another job.
        """
        snapshot_paths, change_paths = MergeOnReadTable(
            self._spark, self._folder, self._schema
        )._parts(before)
        return self._merge(self._scan(snapshot_paths + change_paths))

    def read_affected(self, batch_id: int, changes: SizedFrame) -> DataFrame:
        """Return the rows for each ``doc_id`` in ``changes``, as they were before batch ``batch_id``."""
        snapshot_paths, change_paths = self._parts(batch_id)
        candidates_df = self._scan(snapshot_paths + change_paths)
        if snapshot_paths or change_paths:
            candidates_df = candidates_df.where(_build_id_range_predicate(changes))
        return self._merge(
            lookup_join(
                candidates_df, changes.select("doc_id"), ["doc_id"], "left_semi"
            )
        )

    def _parts(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the changes committed after it."""
        snapshots, changes = (
            {n: path for n, path in versions.items() if before is None or n < before}
            for versions in (self._snapshots, self._changes)
        )
        latest = max(snapshots, default=-1)
        return [snapshots[latest]] if snapshots else [], [
            path for n, path in changes.items() if n > latest
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return frame_from_rows(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _snapshot_if_due(self, batch_id: int) -> None:
        def total_bytes(paths: list[str]) -> int:
            return sum(filesystem.get_total_bytes(self._spark, path) for path in paths)

        snapshot_paths, change_paths = self._parts(before=batch_id + 1)
        if total_bytes(change_paths) >= total_bytes(snapshot_paths):
            merged = self._merge(self._scan(snapshot_paths + change_paths))
            if self._has_ids:
                merged = merged.repartitionByRange(
                    "doc_id", xxhash64(*merged.columns)
                ).sortWithinPartitions("doc_id")
            with new_version(
                self._spark, f"{self._folder}/snapshots", batch_id
            ) as version_dir:
                merged.write.parquet(version_dir)
            self._snapshots[batch_id] = version_dir


def _build_id_range_predicate(changes: SizedFrame) -> str:
    """Build a SQL predicate of at most 65 ranges covering the IDs in ``changes``, for Parquet data skipping.

    Feeds assign article IDs in roughly increasing order. Bucketing IDs by the log2 of their distance from
    the maximum ID prevents a correction to an old article from forcing a scan of all newer articles.
    """
    bucket = floor(
        log2(lit(changes.totals["last_id"]) - col("doc_id").cast("decimal(20)") + 1)
    )
    ranges = (
        changes.frame.groupBy(bucket).agg(F.min("doc_id"), F.max("doc_id")).collect()
    )
    return " OR ".join(
        [
            "false",
            *(
                f"(doc_id >= {min_id} AND doc_id <= {max_id})"
                for _, min_id, max_id in ranges
            ),
        ]
    )
