"""Versioned outputs, which are updated by committing a new version, never by deleting or renaming files.

An output is a directory of numbered versions::

    model/v000000-5c1e09b2/_COMPLETE
    model/v000001-77ab40d3/              <- an uncommitted write, which readers ignore
    model/v000001-e90f12c4/_COMPLETE     <- the current version

The commit marker is written last, so a multi-table version becomes visible atomically, even on object
stores, and the previous version stays readable while a new one is written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from topicmill.sources import filesystem

COMMIT_MARKER = "_COMPLETE"
_COMMITTED_VERSION_PATTERN = re.compile(rf"(.*/v(\d+)-[0-9a-f]+)/{COMMIT_MARKER}")


class MissingOutputError(FileNotFoundError):
    """Raised when a required output is missing or was never committed."""


def list_committed_versions(
    spark: SparkSession, output: str, *version_numbers: int
) -> dict[int, str]:
    """Map each committed version number to its directory, optionally restricted to ``version_numbers``."""
    version_glob = (
        "{" + ",".join(f"{number:06d}" for number in version_numbers) + "}"
        if version_numbers
        else "[0-9]*"
    )
    matches = map(
        _COMMITTED_VERSION_PATTERN.fullmatch,
        filesystem.glob_paths(spark, output, f"v{version_glob}-*/{COMMIT_MARKER}"),
    )
    return {int(match[2]): match[1] for match in matches if match}


def get_latest_version_path(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_committed_versions(spark, output)
    if not versions:
        raise MissingOutputError(f"{output} holds no completely written version")
    return versions[max(versions)]


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to its latest committed version. Other paths are returned unchanged."""
    return (
        get_latest_version_path(spark, path)
        if filesystem.glob_paths(spark, path, f"v{'[0-9]' * 6}*-{'[0-9a-f]' * 8}")
        else path
    )


@contextmanager
def new_version(
    spark: SparkSession, output: str, number: int | None = None
) -> Iterator[str]:
    """Yield a unique version directory to write to, and commit it if the block succeeds.

    ``number`` defaults to the next version number.
    """
    if number is None:
        number = max(list_committed_versions(spark, output), default=-1) + 1
    version_path = f"{output.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield version_path
    filesystem.write_note(spark, f"{version_path}/{COMMIT_MARKER}")


def parts_to_keep(part_sizes: Sequence[int], max_parts: int) -> int:
    """Return how many of a table's oldest parts the next version should reuse rather than compact.

    Compaction starts at ``max_parts`` parts. Working back from the newest, a part is included while it is at most
    twice the combined size of the newer parts, so each row is rewritten a logarithmic number of times.
    """
    if len(part_sizes) < max_parts:
        return len(part_sizes)
    n_retained = len(part_sizes) - 1
    while n_retained and part_sizes[n_retained - 1] <= 2 * sum(part_sizes[n_retained:]):
        n_retained -= 1
    return n_retained
