"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't cover, on any Hadoop URI."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class: JavaClass = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``. Glob characters in ``folder`` are escaped."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob, or 0 if there are none."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint of a file or directory that changes when it is rewritten."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories that the caller created during this run."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small job metadata file. Fails if the file already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_note`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
