"""A resumable job that runs training, prediction and evaluation."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from topicmill.archive import Archive
from topicmill.jobs.models import load_model, save_model
from topicmill.jobs.tables import publish_table
from topicmill.operators.evaluation import accuracy, judge
from topicmill.sources import filesystem
from topicmill.sources.tables import validate_table_schemas, get_table_path
from topicmill.sources.versions import get_latest_version_path, list_committed_versions

logger = logging.getLogger(__name__)

INPUT_TABLES = ("train_docs", "train_labels", "test_docs", "test_labels", "stop_words")
PREDICTIONS_SCHEMA = "doc_id bigint, prediction string"
REPORT_SCHEMA = "n_true bigint, n_false bigint, n_skipped bigint, accuracy double"


def get_run_folder(archive: Archive, output: str) -> str:
    """Return the run folder, keyed by a fingerprint of the inputs so that changed inputs never resume a stale run."""
    fingerprints = [
        filesystem.fingerprint(archive.spark, get_table_path(archive.folder, name))
        for name in INPUT_TABLES
    ]
    return f"{output.rstrip('/')}/run-{hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]}"


def train_and_evaluate(archive: Archive, output: str) -> DataFrame:
    """Write ``model``, ``predictions`` and ``report`` under :func:`get_run_folder`, and return the report.

    Each stage depends on the previous one only through its persisted output, and is skipped if already committed.
    """
    spark = archive.spark
    validate_table_schemas(spark, archive.folder, INPUT_TABLES)
    run_folder = get_run_folder(archive, output)

    def run_stage(name: str, write_output: Callable[[str], object]) -> str:
        path = f"{run_folder}/{name}"
        if list_committed_versions(spark, path):
            logger.info("%s is finished already", path)
        else:
            write_output(path)
        return path

    def read_latest_version(path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(get_latest_version_path(spark, path))

    def predict(path: str) -> None:
        publish_table(
            load_model(spark, model_path).predict(archive.texts("test_docs")), path
        )

    def evaluate(path: str) -> None:
        publish_table(
            accuracy(
                judge(
                    archive.table("test_labels"),
                    read_latest_version(predictions_path, PREDICTIONS_SCHEMA),
                )
            ),
            path,
        )

    model_path = run_stage(
        "model", lambda path: save_model(archive.tally(), archive.stop_list, path)
    )
    predictions_path = run_stage("predictions", predict)
    return read_latest_version(run_stage("report", evaluate), REPORT_SCHEMA)
