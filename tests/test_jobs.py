"""Tests for job outputs, saved models and resumable runs after an interruption, a rerun or data corruption."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import archives
from tests.archives import TINY_ARCHIVE_TABLES
from tests.comparison import assert_rows_equal
from topicmill.archive import Archive
from topicmill.jobs import training_run
from topicmill.jobs.tables import audit_inputs
from topicmill.operators import experiments
from topicmill.sources import versions
from topicmill.sources.tables import SchemaError


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(
        spark, archives.write_archive(tmp_path / "archive", TINY_ARCHIVE_TABLES)
    )


def stop(*_):
    raise InterruptedError


def test_only_committed_versions_are_resolved(spark, tmp_path):
    output = str(tmp_path / "out[1]")
    with versions.new_version(spark, output) as first_version:
        Path(first_version).mkdir(parents=True)
    with pytest.raises(InterruptedError), versions.new_version(
        spark, output
    ) as interrupted_version:
        Path(interrupted_version).mkdir()
        stop()
    assert versions.resolve_input_path(spark, output).endswith(first_version)
    with versions.new_version(spark, output) as second_version:
        assert versions.resolve_input_path(spark, output).endswith(first_version)
    assert versions.resolve_input_path(spark, output).endswith(second_version)
    assert versions.resolve_input_path(spark, second_version) == second_version


def test_interrupted_run_resumes_and_skips_completed_stages(
    spark, archive, tmp_path, monkeypatch
):
    output = str(tmp_path / "run")
    with monkeypatch.context() as patch:
        patch.setattr(training_run, "publish_table", stop)
        with pytest.raises(InterruptedError):
            training_run.train_and_evaluate(archive, output)
    # Simulate the partial output of an interrupted write.
    partial_dir = (
        Path(urlparse(training_run.get_run_folder(archive, output)).path)
        / "predictions"
        / "v000000-0badf11e"
    )
    archives.write_table(
        partial_dir / "part-0.parquet", "saved_predictions", [(1, "wrong")]
    )

    with monkeypatch.context() as patch:
        patch.setattr(training_run, "save_model", stop)
        assert_rows_equal(
            training_run.train_and_evaluate(archive, output), [(2, 1, 1, 2 / 3)]
        )

    archives.write_table(
        Path(archive.folder) / "test_labels.parquet", "test_labels", [(1, "MCAT")]
    )
    assert_rows_equal(
        training_run.train_and_evaluate(archive, output), [(1, 0, 0, 1.0)]
    )


@pytest.mark.parametrize("job", [training_run.train_and_evaluate, audit_inputs])
def test_schema_mismatch_fails_fast(archive, tmp_path, job):
    pq.write_table(
        pa.table({"doc_id": ["1"]}), Path(archive.folder) / "test_labels.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="doc_id should be bigint but is string.*label_line .* is missing",
    ):
        job(archive, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_stop_list_tuning_stops_early_when_accuracy_drops(archive):
    steps = experiments.tune_stop_list(
        archive.train(),
        archive.documents("test_docs"),
        archive.table("test_labels"),
        1,
        max_steps=3,
        keep_percent=99,
    )
    assert_rows_equal(
        steps.select("step", "added_terms", "n_right", "holds"),
        [(0, [], 2, True), (1, ["oil"], 1, False)],
    )
