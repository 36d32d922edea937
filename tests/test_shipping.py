"""Tests for distributing the package to executors."""

from topicmill import shipping
from topicmill.session import run_concurrently


def test_concurrent_calls_distribute_package_once(spark, tmp_path, monkeypatch):
    added_files = []
    monkeypatch.setattr(shipping, "_applications_with_library", set())
    monkeypatch.setattr(shipping, "application_folder", lambda session: str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "addPyFile", added_files.append)
    run_concurrently(spark, *[lambda: shipping.distribute_package(spark)] * 4)
    assert len(added_files) == 1
