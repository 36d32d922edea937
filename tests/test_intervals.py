"""Tests for confidence intervals, checked against a row-level bootstrap of the predictions."""

import numpy as np

from tests import archives, brute_force
from tests.comparison import assert_matches_sql, assert_rows_equal
from topicmill.operators.intervals import metric_intervals
from topicmill.plans import evaluation, evaluation_sql
from topicmill.sources.tables import frame_from_rows

TOPICS = ["ccat", "ecat", "gcat", "mcat"]
METRICS = ["accuracy", *(f"f1_{topic}" for topic in TOPICS), "macro_f1"]


def test_point_estimates_match_sql(spark, awkward_dir):
    estimates = evaluation.accuracy_intervals(spark, awkward_dir).drop(
        "lower_bound", "upper_bound"
    )
    assert_matches_sql(estimates, evaluation_sql.ACCURACY_ESTIMATES, awkward_dir)


def test_bounds_match_row_level_bootstrap_regardless_of_partitioning(
    spark, sample_dir, setting
):
    tables = brute_force.InMemoryArchive(sample_dir)
    ground_truth = {
        row["doc_id"]: brute_force.topics(row["label_line"], strip=False)
        for row in tables.rows("test_labels")
    }
    predictions = tables.rows("saved_predictions")
    pairs = [
        (ground_truth[row["doc_id"]], row["prediction"])
        for row in predictions
        if ground_truth.get(row["doc_id"])
    ]
    is_true = np.array(
        [[topic in true_topics for topic in TOPICS] for true_topics, _ in pairs]
    )
    is_predicted = np.array(
        [[topic == prediction for topic in TOPICS] for _, prediction in pairs]
    )
    is_correct = np.array(
        [prediction in true_topics for true_topics, prediction in pairs]
    )

    def compute_metrics(indices):
        f1 = (
            2
            * (is_true & is_predicted)[indices].sum(axis=0)
            / (is_true.astype(int) + is_predicted)[indices].sum(axis=0)
        )
        return [is_correct[indices].mean(), *f1, f1.mean()]

    resamples = np.random.default_rng(1).integers(len(pairs), size=(5000, len(pairs)))
    bootstrap_metrics = np.array([compute_metrics(indices) for indices in resamples])
    result = {
        row.metric: row
        for row in evaluation.accuracy_intervals(spark, sample_dir).collect()
    }
    for metric, values in zip(METRICS, bootstrap_metrics.T):
        lower_min, lower_max, upper_min, upper_max = np.quantile(
            values, [0.015, 0.035, 0.965, 0.985]
        )
        assert (
            lower_min <= result[metric].lower_bound <= lower_max
            and upper_min <= result[metric].upper_bound <= upper_max
        )
    with setting("spark.sql.shuffle.partitions", 7), setting(
        "spark.sql.adaptive.enabled", False
    ):
        assert {
            row.metric: row
            for row in evaluation.accuracy_intervals(spark, sample_dir).collect()
        } == result


def test_accuracy_intervals_have_95_percent_coverage(spark):
    is_correct = np.random.default_rng(2).random((300, 200)) < 0.7
    rows = [
        (n, ["a"], "a", "T") if correct else (n, ["a"], None, "F")
        for n, trial in enumerate(is_correct)
        for correct in trial
    ]
    evaluated_df = frame_from_rows(
        spark,
        rows,
        "trial int, true_topics array<string>, prediction string, verdict string",
    )
    intervals = metric_intervals(
        evaluated_df, ["a", "b"], "trial", n_resamples=1000
    ).collect()
    is_covered = [
        row.lower_bound <= 0.7 <= row.upper_bound
        for row in intervals
        if row.metric == "accuracy"
    ]
    assert len(is_covered) == 300 and 0.92 <= np.mean(is_covered) <= 0.98
    assert {row[2:] for row in intervals if row.metric == "f1_b"} == {
        (200, 0.0, 0.0, 0.0)
    }


def test_metrics_are_null_without_evaluated_predictions(spark, tmp_path):
    intervals = evaluation.accuracy_intervals(
        spark, archives.write_archive(tmp_path, {})
    )
    assert_rows_equal(intervals, [(metric, 0, None, None, None) for metric in METRICS])
