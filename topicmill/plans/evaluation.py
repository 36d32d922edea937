"""Queries that evaluate saved predictions, or those of a newly trained classifier, against the test labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.labels import KNOWN_TOPICS
from topicmill.functions.scores import confidence, margin
from topicmill.jobs.export import export_evaluation_files
from topicmill.jobs.line_files import evaluate_predictions
from topicmill.jobs.training_run import train_and_evaluate
from topicmill.operators import bayes, evaluation
from topicmill.operators.intervals import metric_intervals
from topicmill.sources.scratch import new_scratch_path

MIN_MARGINS = (0, 1, 2, 5, 10, 20, 50)


def _evaluate_saved_predictions(archive: Archive) -> DataFrame:
    return evaluation.judge(
        archive.table("test_labels"), archive.table("saved_predictions")
    )


def _evaluate_new_predictions(archive: Archive) -> DataFrame:
    scored_docs = bayes.score_documents(archive.documents("test_docs"), archive.train())
    predictions = bayes.predict_from_scores(
        scored_docs, confidence=confidence("scores"), margin=margin("scores")
    )
    return evaluation.judge(archive.table("test_labels"), predictions)


def evaluate_prediction_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the correct (T), incorrect (F) and skipped (S) lines in the saved predictions file."""
    labels_path, predictions_path = export_evaluation_files(
        Archive(spark, tables_dir), new_scratch_path(spark, "evaluate")
    )
    return evaluation.verdict_counts(
        evaluate_predictions(spark, labels_path, predictions_path)
    )


def prediction_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each saved prediction with the article's true topics and the verdict, for error analysis."""
    return _evaluate_saved_predictions(Archive(spark, tables_dir)).select(
        "doc_id", "true_topics", "prediction", "verdict"
    )


def accuracy_by_bureau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the accuracy of the saved predictions per bureau."""
    archive = Archive(spark, tables_dir)
    bureaus = archive.table("test_docs").select("doc_id", "bureau")
    return evaluation.accuracy(
        _evaluate_saved_predictions(archive).join(bureaus, "doc_id"), "bureau"
    )


def accuracy_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the accuracy and F1 scores of the saved predictions, with 95% confidence intervals for sampling error."""
    return metric_intervals(
        _evaluate_saved_predictions(Archive(spark, tables_dir)),
        [topic.lower() for topic in KNOWN_TOPICS],
    )


def train_predict_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the restartable train, predict and evaluate job and return the classifier's test accuracy."""
    return train_and_evaluate(
        Archive(spark, tables_dir), new_scratch_path(spark, "training-run")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the classifier's confusion matrix of true versus predicted topics."""
    return evaluation.confusion(_evaluate_new_predictions(Archive(spark, tables_dir)))


def topic_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the classifier's precision, recall and F1 per topic."""
    return evaluation.precision_recall(
        _evaluate_new_predictions(Archive(spark, tables_dir))
    )


def compare_with_saved_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a newly trained classifier with the saved predictions on the same articles, using McNemar's test."""
    archive = Archive(spark, tables_dir)
    return evaluation.compare_classifiers(
        _evaluate_new_predictions(archive), archive.table("saved_predictions")
    )


def confidence_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the classifier's observed accuracy per confidence bin, to help decide what editors should review."""
    return evaluation.reliability_curve(
        _evaluate_new_predictions(Archive(spark, tables_dir))
    )


def automation_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the coverage and accuracy of automatic labelling at each minimum score margin."""
    return evaluation.accuracy_above_margins(
        _evaluate_new_predictions(Archive(spark, tables_dir)), MIN_MARGINS
    )


def topic_ranking_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of the classifier's scores for each topic."""
    archive = Archive(spark, tables_dir)
    model = archive.train()
    scored_docs = bayes.score_documents(archive.documents("test_docs"), model)
    labelled_scores = evaluation.align_predictions(
        archive.table("test_labels"), scored_docs
    )
    return evaluation.ranking_auc(labelled_scores, model.scorer.labels)
