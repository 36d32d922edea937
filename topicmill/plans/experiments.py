"""Queries that measure how the classifier's accuracy depends on its training data and hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.times import utc_day
from topicmill.jobs.line_files import write_stop_list
from topicmill.jobs.tables import publish_table
from topicmill.operators import bayes, experiments
from topicmill.operators.label_review import sample_by_uncertainty
from topicmill.operators.labels import attach_labels, explode_labels
from topicmill.operators.words import to_documents
from topicmill.sources.scratch import materialize, new_scratch_path, new_output_path
from topicmill.streaming.corpus import (
    combine_feeds,
    flatten_latest_versions,
    newest_versions,
)

N_FOLDS = 5
TRAIN_PERCENTS = (1, 10, 50, 100)
SMOOTHING_STRENGTHS = (0.01, 0.1, 0.5, 1.0, 2.0, 10.0)
MIN_WORD_LENGTHS = (1, 3)
MIN_WORD_COUNTS = (1, 2, 5, 20, 100)

# Active learning: the number of labelling batches, each containing 1 / CODE_ONE_IN of the articles.
N_CODING_BATCHES = 5
CODE_ONE_IN = 20

# Stop list tuning: stop words added per step, maximum steps, and the percentage of correct predictions to retain.
WORDS_PER_STEP = 20
MAX_STEPS = 10
KEEP_PERCENT = 99


def _load_test_set(archive: Archive) -> tuple[DataFrame, DataFrame]:
    return archive.documents("test_docs"), archive.table("test_labels")


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training articles and return the accuracy per fold."""
    archive = Archive(spark, tables_dir)
    labelled_texts = archive.texts("train_docs").join(
        archive.table("train_labels"), "doc_id"
    )
    return experiments.cross_validate(
        to_documents(labelled_texts, archive.stop_list), N_FOLDS
    )


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the test accuracy for increasing percentages of the training set."""
    archive = Archive(spark, tables_dir)
    return experiments.learning_curve(
        archive.instances(), *_load_test_set(archive), TRAIN_PERCENTS
    )


def active_learning_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate active learning with uncertainty sampling and return the test accuracy after each labelling batch.

    Also writes the articles sampled for each batch.
    """
    archive = Archive(spark, tables_dir)
    articles = archive.texts("train_docs").join(archive.label_lists(), "doc_id", "left")
    docs = materialize(to_documents(articles, archive.stop_list))
    sampled_docs = sample_by_uncertainty(docs, N_CODING_BATCHES, CODE_ONE_IN)
    publish_table(
        sampled_docs.selectExpr("step AS round_no", "doc_id"),
        new_output_path(spark, "picked-articles"),
    )
    batch_numbers = range(1, N_CODING_BATCHES + 1)
    step_metrics = experiments.growing_training_set(
        explode_labels(sampled_docs), *_load_test_set(archive), batch_numbers
    )
    return step_metrics.selectExpr(
        "step AS round_no", "n_instances", "n_judged", "n_right"
    )


def smoothing_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the test accuracy for each smoothing strength."""
    archive = Archive(spark, tables_dir)
    return experiments.smoothing_sweep(
        archive.train(), *_load_test_set(archive), SMOOTHING_STRENGTHS
    )


def preprocessing_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how the stop lists and the minimum word length each affect the test accuracy."""
    archive = Archive(spark, tables_dir)
    standard_stop_words = archive.table("stop_words")
    return experiments.preprocessing_ablation(
        bayes.fit(attach_labels(archive.texts("train_docs"), archive.label_lists())),
        to_documents(archive.texts("test_docs")),
        archive.table("test_labels"),
        {
            "none": standard_stop_words.limit(0),
            "standard": standard_stop_words,
            "merged": archive.table("custom_stop_words"),
        },
        MIN_WORD_LENGTHS,
    )


def vocabulary_pruning_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how pruning rare words affects the model size and test accuracy."""
    archive = Archive(spark, tables_dir)
    return experiments.pruning_sweep(
        archive.train(), *_load_test_set(archive), MIN_WORD_COUNTS
    )


def stop_list_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the test accuracy as frequent words are incrementally added to the stop list.

    Also writes the longest stop list that stays within the ``KEEP_PERCENT`` accuracy threshold.
    """
    archive = Archive(spark, tables_dir)
    step_metrics = experiments.tune_stop_list(
        archive.train(),
        *_load_test_set(archive),
        WORDS_PER_STEP,
        MAX_STEPS,
        KEEP_PERCENT,
    )
    added_terms = step_metrics.where("holds").selectExpr("explode(added_terms) AS term")
    write_stop_list(
        archive.table("stop_words").union(added_terms),
        new_scratch_path(spark, "stop-list"),
    )
    return step_metrics.selectExpr(
        "step AS round_no", "added_terms", "n_judged", "n_right"
    )


def daily_retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the accuracy for each day of the feed, using a model trained on all earlier days."""
    archive = Archive(spark, tables_dir)
    messages = combine_feeds(archive.table("article_feed"), archive.table("label_feed"))
    articles = flatten_latest_versions(newest_versions(messages))
    dated_articles = articles.where("published_at IS NOT NULL").select(
        "doc_id", utc_day("published_at").alias("publication_day"), "label_line", "text"
    )
    return experiments.backtest(
        to_documents(dated_articles, archive.stop_list), "publication_day"
    )
