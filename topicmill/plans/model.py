"""Queries that train, apply and inspect the topic classifier."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.labels import topics
from topicmill.functions.text import filter_scoring_tokens
from topicmill.jobs import tables
from topicmill.jobs.export import export_classifier_files
from topicmill.jobs.line_files import classify_files
from topicmill.jobs.models import SavedModel, load_model, save_model
from topicmill.operators import bayes, inspection
from topicmill.operators.counts import vocabulary
from topicmill.operators.labels import explode_labels
from topicmill.operators.ordering import number_rows
from topicmill.operators.words import document_term_counts
from topicmill.session import run_concurrently
from topicmill.sources.lines import read_indexed_lines
from topicmill.sources.scratch import new_scratch_path, store

N_TOPIC_KEYWORDS = 25
N_SELECTED_FEATURES = 100
N_EXPLAINING_WORDS = 3


def train_and_reload(archive: Archive) -> SavedModel:
    """Train the classifier, save it to a scratch path and reload it, as a downstream job would."""
    model_path = new_scratch_path(archive.spark, "model")
    save_model(archive.tally(), archive.stop_list, model_path)
    return load_model(archive.spark, model_path)


def classify_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each test article's topic by running the line-file job on an export of the archive.

    The predictions are read back from the job's output and joined to the articles on line number.
    """
    archive = Archive(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "classify")

    def predict() -> DataFrame:
        output = classify_files(
            spark,
            *astuple(export_classifier_files(archive, scratch_dir)),
            f"{scratch_dir}/predictions",
        )
        return read_indexed_lines(spark, output.folder).frame.toDF(
            "line_no", "prediction"
        )

    test_ids = archive.table("test_docs").select("doc_id")
    predictions, line_numbers = run_concurrently(
        spark, predict, lambda: number_rows(test_ids, ["doc_id"], "line_no")
    )
    return line_numbers.join(predictions, "line_no").select(
        "doc_id", "line_no", "prediction"
    )


def classify_from_likelihood_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each test article's predicted topic and score, using saved tables of priors and raw-token likelihoods."""
    archive = Archive(spark, tables_dir)
    likelihoods_path = new_scratch_path(spark, "likelihoods")
    train_df = explode_labels(
        archive.texts("train_docs").join(archive.label_lists(topics), "doc_id")
    )
    tables.write_likelihood_tables(spark, train_df, likelihoods_path)
    return tables.classify_with_likelihood_tables(
        spark, archive.texts("test_docs"), likelihoods_path
    )


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each topic's instance count, token count and prior, plus the total instance count and vocabulary size."""
    priors = bayes.class_priors(Archive(spark, tables_dir).train())
    return priors.selectExpr(
        "label AS topic", "n_docs", "n_tokens", "prior", "n_instances", "vocab_size"
    )


def train_and_save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and reload a model, and return its term counts per topic."""
    return train_and_reload(
        Archive(spark, tables_dir)
    ).model.term_counts.withColumnRenamed("label", "topic")


def term_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the smoothed likelihood of every vocabulary term for every topic."""
    return bayes.term_likelihoods(Archive(spark, tables_dir).train()).withColumnRenamed(
        "label", "topic"
    )


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each test article's log score for every topic, using a saved model and its stop list.

    If the model's vocabulary is empty, articles that contain scoring tokens get null scores.
    """
    archive = Archive(spark, tables_dir)
    saved_model = train_and_reload(archive)
    scored_docs = replace(
        saved_model, model=replace(saved_model.model, needs_words=False)
    ).score(archive.texts("test_docs"))
    return scored_docs.selectExpr("doc_id", "inline(scores) AS (topic, score)")


def lookup_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the per-topic training count and likelihood of each term used to score each test article."""
    archive = Archive(spark, tables_dir)
    postings = document_term_counts(
        archive.documents("test_docs").withColumn(
            "words", filter_scoring_tokens("words")
        )
    )
    class_counts = bayes.lookup_class_counts(postings, archive.train())
    return class_counts.selectExpr(
        "doc_id", "label AS topic", "term", "term_count", "class_count", "prob"
    )


def topic_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top terms for each topic, ranked by log-likelihood ratio."""
    keywords = inspection.top_words_by_log_ratio(
        Archive(spark, tables_dir).train(), N_TOPIC_KEYWORDS
    )
    return keywords.selectExpr(
        "label AS topic", "word_rank", "term", "term_count", "log_ratio"
    )


def chi_square_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the terms most strongly associated with each topic by the chi-square test, for feature selection."""
    top_terms = inspection.chi_square_words(
        Archive(spark, tables_dir).labelled_documents(), N_SELECTED_FEATURES
    )
    return top_terms.selectExpr(
        "label AS topic", "word_rank", "term", "n_docs", "chi_square"
    )


def prediction_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the terms in each test article that most favour its predicted topic over the runner-up."""
    archive = Archive(spark, tables_dir)
    explanations = inspection.explain_predictions(
        archive.documents("test_docs"), archive.train(), N_EXPLAINING_WORDS
    )
    return explanations.select(
        "doc_id", "word_rank", "prediction", "runner_up", "term", "contribution"
    )


def unseen_word_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the out-of-vocabulary rate of the test articles' scoring tokens, per bureau."""
    archive = Archive(spark, tables_dir)
    known_terms = store(
        vocabulary(archive.labelled_documents().where("size(labels) > 0"))
    )
    return inspection.unseen_word_rates(
        archive.documents("test_docs", "bureau"), known_terms, "bureau"
    )
