"""Queries that replay the archived feeds through the feed jobs in micro-batches and return the final outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.times import MICROS_PER_HOUR, utc_day
from topicmill.jobs.indexes import buckets_for, load_position_index
from topicmill.jobs.models import load_model, save_model
from topicmill.operators import stories, usage
from topicmill.operators.phrases import search_phrases
from topicmill.operators.words import to_documents, explode_words
from topicmill.plans.model import train_and_reload
from topicmill.session import run_concurrently, get_shuffle_partitions
from topicmill.sources.scratch import new_scratch_path
from topicmill.streaming.accuracy import StreamingAccuracy, timed_messages
from topicmill.streaming.bursts import WordBurstDetector
from topicmill.streaming.corpus import (
    CorpusTable,
    ModelUpdater,
    combine_feeds,
    get_latest_articles,
)
from topicmill.streaming.feeds import (
    FeedJob,
    backfill,
    deduplicate_messages,
    start_feed_query,
    replay_feed,
    replay_in_order,
    estimate_tasks_per_batch,
)
from topicmill.streaming.live_index import StreamingIndexUpdater
from topicmill.streaming.monitors import (
    StreamingPredictions,
    NewTermMonitor,
    TopicVolume,
    WordCounts,
)

N_BATCHES = 3
N_RISING_TERMS = 10

# Minimum similarity and maximum publication gap for linking two articles into the same story.
STORY_SIMILARITY = 0.5
STORY_GAP_HOURS = 72


def _load_stored_feeds(archive: Archive) -> DataFrame:
    return combine_feeds(archive.table("article_feed"), archive.table("label_feed"))


def _replay_article_feed(archive: Archive) -> DataFrame:
    return replay_feed(
        archive, "article_feed", new_scratch_path(archive.spark, "articles"), N_BATCHES
    )


def _labels(archive: Archive) -> DataFrame:
    return replay_feed(
        archive, "label_feed", new_scratch_path(archive.spark, "labels"), N_BATCHES
    )


def _run_stream_job(archive: Archive, stream: DataFrame, job: FeedJob) -> DataFrame:
    n_partitions = estimate_tasks_per_batch(archive, "article_feed", N_BATCHES)
    start_feed_query(
        stream,
        job,
        new_scratch_path(archive.spark, "checkpoint"),
        n_partitions=n_partitions,
    ).awaitTermination()
    return job.read()


def _load_current_documents(archive: Archive) -> DataFrame:
    latest_articles = get_latest_articles(archive.table("article_feed")).repartition(
        get_shuffle_partitions(archive.spark), "doc_id"
    )
    return to_documents(latest_articles, archive.stop_list)


def feed_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the daily vocabulary drift from the training set and the rising terms that contribute most to it."""
    archive = Archive(spark, tables_dir)
    dated_docs = _load_current_documents(archive).where("published_at IS NOT NULL")
    daily_docs = dated_docs.withColumn("publication_day", utc_day("published_at"))
    return usage.compute_vocabulary_drift(
        daily_docs, archive.documents("train_docs"), "publication_day", N_RISING_TERMS
    )


def story_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group feed articles into story threads by content similarity and publication time."""
    current_docs = _load_current_documents(Archive(spark, tables_dir))
    docs = current_docs.selectExpr("doc_id", "unix_micros(published_at) AS at", "words")
    return stories.threads(docs, STORY_SIMILARITY, STORY_GAP_HOURS * MICROS_PER_HOUR)


def corpus_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert both feeds into the corpus table and return the latest articles with their latest codes."""
    corpus = CorpusTable(spark, new_scratch_path(spark, "corpus"))
    backfill(
        _load_stored_feeds(Archive(spark, tables_dir)),
        corpus,
        new_scratch_path(spark, "batches"),
        N_BATCHES,
    )
    return corpus.read()


def incremental_model_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the labelled feed articles into the archive's saved model and return the updated term counts."""
    archive = Archive(spark, tables_dir)
    model_path = new_scratch_path(spark, "model")
    save_model(archive.tally(), archive.stop_list, model_path)
    updater = ModelUpdater(spark, model_path, new_scratch_path(spark, "corpus"))
    backfill(
        _load_stored_feeds(archive),
        updater,
        new_scratch_path(spark, "batches"),
        N_BATCHES,
    )
    return load_model(spark, model_path).model.term_counts.withColumnRenamed(
        "label", "topic"
    )


def stream_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model incrementally on the article and label streams and return its per-topic totals."""
    archive = Archive(spark, tables_dir)
    model_path = new_scratch_path(spark, "model")
    articles, labels = run_concurrently(
        spark, lambda: _replay_article_feed(archive), lambda: _labels(archive)
    )
    updater = ModelUpdater(
        spark, model_path, new_scratch_path(spark, "corpus"), archive.stop_list
    )
    priors = _run_stream_job(archive, combine_feeds(articles, labels), updater)
    return priors.selectExpr(
        "label AS topic", "n_docs", "n_tokens", "n_terms", "prior", "vocab_size"
    )


def stream_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the topic of each message in the article stream using the archive's model."""
    archive = Archive(spark, tables_dir)
    model, articles = run_concurrently(
        spark, lambda: train_and_reload(archive), lambda: _replay_article_feed(archive)
    )
    job = StreamingPredictions(spark, new_scratch_path(spark, "predictions"), model)
    return _run_stream_job(archive, deduplicate_messages(articles), job)


def stream_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count article stream messages per hour and predicted topic, dropping those more than a day late."""
    archive = Archive(spark, tables_dir)
    model, articles = run_concurrently(
        spark, lambda: train_and_reload(archive), lambda: _replay_article_feed(archive)
    )
    job = TopicVolume(spark, new_scratch_path(spark, "volume"), model)
    return _run_stream_job(archive, deduplicate_messages(articles), job)


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running word counts and message frequencies over the article stream."""
    archive = Archive(spark, tables_dir)
    job = WordCounts(spark, new_scratch_path(spark, "word-counts"), archive.stop_list)
    return _run_stream_job(
        archive, deduplicate_messages(_replay_article_feed(archive)), job
    )


def stream_new_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return terms in the article stream that are in neither the stop list nor any training article."""
    archive = Archive(spark, tables_dir)
    known_terms = (
        explode_words(archive.documents("train_docs"))
        .select("term")
        .union(archive.table("stop_words"))
    )
    job, articles = run_concurrently(
        spark,
        lambda: NewTermMonitor(
            spark, new_scratch_path(spark, "new-terms"), known_terms
        ),
        lambda: _replay_article_feed(archive),
    )
    return _run_stream_job(archive, articles, job)


def stream_word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect bursts: periods when a word is far more frequent in the article stream than in the training set."""
    archive = Archive(spark, tables_dir)
    job = WordBurstDetector(
        spark,
        new_scratch_path(spark, "bursts"),
        archive.documents("train_docs"),
        archive.stop_list,
    )
    replay_in_order(
        archive, "article_feed", job, new_scratch_path(spark, "replay"), N_BATCHES
    )
    return job.read()


def stream_phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match saved searches against the latest feed articles using a positional index updated from the stream."""
    archive = Archive(spark, tables_dir)
    index_path = new_scratch_path(spark, "live-index")
    job = StreamingIndexUpdater(
        spark,
        index_path,
        new_scratch_path(spark, "stamps"),
        buckets_for(archive.stored_bytes("article_feed")),
    )
    _run_stream_job(archive, _replay_article_feed(archive), job)
    queries = to_documents(archive.table("search_queries").toDF("query_id", "text"))
    return search_phrases(load_position_index(spark, index_path), queries)


def stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count correct, incorrect and skipped predictions per day, using labels set within three days of publication."""
    archive = Archive(spark, tables_dir)
    model, articles, labels = run_concurrently(
        spark,
        lambda: train_and_reload(archive),
        lambda: _replay_article_feed(archive),
        lambda: _labels(archive),
    )
    job = StreamingAccuracy(spark, new_scratch_path(spark, "accuracy"), model)
    return _run_stream_job(archive, timed_messages(articles, labels), job)
