"""Command-line interface: ``python -m topicmill COMMAND ...``. Paths can be any Hadoop-compatible URI."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from topicmill.archive import Archive
from topicmill.functions.labels import KNOWN_TOPICS
from topicmill.functions.text import MIN_SCORED_LENGTH
from topicmill.jobs import indexes, line_files, repair, tables
from topicmill.jobs.export import export_classifier_files
from topicmill.jobs.models import load_model, save_model
from topicmill.jobs.training_run import get_run_folder, train_and_evaluate
from topicmill.operators import excerpts, stories
from topicmill.operators.counts import word_counts
from topicmill.operators.evaluation import accuracy
from topicmill.operators.intervals import metric_intervals
from topicmill.operators.phrases import PositionIndex, search_phrases
from topicmill.operators.search_repair import suggest_search_words
from topicmill.operators.segmentation import split_words
from topicmill.operators.semantics import place_documents
from topicmill.operators.spelling import suggest_spellings
from topicmill.operators.words import WordList
from topicmill.plans.catalog import discover_queries
from topicmill.session import build_session
from topicmill.sources.filesystem import get_total_bytes
from topicmill.sources.lines import read_stop_words
from topicmill.sources.scratch import materialize
from topicmill.sources.tables import SchemaError
from topicmill.sources.versions import MissingOutputError, get_latest_version_path
from topicmill.streaming import monitors
from topicmill.streaming.accuracy import StreamingAccuracy, timed_messages
from topicmill.streaming.bursts import BurstRule, WordBurstDetector
from topicmill.streaming.corpus import CorpusTable, ModelUpdater, combine_feeds
from topicmill.streaming.feeds import (
    FeedJob,
    deduplicate_messages,
    start_feed_query,
    read_feed,
)
from topicmill.streaming.live_index import StreamingIndexUpdater

# Maximum number of files per feed in each micro-batch when processing a backlog.
FILES_PER_BATCH = 1000

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command. Its parameters after the SparkSession become the options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write ``df`` as Parquet, or show its first rows if ``output`` is None."""
    if output is None:
        df.show(truncate=60)
        return
    tables.publish_table(df, output)
    print(f"Wrote {get_latest_version_path(df.sparkSession, output)}")


def _print_accuracy(metrics_df: DataFrame) -> None:
    row = metrics_df.first()
    accuracy_text = "undefined" if row.accuracy is None else f"{row.accuracy:.2%}"
    print(
        f"T {row.n_true}\nF {row.n_false}\nS {row.n_skipped}\naccuracy {accuracy_text}"
    )


def _monitor_stream(
    stream_df: DataFrame, job: FeedJob, output: str, interval: str | None
) -> None:
    start_feed_query(
        stream_df, job, f"{output}/checkpoint", interval
    ).awaitTermination()
    _write_or_show(job.read(), output=None)


def _messages(
    spark: SparkSession, articles: str, files_per_batch: int, forget_after: str | None
) -> DataFrame:
    return deduplicate_messages(
        read_feed(spark, "article_feed", articles, files_per_batch),
        forget_after=forget_after,
    )


def _read_feeds(
    spark: SparkSession, articles: str, labels: str, files_per_batch: int
) -> list[DataFrame]:
    return [
        read_feed(spark, *feed, files_per_batch)
        for feed in (("article_feed", articles), ("label_feed", labels))
    ]


@command
def classify(
    spark: SparkSession,
    train_articles: str,
    train_labels: str,
    test_articles: str,
    stop_words: str,
    output: str,
) -> None:
    """Train on line-delimited article and label files, and write one predicted topic per test article."""
    result = line_files.classify_files(
        spark, train_articles, train_labels, test_articles, stop_words, output
    )
    print(f"Classified {result.n_lines} articles into {result.folder}")


@command
def evaluate(spark: SparkSession, labels: str, predictions: str) -> None:
    """Count the correct (T), incorrect (F) and skipped (S) lines of a prediction file."""
    _print_accuracy(
        accuracy(line_files.evaluate_predictions(spark, labels, predictions))
    )


@command
def evaluate_with_intervals(
    spark: SparkSession, labels: str, predictions: str, output: str | None = None
) -> None:
    """Compute the accuracy and F1 scores of a prediction file with 95 percent confidence intervals."""
    evaluated_df = line_files.evaluate_predictions(spark, labels, predictions)
    _write_or_show(
        metric_intervals(evaluated_df, [topic.lower() for topic in KNOWN_TOPICS]),
        output,
    )


@command
def realign_labels(
    spark: SparkSession, archive: str, articles: str, labels: str, output: str
) -> None:
    """Realign a label file shifted by missing or duplicate lines, using a model trained on an archive's labelled articles."""
    result = repair.realign_labels(
        spark,
        repair.train_code_model(Archive(spark, archive)),
        articles,
        labels,
        output,
    )
    print(
        f"The shift changes at {result.shifts.count()} lines, and {result.set_aside.count()} lines are set aside"
    )
    print(
        f"{result.doubtful.count()} lines are worth checking; they are listed in {result.folder}/doubtful"
    )
    print(f"Wrote {result.folder}/labels")


@command
def complete_labels(spark: SparkSession, labels: str, output: str) -> None:
    """Add missing ancestor codes to each line of a label file, using the hierarchy inferred from the file."""
    result = repair.complete_labels(spark, labels, output)
    print(f"Completed {result.changes.count()} lines into {result.lines}")


@command
def index_positions(spark: SparkSession, articles: str, output: str) -> None:
    """Build and save a positional index of an article file."""
    texts_df = line_files.read_articles(spark, articles)
    n_buckets = indexes.buckets_for(get_total_bytes(spark, articles))
    print(f"Wrote {indexes.save_position_index(texts_df, output, n_buckets)}")


def _load_index_and_queries(
    spark: SparkSession, index: str, searches: str
) -> tuple[PositionIndex, DataFrame]:
    queries_df = line_files.read_documents(spark, searches).toDF("query_id", "words")
    return indexes.load_position_index(spark, index), queries_df


@command
def find_phrases(
    spark: SparkSession, index: str, searches: str, output: str | None = None
) -> None:
    """Run each line of a query file as a phrase and proximity search against a saved index."""
    _write_or_show(
        search_phrases(*_load_index_and_queries(spark, index, searches)), output
    )


@command
def mend_searches(
    spark: SparkSession, index: str, searches: str, output: str | None = None
) -> None:
    """Suggest a spelling for each query term missing from a saved index, using the rest of the query as context."""
    _write_or_show(
        suggest_search_words(*_load_index_and_queries(spark, index, searches)), output
    )


@command
def quote_phrases(
    spark: SparkSession,
    index: str,
    articles: str,
    searches: str,
    best: int = 0,
    context: int = excerpts.CONTEXT_TOKENS,
    output: str | None = None,
) -> None:
    """Extract a snippet for every phrase match in an indexed article file, or only for the top BEST articles."""
    inputs = *_load_index_and_queries(spark, index, searches), line_files.read_articles(
        spark, articles
    )
    _write_or_show(
        (
            excerpts.best_passages(*inputs, best, context)
            if best
            else excerpts.concordance(*inputs, context)
        ),
        output,
    )


@command
def find_related(
    spark: SparkSession,
    articles: str,
    known_articles: str,
    stop_words: str | None = None,
    count: int = 5,
    audited: int = 0,
    output: str | None = None,
) -> None:
    """Find known articles on the same story as each input article; optionally measure recall on AUDITED articles."""
    known_df, new_df = (
        line_files.read_documents(spark, path, stop_words)
        for path in (known_articles, articles)
    )
    related_df = materialize(
        stories.related_documents(known_df, new_df, count, stories.MIN_SIMILARITY)
    )
    _write_or_show(related_df.toDF("line_no", "known_line_no", "similarity"), output)
    if audited:
        print(
            f"recall {stories.measure_recall(related_df, known_df, new_df, count, stories.MIN_SIMILARITY, audited):.1%}"
        )


def _read_word_counts(spark: SparkSession, articles: str) -> DataFrame:
    return word_counts(line_files.read_documents(spark, articles))


@command
def check_spelling(
    spark: SparkSession, articles: str, known_articles: str, output: str | None = None
) -> None:
    """Suggest spellings for an article file's out-of-vocabulary words, using the known articles as the vocabulary."""
    word_counts_df = _read_word_counts(spark, articles).where(
        f"length(term) >= {MIN_SCORED_LENGTH}"
    )
    _write_or_show(
        suggest_spellings(word_counts_df, _read_word_counts(spark, known_articles)),
        output,
    )


@command
def split_joined_words(
    spark: SparkSession, articles: str, known_articles: str, output: str | None = None
) -> None:
    """Segment an article file's out-of-vocabulary words, using the known articles as the vocabulary."""
    _write_or_show(
        split_words(
            _read_word_counts(spark, articles), _read_word_counts(spark, known_articles)
        ),
        output,
    )


@command
def correct_articles(
    spark: SparkSession, articles: str, known_articles: str, output: str
) -> None:
    """Write an article file as cleaned words, using context to correct misspelled or concatenated words."""
    result = repair.correct_articles(spark, articles, known_articles, output)
    print(f"Corrected {result.changes.count()} words into {result.lines}")


@command
def learn_semantic_space(
    spark: SparkSession,
    articles: str,
    output: str,
    stop_words: str | None = None,
    directions: int = 50,
) -> None:
    """Compute and save the top singular vectors of an article file's TF-IDF matrix."""
    indexes.save_semantic_space(
        line_files.read_documents(spark, articles, stop_words), directions, output
    )
    print(f"Wrote {get_latest_version_path(spark, output)}")


@command
def place_articles(
    spark: SparkSession, space: str, articles: str, output: str | None = None
) -> None:
    """Project each line of an article file into a saved semantic space."""
    embeddings_df = place_documents(
        line_files.read_documents(spark, articles),
        indexes.load_semantic_space(spark, space),
    )
    _write_or_show(embeddings_df.withColumnRenamed("doc_id", "line_no"), output)


@command
def count_words(
    spark: SparkSession, articles: str, stop_words: str, output: str
) -> None:
    """Write the words of an article file in descending order of frequency."""
    print(
        f"Wrote {line_files.report_word_frequencies(spark, articles, stop_words, output)}"
    )


@command
def clean_labels(spark: SparkSession, labels: str, output: str) -> None:
    """Rewrite a label file with only its topic codes."""
    result = line_files.clean_labels(spark, labels, output)
    print(f"Cleaned {result.n_lines} lines into {result.folder}")


@command
def label_pairs(spark: SparkSession, labels: str, output: str | None = None) -> None:
    """List each topic code of a raw label file with its line number."""
    _write_or_show(line_files.read_label_pairs(spark, labels), output)


@command
def cleaned_label_pairs(
    spark: SparkSession, labels: str, output: str | None = None
) -> None:
    """List each code of a cleaned label file with its line number, keeping the unlabelled lines."""
    _write_or_show(line_files.read_cleaned_label_pairs(spark, labels), output)


@command
def tfidf(
    spark: SparkSession, articles: str, output: str, stop_words: str | None = None
) -> None:
    """Write the term frequencies, IDF and TF-IDF weights of an article file."""
    tables.write_tfidf(line_files.read_documents(spark, articles, stop_words), output)
    print(f"Wrote {get_latest_version_path(spark, output)}")


@command
def raw_tfidf(spark: SparkSession, articles: str, output: str) -> None:
    """Write the TF-IDF tables of an article file's raw tokens, preserving case, digits and punctuation."""
    tables.write_tfidf(
        line_files.read_articles(spark, articles), output, raw_tokens=True
    )
    print(f"Wrote {get_latest_version_path(spark, output)}")


@command
def likelihood_tables(
    spark: SparkSession, articles: str, labels: str, output: str
) -> None:
    """Write the class priors and word likelihoods computed from raw article and label files."""
    training_data = line_files.read_labelled_articles(spark, articles, labels)
    print(f"Wrote {tables.write_likelihood_tables(spark, training_data, output)}")


@command
def classify_by_likelihoods(
    spark: SparkSession, likelihoods: str, articles: str, output: str | None = None
) -> None:
    """Give each line of an uncleaned article file its topic and score, from the output of likelihood-tables."""
    predictions_df = tables.classify_with_likelihood_tables(
        spark, line_files.read_articles(spark, articles), likelihoods
    )
    _write_or_show(predictions_df.withColumnRenamed("doc_id", "line_no"), output)


@command
def merge_stop_lists(
    spark: SparkSession, custom: str, output: str, standard: str | None = None
) -> None:
    """Write the union of a custom stop list and a standard one, by default Spark's English list."""
    line_files.merge_stop_files(spark, standard, custom, output)
    print(f"Wrote {get_latest_version_path(spark, output)}")


@command
def enrich_stop_list(
    spark: SparkSession, articles: str, stop_words: str, output: str, count: int = 100
) -> None:
    """Write a stop list extended with the most frequent non-stop words in an article file."""
    line_files.enrich_stop_file(spark, articles, stop_words, count, output)
    print(f"Wrote {get_latest_version_path(spark, output)}")


@command
def export(spark: SparkSession, archive: str, output: str) -> None:
    """Export an archive's tables to a new directory as the line-delimited files that classify reads."""
    for name, path in vars(
        export_classifier_files(Archive(spark, archive), output)
    ).items():
        print(f"{name} {path}")


@command
def train(spark: SparkSession, archive: str, output: str) -> None:
    """Train the classifier on an archive's tables and save it."""
    source = Archive(spark, archive)
    print(f"Wrote {save_model(source.tally(), source.stop_list, output)}")


@command
def predict(spark: SparkSession, model: str, articles: str, output: str) -> None:
    """Write one predicted topic per line of an article file, using a saved model."""
    result = line_files.predict_file(spark, model, articles, output)
    print(f"Classified {result.n_lines} articles into {result.folder}")


@command
def train_predict_evaluate(spark: SparkSession, archive: str, output: str) -> None:
    """Train, predict and evaluate on an archive's tables, resuming any interrupted run."""
    source = Archive(spark, archive)
    _print_accuracy(train_and_evaluate(source, output))
    print(f"Wrote {get_run_folder(source, output)}")


@command
def query(
    spark: SparkSession, name: str, archive: str, output: str | None = None
) -> None:
    """Run one of the ready-made queries on an archive's tables; see the command list-queries."""
    _write_or_show(discover_queries()[name](spark, archive), output)


@command
def follow_predictions(
    spark: SparkSession,
    articles: str,
    model: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forget_after: str | None = None,
) -> None:
    """Classify each message of the article feed."""
    job = monitors.StreamingPredictions(spark, output, load_model(spark, model))
    _monitor_stream(
        _messages(spark, articles, files_per_batch, forget_after), job, output, interval
    )


@command
def follow_topic_volume(
    spark: SparkSession,
    articles: str,
    model: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forget_after: str | None = None,
) -> None:
    """Count the article feed's messages per hour and predicted topic."""
    job = monitors.TopicVolume(spark, output, load_model(spark, model))
    _monitor_stream(
        _messages(spark, articles, files_per_batch, forget_after), job, output, interval
    )


@command
def follow_word_counts(
    spark: SparkSession,
    articles: str,
    stop_words: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forget_after: str | None = None,
) -> None:
    """Maintain running word counts over the article feed."""
    job = monitors.WordCounts(
        spark, output, WordList(read_stop_words(spark, stop_words))
    )
    _monitor_stream(
        _messages(spark, articles, files_per_batch, forget_after), job, output, interval
    )


@command
def follow_new_terms(
    spark: SparkSession,
    articles: str,
    model: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Monitor the article feed for words outside a saved model's vocabulary."""
    saved_model = load_model(spark, model)
    job = monitors.NewTermMonitor(
        spark,
        output,
        saved_model.model.words.frame.select("term").union(
            saved_model.stop_list.entries
        ),
    )
    _monitor_stream(
        read_feed(spark, "article_feed", articles, files_per_batch),
        job,
        output,
        interval,
    )


@command
def follow_bursts(
    spark: SparkSession,
    articles: str,
    archive: str,
    output: str,
    gap_hours: int = BurstRule.gap_hours,
    max_delay_hours: int = BurstRule.max_delay_hours,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Detect word bursts in the article feed: sustained frequencies far above an archive's baseline."""
    source = Archive(spark, archive)
    criteria = BurstRule(gap_hours, max_delay_hours)
    job = WordBurstDetector(
        spark, output, source.documents("train_docs"), source.stop_list, criteria
    )
    _monitor_stream(
        read_feed(spark, "article_feed", articles, files_per_batch),
        job,
        output,
        interval,
    )


@command
def follow_index(
    spark: SparkSession,
    articles: str,
    output: str,
    buckets: int = indexes.MIN_BUCKETS,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Keep the word positions of the current feed articles in OUTPUT/index, for find-phrases."""
    job = StreamingIndexUpdater(spark, f"{output}/index", f"{output}/stamps", buckets)
    _monitor_stream(
        read_feed(spark, "article_feed", articles, files_per_batch),
        job,
        output,
        interval,
    )


@command
def follow_accuracy(
    spark: SparkSession,
    articles: str,
    labels: str,
    model: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    forget_after: str | None = None,
) -> None:
    """Track the daily accuracy of streaming predictions against the label feed."""
    job = StreamingAccuracy(spark, output, load_model(spark, model))
    _monitor_stream(
        timed_messages(
            *_read_feeds(spark, articles, labels, files_per_batch), forget_after
        ),
        job,
        output,
        interval,
    )


@command
def follow_corpus(
    spark: SparkSession,
    articles: str,
    labels: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert the latest version and label codes of each feed article into a corpus table."""
    messages_df = combine_feeds(*_read_feeds(spark, articles, labels, files_per_batch))
    _monitor_stream(messages_df, CorpusTable(spark, output), output, interval)


@command
def follow_training(
    spark: SparkSession,
    articles: str,
    labels: str,
    output: str,
    stop_words: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally train the model in OUTPUT/model on both feeds, starting from any model already saved there."""
    stop_list = WordList(read_stop_words(spark, stop_words)) if stop_words else None
    job = ModelUpdater(spark, f"{output}/model", f"{output}/corpus", stop_list)
    _monitor_stream(
        combine_feeds(*_read_feeds(spark, articles, labels, files_per_batch)),
        job,
        output,
        interval,
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def add_commands(
    parser: argparse.ArgumentParser, commands: Mapping[str, Callable]
) -> argparse.Action:
    """Add ``--master`` and one subcommand per function, with an option for each parameter after the SparkSession."""
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or the Spark defaults name one",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=_get_docstring_summary(function),
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                type=int if parameter.annotation == "int" else str,
            )
    return subparsers


def run_command(
    function: Callable, master: str | None, options: Mapping[str, object]
) -> int:
    """Run a command with a SparkSession and return the exit status. Input errors are reported without a traceback."""
    try:
        function(build_session(master), **options)
    except (
        line_files.MisalignedFilesError,
        MissingOutputError,
        SchemaError,
        AnalysisException,
    ) as error:
        print(f"topicmill: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="topicmill",
        description="Topic classification and word statistics on Spark.",
    )
    add_commands(parser, COMMANDS).add_parser(
        "list-queries", help="List the ready-made queries."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    master = options.pop("master")
    if name == "list-queries":
        print(
            "\n".join(
                f"{query_name:34}{_get_docstring_summary(function)}"
                for query_name, function in discover_queries().items()
            )
        )
        return 0
    if name == "query" and options["name"] not in discover_queries():
        parser.error(f"there is no query named {options['name']}")
    return run_command(COMMANDS[name], master, options)
