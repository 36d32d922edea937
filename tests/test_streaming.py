"""Tests for streaming jobs with duplicate delivery, late data and mid-batch failures."""

import pytest

from tests import archives
from tests.archives import TINY_ARCHIVE_TABLES, at
from tests.comparison import assert_matches_sql, assert_rows_equal
from topicmill.archive import Archive
from topicmill.operators.counts import vocabulary
from topicmill.operators.words import to_documents
from topicmill.plans import feeds_sql
from topicmill.plans.model import train_and_reload
from topicmill.sources import filesystem
from topicmill.sources.tables import frame_from_rows
from topicmill.streaming import feeds, monitors, running_table
from topicmill.streaming.accuracy import StreamingAccuracy, timed_messages
from topicmill.streaming.corpus import CorpusTable, combine_feeds
from topicmill.streaming.live_index import StreamingIndexUpdater

FIRST_ARTICLES = [
    (1, 10, "A", at(hours=50), at(hours=50), "oil gusher"),
    (2, 20, "A", at(hours=51), at(hours=51), "vote ballot"),
    (3, 30, None, None, at(hours=52), "undated gusher"),
]
LATER_ARTICLES = [
    FIRST_ARTICLES[0],
    (4, 10, "B", at(hours=1), at(hours=90), "outdated court gusher"),
    (5, 20, None, at(hours=60), at(hours=91), "oil correction"),
    (6, 40, "B", at(hours=2), at(hours=3), "gusher"),
]
FIRST_LABELS = [
    (1, 20, at(hours=61), at(hours=61), "GCAT"),
    (2, 40, at(hours=74), at(hours=55), "ECAT,ECAT"),
]
LATER_LABELS = [
    FIRST_LABELS[0],
    (3, 20, at(hours=61), at(hours=92), "MCAT"),
    (4, 10, at(hours=55), at(hours=93), "M1"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    feed_tables = {
        "article_feed": FIRST_ARTICLES + LATER_ARTICLES,
        "label_feed": FIRST_LABELS + LATER_LABELS,
    }
    return Archive(
        spark,
        archives.write_archive(
            tmp_path_factory.mktemp("feeds"), TINY_ARCHIVE_TABLES | feed_tables
        ),
    )


@pytest.fixture(scope="module")
def model(archive):
    return train_and_reload(archive)


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Process the first batch, fail the second just before ``failing_output`` is committed, then restart the query."""

    def write_feed_files(file_name, articles, labels):
        archives.write_table(
            tmp_path / "articles" / file_name, "article_feed", articles
        )
        archives.write_table(tmp_path / "labels" / file_name, "label_feed", labels)

    def run(make_stream, make_job, failing_output):
        def run_query():
            articles = feeds.read_feed(
                spark, "article_feed", str(tmp_path / "articles")
            )
            labels = feeds.read_feed(spark, "label_feed", str(tmp_path / "labels"))
            job = make_job(str(tmp_path / "out"))
            feeds.start_feed_query(
                make_stream(articles, labels), job, str(tmp_path / "checkpoint")
            ).awaitTermination()
            return job

        original_write_note = filesystem.write_note

        def failing_write_note(session, path, text=""):
            if f"out/{failing_output}" in path:
                raise InterruptedError("stopped")
            original_write_note(session, path, text)

        write_feed_files("0.parquet", FIRST_ARTICLES, FIRST_LABELS)
        run_query()
        write_feed_files("1.parquet", LATER_ARTICLES, LATER_LABELS)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(filesystem, "write_note", failing_write_note)
            run_query()
        return run_query()

    return run


def articles_once(articles, _):
    return feeds.deduplicate_messages(articles)


def test_predictions(spark, archive, model, run_with_a_stop):
    job = run_with_a_stop(
        articles_once,
        lambda out: monitors.StreamingPredictions(spark, out, model),
        "changes",
    )
    assert_matches_sql(job.read(), feeds_sql.STREAM_CLASSIFY, archive.folder)


def test_bounded_deduplication_keeps_late_messages(
    spark, archive, model, run_with_a_stop
):
    def deduplicate_within_30_days(articles, _):
        return feeds.deduplicate_messages(articles, forget_after="30 days")

    job = run_with_a_stop(
        deduplicate_within_30_days,
        lambda out: monitors.StreamingPredictions(spark, out, model),
        "changes",
    )
    assert_matches_sql(job.read(), feeds_sql.STREAM_CLASSIFY, archive.folder)


def test_topic_volume(spark, archive, model, run_with_a_stop):
    job = run_with_a_stop(
        articles_once, lambda out: monitors.TopicVolume(spark, out, model), "set_aside"
    )
    assert_matches_sql(job.read(), feeds_sql.STREAM_TOPIC_VOLUME, archive.folder)
    assert_rows_equal(
        job.read_set_aside(), [FIRST_ARTICLES[2], LATER_ARTICLES[1], LATER_ARTICLES[2]]
    )


def test_word_counts(spark, archive, run_with_a_stop):
    job = run_with_a_stop(
        articles_once,
        lambda out: monitors.WordCounts(spark, out, archive.stop_list),
        "changes",
    )
    assert_matches_sql(job.read(), feeds_sql.STREAM_WORD_COUNTS, archive.folder)


def test_new_terms(spark, archive, run_with_a_stop):
    vocab_df = vocabulary(to_documents(archive.texts("train_docs")))
    job = run_with_a_stop(
        lambda articles, _: articles,
        lambda out: monitors.NewTermMonitor(spark, out, vocab_df),
        "terms",
    )
    assert_matches_sql(job.read(), feeds_sql.STREAM_NEW_TERMS, archive.folder)
    assert_rows_equal(
        job.read().where("term = 'gusher'"), [("gusher", at(hours=3), 40, 3)]
    )


def test_streaming_index_keeps_latest_article_versions_without_duplicates(
    spark, run_with_a_stop, tmp_path
):
    job = run_with_a_stop(
        lambda feed, _: feed,
        lambda out: StreamingIndexUpdater(spark, f"{out}/index", f"{out}/seen", 4),
        "index",
    )
    latest_texts = {
        10: "oil gusher",
        20: "oil correction",
        30: "undated gusher",
        40: "gusher",
    }
    postings = [
        (word, doc_id, [pos])
        for doc_id, text in latest_texts.items()
        for pos, word in enumerate(text.split())
    ]
    assert_rows_equal(job.read().drop("bucket"), postings)
    with pytest.raises(ValueError, match="another job"):
        StreamingIndexUpdater(
            spark, str(tmp_path / "out" / "index"), str(tmp_path / "elsewhere")
        ).apply(job.read(), 0)


def test_accuracy(spark, archive, model, run_with_a_stop):
    job = run_with_a_stop(
        timed_messages, lambda out: StreamingAccuracy(spark, out, model), "daily"
    )
    assert_matches_sql(job.read(), feeds_sql.STREAM_ACCURACY, archive.folder)


def test_updating_old_article_reads_only_affected_id_ranges(spark, tmp_path):
    table = running_table.MergeOnReadTable(spark, str(tmp_path), "doc_id bigint")
    table.apply(0, spark.range(1000).toDF("doc_id"))
    changes_df = table.apply(
        1, frame_from_rows(spark, [(3,), (998,), (1001,)], "doc_id bigint")
    )
    assert (
        table.read(before=1)
        .where(running_table._build_id_range_predicate(changes_df))
        .count()
        == 2
    )
    assert_rows_equal(table.read_affected(1, changes_df), [(3,), (998,)])


def test_backfill_resumes_at_first_incomplete_batch_and_picks_up_new_messages(
    spark, archive, tmp_path
):
    messages = combine_feeds(archive.table("article_feed"), archive.table("label_feed"))
    corpus = CorpusTable(spark, str(tmp_path / "corpus"))
    boundaries_path = str(tmp_path / "cuts")
    batch_id, batch_df = next(
        feeds.split_into_arrival_batches(
            messages.where(messages.received_at <= at(hours=70)), boundaries_path, 2
        )
    )
    corpus.apply(batch_df, batch_id)

    for _ in range(2):
        feeds.backfill(messages, corpus, boundaries_path, 2)
        assert len(list((tmp_path / "corpus" / "changes").glob("v*"))) == 4
    assert_matches_sql(corpus.read(), feeds_sql.CORPUS_UPSERT, archive.folder)


def test_merge_on_read_table_compacts_changes_into_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running_table, "MIN_BATCHES_PER_SNAPSHOT", 2)
    schema = "name string, total bigint"
    table = running_table.MergeOnReadTable(
        spark, str(tmp_path), schema, running_table.make_sum_merger("name")
    )
    assert_rows_equal(table.read(), [])
    for batch_id in [0, 1, 1, 2, 3, 4, 0]:
        table.apply(batch_id, frame_from_rows(spark, [("a", 10**batch_id)], schema))
    assert_rows_equal(table.read(), [("a", 11111)])
    assert_rows_equal(table.read(before=3), [("a", 111)])
    assert sorted(path.split("/")[-3] for path in table.read().inputFiles()) == [
        "changes",
        "snapshots",
    ]
