"""Tests for streaming word burst detection against a pure-Python reference, using synthetic messages."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests import archives
from tests.archives import at
from tests.comparison import assert_matches_sql, assert_rows_equal
from topicmill.archive import Archive
from topicmill.plans import feeds_sql
from topicmill.plans.feeds import stream_word_bursts
from topicmill.sources import filesystem
from topicmill.sources.tables import SCHEMAS, frame_from_rows
from topicmill.streaming import feeds
from topicmill.streaming.bursts import WordBurstDetector

N_ARCHIVED_DOCS = 99
ARCHIVED_TERM_COUNTS = {"said": 60, "oil": 4, "vote": 1}


def make_message(message_id, published_hour, text, delay=0, doc_id=None):
    return (
        message_id,
        doc_id or message_id,
        None,
        at(hours=published_hour),
        at(hours=published_hour + delay),
        text,
    )


def replay(messages):
    on_time_rows = {
        row for row in messages if row[3] and row[4] - row[3] <= timedelta(hours=24)
    }
    sorted_rows = sorted(on_time_rows, key=lambda row: row[3])
    for term in {word for row in sorted_rows for word in row[5].split()} - {"the"}:
        sessions = []
        for row in (row for row in sorted_rows if term in row[5].split()):
            if not sessions or row[3] - sessions[-1][-1][3] > timedelta(hours=6):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            start, end, n_docs = (
                session[0][3],
                session[-1][3],
                len({row[1] for row in session}),
            )
            expected = sum(start <= row[3] <= end for row in sorted_rows) * (
                ARCHIVED_TERM_COUNTS.get(term, 0) + 1
            )
            if (
                n_docs >= 3
                and (lift := len(session) * (N_ARCHIVED_DOCS + 1) / expected) >= 10
            ):
                yield term, start, end, len(session), n_docs, lift


@pytest.fixture
def new_job(spark, tmp_path):
    train_rows = [
        (
            n,
            None,
            " ".join(word for word, count in ARCHIVED_TERM_COUNTS.items() if n < count),
        )
        for n in range(N_ARCHIVED_DOCS)
    ]
    tables = {"train_docs": train_rows, "stop_words": [("the",)]}
    archive = Archive(spark, archives.write_archive(tmp_path / "archive", tables))
    return lambda: WordBurstDetector(
        spark, str(tmp_path / "out"), archive.documents("train_docs"), archive.stop_list
    )


def apply_batches(spark, job, batches, first_id=0):
    for batch_id, rows in enumerate(batches, first_id):
        job.apply(frame_from_rows(spark, rows, SCHEMAS["article_feed"]), batch_id)


@pytest.mark.parametrize("n_batches", [1, 6])
def test_results_are_independent_of_batch_boundaries(spark, new_job, n_batches):
    rng = random.Random(5)
    words = ["the", "said", "oil", "vote", *(f"w{letter}" for letter in "abcdefghijkl")]
    rows = [
        make_message(
            n,
            rng.randrange(200),
            " ".join(rng.choices(words, k=3)),
            rng.choice([-40, 0, 0, 5, 24, 25]),
            1 + n % 9,
        )
        for n in range(330)
    ]
    rows = sorted(rows + rows[::3], key=lambda row: (row[4], rng.random()))
    batch_size = -(-len(rows) // n_batches)
    job = new_job()
    apply_batches(
        spark,
        job,
        (rows[start : start + batch_size] for start in range(0, len(rows), batch_size)),
    )
    assert len(list(replay(rows))) > 50
    assert_rows_equal(job.read(), replay(rows))


def test_session_is_emitted_and_evicted_from_state_once_final(spark, tmp_path, new_job):
    job = new_job()
    early_messages = [
        make_message(1, 0, "quake"),
        make_message(2, 1, "quake"),
        make_message(3, 13, "quake"),
    ]
    apply_batches(
        spark,
        job,
        [
            [
                *early_messages,
                make_message(4, 31, "said"),
                make_message(5, 9000, "preview", delay=-8969),
            ]
        ],
    )
    assert_rows_equal(job.read(), [])

    late_message = make_message(6, 7, "quake", delay=24)
    apply_batches(spark, job, [[late_message, make_message(7, 43, "said")]], first_id=1)
    expected_burst = ("quake", at(hours=0), at(hours=13), 4, 4, 100.0)
    assert_rows_equal(job.read(), [expected_burst])
    assert_rows_equal(job.read_finished(), [])

    apply_batches(
        spark, job, [[make_message(8, 43.01, "said"), late_message]], first_id=2
    )
    assert_rows_equal(job.read_finished(), [expected_burst])
    assert_rows_equal(job.read_set_aside(), [late_message])
    sessions_df, occurrences_df, recent_messages_df = job.read_state()
    assert_rows_equal(
        sessions_df.select("term").union(occurrences_df.select("term")),
        [("preview",)] * 2,
    )
    assert_rows_equal(recent_messages_df.select("message_id"), [(4,), (5,), (7,), (8,)])
    assert not list(Path(tmp_path).glob("out/state/v000000-*/runs"))


@pytest.mark.parametrize("output", ["bursts", "state"])
def test_stream_recovers_from_failure_without_losing_or_duplicating_bursts(
    spark, tmp_path, new_job, monkeypatch, output
):
    first_batch = [make_message(n, n, "quake") for n in (1, 2)]
    second_batch = [
        first_batch[1],
        make_message(3, 3, "quake"),
        *(make_message(n, n, "flood") for n in (50, 51, 52)),
    ]
    original_write_note = filesystem.write_note

    def run_stream():
        job = new_job()
        stream_df = feeds.read_feed(spark, "article_feed", str(tmp_path / "inbox"))
        feeds.start_feed_query(
            stream_df, job, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return job

    def fail_on_output_write(session, path, text=""):
        if f"out/{output}" in path:
            raise InterruptedError("stopped")
        original_write_note(session, path, text)

    archives.write_table(tmp_path / "inbox" / "0.parquet", "article_feed", first_batch)
    run_stream()
    archives.write_table(tmp_path / "inbox" / "1.parquet", "article_feed", second_batch)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(filesystem, "write_note", fail_on_output_write)
        run_stream()
    job = run_stream()
    assert_rows_equal(job.read(), replay(first_batch + second_batch))
    assert_rows_equal(job.read_finished().select("term", "n_messages"), [("quake", 3)])


def test_matches_sql_on_sample_archive(spark, sample_dir):
    assert_matches_sql(
        stream_word_bursts(spark, sample_dir), feeds_sql.STREAM_WORD_BURSTS, sample_dir
    )


def test_batches_do_not_broadcast_vocabulary(spark, new_job, setting, written_plans):
    job = new_job()
    messages = [make_message(n, n, "vote said") for n in (1, 2, 3)]
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        job.apply(frame_from_rows(spark, messages, SCHEMAS["article_feed"]), 0)
        assert_rows_equal(job.read().select("term", "n_messages"), [("vote", 3)])
    broadcast_joins = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "BroadcastHashJoin [term" in line
    ]
    assert not any("LeftOuter" in line for line in broadcast_joins)
