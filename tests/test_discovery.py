"""Tests for search, story threads, clusters, themes and the fixed-size model on adversarial synthetic corpora."""

import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import expr, min_by

from tests import brute_force
from tests.comparison import assert_rows_equal
from topicmill.plans import feeds
from topicmill.sources.tables import frame_from_rows


def documents(spark, word_lists):
    return frame_from_rows(
        spark, enumerate(word_lists), "doc_id bigint, words array<string>"
    )


def names(prefix, count):
    return [f"{prefix}-{i}" for i in range(count)]


def test_story_threads(spark, sample_dir):
    tables = brute_force.InMemoryArchive(sample_dir)
    sorted_rows = sorted(
        tables.rows("article_feed"),
        key=lambda row: (str(row["published_at"] or ""), row["message_id"]),
    )
    latest = {row["doc_id"]: row for row in sorted_rows}
    bags = {
        key: Counter(brute_force.words(row["text"], tables.stop))
        for key, row in latest.items()
    }
    vectors = brute_force.compute_unit_vectors(
        {key: bags[key] for key in bags if latest[key]["published_at"]}, bags
    )

    def are_linked(left_id, right_id):
        gap_seconds = abs(
            latest[left_id]["published_at"] - latest[right_id]["published_at"]
        ).total_seconds()
        return (
            gap_seconds <= 72 * 3600
            and round(brute_force.dot(vectors[left_id], vectors[right_id]), 9) >= 0.5
        )

    edges = (pair for pair in combinations(vectors, 2) if are_linked(*pair))
    roots = {key: key for key in latest} | brute_force.components(edges)
    sizes = Counter(roots.values())
    assert len(sizes) < len(roots)
    assert_rows_equal(
        feeds.story_threads(spark, sample_dir),
        [(key, root, sizes[root]) for key, root in roots.items()],
    )


def make_dated_documents(spark, articles):
    """Build a DataFrame from ``(at, words)`` pairs, adding as many undated documents so every word has nonzero IDF."""
    rows = [
        (n, *article)
        for n, article in enumerate(articles + [(None, ["undated"])] * len(articles))
    ]
    return frame_from_rows(spark, rows, "doc_id bigint, at bigint, words array<string>")


def generate_subject_documents(n_subjects, n_docs):
    rng = random.Random(4)
    return [
        rng.choices(names(f"subject{n % n_subjects}", 60), k=40) for n in range(n_docs)
    ]


@pytest.fixture(scope="module")
def first_word(spark):
    """Return a word whose hash is smaller than that of any other word in these tests."""
    return (
        spark.range(1_000_000)
        .select(min_by(expr("string(id)"), expr("xxhash64(string(id))")))
        .first()[0]
    )
