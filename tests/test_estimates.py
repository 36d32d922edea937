"""Tests for approximate and iterative queries, checked against brute-force results or held-out accuracy."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests import archives, brute_force
from tests.comparison import assert_rows_equal
from topicmill.archive import Archive
from topicmill.operators.sketches import estimate_vocabulary
from topicmill.plans import frequencies

pytestmark = pytest.mark.usefixtures("checked_writes")


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def tables(request):
    return brute_force.InMemoryArchive(request.getfixturevalue(request.param))


def is_large(tables):
    return len(tables.instances) >= 1000


def test_approx_vocabulary_size_is_within_tolerance(spark, tables):
    counts_by_group = defaultdict(Counter)
    for row in tables.rows("train_docs"):
        for key in [(False, row["bureau"]), (True, None)]:
            counts_by_group[key].update(tables.train[row["doc_id"]])
    result = frequencies.approx_vocabulary_size(spark, tables.folder).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, counts.total()) for key, counts in counts_by_group.items()],
    )
    for row in result:
        exact_size = len(counts_by_group[row.is_total, row.bureau])
        assert abs(row.approx_terms - exact_size) <= max(0.05 * exact_size, 3)


def test_vocabulary_estimate_ignores_duplicates_and_row_order(spark, sample_dir):
    docs = Archive(spark, sample_dir).documents("train_docs", "bureau")
    original_df = docs.coalesce(1)
    duplicated_df = docs.union(docs).repartition(7)
    assert_rows_equal(
        *(
            estimate_vocabulary(df, "bureau").drop("n_words")
            for df in (original_df, duplicated_df)
        )
    )


def test_approx_frequent_words_are_within_tolerance(spark, tables):
    texts = [row["text"] for row in tables.rows("train_docs")]
    exact_counts = Counter(
        word
        for text in texts
        for word in brute_force.words(text, tables.stop, join_hyphens=True)
    )
    total = exact_counts.total()
    result = frequencies.approx_frequent_words(spark, tables.folder).collect()
    assert {row.term for row in result} >= {
        word for word, count in exact_counts.items() if count >= 0.0005 * total
    }
    for row in result:
        assert row.n_words == total
        assert exact_counts[row.term] >= 0.0004 * total
        assert abs(row.approx_count - exact_counts[row.term]) <= 0.0001 * total


def test_estimates_handle_archive_without_words(spark, tmp_path):
    folder = archives.write_archive(
        tmp_path, {"train_docs": [(1, "Oslo", None), (2, "Oslo", "42")]}
    )
    assert_rows_equal(frequencies.approx_frequent_words(spark, folder), [])
    assert_rows_equal(
        frequencies.approx_vocabulary_size(spark, folder),
        [(False, "Oslo", 0, 0), (True, None, 0, 0)],
    )


def test_approx_length_quantiles_are_within_tolerance(spark, tables):
    lengths = defaultdict(list)
    for topic, bag, _ in tables.instances:
        lengths[topic].append(bag.total())
    result = frequencies.approx_length_quantiles(spark, tables.folder).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(topic, q) for topic in lengths for q in frequencies.LENGTH_QUANTILES],
    )
    for row in result:
        topic_lengths = lengths[row.topic]
        assert row.n_docs == len(topic_lengths) and row.doc_len in topic_lengths
        assert (
            mean(length < row.doc_len for length in topic_lengths)
            <= row.quantile + 0.005
        )
        assert (
            mean(length <= row.doc_len for length in topic_lengths)
            >= row.quantile - 0.005
        )


def compute_centroid_similarities(vectors, get_cluster):
    sums = defaultdict(Counter)
    for doc_id, vector in vectors.items():
        sums[get_cluster(doc_id)].update(vector)
    centroids = {cluster: brute_force.unit(total) for cluster, total in sums.items()}
    return {
        key: {c: brute_force.dot(vector, centroid) for c, centroid in centroids.items()}
        for key, vector in vectors.items()
    }


def topic_purity(tables, get_group):
    """Return the fraction of single-topic articles labelled with their group's most common topic."""
    groups = defaultdict(Counter)
    for doc_id in tables.train:
        if len(topics := tables.train_topics.get(doc_id, [])) == 1:
            groups[get_group(doc_id)].update(topics)
    return sum(max(group.values()) for group in groups.values()) / sum(
        group.total() for group in groups.values()
    )
