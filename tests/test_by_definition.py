"""Tests for exact queries against results computed by hand or in pure Python, independently of their SQL."""

import math
from math import log
from statistics import correlation, linear_regression

import pytest

from tests import archives, brute_force
from tests.archives import TINY_ARCHIVE_TABLES, at
from tests.brute_force import NaiveBayes
from tests.comparison import assert_rows_equal
from topicmill.plans.catalog import discover_queries

QUERIES = discover_queries()

# In the tiny archive, mcat has one instance (oil x3, price) and gcat has two (vote x2; court). The
# vocabulary size is therefore 4, the smoothed denominators are 8 and 7, and every IDF is ln 3. Test articles
# 1 to 4 are predicted as mcat, gcat, mcat, gcat; the first two are correct and the last has no topic.
OIL_ODDS = log((4 / 8) / (1 / 7))
VOTE_ODDS = log((3 / 7) / (1 / 8))
IDF = log(3)
EXTRA_TABLES = {
    "saved_predictions": [(1, "mcat"), (2, "mcat"), (3, "ecat"), (4, "gcat")],
    "search_queries": [(1, "Oil, price and oil"), (2, "the")],
    "article_feed": [
        (1, 1, None, at(days=0), at(days=0), "oil oil"),
        (2, 2, None, at(days=0), at(days=0), "vote gusher"),
        (3, 3, None, at(days=1), at(days=1), "oil"),
    ],
    "label_feed": [
        (n, n, at(days=2), at(days=2), line)
        for n, line in [(1, "MCAT"), (2, "GCAT"), (3, "MCAT")]
    ],
}


def jensen_shannon(*prob_pairs):
    return sum(
        prob * math.log2(2 * prob / (p + q)) / 2
        for p, q in prob_pairs
        for prob in (p, q)
        if prob
    )


def make_test_article_rows(oil_values, vote_values):
    return [
        (doc_id, *(oil_values if doc_id % 2 else vote_values)) for doc_id in range(1, 5)
    ]


FIRST_DAY_DRIFT = jensen_shannon((2 / 4, 3 / 7), (1 / 4, 2 / 7), (1 / 4, 0), (0, 2 / 7))
HAND_COMPUTED_RESULTS = {
    "confusion_matrix": [
        ("mcat", "mcat", 1, 0),
        ("gcat", "gcat", 1, 0),
        ("ecat", "mcat", 1, 1),
    ],
    "topic_precision_recall": [
        ("mcat", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("gcat", 1, 1, 1, 1.0, 1.0, 1.0),
        ("ecat", 1, 0, 0, None, 0.0, 0.0),
    ],
    "compare_with_saved_predictions": [(1, 1, 1, 0, 0.0)],
    "topic_ranking_auc": [("mcat", 1, 2, 0.75), ("gcat", 1, 2, 1.0)],
    # The odds of the predicted class are 7:4 for "oil" and 48:7 for "vote".
    "confidence_calibration": [(6, 2, 1, 0.5, 7 / 11), (8, 1, 1, 1.0, 48 / 55)],
    "automation_tradeoff": [
        (0.0, 3, 2, 1.0, 2 / 3),
        (1.0, 1, 1, 1 / 3, 1.0),
        *((margin, 0, 0, 0.0, None) for margin in (2.0, 5.0, 10.0, 20.0, 50.0)),
    ],
    "preprocessing_ablation": [
        (stop_list, min_length, vocab_size, 3, 2, 2 / 3)
        for stop_list, vocab_size in [("none", 5), ("standard", 4), ("merged", 4)]
        for min_length in (1, 3)
    ],
    "stop_list_tuning": [(0, [], 3, 2), (1, ["oil", "vote", "court", "price"], 0, 0)],
    "dense_count_vectors": [
        (1, "mcat", [3, 0, 0, 1]),
        (2, "gcat", [0, 2, 0, 0]),
        (3, "gcat", [0, 0, 1, 0]),
    ],
    "document_term_counts": [
        (1, "oil", 3, 4),
        (1, "price", 1, 4),
        (2, "vote", 2, 2),
        (3, "court", 1, 1),
    ],
    "vocabulary_growth": [
        (2, 4, 2),
        (3, 6, 3),
        *((percent, 7, 4) for percent in range(4, 101)),
    ],
    "lookup_class_counts": [
        *make_test_article_rows(
            ("mcat", "oil", 1, 3, 4 / 8), ("mcat", "vote", 1, 0, 1 / 8)
        ),
        *make_test_article_rows(
            ("gcat", "oil", 1, 0, 1 / 7), ("gcat", "vote", 1, 2, 3 / 7)
        ),
    ],
    "topic_keywords": [
        ("mcat", 1, "oil", 3, OIL_ODDS),
        ("mcat", 2, "price", 1, log((2 / 8) / (1 / 7))),
        ("gcat", 1, "vote", 2, VOTE_ODDS),
        ("gcat", 2, "court", 1, log((2 / 7) / (1 / 8))),
    ],
    "chi_square_terms": [
        ("mcat", 1, "oil", 1, 3.0),
        ("mcat", 2, "price", 1, 3.0),
        ("gcat", 1, "court", 1, 0.75),
        ("gcat", 2, "vote", 1, 0.75),
    ],
    "prediction_explanations": make_test_article_rows(
        (1, "mcat", "gcat", "oil", OIL_ODDS), (1, "gcat", "mcat", "vote", VOTE_ODDS)
    ),
    "unseen_word_rates": [(None, 4, 4, 0, 0, 0.0)],
    "document_keywords": make_test_article_rows((1, "oil", IDF), (1, "vote", IDF)),
    "tfidf_search": [(1, 1, 1, IDF)],
    "sparse_count_vectors": make_test_article_rows(([1], [1], 1, 0), ([3], [1], 1, 0)),
    # A held-out article's words are out of vocabulary, so the topic with fewer tokens is predicted.
    "cross_validation": [
        (0, 0, 0, None),
        (1, 1, 0, 0.0),
        (2, 1, 1, 1.0),
        (3, 1, 1, 1.0),
        (4, 0, 0, None),
    ],
    # At the largest alpha, the likelihood of "oil" no longer outweighs the gcat prior.
    "smoothing_sweep": [
        *((alpha, 3, 2, 2 / 3) for alpha in (0.01, 0.1, 0.5, 1.0, 2.0)),
        (10.0, 3, 1, 1 / 3),
    ],
    "vocabulary_pruning_sweep": [
        (1, 4, 3, 2, 2 / 3),
        (2, 2, 3, 2, 2 / 3),
        *((n, 0, 0, 0, None) for n in (5, 20, 100)),
    ],
    "learning_curve": [
        (1, 0, 0, 0, None),
        *((percent, 3, 3, 2, 2 / 3) for percent in (10, 50, 100)),
    ],
    "daily_retraining_backtest": [(at(days=1).date(), 2, 1, 1, 1.0)],
    "feed_drift_report": [
        (at(days=0).date(), 2, 4, FIRST_DAY_DRIFT, ["gusher", "oil"]),
        (at(days=1).date(), 1, 1, jensen_shannon((1, 3 / 7), (0, 4 / 7)), ["oil"]),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return archives.write_archive(
        tmp_path_factory.mktemp("tiny"), TINY_ARCHIVE_TABLES | EXTRA_TABLES
    )


@pytest.mark.parametrize("name", HAND_COMPUTED_RESULTS)
def test_matches_expected_rows_on_tiny_archive(spark, tiny_dir, name):
    assert_rows_equal(QUERIES[name](spark, tiny_dir), HAND_COMPUTED_RESULTS[name])


# The training tokens are "oil" and "price" (six times each), "the" (five times), and either "coop" or "co" and "op"
# (once). Of the 17 bigrams, six are "oil price" and five are "price the", but "the" is a stop word.
DIRTY_TABLES = {
    "train_docs": [
        (1, None, "Oil price, the " * 5),
        (2, None, "OIL-price co-op"),
        (3, None, "42"),
        (4, None, None),
    ],
    "train_labels": [(1, "MCAT,M1,MCAT"), (2, " MCAT,M1,,XCAT"), (3, "M1"), (9, None)],
    "test_docs": [
        (1, "Oslo", "a"),
        (2, "Oslo", "b"),
        (3, "oslo", "c"),
        (4, None, "d"),
        (5, "Rome", "e"),
    ],
    "test_labels": [(1, "MCAT,GCAT"), (2, "GCAT"), (3, "g1"), (4, "ECAT"), (5, "ECAT")],
    "saved_predictions": [
        (1, "gcat"),
        (2, "GCAT"),
        (3, "gcat"),
        (4, None),
        (6, "ecat"),
    ],
    "stop_words": [("the",), ("the",), ("Oil",), ("absent",), ("",)],
    "watch_terms": [("oil",), ("oil",), ("the",), ("Price",), ("pri",), ("oil price",)],
}
# Log ranks and log word counts with hyphens stripped, which turns the second article into "oilprice coop".
RANKS = [log(rank) for rank in range(1, 6)]
COUNTS = [log(count) for count in (5, 5, 5, 1, 1)]
DIRTY_TABLE_RESULTS = {
    "word_collocations": [("oil", "price", 6, 2, log(6 * 17 / (6 * 6)) / log(17 / 6))],
    "zipf_law_fit": [
        (17, 5, 2, *linear_regression(RANKS, COUNTS), correlation(RANKS, COUNTS) ** 2)
    ],
    "stop_list_audit": [
        ("the", 2, True, 5, 1),
        ("Oil", 1, False, 0, 0),
        ("absent", 1, True, 0, 0),
        ("", 1, False, 0, 0),
    ],
    "label_cooccurrence": [
        ("M1", "MCAT", 1, 3, 1, 1 / 3),
        (" MCAT", "M1", 1, 1, 3, 1 / 3),
        (" MCAT", "XCAT", 1, 1, 1, 1.0),
        ("M1", "XCAT", 1, 3, 1, 1 / 3),
    ],
    "input_alignment_audit": [
        ("train", 1, "repeated_topic"),
        ("train", 2, "unknown_topic"),
        ("train", 3, "no_words"),
        ("train", 3, "no_topic"),
        ("train", 4, "no_words"),
        ("train", 4, "missing_label"),
        ("train", 9, "orphan_label"),
        ("train", 9, "no_topic"),
        ("test", 3, "no_topic"),
    ],
    "accuracy_by_bureau": [
        ("Oslo", 1, 1, 0, 0.5),
        ("oslo", 0, 0, 1, None),
        (None, 0, 1, 0, 0.0),
    ],
    "watch_term_occurrences": [(1, "oil", 5), (1, "the", 5), (2, "oil", 1)],
    "document_term_frequencies": [
        (1, 10, [("oil", 0.5), ("price", 0.5)]),
        (2, 4, [("co", 0.25), ("oil", 0.25), ("op", 0.25), ("price", 0.25)]),
        (3, 0, []),
        (4, 0, []),
    ],
}


@pytest.mark.parametrize("name", DIRTY_TABLE_RESULTS)
def test_matches_expected_rows_on_dirty_tables(spark, tmp_path, name):
    assert_rows_equal(
        QUERIES[name](spark, archives.write_archive(tmp_path, DIRTY_TABLES)),
        DIRTY_TABLE_RESULTS[name],
    )


EMPTY_VOCABULARY_RESULTS = {
    "score_with_saved_model": [
        (1, "gcat", log(1 / 3)),
        (1, "mcat", log(2 / 3)),
        (2, "gcat", None),
        (2, "mcat", None),
    ],
}


@pytest.mark.parametrize("name", EMPTY_VOCABULARY_RESULTS)
def test_empty_vocabulary_returns_priors_for_articles_without_tokens(
    spark, tmp_path, name
):
    tables = {
        "train_docs": [(1, None, "42"), (2, None, None), (3, None, "")],
        "train_labels": [(1, "M1,MCAT"), (2, "M1,MCAT"), (3, "G1,GCAT")],
        "test_docs": [(1, None, "7"), (2, None, "oil")],
    }
    assert_rows_equal(
        QUERIES[name](spark, archives.write_archive(tmp_path, tables)),
        EMPTY_VOCABULARY_RESULTS[name],
    )


def get_training_instances(archive, doc_ids):
    return [
        (topic, archive.train[doc_id], 1)
        for doc_id in doc_ids
        for topic in archive.train_topics.get(doc_id, [])
    ]


def test_doubtful_labels_match_leave_one_out_retraining(spark, awkward_dir):
    archive = brute_force.InMemoryArchive(awkward_dir)
    expected = []
    for doc_id, term_counts in archive.train.items():
        topics = sorted(set(archive.train_topics.get(doc_id, [])))
        prediction, confidence = NaiveBayes(
            get_training_instances(archive, archive.train.keys() - {doc_id})
        ).predict(term_counts)
        if topics and prediction not in topics and confidence >= 0.99:
            expected.append((doc_id, topics, prediction, confidence))
    assert expected
    assert_rows_equal(QUERIES["doubtful_labels"](spark, awkward_dir), expected)


def test_active_learning_matches_python_reference(spark, awkward_dir, checked_writes):
    archive = brute_force.InMemoryArchive(awkward_dir)
    selected_ids = set()
    expected = []
    model = NaiveBayes([])

    def compute_margin(doc_id):
        scores = sorted(
            model.score(archive.train[doc_id], label) for label in model.docs
        )
        return round(scores[-1] - scores[-2], 6) if len(scores) > 1 else 0

    for round_number in range(1, 6):
        ranked_ids = sorted(
            archive.train.keys() - selected_ids,
            key=lambda doc_id: (compute_margin(doc_id), doc_id),
        )
        selected_ids.update(ranked_ids[: math.ceil(len(archive.train) / 20)])
        model = NaiveBayes(get_training_instances(archive, selected_ids))
        n_correct = sum(
            model.predict(archive.test[doc_id])[0] in true_labels
            for doc_id, true_labels in archive.truth.items()
        )
        expected.append(
            (round_number, model.docs.total(), len(archive.truth), n_correct)
        )
    assert_rows_equal(QUERIES["active_learning_rounds"](spark, awkward_dir), expected)
