"""Tests for the Naive Bayes classifier and word statistics, using cases small enough to compute by hand.

The first corpus is example 13.1 of Manning, Raghavan and Schütze, Introduction to Information Retrieval.
"""

from collections import Counter
from math import log

import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal
from topicmill.functions.labels import training_topics
from topicmill.functions.scores import confidence
from topicmill.functions.text import tokenize
from topicmill.jobs.tables import (
    classify_with_likelihood_tables,
    write_likelihood_tables,
)
from topicmill.operators import bayes, counts, linear
from topicmill.operators.labels import attach_labels
from topicmill.sources.tables import corpus_from_rows, frame_from_rows

TRAIN_ROWS = [
    (1, "Chinese Beijing Chinese", "c"),
    (2, "Chinese Chinese Shanghai", "c"),
    (3, "Chinese Macao", "c"),
    (4, "Tokyo Japan Chinese", "j"),
]
TEST_ROWS = [(5, "Chinese Chinese Chinese Tokyo Japan"), (6, "India Japan"), (7, "")]
EXPECTED_SCORES = [
    (5, "c", log(3 / 4 * (6 / 14) ** 3 * (1 / 14) ** 2)),
    (5, "j", log(1 / 4 * (2 / 9) ** 5)),
    (6, "c", log(3 / 4 * (1 / 14) ** 2)),
    (6, "j", log(1 / 4 * (1 / 9) * (2 / 9))),
    (7, "c", log(3 / 4)),
    (7, "j", log(1 / 4)),
]


def documents(spark, records):
    return corpus_from_rows(spark, records).select(
        "doc_id", "label", tokenize("text").alias("words")
    )


def score_records(spark, model, records):
    return bayes.score_documents(
        documents(spark, records).drop("label"), model
    ).selectExpr("doc_id", "inline(scores)")


@pytest.fixture(scope="module")
def model(spark):
    return bayes.fit(documents(spark, TRAIN_ROWS))


def test_class_totals_and_priors(model):
    priors_df = bayes.class_priors(model).select(
        "label", "n_docs", "n_tokens", "prior", "n_instances", "vocab_size"
    )
    assert_rows_equal(priors_df, [("c", 3, 8, 0.75, 4, 6), ("j", 1, 3, 0.25, 4, 6)])


def test_likelihoods_cover_vocabulary_and_sum_to_one(model):
    likelihoods_df = bayes.term_likelihoods(model)
    assert_rows_equal(
        likelihoods_df.where("term = 'Tokyo'"),
        [("c", "Tokyo", 0, 1 / 14), ("j", "Tokyo", 1, 2 / 9)],
    )
    assert_rows_equal(
        likelihoods_df.groupBy("label").sum("prob"), [("c", 1.0), ("j", 1.0)]
    )


def test_scores_include_repeated_and_unseen_words(spark, model):
    assert_rows_equal(score_records(spark, model, TEST_ROWS), EXPECTED_SCORES)


def test_classifies_in_memory_records_with_saved_likelihood_tables(spark, tmp_path):
    write_likelihood_tables(spark, [*TRAIN_ROWS, (9, "has no label")], str(tmp_path))
    assert_rows_equal(
        classify_with_likelihood_tables(spark, TEST_ROWS, str(tmp_path)),
        [EXPECTED_SCORES[0], EXPECTED_SCORES[3], EXPECTED_SCORES[4]],
    )


def test_confidence_is_finite_for_long_text(spark, model):
    scored_df = bayes.score_documents(
        documents(spark, [(1, "Chinese " * 20_000), (2, "")]), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", confidence("scores")), [(1, 1.0), (2, 0.75)]
    )


def test_vocabulary_and_ranks(spark):
    docs_df = documents(spark, TRAIN_ROWS)
    sorted_terms = ["Beijing", "Chinese", "Japan", "Macao", "Shanghai", "Tokyo"]
    assert_rows_equal(counts.count_instances(docs_df), [(4,)])
    assert_rows_equal(counts.vocabulary_size(docs_df), [(6,)])
    assert_rows_equal(counts.vocabulary_index(docs_df), zip(sorted_terms, range(6)))
    top_words_df = counts.rank_words(counts.word_counts(docs_df), k=3)
    assert_rows_equal(
        top_words_df, [("Chinese", 6, 1), ("Beijing", 1, 2), ("Japan", 1, 3)]
    )


def fit_multi_label_model(spark, rows):
    df = frame_from_rows(spark, rows, "doc_id bigint, text string, label_line string")
    labels_df = df.select("doc_id", training_topics("label_line").alias("labels"))
    return bayes.fit(attach_labels(df.select("doc_id", "text"), labels_df))


def test_each_topic_is_a_full_instance_and_short_words_count_only_in_training(spark):
    rows = [
        (0, "Oil prices rise", "C15,CCAT,MCAT"),
        (1, "EU vote", "GCAT"),
        (2, "ignored text", "E11"),
        (3, "123", "CCAT"),
    ]
    assert_rows_equal(
        score_records(spark, fit_multi_label_model(spark, rows), [(9, "eu oil")]),
        [(9, "ccat", log(1 / 8)), (9, "mcat", log(1 / 16)), (9, "gcat", log(1 / 28))],
    )


def test_ties_are_broken_by_smallest_label(spark):
    tied_model = fit_multi_label_model(spark, [(0, "Oil prices rise", "MCAT,CCAT")])
    predictions_df = bayes.predict(
        documents(spark, [(1, "oil"), (2, None)]).drop("label"), tied_model
    )
    assert_rows_equal(predictions_df, [(1, "ccat"), (2, "ccat")])


@pytest.mark.parametrize("max_inline_classes", [linear.MAX_INLINE_CLASSES, 30])
def test_scores_when_classes_exceed_block_width_or_inline_limit(
    spark, monkeypatch, max_inline_classes
):
    monkeypatch.setattr(linear, "MAX_INLINE_CLASSES", max_inline_classes)
    train_rows = [
        (n, f"shared word{n} word{n // 2} word{n}", f"class{n:02d}")
        for n in range(2 * linear.BLOCK_WIDTH + 5)
    ]
    test_rows = [(1, "word3 shared word50 other"), (2, "word52"), (3, "")]
    reference = brute_force.NaiveBayes(
        (label, Counter(text.split()), 1) for _, text, label in train_rows
    )
    expected = [
        (doc_id, label, reference.score(Counter(text.split()), label))
        for doc_id, text in test_rows
        for label in reference.docs
    ]
    assert_rows_equal(
        score_records(spark, bayes.fit(documents(spark, train_rows)), test_rows),
        expected,
    )


def test_class_labels_raises_above_inline_class_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        linear.class_labels(spark.range(linear.MAX_INLINE_CLASSES + 1).toDF("label"))


def test_single_row_aggregation_raises_above_class_limit(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_CLASSES", 2)

    def collect_class_ids(n_classes):
        return (
            spark.range(1)
            .select(
                linear.aggregate_classes_to_literal(
                    spark.range(n_classes), "collect_list(id)"
                )
            )
            .first()[0]
        )

    assert sorted(collect_class_ids(2)) == [0, 1]
    with pytest.raises(Exception, match="too many classes"):
        collect_class_ids(3)
