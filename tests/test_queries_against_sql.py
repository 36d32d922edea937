"""Tests that every exact query returns the same rows as its reference SQL."""

import importlib
import importlib.util

import pytest

from tests import archives
from tests.comparison import assert_matches_sql
from tests.plan_checks import assert_scalable
from topicmill.plans.catalog import discover_queries

QUERIES = discover_queries()


def _get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}

MAIN_JOBS = [
    "classify_articles",
    "classify_from_likelihood_tables",
    "evaluate_prediction_file",
    "word_frequency_report",
    "label_pairs_with_unlabelled",
    "tfidf_weights",
]

# Together, these cover every type of lookup join used by the exact queries.
QUERIES_WITH_LOOKUPS = [
    "score_with_saved_model",
    "vocabulary_pruning_sweep",
    "sparse_count_vectors",
    "tfidf_search",
    "label_cooccurrence",
    "unseen_word_rates",
    "stream_new_terms",
    "stream_classify",
    "tfidf_weights",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, checked_writes, name):
    result = QUERIES[name](spark, awkward_dir)
    assert_scalable(result)
    assert_matches_sql(result, REFERENCE_SQL[name], awkward_dir)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_sample_archive(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), REFERENCE_SQL[name], sample_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_matches_sql_when_tables_are_too_large_to_broadcast(
    spark, awkward_dir, tight_memory, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    ["classify_articles", "class_priors", "cross_validation", "dense_count_vectors"],
)
def test_matches_sql_with_empty_training_vocabulary(spark, tmp_path, name):
    tables = archives.make_edge_case_tables()
    tables["train_docs"] = [
        (doc_id, bureau, "the 42") for doc_id, bureau, _ in tables["train_docs"]
    ]
    folder = archives.write_archive(tmp_path, tables)
    assert_matches_sql(QUERIES[name](spark, folder), REFERENCE_SQL[name], folder)


@pytest.mark.parametrize(
    ("seed", "name"),
    list(
        enumerate(
            [
                "daily_retraining_backtest",
                "topic_ranking_auc",
                "prediction_explanations",
                "stream_accuracy",
            ]
        )
    ),
)
def test_matches_sql_with_ties_and_extreme_ids(spark, tmp_path, seed, name):
    folder = archives.write_archive(
        tmp_path, archives.make_low_cardinality_tables(seed)
    )
    assert_matches_sql(QUERIES[name](spark, folder), REFERENCE_SQL[name], folder)


def test_fold_without_words_falls_back_to_priors_from_other_folds(spark, tmp_path):
    tables = {
        "train_docs": [
            (0, None, "42"),
            (1, None, "oil"),
            (2, None, "oil"),
            (3, None, "vote"),
        ],
        "train_labels": [(0, "GCAT"), (1, "MCAT"), (2, "MCAT"), (3, "GCAT")],
    }
    folder = archives.write_archive(tmp_path, tables)
    assert_matches_sql(
        QUERIES["cross_validation"](spark, folder),
        REFERENCE_SQL["cross_validation"],
        folder,
    )
