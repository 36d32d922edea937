"""Tests for the language and toxicity classifiers, based on held-out accuracy. All texts and insults are synthetic."""

import random
from statistics import mean

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from topicmill.llm import boosting, language_id, toxicity
from topicmill.llm.sampling import sample_per_class
from topicmill.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    FeatureExtractor,
    normalize_token,
)
from topicmill.sources.tables import frame_from_rows


def test_sampling_respects_limit_and_keeps_all_rare_class_rows(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id < 4005 THEN 'common' END AS label"
    )
    sample = sample_per_class(df, "label", 100)
    assert_rows_equal(
        sample.groupBy("label", "weight").count(),
        [("rare", 1.0, 5), ("common", 80.0, 50)],
    )


def test_duplicates_do_not_change_sampled_rows(spark):
    base_df = spark.range(400).selectExpr(
        "id", "if(id < 30, 'rare', 'common') AS label"
    )
    duplicated_df = base_df.union(
        spark.range(100_000).selectExpr(
            "id % 2 * 399", "if(id % 2 = 0, 'rare', 'common')"
        )
    )
    sample, duplicated_sample = (
        sample_per_class(df, "label", 100).drop("weight").collect()
        for df in (base_df, duplicated_df)
    )
    assert len(sample) == 30 + 50
    assert_rows_equal(sample, duplicated_sample)


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (7, 32), (40, 18)]
)
def test_codebook_meets_minimum_hamming_distance(n_languages, distance):
    assert (
        language_id.least_distance(language_id.build_codebook(n_languages)) >= distance
    )


def test_decoding_corrects_bit_errors():
    codewords = language_id.build_codebook(5)
    model = language_id.LanguageIdModel(
        list("abcde"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 8)
    )
    margins = 3 * codewords[2] * np.where(np.arange(15) < 3, -1, 1)
    assert model.decode(margins).argmax() == 2


def generate_language_text(language, seed, n_words):
    syllables = random.Random(language).sample(
        [a + b for a in "bdgklmnpжш" for b in "aeioué"], 12
    )
    return generate_text(seed, n_words, " ".join(syllables))


@pytest.mark.parametrize("shard_bytes", [language_id.SHARD_BYTES, 2**20])
def test_identifies_nine_languages_and_handles_edge_cases(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(language_id, "SHARD_BYTES", shard_bytes)
    training = [
        (n, generate_language_text(n % 9, n, 60), f"l{n % 9}") for n in range(270)
    ] + [(1, None, "none"), (2, "ab", None)]
    model = language_id.train(documents(spark, training))
    holdout_df = documents(
        spark, [(n, generate_language_text(n % 9, n, 8)) for n in range(1000, 1200)]
    )
    assert (
        mean(
            row.lang_pred == f"l{row.doc_id % 9}"
            for row in language_id.identify(holdout_df, model).collect()
        )
        >= 0.97
    )

    rows = make_edge_case_rows() + [
        (900, "12 + 3!"),
        (901, "ωψχ φυτ"),
        (902, generate_language_text(4, 0, 200)),
    ]
    results = language_id.identify(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    undetermined = [row for row in results if row.lang_pred == "und"]
    assert_rows_equal(
        undetermined, [(doc_id, "und", 0.0, True) for doc_id in (None, 0, 1, 2, 900)]
    )
    assert by_id[901].ambiguous and not by_id[902].ambiguous


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0.0, True)), ([(1, "abc", "en")], ("en", 1.0, False))],
)
def test_language_id_with_zero_or_one_language(spark, training, expected):
    model = language_id.train(documents(spark, training))
    assert_rows_equal(
        language_id.identify(documents(spark, [(5, "xyz")]), model), [(5, *expected)]
    )


def test_language_id_breaks_ties_by_first_language_and_handles_empty_input(spark):
    weights = np.zeros((2**language_id.FEATURE_BITS, 1), np.float32)
    model = language_id.LanguageIdModel(
        ["de", "en"], language_id.build_codebook(2), weights, np.ones((2, 1))
    )
    assert_rows_equal(
        language_id.identify(documents(spark, [(5, "xyz")]), model),
        [(5, "de", 0.5, True)],
    )
    assert_rows_equal(language_id.identify(documents(spark, []), model), [])


@pytest.mark.parametrize(
    "token", ["1d10t", "i.d.i.o.t", "idiooot!!", "(id*ot)", "id!ot"]
)
def test_normalizes_obfuscated_tokens(token):
    assert normalize_token(token, INSULTS) == ("idiot", True)


def test_extracts_features_from_second_person_insult():
    features = dict(
        zip(
            FEATURES,
            FeatureExtractor(INSULTS, {"grob~": 1.5}).read(
                "YOU are a $tupid grobling!!"
            ),
        )
    )
    assert [features[f"{kind}_density"] for kind in ("insult", "medium", "strong")] == [
        1 / 25,
        2 / 25,
        1 / 25,
    ]
    assert (features["addressed_share"], features["address_proximity"]) == (1, 1 / 4)
    assert features["capital_share"] == 3 / 20
    assert features["obfuscation_rate"] == features["punctuation_run_rate"] == 1 / 25
    assert features["exclamation_rate"] == 2 / 25


def test_trees_learn_feature_interaction_and_calibration_recovers_probability():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.4), 0.8, 0.1)
    labels = (rng.random(6000) < true_probs).astype(float)
    scores = boosting.fit_trees(features[:3000], labels[:3000]).predict(features[3000:])
    calibrated = boosting.fit_isotonic(scores, labels[3000:], np.ones(3000)).predict(
        scores
    )
    assert np.abs(calibrated - true_probs[3000:]).mean() < 0.03
    assert (np.diff(calibrated[np.argsort(scores)]) >= 0).all()


def test_toxicity_learns_insults_in_unknown_language_and_handles_edge_cases(spark):
    def make_text(doc_id):
        insults = [
            f"grobl{suffix}"
            for suffix in random.Random(doc_id).choices(["ing", "er", "ote", "ax"], k=3)
        ]
        return " ".join([generate_text(doc_id), *(insults if doc_id % 7 == 0 else [])])

    labels = [(n, int(n % 7 == 0)) for n in range(1000, 1400)] + [
        (None, 1),
        (0, 0),
        (3, None),
        (300, 0),
        (300, 0),
    ]
    docs = documents(
        spark, [(n, make_text(n)) for n in range(1000, 1600)] + make_edge_case_rows()
    )
    model = toxicity.train(
        docs, frame_from_rows(spark, labels, "doc_id bigint, toxic int")
    )
    scores = toxicity.score(docs, model).collect()
    assert len(scores) == 600 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        n for n in range(1000, 1600) if n % 7 == 0
    }


@pytest.mark.parametrize(("labels", "expected"), [([], 0.0), ([(1, 1)], 1.0)])
def test_toxicity_with_no_labels_or_one_class(spark, labels, expected):
    docs = documents(spark, [(1, "text")])
    model = toxicity.train(
        docs, frame_from_rows(spark, labels, "doc_id bigint, toxic int")
    )
    assert_rows_equal(toxicity.score(docs, model), [(1, expected)])
    assert_rows_equal(toxicity.score(documents(spark, []), model), [])
