"""Tests for the quality rules, their quantile sketches and their per-group thresholds."""

import random
import string

import numpy as np
from pyspark.sql.functions import array_join, col, expr

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from topicmill.llm import quality, quantile_sketch
from topicmill.sources.tables import frame_from_rows


def test_count_text_returns_expected_counts():
    counts = dict(
        zip(
            quality.COUNTS, quality.count_text("a b c #É\n \na b c #É\n \nx y".encode())
        )
    )
    repetition_counts = {"n_dup_lines": 1, "n_repeat_words": 8, "n_lines": 3}
    assert counts == {
        "n_words": 9,
        "word_chars": 13,
        "n_symbols": 2,
        "n_capitals": 2,
        **repetition_counts,
    }


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), [0.0] * 500)
    values_df = frame_from_rows(
        spark,
        [(n % 7, value) for n, value in enumerate(values)],
        "part int, value double",
    )
    sketches_df = quantile_sketch.sketch(values_df, ["part"], col("value")).withColumn(
        "corpus", expr("part < 7")
    )
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches_df, ["corpus"]), ["corpus"], probabilities
    ).first()
    assert estimates.n == len(values)
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert abs(estimates[name] - exact) <= 0.01 * exact + 0.0001


def make_symbol_heavy_text(seed):
    return generate_text(seed).replace(" ", " | ")


def test_applies_thresholds_per_group(spark, tight_memory):
    rows = [(n, generate_text(n), "en", "news") for n in range(200)]
    rows += [(n, make_symbol_heavy_text(n), "en", None) for n in range(200, 260)]
    rows += [
        (n, generate_text(n, syllables="schaft keit ungen lich"), None, "news")
        for n in range(300, 360)
    ]
    # Deliberately corrupted synthetic texts. The last two are in groups too small to get their own thresholds.
    rows += [
        (1000, make_symbol_heavy_text(0), "en", "news"),
        (1001, generate_text(0).upper(), "en", "news"),
        (1002, generate_text(0, syllables="schaft keit ungen lich"), "en", "news"),
        (1003, generate_text(0), None, "news"),
        (
            1004,
            generate_text(0).replace("\n", "\nHome\n").replace(".", ".\nTop"),
            "en",
            "news",
        ),
        (1005, make_symbol_heavy_text(0), "en", "blog"),
        (1006, generate_text(0).upper(), "fr", "blog"),
    ]
    evaluated_df = quality.evaluate_quality(documents(spark, rows))
    rejected_df = evaluated_df.where("NOT kept").select(
        "doc_id", array_join("broken_rules", ",")
    )
    # With pipe separators, any word that occurs twice counts as a repeated passage. These make up
    # 19% of the text, while the other news documents have none.
    symbol_heavy_reasons = "word_length,symbols,repeated_words"
    reasons = [
        symbol_heavy_reasons,
        "capitals",
        "word_length",
        "word_length",
        "repeated_lines",
        "symbols",
        "capitals",
    ]
    assert_rows_equal(rejected_df, enumerate(reasons, start=1000))


def make_text_with_word_length(seed, length_tenths):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=(length_tenths + n % 10) // 10))
        for n in range(60)
    )


def test_thresholds_scale_with_spread_for_sources_with_equal_medians(spark):
    lengths = {"uniform": [49, 50, 51] * 20, "varied": [45, 50, 55] * 20}
    rows = [
        (n, make_text_with_word_length(n, length_tenths), "en", source)
        for source in lengths
        for n, length_tenths in enumerate(lengths[source])
    ]
    rows += [
        (n, make_text_with_word_length(1, 50), "en", "varied") for n in range(100, 400)
    ]
    rows += [
        (1000, make_text_with_word_length(0, 75), "en", "uniform"),
        (1001, make_text_with_word_length(0, 75), "en", "varied"),
    ]
    assert_rows_equal(
        quality.evaluate_quality(documents(spark, rows))
        .where("NOT kept")
        .select("doc_id"),
        [(1000,)],
    )


def make_repetitive_text(seed, percent):
    """Return a synthetic 100-word text in which `percent` percent of the words belong to a repeated passage."""
    words = generate_text(seed, 100 - percent // 2).split()
    return " ".join(words + words[: percent // 2])


def test_repeated_words_threshold_adapts_to_each_group_distribution_tail(spark):
    percents_by_source = {
        "plain": [0] * 60 + [44],
        "stray phrase": [0] * 60 + [10],
        "some quotes": [0] * 55 + [10] * 5 + [36],
        "refrains": [0] * 55 + [20] * 5 + [36],
        "some junk": [0] * 55 + [48] * 5,
    }
    rows = [
        (percent, make_repetitive_text(seed, percent), "en", source)
        for source in percents_by_source
        for seed, percent in enumerate(percents_by_source[source])
    ]
    rejected_keys = {("plain", 44), ("some quotes", 36), ("some junk", 48)}
    filtered_df = quality.drop_low_quality(documents(spark, rows)).select(
        "source", "doc_id"
    )
    assert_rows_equal(
        filtered_df,
        [
            (source, doc_id)
            for doc_id, _, _, source in rows
            if (source, doc_id) not in rejected_keys
        ],
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
    ]
    docs = documents(
        spark, [*valid_rows, (1, "short"), (None, None), (2, "again and " * 40)]
    )
    assert_rows_equal(
        quality.drop_low_quality(docs), with_conflicting_columns(valid_rows)
    )
