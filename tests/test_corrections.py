"""Tests for context-aware spelling correction of out-of-vocabulary words, using synthetic texts and typos."""

import random
import string

from tests.comparison import assert_matches_sql, assert_rows_equal
from topicmill.operators.corrections import apply_corrections, propose_corrections
from topicmill.operators.words import to_documents
from topicmill.plans import search, search_sql
from topicmill.sources.tables import frame_from_rows


def documents(spark, texts):
    return to_documents(
        frame_from_rows(spark, enumerate(texts), "doc_id bigint, text string")
    )


def test_context_disambiguates_candidates_under_tight_memory(spark, tight_memory):
    sentences = [
        "the oil exporters met",
        "a wheat importers strike",
        "year end",
        "start today",
    ]
    reference_df = documents(spark, sentences * 40)
    texts = [
        "Oil emporters met",
        "wheat emporters",
        "emporters",
        "year end.Start today",
        "zebra zz",
        "",
        None,
    ]
    corrections = {
        row[:2]: row
        for row in propose_corrections(documents(spark, texts), reference_df).collect()
    }
    assert {key: row[2:5] for key, row in corrections.items()} == {
        (0, 1): ("emporters", "exporters", 1),
        (1, 1): ("emporters", "importers", 1),
        (2, 0): ("emporters", "exporters", 1),
        (3, 1): ("endstart", "end start", 1),
        (4, 0): ("zebra", "zebra", 0),
    }
    assert (
        corrections[0, 1].confidence
        > corrections[1, 1].confidence
        > 0.9
        > 0.5
        >= corrections[2, 0].confidence
    )


def test_corrects_injected_typos_and_preserves_new_words(spark):
    rng = random.Random(5)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    synthetic_words = list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(2500)
        )
    )
    vocabulary = synthetic_words[:2000]
    new_words = synthetic_words[2000:]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    reference_docs = [rng.choices(vocabulary, weights, k=100) for _ in range(200)]
    known_words = {word for doc in reference_docs for word in doc}
    texts = []
    expected = []
    for i in range(450):
        left, word, next_word, right = rng.choice(reference_docs)[i % 90 :][:4]
        edit_index = rng.randrange(len(word))
        mistyped = (
            word[:edit_index]
            + rng.choice(string.ascii_lowercase)
            + word[edit_index + rng.randint(0, 1) :]
        )
        cases = [
            (mistyped, word),
            (word + next_word, f"{word} {next_word}"),
            (new_words[i // 3],) * 2,
        ]
        if (case := cases[i % 3])[0] not in known_words:
            texts.append(f"{left} {case[0]} {right}")
            expected.append((i % 3, case[1]))

    corrections = propose_corrections(
        documents(spark, texts), documents(spark, map(" ".join, reference_docs))
    ).collect()
    assert sorted(row[:2] for row in corrections) == [
        (doc_id, 1) for doc_id in range(len(texts))
    ]
    for case_type in range(3):
        right = [
            row.correction == expected[row.doc_id][1]
            for row in corrections
            if expected[row.doc_id][0] == case_type
        ]
        assert sum(right) >= 0.9 * len(right) > 100


def test_known_word_with_common_suffix_is_not_treated_as_typo(spark):
    reference_df = documents(
        spark, ["price prices vote votes bond bonds exporter"] * 20
    )
    corrections_df = propose_corrections(
        documents(spark, ["exporters exporterq"]), reference_df
    )
    assert_rows_equal(
        corrections_df.select("term", "correction"),
        [("exporters", "exporters"), ("exporterq", "exporter")],
    )


def test_empty_reference_corpus_keeps_words_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, ["oil"])
    empty_df = documents(spark, [])
    assert_rows_equal(
        propose_corrections(docs_df, empty_df), [(0, 0, "oil", "oil", 0, 1.0)]
    )
    assert_rows_equal(propose_corrections(empty_df, docs_df), [])


def test_corrections_are_applied_only_at_given_positions(spark):
    docs_df = documents(spark, ["xx b xx cd xx", "xx", "xx", None])
    rows = [(0, 4, "e"), (0, 0, "a"), (0, 3, "c d"), (1, 0, "only")]
    corrections_df = frame_from_rows(
        spark, rows, "doc_id bigint, position int, correction string"
    )
    expected = [
        (0, ["a", "b", "xx", "c", "d", "e"]),
        (1, ["only"]),
        (2, ["xx"]),
        (3, []),
    ]
    assert_rows_equal(apply_corrections(docs_df, corrections_df), expected)


def test_matches_sql_on_sample_archive(spark, sample_dir):
    assert_matches_sql(
        search.contextual_corrections(spark, sample_dir),
        search_sql.CONTEXTUAL_CORRECTIONS,
        sample_dir,
    )


def test_reference_corpus_is_not_shuffled_at_token_level(
    spark, tight_memory, written_plans
):
    reference_df = documents(spark, ["the oil exporters met"] * 3)
    docs_df = documents(
        spark, [f"{letter}a emporters {letter}b" for letter in string.ascii_lowercase]
    )
    assert {
        row.correction for row in propose_corrections(docs_df, reference_df).collect()
    } == {"exporters"}
    bigram_count_plans = [
        plan for plan in written_plans if "n_both" in plan and "Generate inline" in plan
    ]
    assert bigram_count_plans and not any(
        "SortMergeJoin" in plan for plan in bigram_count_plans
    )
