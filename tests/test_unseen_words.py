"""Tests for spelling suggestions and word segmentation against brute-force search, using synthetic words."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from topicmill.operators import segmentation, spelling
from topicmill.plans import search, search_sql
from topicmill.sources.scratch import store
from topicmill.sources.tables import frame_from_rows


def counted(spark, counts):
    return frame_from_rows(
        spark, Counter(counts).items(), "term string, term_count bigint"
    )


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng, word, n_edits):
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(word), rng.randrange(len(word) + 1), rng.randrange(len(word) + 1)]
        )
        word = word[:pos] + rng.choice(["", *"abc"]) + word[pos + rng.randint(0, 1) :]
    return word


def test_spelling_candidates_match_brute_force_across_word_lengths(spark, tight_memory):
    rng = random.Random(2)
    stems = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 8), *range(17, 26), 33, 47]
    ]
    vocab, words = (
        {add_typos(rng, stem, rng.randint(0, max_edits)) for stem in stems * 14} - {""}
        for max_edits in (1, 3)
    )
    candidate_pairs = [
        (word, candidate)
        for word, candidate in product(words, vocab)
        if abs(len(word) - len(candidate)) <= 2
    ]
    expected = [
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := edit_distance(*pair)) <= 2
    ]
    assert (
        sum(len(word) > spelling.MAX_SHORT_WORD_LENGTH for word, _, _ in expected) > 200
    )
    assert_rows_equal(
        spelling.find_spelling_candidates(counted(spark, words), counted(spark, vocab)),
        expected,
    )


def test_suggestions_rank_by_edit_distance_then_frequency_then_alphabetically(spark):
    long_word = "".join(random.Random(0).choices("abcdef", k=30_000))
    vocab = {"price": 1, "prize": 9, "pride": 9, "rice": 50, "of": 3, long_word: 1}
    words = {
        "price": 4,
        "pricey": 1,
        "prime": 2,
        "oil": 1,
        "pirce": 1,
        "zebra": 5,
        f"x{long_word[:-1]}": 1,
    }
    expected = [
        ("pricey", 1, 4, "price", 1),
        ("prime", 2, 4, "pride", 1),
        ("oil", 1, 1, "of", 2),
        ("pirce", 1, 2, "rice", 2),
        ("zebra", 5, 0, None, None),
        (f"x{long_word[:-1]}", 1, 1, long_word, 2),
    ]
    assert_rows_equal(
        spelling.suggest_spellings(counted(spark, words), counted(spark, vocab)),
        expected,
    )


def test_long_words_with_common_prefix_generate_few_candidate_pairs(spark):
    rng = random.Random(3)
    words = [
        (word_id, "httpwwwexampleorgnews" + "".join(rng.choices("abcdefghij", k=12)))
        for word_id in range(600)
    ]
    join_inputs = (
        store(frame_from_rows(spark, words[offset::2], "word_id bigint, term string"))
        for offset in (0, 1)
    )
    assert spelling.generate_candidate_pairs(*join_inputs).count() < len(words)


def all_splits(word, vocab):
    if not word:
        yield []
    for segment in vocab:
        if word.startswith(segment):
            yield from (
                [segment, *rest] for rest in all_splits(word[len(segment) :], vocab)
            )


def test_split_words_matches_brute_force(spark, tight_memory):
    rng = random.Random(4)
    vocab = {
        "".join(rng.choices("ab", k=rng.randint(1, 9))): rng.choice([1, 2, 4])
        for _ in range(45)
    }
    words = Counter(
        "".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(300)
    )
    total, expected = sum(vocab.values()), []

    def sort_key(split):
        return sum(
            round(1e6 * math.log(total / vocab[segment])) for segment in split
        ), [-len(segment) for segment in split]

    for word in words.keys() - vocab.keys():
        if best_split := min(
            all_splits(word, [term for term in vocab if len(term) > 1]),
            key=sort_key,
            default=None,
        ):
            expected.append(
                (
                    word,
                    words[word],
                    best_split,
                    sum(math.log(vocab[segment] / total) for segment in best_split),
                )
            )
    assert 100 < len(expected) < len(words)
    assert_rows_equal(
        segmentation.split_words(counted(spark, words), counted(spark, vocab)), expected
    )


def test_split_words_handles_ties_single_letters_and_long_words(spark):
    vocab = {"end": 2, "start": 2, "ends": 2, "tart": 2, "a": 1, "q" * 3000: 1}
    words = ["endstart", "aend", "end", "start" * 20_000, "end" + "q" * 3000]
    expected = [
        ("endstart", 1, ["ends", "tart"], 2 * math.log(0.2)),
        ("start" * 20_000, 1, ["start"] * 20_000, 20_000 * math.log(0.2)),
        ("end" + "q" * 3000, 1, ["end", "q" * 3000], math.log(0.02)),
    ]
    assert_rows_equal(
        segmentation.split_words(counted(spark, words), counted(spark, vocab)), expected
    )


def test_empty_vocabulary_yields_no_suggestions_or_splits(spark):
    words_df = counted(spark, ["oil"])
    empty_vocab_df = counted(spark, [])
    assert_rows_equal(
        spelling.suggest_spellings(words_df, empty_vocab_df),
        [("oil", 1, 0, None, None)],
    )
    assert_rows_equal(segmentation.split_words(words_df, empty_vocab_df), [])


@pytest.mark.parametrize("name", ["spelling_variants", "split_joined_words"])
def test_query_matches_reference_sql_on_sample_archive(spark, sample_dir, name):
    assert_matches_sql(
        getattr(search, name)(spark, sample_dir),
        getattr(search_sql, name.upper()),
        sample_dir,
    )
