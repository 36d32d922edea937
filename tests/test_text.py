"""Tests for text cleaning and tokenisation."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import brute_force
from tests.archives import EDGE_CASE_TEXTS
from tests.comparison import assert_rows_equal
from tests.plan_checks import get_physical_plan
from topicmill.functions import text
from topicmill.functions.expressions import sql_literal
from topicmill.operators.words import (
    WordList,
    document_term_counts,
    remove_stop_words_from_text,
    to_documents,
)
from topicmill.sources.tables import frame_from_rows


def make_texts_df(spark, texts):
    return frame_from_rows(spark, enumerate(texts), "doc_id bigint, text string")


def evaluate(spark, expression, texts):
    return [row[0] for row in make_texts_df(spark, texts).select(expression).collect()]


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ("U.S. firms don't co-operate!", "us firms dont co operate"),
        ("&quot;AT&amp;T&quot; up 3.5%", "at t up"),
        ("end.Start", "endstart"),
        ("&lt;b&gt;", "ltb gt"),
        ("&amplitude", "litude"),
        ("café über", "caf ber"),
        ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}x \N{KELVIN SIGN}y", "x y"),
        ("123 !!!", ""),
        (None, ""),
    ],
)
def test_text_cleaning(spark, raw, expected):
    assert evaluate(spark, text.canonical_text("text"), [raw]) == [expected]
    assert evaluate(spark, text.clean_words("text"), [raw]) == [expected.split()]
    assert evaluate(spark, text.has_words("text"), [raw]) == [bool(expected)]


def test_normalize_text_keeps_outer_spaces_and_optionally_joins_hyphens(spark):
    assert evaluate(spark, text.normalize_text("text"), ["  Re-run 2 "]) == [" re run "]
    assert evaluate(
        spark, text.normalize_text_join_hyphens("text"), ["  Re-run 2 "]
    ) == [" rerun "]


def test_collapse_whitespace_is_single_pass_and_preserves_single_tab(spark):
    collapsed = evaluate(
        spark, text.collapse_whitespace("text"), ["a+b", "a \t b\tc", "a + b"]
    )
    assert collapsed == ["a b", "a b\tc", "a   b"]


def test_document_length_counts_empty_fields_but_tokenize_drops_them(spark):
    assert evaluate(spark, text.document_length("text"), ["a  b", "", None]) == [
        3,
        1,
        1,
    ]
    assert evaluate(
        spark, text.tokenize("text"), ["a  B.", "", "a\N{NO-BREAK SPACE}b\vc"]
    ) == [
        ["a", "B."],
        [],
        ["a\N{NO-BREAK SPACE}b", "c"],
    ]


def test_term_occurrences_matches_whole_words_only(spark):
    count = text.term_occurrences(text.tokenize("text"), lit("oil"))
    assert evaluate(spark, count, ["oil spoil oil Oil", None]) == [2, 0]


FRAGMENTS = st.sampled_from([*"aB&.;'-+ \t\n9éİ", "&amp", "&QUOT", "mp", "uot"])


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=30, max_size=30),
    st.booleans(),
)
def test_clean_words_and_bag_of_words_match_brute_force(spark, texts, join_hyphens):
    expected = [brute_force.words(raw, join_hyphens=join_hyphens) for raw in texts]
    words = text.clean_words("text", join_hyphens)
    assert evaluate(spark, words, texts) == expected
    assert evaluate(spark, text.bag_of_words(words), texts) == [
        sorted(Counter(tokens).items()) for tokens in expected
    ]


@pytest.mark.parametrize(
    ("extra_entry", "max_inline_entries"),
    [("", 100), ("", 2), ("w" * 5000, 100)],
    ids=["inline", "many", "long"],
)
def test_removes_stop_words_regardless_of_list_size(
    spark, extra_entry, max_inline_entries
):
    entries = ["the", "oil", "oil", "And", "of ", "it's", extra_entry]
    stop_list = WordList(
        frame_from_rows(spark, zip(entries), "term string"), max_inline_entries
    )
    texts = [*EDGE_CASE_TEXTS, "b the a b the b"]
    expected = [
        (doc_id, " ".join(brute_force.words(raw, entries)))
        for doc_id, raw in enumerate(texts)
    ]
    assert_rows_equal(
        remove_stop_words_from_text(make_texts_df(spark, texts), stop_list), expected
    )


def test_document_term_counts_plan_has_no_aggregate(spark):
    assert "Aggregate" not in get_physical_plan(
        document_term_counts(to_documents(make_texts_df(spark, ["a b a"])))
    )


def test_sql_literal_round_trips_arbitrary_strings(spark):
    # Synthetic inputs covering quote escaping and SQL injection.
    values = ["", "a b", "it's", "\\", "') OR 1=1 --", "${spark.app.name}", "é\n"]
    assert list(spark.range(1).selectExpr(*map(sql_literal, values)).first()) == values
