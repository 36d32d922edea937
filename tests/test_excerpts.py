"""Tests for search snippet extraction on synthetic texts. The reference tokenizes successive prefixes of each text."""

import random

import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal
from topicmill.operators import excerpts
from topicmill.operators.words import to_documents
from topicmill.sources.tables import frame_from_rows

TEXT_FRAGMENTS = [
    "oil",
    "Oil",
    "price",
    "U.S.",
    "us",
    "&quot;",
    "&AMP",
    "café",
    "1997",
    "-",
    ",",
    "'",
    "\t",
    "\xa0",
    *" " * 6,
]


def table(spark, texts):
    return frame_from_rows(spark, texts, "doc_id bigint, text string")


def asked(spark, queries):
    return to_documents(frame_from_rows(spark, queries, "query_id bigint, text string"))


def reference_excerpt(text, position, n_words, context):
    tokens = [token.decode() for token in text.encode().split()]
    cumulative_counts = [
        len(brute_force.words(" ".join(tokens[: end + 1])))
        for end in range(len(tokens))
    ]
    first, last = (
        sum(count <= index for count in cumulative_counts)
        for index in (position, position + n_words - 1)
    )
    parts = (
        tokens[max(first - context, 0) : first],
        tokens[first : last + 1],
        tokens[last + 1 :][:context],
    )
    return map(" ".join, parts)


def test_extracts_all_snippets_when_every_word_matches(spark):
    spans = spark.range(200_000).selectExpr(
        "1L AS doc_id", "int(id) AS position", "1 AS n_words"
    )
    snippets = excerpts.extract_snippets(
        spans, table(spark, [(1, "Oil! " * 200_000)]), context=1
    )
    expected = [
        ("", "Oil!", "Oil!", 1),
        ("Oil!", "Oil!", "Oil!", 199_998),
        ("Oil!", "Oil!", "", 1),
    ]
    assert_rows_equal(
        snippets.groupBy("left_context", "passage", "right_context").count(), expected
    )


def test_out_of_range_span_raises(spark):
    spans = frame_from_rows(
        spark, [(1, 1, 2)], "doc_id bigint, position int, n_words int"
    )
    with pytest.raises(Exception, match="Article 1 is shorter"):
        excerpts.extract_snippets(spans, table(spark, [(1, "oil price")])).collect()
