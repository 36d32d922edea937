"""Tests for phrase and proximity search on synthetic texts, checked against a brute-force scan."""

import random
import re

import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal
from topicmill.operators import phrases
from topicmill.operators.words import to_documents
from topicmill.plans import search
from topicmill.sources.tables import frame_from_rows


def brute_force_search(texts, queries):
    documents = {doc_id: brute_force.words(text) for doc_id, text in texts}
    for query_id, query_text in queries:
        phrase = brute_force.words(query_text)
        for doc_id, words in documents.items():
            if phrase and all(word in words for word in phrase):
                positions = [pos for pos, word in enumerate(words) if word in phrase]
                window_starts = [
                    pos for pos in positions if set(phrase) <= set(words[pos:])
                ]
                length, start = min(
                    (max(words.index(word, pos) for word in phrase) - pos + 1, pos)
                    for pos in window_starts
                )
                yield query_id, doc_id, [
                    pos for pos in positions if words[pos : pos + len(phrase)] == phrase
                ], start, length


def run_phrase_search(spark, index, queries):
    return phrases.search_phrases(
        index,
        to_documents(frame_from_rows(spark, queries, "query_id bigint, text string")),
    )


def test_phrase_search_matches_brute_force_on_sample_archive(spark, sample_dir):
    tables = brute_force.InMemoryArchive(sample_dir)
    texts = [(row["doc_id"], row["text"]) for row in tables.rows("train_docs")]
    queries = [
        (row["query_id"], row["query_text"]) for row in tables.rows("search_queries")
    ]
    assert_rows_equal(
        search.phrase_search(spark, sample_dir), brute_force_search(texts, queries)
    )
