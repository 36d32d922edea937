"""Extract snippets of the original article text for phrase search hits.

Index positions refer to cleaned words, but snippets should keep case, digits and punctuation. Cleaning
never merges words across whitespace, so each word maps to one raw token, and a span of words is rendered
as the tokens that contain it. Hits are found and ranked from the index alone. Only the articles that
need a snippet are tokenised, once each regardless of their number of hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from topicmill.functions.text import clean_words, tokenize
from topicmill.operators.joins import join_distinct, lookup_join
from topicmill.operators.ordering import top_per_group
from topicmill.operators.phrases import PositionIndex, search_phrases
from topicmill.sources.scratch import store

# Number of raw tokens shown on either side of a passage.
CONTEXT_TOKENS = 8


def _word_token_indices(tokens: Column) -> Column:
    """Map each cleaned word of a text to the index of the raw token it comes from."""

    def count_words(token: Column) -> Column:
        return when(token.rlike("[^A-Za-z]"), size(clean_words(token))).otherwise(1)

    return flatten(
        transform(tokens, lambda token, index: array_repeat(index, count_words(token)))
    )


def extract_snippets(
    spans: DataFrame, texts: DataFrame, context: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``left_context``, ``passage`` and ``right_context`` to each of ``spans (doc_id, position, n_words)``.

    Each holds raw tokens from ``texts (doc_id, text)``, joined by single spaces; a context is empty at a
    document boundary. Spans without a matching text are dropped. A span that runs past the end of its text
    raises an error, since its positions must have been indexed from a different text.
    """
    if context < 0:
        raise ValueError("The context can't be negative.")
    stored_spans = store(spans)
    matched_texts = lookup_join(
        texts.select("doc_id", "text"),
        store(stored_spans.frame.select("doc_id").distinct()),
        ["doc_id"],
    )
    tokenized = matched_texts.select("doc_id", tokenize("text").alias("tokens"))
    joined = join_distinct(
        tokenized.withColumn("homes", _word_token_indices(col("tokens"))),
        stored_spans,
        ["doc_id"],
    )

    out_of_range_error = raise_error(
        format_string("Article %s is shorter than the one that was indexed.", "doc_id")
    )
    first, last = (
        coalesce(get("homes", expr(pos)), out_of_range_error)
        for pos in ("position", "position + n_words - 1")
    )

    def join_tokens(start: Column, end: Column) -> Column:
        return array_join(F.slice("tokens", start + 1, end - start), " ")

    return joined.select(
        *spans.columns,
        join_tokens(greatest(first - context, lit(0)), first).alias("left_context"),
        join_tokens(first, last + 1).alias("passage"),
        join_tokens(last + 1, last + 1 + context).alias("right_context"),
    )


def _with_phrase_length(hits: DataFrame, queries: DataFrame) -> DataFrame:
    return lookup_join(
        hits,
        store(queries.select("query_id", size("words").alias("phrase_length"))),
        ["query_id"],
    )


def best_passages(
    index: PositionIndex,
    queries: DataFrame,
    texts: DataFrame,
    k: int,
    context: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return the top ``k`` articles per ``(query_id, words)`` query, with ``hit_rank``, ``n_phrases`` and a snippet.

    Articles are ranked by number of exact phrase matches, then by the shortest and earliest window containing
    the query words, then by id. The snippet shows the first exact match, falling back to the shortest window.
    """
    hits = search_phrases(index, queries).withColumn(
        "n_phrases", size("phrase_positions")
    )
    order = [desc("n_phrases"), "window_length", "window_start", "doc_id"]
    spans = _with_phrase_length(
        top_per_group(hits, ["query_id"], order, k, "hit_rank"), queries
    ).selectExpr(
        "query_id",
        "hit_rank",
        "doc_id",
        "n_phrases",
        "if(n_phrases > 0, phrase_positions[0], window_start) AS position",
        "if(n_phrases > 0, phrase_length, window_length) AS n_words",
    )
    return extract_snippets(spans, texts, context)


def concordance(
    index: PositionIndex,
    queries: DataFrame,
    texts: DataFrame,
    context: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return a snippet for every exact phrase match of ``queries (query_id, words)``, including overlapping matches."""
    hits = _with_phrase_length(search_phrases(index, queries), queries)
    spans = hits.selectExpr(
        "query_id",
        "doc_id",
        "explode(phrase_positions) AS position",
        "phrase_length AS n_words",
    )
    return extract_snippets(spans, texts, context)
