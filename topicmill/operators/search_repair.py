"""Spelling suggestions for queries that return no results because a term is missing from the index.

The closest spelling is often wrong: in ``oil prise``, ``prize`` and ``price`` have the same edit distance.
Each candidate is therefore searched together with the query's known terms, and candidates that match
articles rank above those that don't. Unknown terms are corrected independently, so the number of
candidate queries grows additively rather than combinatorially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, isnull, monotonically_increasing_id

from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import top_per_group
from topicmill.operators.phrases import PositionIndex, count_matches
from topicmill.operators.spelling import find_spelling_candidates
from topicmill.operators.words import explode_distinct_terms
from topicmill.sources.scratch import SizedFrame, materialize, store


def _build_candidate_queries(
    query_terms: DataFrame, vocabulary: SizedFrame
) -> DataFrame:
    """Build a query (``trial_id``, ``words``) for each spelling ``candidate`` of each query's unknown ``term``."""
    unknown_terms = query_terms.where("term_count IS NULL").select("query_id", "term")
    spellings = find_spelling_candidates(
        unknown_terms.select("term").distinct(), vocabulary.frame
    )
    with_counts = lookup_join(
        spellings.toDF("unknown", "term", "distance"), vocabulary, ["term"]
    )
    candidates = store(
        with_counts.selectExpr(
            "unknown AS term", "term AS candidate", "distance", "term_count"
        )
    )
    known_terms = query_terms.groupBy("query_id").agg(
        expr("collect_list(if(term_count IS NULL, NULL, term)) AS words")
    )
    candidate_queries = lookup_join(
        lookup_join(unknown_terms, candidates, ["term"]),
        store(known_terms),
        ["query_id"],
    )
    candidate_words = expr("sort_array(array_append(words, candidate))")
    return materialize(
        candidate_queries.withColumns(
            {"words": candidate_words, "trial_id": monotonically_increasing_id()}
        )
    )


def suggest_search_words(index: PositionIndex, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, term, suggestion, distance, n_docs)`` for each distinct query term missing from the index.

    ``queries`` is ``(query_id, words)``. ``n_docs`` counts the documents containing the suggestion and all
    the query's known terms. Candidates within two edits are ranked by whether they match any document, then
    by lowest edit distance, most matches, highest document frequency, and finally alphabetically. If there
    is no candidate, ``suggestion`` and ``distance`` are null and ``n_docs`` is 0.
    """
    vocabulary = store(
        index.postings.groupBy("term").agg(count("*").alias("term_count"))
    )
    query_terms = materialize(
        lookup_join(
            explode_distinct_terms(queries.select("query_id", "words")),
            vocabulary,
            ["term"],
            "left",
        )
    )
    candidates = _build_candidate_queries(query_terms, vocabulary)
    match_counts = store(
        count_matches(
            index, candidates.selectExpr("trial_id AS query_id", "words")
        ).toDF("trial_id", "n_docs")
    )
    order_by = [
        isnull("n_docs"),
        "distance",
        desc("n_docs"),
        desc("term_count"),
        "candidate",
    ]
    best_candidates = top_per_group(
        lookup_join(candidates, match_counts, ["trial_id"], "left"),
        ["query_id", "term"],
        order_by,
        1,
        "place",
    )
    return (
        query_terms.where("term_count IS NULL")
        .join(best_candidates, ["query_id", "term"], "left")
        .selectExpr(
            "query_id",
            "term",
            "candidate AS suggestion",
            "distance",
            "coalesce(n_docs, 0) AS n_docs",
        )
    )
