"""Phrase and proximity search over a positional inverted index.

The index has one posting per term and document, bucketed by a hash of the term. A batch of
queries reads only the buckets of its terms, and each query takes its candidate documents from its
rarest term, so a common term such as ``the`` costs no more in a thousand queries than in one. As long
as the candidates are small enough to broadcast, the postings of the other terms aren't shuffled.

An index grows by appending segments. Each adds documents and can delete documents from earlier segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    col,
    count,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from topicmill.functions.expressions import sql_list
from topicmill.functions.text import word_positions
from topicmill.operators.joins import join_distinct, lookup_join
from topicmill.operators.words import MAX_INLINE_ENTRY_BYTES, explode_distinct_terms
from topicmill.sources.scratch import SizedFrame, store

POSTINGS_SCHEMA = "term string, doc_id bigint, positions array<int>, bucket int"

# Maximum number of query terms pushed down as a Parquet filter, which skips the pages of all other terms.
MAX_PUSHDOWN_TERMS = 1000


def _term_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("term"), n_buckets).cast("int").alias("bucket")


def positional_postings(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Build :data:`POSTINGS_SCHEMA` rows from ``(doc_id, words)``, grouping positions per row to avoid a shuffle."""
    postings = docs.select("doc_id", inline_outer(word_positions("words"))).where(
        "term IS NOT NULL"
    )
    return postings.select("term", "doc_id", "positions", _term_bucket(n_buckets))


class Segment(NamedTuple):
    """:data:`POSTINGS_SCHEMA` rows, plus ``withdrawn``: a tombstone for each ``doc_id`` deleted from earlier segments."""

    postings: DataFrame
    withdrawn: DataFrame


def merge_segments(segments: Sequence[Segment]) -> Segment:
    """Merge consecutive segments, given oldest first. Filters on the merged postings still push down to every scan."""
    if len(segments) == 1:
        return segments[0]

    def union_with_segment_id(tables: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (table.withColumn("segment", lit(n)) for n, table in enumerate(tables)),
        )

    postings, tombstones = map(union_with_segment_id, zip(*segments))
    latest_tombstones = tombstones.groupBy(col("doc_id").alias("withdrawn_id")).agg(
        F.max("segment").alias("withdrawn_in")
    )
    live_postings = postings.join(
        latest_tombstones,
        expr("doc_id = withdrawn_id AND segment < withdrawn_in"),
        "left_anti",
    )
    return Segment(
        live_postings.drop("segment"),
        latest_tombstones.selectExpr("withdrawn_id AS doc_id"),
    )


@dataclass(frozen=True)
class PositionIndex:
    """Stored :data:`POSTINGS_SCHEMA` rows, partitioned by bucket and sorted by term within each file."""

    postings: DataFrame
    n_buckets: int

    def postings_of(self, terms: SizedFrame) -> DataFrame:
        """Return the postings of the distinct ``terms``, pruning all other buckets."""
        buckets = sorted(
            row.bucket
            for row in terms.frame.select(_term_bucket(self.n_buckets))
            .distinct()
            .collect()
        )
        if not buckets:
            return self.postings.where("false")
        pruned = self.postings.where(f"bucket IN ({sql_list(buckets)})")
        if (
            terms.n_rows <= MAX_PUSHDOWN_TERMS
            and terms.n_bytes <= MAX_PUSHDOWN_TERMS * MAX_INLINE_ENTRY_BYTES
        ):
            return pruned.where(
                f"term IN ({sql_list(sorted(row.term for row in terms.frame.collect()))})"
            )
        return lookup_join(pruned, terms, ["term"], "left_semi")


class _Matches(NamedTuple):
    """Deduplicated ``searches``, their query IDs (``askers``), and their terms' ``postings`` in candidate documents."""

    searches: SizedFrame
    askers: SizedFrame
    postings: DataFrame


def search_phrases(index: PositionIndex, queries: DataFrame) -> DataFrame:
    """Return one row per query in ``queries (query_id, words)`` and document that contains all its words.

    ``phrase_positions`` lists the start positions of exact phrase matches, including overlapping ones.
    ``window_start`` and ``window_length`` give the shortest window containing every distinct word, the
    earliest in a tie. Empty queries match nothing, and duplicate queries are evaluated once.
    """
    matches = _match_queries(index, queries)
    full_matches = (
        matches.postings.groupBy("search_id", "doc_id", "n_terms")
        .agg(expr("map_from_entries(collect_list(struct(term, positions))) AS places"))
        .where("size(places) = n_terms")
    )
    hits = lookup_join(full_matches, matches.searches, ["search_id"]).select(
        "search_id",
        "doc_id",
        _phrase_positions().alias("phrase_positions"),
        inline(array(_shortest_window())),
    )
    return lookup_join(hits, matches.askers, ["search_id"]).select(
        "query_id", *hits.columns[1:]
    )


def count_matches(index: PositionIndex, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, n_docs)`` for each query that :func:`search_phrases` would match, without reading positions."""
    matches = _match_queries(index, queries)
    full_matches = (
        matches.postings.groupBy("search_id", "doc_id", "n_terms")
        .count()
        .where("count = n_terms")
    )
    doc_counts = full_matches.groupBy("search_id").agg(count("*").alias("n_docs"))
    return lookup_join(doc_counts, matches.askers, ["search_id"]).select(
        "query_id", "n_docs"
    )


def _match_queries(index: PositionIndex, queries: DataFrame) -> _Matches:
    non_empty_queries = store(queries.select("query_id", "words")).where(
        "size(words) > 0"
    )
    searches = store(
        non_empty_queries.frame.groupBy("words").agg(
            F.min("query_id").alias("search_id")
        )
    )
    postings = index.postings_of(
        store(explode_distinct_terms(searches.frame).select("term").distinct())
    )
    candidates = lookup_join(
        postings.select("term", "doc_id"),
        _find_rarest_terms(searches, postings),
        ["term"],
    )
    required_terms = store(
        candidates.selectExpr(
            "search_id", "doc_id", "size(terms) AS n_terms", "explode(terms) AS term"
        )
    )
    query_mapping = store(
        lookup_join(non_empty_queries.frame, searches, ["words"]).drop("words")
    )
    return _Matches(
        searches,
        query_mapping,
        join_distinct(postings, required_terms, ["term", "doc_id"]),
    )


def _find_rarest_terms(searches: SizedFrame, postings: DataFrame) -> SizedFrame:
    """Return each ``search_id`` with its distinct ``terms`` and the ``term`` with the lowest document frequency."""
    doc_freqs = store(postings.groupBy("term").agg(count("*").alias("doc_freq")))
    search_terms = explode_distinct_terms(
        searches.frame.withColumn("terms", array_distinct("words"))
    )
    rarest_term = expr("min(struct(coalesce(doc_freq, 0), term)).term AS term")
    return store(
        lookup_join(search_terms, doc_freqs, ["term"], "left")
        .groupBy("search_id", "terms")
        .agg(rarest_term)
    )


def _phrase_positions() -> Column:
    """Find phrase starts by intersecting each word's positions (``places``), less its offset in ``words``."""
    starts_sql = "transform(words, (word, offset) -> transform(places[word], position -> position - offset))"
    return expr(
        f"aggregate({starts_sql}, places[words[0]], (agreed, own) -> array_intersect(agreed, own))"
    )


def _shortest_window() -> Column:
    """Find the shortest window in one pass over ``places``, from the least recently seen word to each position."""
    occurrences_sql = "transform(map_values(places), (own, word) -> transform(own, position -> struct(position, word)))"
    initial_last_seen = expr("transform(map_keys(places), term -> -1)")

    def make_window(length: Column, start: Column) -> Column:
        return struct(length.alias("window_length"), start.alias("window_start"))

    def update_state(state: Column, occurrence: Column) -> Column:
        end = occurrence["position"]
        is_current_word = occurrence["word"].eqNullSafe
        last_seen = transform(
            state["last_seen"],
            lambda pos, word_idx: when(is_current_word(word_idx), end).otherwise(pos),
        )
        start = array_min(last_seen)
        best = least(
            state["best"], when(start >= 0, make_window(end - start + 1, start))
        )
        return struct(last_seen.alias("last_seen"), best.alias("best"))

    null_window = lit(None).cast("struct<window_length: int, window_start: int>")
    return aggregate(
        expr(f"sort_array(flatten({occurrences_sql}))"),
        struct(initial_last_seen.alias("last_seen"), null_window.alias("best")),
        update_state,
        lambda state: struct(
            *(
                state["best"][name].alias(name)
                for name in ("window_start", "window_length")
            )
        ),
    )
