"""Find all known words within edit distance 2 of an unknown word, without a cross join.

Words are joined on keys that any two words within that distance are guaranteed to share. The
resulting candidate pairs are then filtered by Levenshtein distance.

Short words are keyed by their deletion neighbourhood: all variants with up to two letters deleted
(Bocek et al., 2007). Its size is quadratic in the word length, so long words are split into blocks
instead. Two edits affect at most two blocks, so each key omits one pair of blocks. In both schemes,
words that share a key match in nearly all letters, so a common stem alone yields no candidate pair.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    levenshtein,
    monotonically_increasing_id,
)

from topicmill.operators.joins import lookup_join, bloom_prefilter
from topicmill.session import (
    get_broadcast_threshold,
    run_concurrently,
    get_shuffle_partitions,
)
from topicmill.sources.scratch import SizedFrame, materialize, store

MAX_EDITS = 2
# Unknown words up to this length use deletion keys; longer ones use block keys.
MAX_SHORT_WORD_LENGTH = 20
N_BLOCKS = 10

# All length changes that the edits can cause in the two omitted blocks.
_BLOCK_LENGTH_DELTAS = [
    pair
    for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]


def _deletion_keys(words: DataFrame) -> DataFrame:
    """Return a hashed join key for each variant of a word with up to two letters deleted.

    Deleting past the end of the word is a no-op, which produces the variants with fewer deletions.
    """
    single_deletions = (
        "transform(sequence(1, length(term) + 1), at -> overlay(term, '', at, 1))"
    )
    second_positions = "sequence(least(before + 1, length(rest) + 1), length(rest) + 1)"
    variant_hashes = f"transform({single_deletions}, (rest, before) -> transform({second_positions}, at -> xxhash64(overlay(rest, '', at, 1))))"
    return words.selectExpr(
        "word_id", f"explode(array_distinct(flatten({variant_hashes}))) AS key"
    )


def _block_keys(words: DataFrame, length_deltas: list[tuple[int, int]]) -> DataFrame:
    """Return a hashed join key for each word, pair of omitted blocks and entry of ``length_deltas``.

    Each key matches that of a known word of length ``n`` whose two omitted blocks changed length by those deltas.
    """
    cases = ", ".join(
        f"struct{(*block_pair, *deltas)}"
        for block_pair in combinations(range(N_BLOCKS), 2)
        for deltas in length_deltas
    )

    def block_range_sql(start_block: str, end_block: str, offset: str) -> str:
        start, stop = (
            f"({boundary}) * n DIV {N_BLOCKS}" for boundary in (start_block, end_block)
        )
        return f"substring(term, int({start} + {offset} + 1), int({stop} - {start}))"

    segments = [
        block_range_sql("0", "i", "0"),
        block_range_sql("i + 1", "j", "grown_i"),
        block_range_sql("j + 1", str(N_BLOCKS), "grown_i + grown_j"),
    ]
    return (
        words.selectExpr(
            "*",
            "bigint(length(term)) AS n",
            f"inline(array({cases})) AS (i, j, grown_i, grown_j)",
        )
        .withColumn("n", expr("n - grown_i - grown_j"))
        .selectExpr("word_id", f"xxhash64(n, i, j, {', '.join(segments)}) AS key")
    )


def _assign_word_ids(words: DataFrame) -> SizedFrame:
    """Add a surrogate ``word_id`` and materialize the result, so that long words aren't copied for each join key."""
    return store(words.withColumn("word_id", monotonically_increasing_id()))


def _keys(
    words: SizedFrame, length_margin: int, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return ``(word_id, key)``. Words within ``length_margin`` of the short/long threshold get both key types."""
    # The input is small but fans out heavily, so set the partition count instead of letting Spark size it by bytes.
    repartitioned = words.frame.repartition(
        get_shuffle_partitions(words.frame.sparkSession), "word_id"
    )
    short_words = repartitioned.where(
        length("term") <= MAX_SHORT_WORD_LENGTH + length_margin
    )
    long_words = repartitioned.where(
        length("term") > MAX_SHORT_WORD_LENGTH - length_margin
    )
    return _deletion_keys(short_words).union(_block_keys(long_words, length_deltas))


def generate_candidate_pairs(
    unknown_words: SizedFrame, known_words: SizedFrame
) -> DataFrame:
    """Return one ``(unknown_id, known_id)`` row per join key that two words share.

    Both inputs are ``(word_id, term)``. Skewed keys are split.
    """
    unknown_keys = store(
        _keys(unknown_words, 0, _BLOCK_LENGTH_DELTAS).toDF("unknown_id", "key")
    )
    known_keys = _keys(known_words, MAX_EDITS, [(0, 0)]).toDF("known_id", "key")
    if unknown_keys.n_bytes > get_broadcast_threshold(known_keys.sparkSession):
        known_keys = materialize(bloom_prefilter(known_keys, unknown_keys, ["key"]))
    return lookup_join(known_keys, unknown_keys, ["key"]).drop("key")


def _find_pairs_within_edit_distance(
    unknown_words: SizedFrame, known_words: SizedFrame
) -> DataFrame:
    candidates = known_words.select("term", "term_count", known_id="word_id")
    pairs = lookup_join(
        generate_candidate_pairs(unknown_words, known_words).distinct(),
        candidates,
        ["known_id"],
    )
    pairs = pairs.withColumnsRenamed(
        {"term": "candidate", "term_count": "candidate_count"}
    )
    with_terms = lookup_join(
        pairs, unknown_words.select("term", unknown_id="word_id"), ["unknown_id"]
    )
    with_distance = with_terms.withColumn(
        "distance", levenshtein("term", "candidate", MAX_EDITS)
    )
    return with_distance.where("distance >= 0").select(
        "unknown_id", "term", "candidate", "candidate_count", "distance"
    )


def find_spelling_candidates(words: DataFrame, known_words: DataFrame) -> DataFrame:
    """Return ``(term, candidate, distance)`` for each ``term`` and each known word within edit distance 2.

    ``known_words`` is ``(term, term_count)``. An edit is a single-letter insertion, deletion or
    substitution, so a transposition counts as two.
    """
    return _find_pairs_within_edit_distance(
        _assign_word_ids(words), _assign_word_ids(known_words)
    ).select("term", "candidate", "distance")


def suggest_spellings(words: DataFrame, known_words: DataFrame) -> DataFrame:
    """Return each word not in ``known_words``, with ``n_candidates`` within two edits and the best as ``suggestion``.

    Both inputs are ``(term, term_count)``. Candidates are ranked by lowest ``distance``, then highest
    count, then alphabetically. ``suggestion`` and ``distance`` are null if there are no candidates.
    """
    known_words, words = run_concurrently(
        known_words.sparkSession,
        lambda: _assign_word_ids(known_words),
        lambda: store(words),
    )
    unknown_words = _assign_word_ids(
        lookup_join(words.frame, known_words.select("term"), ["term"], "left_anti")
    )
    best_candidate = expr("min(struct(distance, -candidate_count, candidate)) AS best")
    by_word = _find_pairs_within_edit_distance(unknown_words, known_words).groupBy(
        col("unknown_id").alias("word_id")
    )
    suggestions = by_word.agg(count("*").alias("n"), best_candidate)
    return unknown_words.frame.join(suggestions, "word_id", "left").selectExpr(
        "term",
        "term_count",
        "coalesce(n, 0) AS n_candidates",
        "best.candidate AS suggestion",
        "best.distance",
    )
