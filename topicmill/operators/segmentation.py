"""Segmentation of concatenated words, such as ``endstart`` from ``end.Start``, into the most likely known words.

A join with the vocabulary finds every known word inside an unknown one, and the Viterbi algorithm
then selects the minimum-cost path. The vocabulary is never collected. Pieces are looked up by
prefix, so the work is linear rather than quadratic in the word's length.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length

from topicmill.operators.joins import lookup_join
from topicmill.session import run_concurrently, get_shuffle_partitions
from topicmill.shipping import RecordBatchIterator, map_batches
from topicmill.sources.scratch import SizedFrame, store

MIN_PIECE_LETTERS = 2
# Length of the prefix used as a join key to find which piece lengths to try.
PREFIX_BYTES = 6
# Fixed-point scale for a piece's cost, ln(total / count). Integer costs keep sums and tie comparisons exact.
COST_SCALE = 1_000_000

SPLITS_SCHEMA = pa.schema(
    [
        ("term", pa.string()),
        ("term_count", pa.int64()),
        ("pieces", pa.list_(pa.string())),
        ("log_prob", pa.float64()),
    ]
)


def _find_piece_occurrences(unknown_words: SizedFrame, pieces: SizedFrame) -> DataFrame:
    """Return ``(word_id, start, length, cost, log_prob)`` for each occurrence of one of the ``pieces`` in a word.

    Offsets are in bytes, since indexing a string by character is O(n).
    """
    piece_prefixes = pieces.frame.selectExpr(
        f"substring(piece, 1, {PREFIX_BYTES}) AS head", "length(piece) AS length"
    )
    prefix_lookup = store(piece_prefixes.distinct())
    probes = (
        unknown_words.frame.repartition(
            get_shuffle_partitions(unknown_words.frame.sparkSession), "word_id"
        )
        .selectExpr("*", "explode(sequence(0, length(spelling) - 1)) AS start")
        .selectExpr(
            "*", f"explode(sequence({MIN_PIECE_LETTERS}, {PREFIX_BYTES})) AS n_bytes"
        )
        .where("start + n_bytes <= length(spelling)")
        .selectExpr(
            "word_id", "start", "substring(spelling, start + 1, n_bytes) AS head"
        )
    )
    candidates = (
        lookup_join(
            lookup_join(probes, prefix_lookup, ["head"]),
            unknown_words.select("word_id", "spelling"),
            ["word_id"],
        )
        .where("start + length <= length(spelling)")
        .selectExpr(
            "word_id",
            "start",
            "length",
            "substring(spelling, start + 1, length) AS piece",
        )
    )
    return lookup_join(candidates, pieces, ["piece"]).drop("piece")


def find_min_cost_split(
    word_bytes: bytes, occurrences: Sequence[dict]
) -> tuple[list[str], float] | None:
    """Return the minimum-cost pieces and their log probability, given occurrences by descending start and length.

    Iterating backwards and trying longer pieces first breaks ties in favour of the longest first piece.
    """
    suffix_costs = {len(word_bytes): 0}
    best_piece_at = {}
    for piece in occurrences:
        start = piece["start"]
        remaining_cost = suffix_costs.get(piece["start"] + piece["length"])
        if remaining_cost is not None and (
            start not in suffix_costs
            or piece["cost"] + remaining_cost < suffix_costs[start]
        ):
            suffix_costs[start], best_piece_at[start] = (
                piece["cost"] + remaining_cost,
                piece,
            )
    pieces, log_prob, start = [], 0.0, 0
    while piece := best_piece_at.get(start):
        pieces.append(word_bytes[start : start + piece["length"]].decode())
        log_prob = log_prob + piece["log_prob"]
        start = start + piece["length"]
    return (pieces, log_prob) if pieces else None


def _split_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
    for batch in batches:
        splits = (
            (word, find_min_cost_split(word["spelling"], word["occurrences"]))
            for word in batch.to_pylist()
        )
        rows = [
            (word["spelling"].decode(), word["term_count"], *split)
            for word, split in splits
            if split
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(SPLITS_SCHEMA.names, row)) for row in rows], SPLITS_SCHEMA
        )


def split_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary ``words`` that split into known words, with their ``pieces`` and ``log_prob``.

    Both tables are ``(term, term_count)``. A piece's probability is its relative frequency in ``vocabulary``.
    Single letters count towards the total but aren't used as pieces, since they could split any word.
    """
    vocabulary, words = run_concurrently(
        vocabulary.sparkSession,
        lambda: store(vocabulary, total="sum(term_count)"),
        lambda: store(words),
    )
    total_sql = f"{vocabulary.totals['total'] or 1}D"
    pieces = vocabulary.frame.where(length("term") >= MIN_PIECE_LETTERS).selectExpr(
        "binary(term) AS piece",
        f"bigint(round({COST_SCALE} * ln({total_sql} / term_count))) AS cost",
        f"ln(term_count / {total_sql}) AS log_prob",
    )
    unmatched = lookup_join(
        words.frame, vocabulary.select("term"), ["term"], "left_anti"
    )
    with_ids = unmatched.selectExpr(
        "monotonically_increasing_id() AS word_id",
        "binary(term) AS spelling",
        "term_count",
    )
    unknown_words, pieces = run_concurrently(
        with_ids.sparkSession, lambda: store(with_ids), lambda: store(pieces)
    )

    occurrences = expr(
        "sort_array(collect_list(struct(start, length, cost, log_prob)), false) AS occurrences"
    )
    lattices = lookup_join(
        _find_piece_occurrences(unknown_words, pieces)
        .groupBy("word_id")
        .agg(occurrences),
        unknown_words,
        ["word_id"],
    )
    return map_batches(
        lattices,
        _split_batches,
        "term string, term_count bigint, pieces array<string>, log_prob double",
    )
