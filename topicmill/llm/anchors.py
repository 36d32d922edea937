"""Hamming-distance similarity join of 64-bit fingerprints using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code, so every value lies within the covering radius of
one, its home anchor. Each fingerprint is replicated to every anchor within that radius plus the
distance threshold. By the triangle inequality this includes the home anchor of every neighbour,
where the two are compared. Rows at their home anchor (``resident``) form the build side of the join,
and the replicas form the probe side.

A single code over all 64 bits would need about ten thousand replicas of each fingerprint. But if two
fingerprints are within 3 bits, one of their halves differs in at most 1. So each half is covered
separately, with half the threshold, by the Hamming code of length 31 and radius 1. This gives 2^27
anchors and a replication factor of about 31, with no false negatives.

With tens of billions of fingerprints, every anchor receives thousands. Blocking avoids comparing all
pairs: two fingerprints within 3 bits must match on one of four interleaved bit masks, and only pairs
that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from topicmill.functions.expressions import sql_list
from topicmill.llm.batches import lengths_to_offsets, spans
from topicmill.operators.joins import lookup_join
from topicmill.shipping import RecordBatchIterator, map_batches
from topicmill.sources.scratch import SizedFrame, store

PARITY_BITS = 5
CODE_LENGTH = 2**PARITY_BITS - 1
COVERING_RADIUS = 1
# Beyond this distance each fingerprint would need more than ten thousand replicas.
MAX_DISTANCE = 7

# Skewed anchors are split into tiles of about this many build and probe rows, which are spread across tasks.
TILE_RESIDENTS = 1024
TILE_VISITORS = 8192
# Skew detection only counts halves shared by more than this many fingerprints. At a distance of 3,
# the remaining halves contribute at most 1,024 build rows and 16,000 probe rows per anchor.
COMMON_HALF = 32
COMPARISONS_AT_ONCE = 2**20
# 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges ``(high, low)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` is a materialised table of distinct values in the column ``fingerprint``. Each task
    reduces its pairs to star graphs, so a dense cluster doesn't emit all of its pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")
    radius = COVERING_RADIUS + max_distance // 2
    mask = 2**CODE_LENGTH - 1
    halves_sql = f"array(fingerprint & {mask}, shiftright(fingerprint, 32) & {mask} | {mask + 1})"
    halves_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode({halves_sql}) AS half"
    )
    build_df = explode_anchors(halves_df, COVERING_RADIUS).select(
        "anchor", "fingerprint", lit(True).alias("resident")
    )
    probe_df = explode_anchors(halves_df, radius).select(
        "anchor", "fingerprint", lit(False).alias("resident")
    )
    tiled_df = _assign_tiles(
        build_df.union(probe_df), _find_skewed_anchors(halves_df, radius)
    )
    partitioned_df = tiled_df.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile"
    )
    return map_batches(
        partitioned_df,
        partial(_compare_tiles, max_distance=max_distance),
        "high bigint, low bigint",
    )


def explode_anchors(halves_df: DataFrame, radius: int) -> DataFrame:
    """Replicate each row for every ``anchor`` within ``radius`` bits of its ``half``.

    Flipping a set of bits gives a codeword if and only if the flip mask has the same syndrome as the word.
    In a Hamming code, the syndrome is the XOR of the positions of the set bits.
    """
    positions = range(1, CODE_LENGTH + 1)
    flips_by_syndrome: list[list[int]] = [[] for _ in range(CODE_LENGTH + 1)]
    for weight in range(radius + 1):
        for flip_positions in combinations(positions, weight):
            flips_by_syndrome[reduce(xor, flip_positions, 0)].append(
                sum(1 << (position - 1) for position in flip_positions)
            )
    parity_masks = (
        sum(1 << (position - 1) for position in positions if position >> bit & 1)
        for bit in range(PARITY_BITS)
    )
    syndrome_sql = " + ".join(
        f"bit_count(half & {mask}) % 2 * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )
    lookup_sql = ", ".join(
        f"array({sql_list(flip_masks)})" for flip_masks in flips_by_syndrome
    )
    flips_df = halves_df.withColumn(
        "flip", expr(f"explode(array({lookup_sql})[{syndrome_sql}])")
    )
    return flips_df.withColumn("anchor", expr("half ^ flip"))


def _find_skewed_anchors(halves_df: DataFrame, radius: int) -> SizedFrame:
    """Return the anchors that need more than one tile, with the dimensions of their tile grid."""
    frequent_df = (
        halves_df.groupBy("half")
        .agg(count("*").alias("n"))
        .where(col("n") > COMMON_HALF)
    )
    n_rows = expr(
        f"sum(IF(bit_count(flip) <= {COVERING_RADIUS}, n, 0)) DIV {TILE_RESIDENTS} + 1 AS n_rows"
    )
    n_columns = expr(f"sum(n) DIV {TILE_VISITORS} + 1 AS n_columns")
    return store(
        explode_anchors(frequent_df, radius)
        .groupBy("anchor")
        .agg(n_rows, n_columns)
        .where("n_rows * n_columns > 1")
    )


def _assign_tiles(replicas_df: DataFrame, skewed_anchors: SizedFrame) -> DataFrame:
    """Replicate each build row across one grid row and each probe row down one column, so every pair shares one tile."""
    row_sql = "pmod(xxhash64(fingerprint), n_rows)"
    column_sql = "pmod(xxhash64(fingerprint), n_columns)"
    tiles_sql = f"""CASE WHEN n_rows IS NULL THEN array(0L)
        WHEN resident THEN sequence({row_sql} * n_columns, ({row_sql} + 1) * n_columns - 1)
        ELSE sequence({column_sql}, n_rows * n_columns - 1, n_columns) END"""
    with_grid_df = lookup_join(replicas_df, skewed_anchors, ["anchor"], "left")
    return with_grid_df.selectExpr(
        "anchor", f"explode({tiles_sql}) AS tile", "fingerprint", "resident"
    )


def _compare_tiles(
    batches: RecordBatchIterator, max_distance: int
) -> RecordBatchIterator:
    for anchor, tile, fingerprint, is_build in _iter_complete_tiles(batches):
        group_id = np.cumsum(
            (np.diff(anchor, prepend=-1) != 0) | (np.diff(tile, prepend=-1) != 0)
        )
        edges = np.zeros((2, 0), np.int64)
        for pairs in candidate_pairs(
            group_id, fingerprint, is_build.astype(bool), max_distance
        ):
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            edges = _reduce_to_star_edges(
                np.hstack([edges, pairs[:, is_match & (pairs[0] < pairs[1])]])
            )
        if edges.size:
            yield pa.record_batch(list(edges), ["high", "low"])


def _iter_complete_tiles(batches: RecordBatchIterator) -> Iterator[np.ndarray]:
    """Rebatch the sorted input so that no tile is split, yielding matrices with one row per input column."""
    buffer = np.zeros((4, 0), np.int64)
    for batch in batches:
        columns = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        buffer = np.hstack([buffer, columns])
        last_tile_start = (buffer[:2] == buffer[:2, -1:]).all(axis=0).argmax()
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def candidate_pairs(
    tile: np.ndarray, fingerprint: np.ndarray, is_build: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the build/probe fingerprint pairs that share a tile and match on one of ``max_distance + 1`` bit masks.

    The tile and the masked bits are hashed into one join key. A collision only adds an extra comparison.
    """
    is_probe = ~is_build & np.isin(tile, tile[is_build])
    for first_bit in range(max_distance + 1):
        mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        join_key = tile.astype(np.uint64) * HASH_MULTIPLIER ^ (
            fingerprint.view(np.uint64) & mask
        )
        build_idx, probe_idx = (
            np.flatnonzero(side)[join_key[side].argsort()]
            for side in (is_build, is_probe)
        )
        start, end = (
            np.searchsorted(join_key[probe_idx], join_key[build_idx], side)
            for side in ("left", "right")
        )
        yield from _pairs(
            fingerprint[build_idx], fingerprint[probe_idx], start, end - start
        )


def _pairs(
    build_values: np.ndarray,
    probe_values: np.ndarray,
    first: np.ndarray,
    counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Pair each build value with the ``counts`` probe values starting at index ``first``, in bounded chunks."""
    offsets = lengths_to_offsets(counts)
    for start, stop in spans(offsets, COMPARISONS_AT_ONCE):
        build_idx = np.repeat(np.arange(start, stop), counts[start:stop])
        probe_idx = (
            np.arange(offsets[start], offsets[stop])
            - offsets[build_idx]
            + first[build_idx]
        )
        yield np.stack([build_values[build_idx], probe_values[probe_idx]])


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, as two rows: the non-root nodes and their component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
