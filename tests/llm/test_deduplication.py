"""Tests for exact and near deduplication against brute-force Python grouping and pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import length

from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm import anchors, exact_dedup, simhash
from topicmill.sources.tables import frame_from_rows


def expected_dedup_rows(rows, group_key, sort_key):
    """Return (id, id of the group's first row, group size, is first row) for each row."""
    sorted_rows = sorted(
        rows, key=lambda row: (sort_key(row), row[0] is None, row[0] or 0)
    )
    groups = list(map(group_key, sorted_rows))
    first_indices = [groups.index(group) for group in groups]
    return [
        (
            row[0],
            sorted_rows[first_indices[n]][0],
            groups.count(groups[n]),
            first_indices[n] == n,
        )
        for n, row in enumerate(sorted_rows)
    ]


def hash_with_collisions(content):
    return (length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("content_hash", [exact_dedup.md5_bytes, hash_with_collisions])
def test_finds_exact_duplicates_regardless_of_hash_collisions(spark, content_hash):
    rows = make_edge_case_rows() + [
        (400, "o n e"),
        (401, "on  e"),
        (402, "One"),
        (403, generate_text(50)),
    ]
    result_df = exact_dedup.find_duplicates(
        documents(spark, rows), exact_dedup.without_white_space, length, content_hash
    )
    expected = expected_dedup_rows(
        rows,
        lambda row: re.sub("[ \t-\r]", "", row[1] or ""),
        lambda row: -len(row[1] or ""),
    )
    assert_rows_equal(result_df.drop("row_key"), expected)


def test_deduplicates_skewed_group_and_identical_rows_without_broadcast(
    spark, tight_memory
):
    rows = [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(300)]
    rows += [(0, "copy"), (0, "other"), (None, "x")] * 2
    expected = [
        (0, "copy"),
        (0, "other"),
        (None, "x"),
        *(row for row in rows if row[1].startswith("text")),
    ]
    assert_rows_equal(
        exact_dedup.drop_copies(documents(spark, rows)),
        with_conflicting_columns(expected),
    )


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return brute_force.components(edges)


def test_finds_near_duplicates_in_edge_case_rows(spark):
    words = generate_text(60, 600).split()
    rows = (
        make_edge_case_rows()
        + [(500 + n, " ".join(words[3 * n :])) for n in range(40)]
        + [(600, generate_text(1, 49).upper())]
    )
    fingerprints = {text: reference_fingerprint(text) for _, text, *_ in rows}
    roots = reference_components(set(fingerprints.values()), 3)
    assert max(Counter(roots.values()).values()) > 5

    result = simhash.find_near_duplicates(documents(spark, rows)).collect()
    unsigned_fingerprints = [(row.doc_id, row.fingerprint % 2**64) for row in result]
    assert_rows_equal(
        unsigned_fingerprints,
        [(doc_id, fingerprints[text]) for doc_id, text, *_ in rows],
    )
    expected = expected_dedup_rows(
        rows,
        lambda row: roots.get(fingerprints[row[1]], fingerprints[row[1]]),
        lambda row: 0,
    )
    assert_rows_equal(
        [
            (row.doc_id, row.component_id, row.component_size, row.kept)
            for row in result
        ],
        expected,
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_components_match_brute_force_when_skewed_anchors_are_tiled(
    spark, monkeypatch, setting, max_distance
):
    for name, value in {
        "TILE_RESIDENTS": 20,
        "TILE_VISITORS": 50,
        "COMMON_HALF": 2,
    }.items():
        monkeypatch.setattr(anchors, name, value)
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng.choice([max_distance, max_distance + 1]))
            for centre in centres
        ),
    }
    fingerprints = [
        value - 2**63
        for value in fingerprints
        | {flip_random_bits(centres[0], 4, bit_width=32) for _ in range(200)}
    ]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 500):
        edges = anchors.find_near_duplicate_edges(
            frame_from_rows(spark, zip(fingerprints), "fingerprint bigint"),
            max_distance,
        ).collect()
    assert all(high > low for high, low in edges)
    assert brute_force.components(edges) == reference_components(
        fingerprints, max_distance
    )


def test_large_anchor_prunes_candidate_pairs_without_missing_near_duplicates():
    rng = np.random.default_rng(0)
    base_fingerprints = rng.integers(2**32, size=1000)
    neighbours = base_fingerprints ^ np.bitwise_or.reduce(
        1 << rng.integers(63, size=(3, 1000))
    )
    fingerprints = np.concatenate(
        [base_fingerprints, neighbours, rng.integers(2**32, size=7000)]
    )
    pair_batches = anchors.candidate_pairs(
        np.ones(9000, int), fingerprints, np.arange(9000) < 1000, 3
    )
    pairs = np.hstack(list(pair_batches))
    assert set(zip(base_fingerprints, neighbours)) <= set(zip(*pairs))
    assert pairs.shape[1] < 1000 * 8000 / 50


def test_keeps_one_row_per_component(spark):
    rows = [
        (2, generate_text(1)),
        (2, generate_text(1)),
        (3, generate_text(1).upper()),
        (None, generate_text(1)),
        (None, generate_text(2)),
    ]
    assert_rows_equal(
        simhash.drop_near_copies(documents(spark, rows)),
        with_conflicting_columns([rows[0], rows[-1]]),
    )
