"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, monotonically_increasing_id
from xxhash import xxh64_intdigest

from topicmill.llm.anchors import find_near_duplicate_edges
from topicmill.llm.batches import map_texts
from topicmill.llm.rows import filter_by_verdicts, row_key
from topicmill.operators.components import connected_components
from topicmill.operators.joins import lookup_join
from topicmill.sources.scratch import materialize, store

HASH_SEED = 42
# Bit counts are summed as uint16, so hashes are processed in batches to avoid overflow.
HASH_BATCH_SIZE = 2**15


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each ASCII-lowercased shingle of ``shingle_words`` words. A shorter text is one shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size, kept, row_key`` for each row of ``docs (doc_id, text)``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    Each connected component is identified by its smallest id. Fingerprints are deduplicated before the search.

    A null text or one with no words has fingerprint 0 and is linked like any other. A component's id is
    null only if all of its ids are null. Exactly one row per component is ``kept``, even if that row is
    duplicated. Other columns are ignored, and empty input returns an empty DataFrame. Hashing a very long
    text takes about 100 bytes of memory per word.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    texts = docs.select("doc_id", row_key(), "text")
    fingerprinted = map_texts(
        texts, lambda text: [fingerprint(text, shingle_words)], "fingerprint bigint"
    )
    fingerprinted = materialize(
        fingerprinted.withColumn("row_no", monotonically_increasing_id())
    )
    representative = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key, row_no)) AS keeper"
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            representative, count("*").alias("size")
        )
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).select("root", fingerprint="node")
    with_root = lookup_join(
        distinct_fingerprints, roots, ["fingerprint"], "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    component_stats = with_root.groupBy("root").agg(
        F.min("keeper").alias("keeper"), F.sum("size").alias("size")
    )
    duplicate_components = component_stats.where("size > 1")
    components = store(
        duplicate_components.selectExpr(
            "root", "size", "keeper.doc_id AS id", "keeper.row_no AS keep"
        )
    )
    members = store(
        lookup_join(with_root.select("fingerprint", "root"), components, ["root"]).drop(
            "root"
        )
    )
    return lookup_join(fingerprinted, members, ["fingerprint"], "left").selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(id, doc_id) AS component_id",
        "coalesce(size, 1L) AS component_size",
        "keep IS NULL OR keep = row_no AS kept",
        "row_key",
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns."""
    return filter_by_verdicts(
        docs,
        row_key(),
        find_near_duplicates(docs, shingle_words, max_distance).where(
            "component_size > 1"
        ),
    )
