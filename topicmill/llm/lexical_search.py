"""Ranking all documents for a set of queries by BM25, in whole numbers so that every run gives the same ranks.

Terms are runs of letters, digits and non-ASCII characters, with A to Z lowered. *N* counts the
documents that have a term and *L* all their terms. A document of *n* terms scores the sum of::

    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10^9 * tf div (1000 * tf + 20 * m))

over the query's distinct terms, where ``m = 50 + 50 * n * N div L``. That is the inner product of
two sparse vectors. Each task builds ball trees over its documents' vectors and searches them, so
neither texts nor postings are shuffled, and a frequent term crowds no task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    expr,
    pmod,
    xxhash64,
)

from topicmill.llm.ball_tree import BallTree, SparseRows
from topicmill.llm.batches import (
    flatten,
    map_column,
    lengths_to_offsets,
    spans,
    text_bytes,
)
from topicmill.llm.query_blocks import BLOCK_BYTES, run_queries_in_blocks
from topicmill.llm.word_arrays import ALPHANUMERIC, TokenizedWords, tokenize_words
from topicmill.operators.ordering import top_per_group
from topicmill.shipping import RecordBatchIterator, map_batches
from topicmill.sources.scratch import SizedFrame, materialize, store

RANKING_SCHEMA = "query_id bigint, rank int, doc_id bigint, score bigint"

WEIGHT_SCALE = 1000
SATURATION_SCALE = 10**9
# A tree holds about this many pairs of a document and a searched term, which takes some 60 MB.
ENTRIES_PER_TREE = 2**19
# One document in this many is searched first. The last rank there is a bar that spares the rest most of the work.
PILOT_SAMPLE_ONE_IN = 16

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class BM25Params:
    """BM25's two constants: *k1*, how slowly repeats of a term saturate, and *b*, how much length counts."""

    k1_tenths: int = 20
    b_percent: int = 50


@dataclass(frozen=True)
class _Query:
    query_id: int | None
    terms: np.ndarray
    weights: np.ndarray


def _terms(texts: pa.Array) -> TokenizedWords:
    content, offsets = flatten(texts)
    return tokenize_words(_LOWERCASE_TABLE.take(content), offsets, ALPHANUMERIC)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    scoring: BM25Params = BM25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The :data:`RANKING` of the ``k`` best ``docs (doc_id, text)`` above 0 for each of ``queries (query_id, text)``.

    Ranks count from 1, and equal scores go by ascending id, a null id last. The corpus is read once
    for every ``block_bytes`` of queries.

    A null or empty text has no terms, so it finds nothing and isn't found. Every row of ``docs`` is a
    document, repeated ones too. Queries with the same id, or both without one, are one query with the
    terms of all. Other columns are ignored, and an empty table gives no rows. A very long text takes
    about twenty times its size in memory while its terms are counted.
    """
    if k < 1:
        raise ValueError("Ask for at least one document per query.")

    def term_lists(texts: pa.Array) -> list[pa.Array]:
        terms = _terms(texts)
        return [pa.ListArray.from_arrays(terms.offsets, terms.spellings)]

    texts = queries.select(col("query_id").cast("bigint"), text_bytes())
    terms = map_column(texts, "text", term_lists, "terms array<binary>").withColumn(
        "term", explode("terms")
    )
    corpus = docs.select(col("doc_id").cast("bigint"), text_bytes())
    by_query = terms.groupBy("query_id").agg(collect_set("term").alias("terms"))
    return run_queries_in_blocks(
        by_query,
        lambda block: _rank_block(corpus, block, k, scoring),
        RANKING_SCHEMA,
        block_bytes,
    )


def _rank_block(
    corpus: DataFrame, block: pa.Table, k: int, scoring: BM25Params
) -> DataFrame:
    """What is collected here has a row per term or per query of the block."""
    term_lists = block["terms"].combine_chunks()
    encoded = term_lists.flatten().dictionary_encode()
    counted = _count_terms(corpus, encoded.dictionary)
    n_docs = counted.totals["n_docs"]
    n_terms = counted.totals["n_terms"] or 1

    frequencies = (
        counted.frame.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(encoded.dictionary), np.int64)
    for term, doc_freq in zip(*frequencies.to_pydict().values()):
        weights[term] = math.floor(
            WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    own_terms = map(
        np.sort,
        np.split(
            encoded.indices.to_numpy().astype(np.int64),
            term_lists.offsets.to_numpy()[1:-1],
        ),
    )
    queries = [
        _Query(key, own, weights[own])
        for key, own in zip(block["query_id"].to_pylist(), own_terms)
    ]

    length_share = (
        f"CAST(n_terms AS decimal(19)) * {scoring.b_percent * n_docs} DIV {n_terms}"
    )
    damping = expr(
        f"{scoring.k1_tenths} * ({100 - scoring.b_percent} + {length_share})"
    )
    vectors = counted.frame.where("size(terms) > 0").withColumn("damping", damping)
    in_pilot = pmod(xxhash64("doc_id", "n_terms"), PILOT_SAMPLE_ONE_IN) == 0

    def best(hits: DataFrame) -> DataFrame:
        ranked = top_per_group(
            hits, ["query_id"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
        )
        return ranked.select("query_id", "rank", "doc_id", "score")

    pilot = materialize(
        best(_search_trees(vectors.where(in_pilot), queries, len(weights), k, {}))
    )
    bars = {
        row.query_id: (row.score, row.doc_id)
        for row in pilot.where(col("rank") == k).collect()
    }
    return best(
        _search_trees(
            vectors.where(~in_pilot), queries, len(weights), k, bars
        ).unionByName(pilot.drop("rank"))
    )


def _count_terms(corpus: DataFrame, vocabulary: pa.Array) -> SizedFrame:
    """Each document's ``n_terms``, and the numbers and ``counts`` of its ``terms`` from the vocabulary."""

    def count(texts: pa.Array) -> list[pa.Array]:
        terms = _terms(texts)
        numbers = pc.index_in(terms.spellings, vocabulary).fill_null(-1).to_numpy()
        cells, counts = np.unique(
            (terms.text_numbers * len(vocabulary) + numbers)[numbers >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * len(vocabulary))
        lists = (
            pa.ListArray.from_arrays(offsets, part.astype(np.int32))
            for part in (cells % len(vocabulary), counts)
        )
        return [pa.array(np.diff(terms.offsets)), *lists]

    counted = map_column(
        corpus, "text", count, "n_terms bigint, terms array<int>, counts array<int>"
    )
    return store(counted, n_docs="count_if(n_terms > 0)", n_terms="sum(n_terms)")


def _iter_tree_chunks(batches: RecordBatchIterator) -> Iterator[pa.Table]:
    """A task's documents in tables of about :data:`TREE_ENTRIES`."""
    load, n_entries = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
        for first, end in spans(offsets, ENTRIES_PER_TREE // 8):
            load.append(batch.slice(first, end - first))
            n_entries += offsets[end] - offsets[first]
            if n_entries >= ENTRIES_PER_TREE:
                yield pa.Table.from_batches(load)
                load, n_entries = [], 0
    if load:
        yield pa.Table.from_batches(load)


def _vectors(docs: pa.Table) -> SparseRows:
    lengths = pc.list_value_length(docs["terms"]).to_numpy()
    terms, counts = (
        pc.list_flatten(docs[name]).to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    divisors = WEIGHT_SCALE * counts + np.repeat(docs["damping"].to_numpy(), lengths)
    return SparseRows(lengths, terms, SATURATION_SCALE * counts // divisors)


def _search_trees(
    vectors: DataFrame, queries: list[_Query], n_columns: int, k: int, bars: dict
) -> DataFrame:
    """``(query_id, doc_id, score)`` for each tree's best documents that clear the query's bar of a score and an id."""

    def search_task(batches: RecordBatchIterator) -> RecordBatchIterator:
        best_scores = {
            query.query_id: np.full(k, bars.get(query.query_id, (1, None))[0])
            for query in queries
        }
        for load in _iter_tree_chunks(batches):
            docs = load.sort_by("doc_id").combine_chunks()
            tree = BallTree(_vectors(docs), n_columns)
            ids = docs["doc_id"].chunk(0)
            named_ids = ids.drop_null().to_numpy()
            asked_by = []
            rows = []
            scores = []
            for query in queries:
                hits = tree.search(
                    query.terms, query.weights, k, floor=best_scores[query.query_id][0]
                )
                best_scores[query.query_id] = np.sort(
                    np.append(best_scores[query.query_id], hits.scores)
                )[-k:]
                bar_score, bar_id = bars.get(query.query_id, (0, None))
                bar_row = (
                    len(ids) if bar_id is None else np.searchsorted(named_ids, bar_id)
                )
                clears = (hits.scores > bar_score) | (hits.rows < bar_row)
                asked_by += [query.query_id] * np.count_nonzero(clears)
                rows.append(hits.rows[clears])
                scores.append(hits.scores[clears])
            columns = [
                pa.array(asked_by, pa.int64()),
                ids.take(np.concatenate(rows)),
                np.concatenate(scores),
            ]
            yield pa.record_batch(columns, ["query_id", "doc_id", "score"])

    return map_batches(
        vectors, search_task, "query_id bigint, doc_id bigint, score bigint"
    )
