"""Approximate nearest neighbours of embeddings, by Euclidean distance.

The index is a table of every vector with its one-bit code, sorted by cell. A block of queries first
searches each one's own cell, which gives it a distance to beat, and then the other cells close to
it. Distances are estimated from the codes, and only vectors that the error bound can't rule out are
measured exactly. The originals lie beside their codes, so no candidate pairs are shuffled.
Queries of the same cell share a block, and a block reads only the cells that its queries probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, sqrt, xxhash64

from topicmill.functions.expressions import sql_list
from topicmill.llm.batches import flatten, unflatten
from topicmill.llm.one_bit_codes import (
    Quantizer,
    fit_quantizer,
    split_into_chunks,
    nearest_cells,
    estimate_probe_count,
    squared_distances,
)
from topicmill.llm.query_blocks import BLOCK_BYTES, run_queries_in_blocks
from topicmill.llm.rows import unit_hash
from topicmill.operators.joins import lookup_join
from topicmill.operators.ordering import top_per_group
from topicmill.shipping import RecordBatchIterator, map_batches
from topicmill.sources.scratch import materialize, store
from topicmill.sources.tables import frame_from_rows

NEIGHBOURS = "query_id bigint, rank int, vec_id bigint, distance double"
_CODES = "code binary, length double, alignment float"
_MEASURED = "query_id bigint, vec_id bigint, distance double, cell int"

# The usual bound on the sample that the cells are fitted on, as vectors times dimensions, and its share for a cell.
SAMPLE_NUMBERS = 2**23
SAMPLE_ROWS_PER_CELL = 64
# How many of the vectors try out how many cells a query must probe.
TRIAL_QUERIES = 500
# An estimate is trusted to this many standard errors, which one in a hundred exceeds.
CONFIDENCE = 2.33
# A squared distance from inner products is off by less than this share of the squared lengths.
ROUNDING = 1e-9
FILE_NUMBERS = 2**24
VECTORS_AT_ONCE = 2048


@dataclass(frozen=True)
class VectorIndex:
    """The stored ``entries (vec_id, embedding, cell, code, length, alignment)``. Without any, there is no quantizer."""

    entries: DataFrame
    quantizer: Quantizer | None


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    kind = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    typed = vectors.select(col("vec_id").cast("bigint"), col("embedding").cast(kind))
    return typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _matrix(embeddings: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    if lengths.max(initial=0) > n_dimensions:
        raise ValueError(
            f"A query has {lengths.max()} dimensions, but the index has only {n_dimensions}."
        )
    matrix = np.zeros((len(lengths), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in batches:
            cells = nearest_cells(
                _matrix(batch["embedding"], centres.shape[1]), centres
            )
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    return map_batches(
        vectors, assign, ", ".join([*map(" ".join, vectors.dtypes), "cell int"])
    )


def build_index(
    vectors: DataFrame,
    k: int = 10,
    coverage: float = 0.98,
    sample_numbers: int = SAMPLE_NUMBERS,
    path: str | None = None,
) -> VectorIndex:
    """Index every row of ``vectors (vec_id, embedding)``, in scratch unless a new ``path`` is given.

    The cells are fitted on a sample of at most ``sample_numbers`` numbers. A larger sample allows more
    cells, up to half the square root of the rows. A crowded cell spreads over as many files as it needs.
    A query probes as many cells as hold the share ``coverage`` of the ``k`` true neighbours for
    :data:`TRIAL_QUERIES` of the vectors; 1 probes them all. Give the largest ``k`` that will be asked for.

    A row takes no part if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Shorter vectors are padded with zeros. Other columns are ignored.
    """
    usable = _filter_valid_vectors(vectors)
    n_rows, n_dimensions = usable.select(F.count("*"), F.max(size("embedding"))).first()
    if not n_rows:
        return VectorIndex(
            materialize(
                frame_from_rows(vectors.sparkSession, [], _entry_schema(usable)), path
            ),
            None,
        )

    n_sampled = max(
        1,
        min(
            sample_numbers // n_dimensions,
            SAMPLE_ROWS_PER_CELL * math.isqrt(n_rows) // 2,
        ),
    )
    drawn = usable.withColumn("draw", unit_hash("vec_id", "embedding"))
    sample = (
        drawn.where(col("draw") < 2 * n_sampled / n_rows)
        .orderBy("draw")
        .limit(n_sampled)
        .toArrow()
    )
    # Repeated rows share one draw, so a table of little else can come out empty.
    sample = sample if len(sample) else drawn.orderBy("draw").limit(1).toArrow()
    n_cells = max(1, len(sample) // SAMPLE_ROWS_PER_CELL)
    quantizer = fit_quantizer(_matrix(sample["embedding"], n_dimensions), n_cells)
    index = VectorIndex(
        materialize(_build_entries(usable, n_rows, quantizer), path), quantizer
    )
    return _tune_probe_count(index, k, coverage) if coverage < 1 else index


def _tune_probe_count(index: VectorIndex, k: int, coverage: float) -> VectorIndex:
    """The trial covers the whole index. Within a sample, neighbours lie far apart and seem to need most cells."""
    drawn = (
        index.entries.select("vec_id", "embedding")
        .orderBy(xxhash64("embedding", "vec_id"))
        .limit(TRIAL_QUERIES)
    )
    trial = _deduplicate_queries(
        drawn.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    ).toArrow()
    true = _search_exact(index, trial, k).toArrow()
    centres = index.quantizer.centres
    if not len(true):
        return index
    askers = trial["embedding"].take(
        pc.index_in(true["query_id"], trial["query_id"].combine_chunks())
    )
    n_probes = estimate_probe_count(
        centres, _matrix(askers, centres.shape[1]), true["cell"].to_numpy(), coverage
    )
    return replace(index, quantizer=replace(index.quantizer, n_probes=n_probes))


def extend_index(
    index: VectorIndex, vectors: DataFrame, path: str | None = None
) -> VectorIndex:
    """The index with further ``vectors``, which alone are written, to scratch unless a new ``path`` is given.

    They go into the existing cells, and rows count as in :func:`build_index`, so a known id gets a second
    entry. Vectors unlike the earlier ones crowd a few cells and can lower the recall; :func:`measure_recall`
    tells when to build anew. A vector with more dimensions than the index is an error.
    """
    if index.quantizer is None:
        return build_index(vectors, path=path)
    usable = _filter_valid_vectors(vectors)
    limit = index.quantizer.centres.shape[1]
    n_rows, n_dimensions = usable.select(F.count("*"), F.max(size("embedding"))).first()
    if n_rows and n_dimensions > limit:
        raise ValueError(
            f"A vector has {n_dimensions} dimensions, but the index has only {limit}."
        )
    added = materialize(_build_entries(usable, n_rows, index.quantizer), path)
    return replace(index, entries=index.entries.unionByName(added))


def _entry_schema(usable: DataFrame) -> str:
    return f"vec_id bigint, embedding {usable.dtypes[1][1]}, cell int, {_CODES}"


def _build_entries(usable: DataFrame, n_rows: int, quantizer: Quantizer) -> DataFrame:
    """The vectors with their codes, sorted by cell and so that equal ones lie together."""
    n_dimensions = quantizer.centres.shape[1]

    def encode(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in batches:
            codes, *scalars = quantizer.encode(
                _matrix(batch["embedding"], n_dimensions), batch["cell"].to_numpy()
            )
            packed = unflatten(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            names = [*batch.column_names, "code", "length", "alignment"]
            yield pa.record_batch([*batch.columns, packed, *scalars], names)

    order = ["cell", xxhash64("embedding"), "vec_id"]
    n_files = max(
        usable.sparkSession.sparkContext.defaultParallelism,
        n_rows * n_dimensions // FILE_NUMBERS,
    )
    in_cells = (
        _assign_cells(usable, quantizer.centres)
        .repartitionByRange(n_files, *order)
        .sortWithinPartitions(*order)
    )
    return map_batches(in_cells, encode, _entry_schema(usable))


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries on its way through the index.

    :param homes: each query's own cell.
    :param reaches: the squared distance up to which it probes other cells, or none to search only its own.
    :param ceilings: the squared distance that a vector must not exceed.
    """

    quantizer: Quantizer
    k: int
    ids: np.ndarray
    vectors: np.ndarray
    homes: np.ndarray
    reaches: np.ndarray | None
    ceilings: np.ndarray

    def cells(self) -> list[int]:
        """The cells that any of the queries searches."""
        if self.reaches is None:
            return np.unique(self.homes).tolist()
        centres = self.quantizer.centres
        is_unused = np.ones(len(centres), bool)
        for part in split_into_chunks(np.arange(len(self.ids)), len(centres)):
            is_beyond = (
                squared_distances(self.vectors[part], centres)
                > self.reaches[part, None]
            )
            is_home = self.homes[part, None] == np.arange(len(centres))
            is_unused &= (is_beyond | is_home | self._is_hopeless(part, centres)).all(
                axis=0
            )
        return np.flatnonzero(~is_unused).tolist()

    def search_task(self, batches: RecordBatchIterator) -> RecordBatchIterator:
        """The ``k`` nearest of a task's entries for each query, as far as they are within its ceiling."""
        found = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
        ceilings = self.ceilings.copy()
        for cell, entries in _iter_cell_slices(batches):
            askers = self._askers(cell)
            if len(askers):
                found = _merge_top_k(
                    self.k, found, *self._rerank(askers, ceilings, cell, entries)
                )
                askers, firsts, counts = np.unique(
                    found[0], return_index=True, return_counts=True
                )
                ceilings[askers[counts == self.k]] = found[2][
                    firsts[counts == self.k] + self.k - 1
                ]
        yield pa.record_batch(
            [self.ids[found[0]], *found[1:]], ["query_id", "vec_id", "square"]
        )

    def _askers(self, cell: int) -> np.ndarray:
        if self.reaches is None:
            return np.flatnonzero(self.homes == cell)
        distances = np.square(self.vectors - self.quantizer.centres[cell]).sum(axis=1)
        askers = np.flatnonzero((distances <= self.reaches) & (self.homes != cell))
        return askers[
            ~self._is_hopeless(askers, self.quantizer.centres[[cell]]).ravel()
        ]

    def _is_hopeless(self, askers: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """For each query and centre, whether all of that cell is certain to lie beyond the query's ceiling.

        The cell lies behind the plane halfway between its centre and that of the query's own cell.
        """
        vectors = self.vectors[askers]
        homes = self.quantizer.centres[self.homes[askers]]
        slack = ROUNDING * np.add.outer(
            np.square(vectors).sum(axis=1), np.square(centres).sum(axis=1)
        )
        lead = (
            squared_distances(vectors, centres)
            - np.square(vectors - homes).sum(axis=1)[:, None]
            - slack
        )
        return lead > 2 * np.sqrt(
            (squared_distances(homes, centres) + slack) * self.ceilings[askers, None]
        )

    def _rerank(
        self,
        askers: np.ndarray,
        ceilings: np.ndarray,
        cell: int,
        entries: pa.RecordBatch,
    ) -> Iterator[tuple]:
        """Measure the pairs whose lower bound is below both the ceiling and the kth upper bound."""
        originals = _matrix(entries["embedding"], self.vectors.shape[1])
        ids = entries["vec_id"].to_numpy()
        rows = _limit_duplicate_vectors(originals, ids, self.k + 1)
        codes = flatten(entries["code"])[0].reshape(len(entries), -1)
        encoded = (
            codes[rows],
            entries["length"].to_numpy()[rows],
            entries["alignment"].to_numpy()[rows],
        )
        for part in split_into_chunks(askers, max(len(rows), 8 * codes.shape[1])):
            estimates, errors = self.quantizer.estimate(
                self.vectors[part], cell, *encoded
            )
            is_other = self.ids[part, None] != ids[rows]
            bars = ceilings[part]
            if len(rows) > self.k:
                uppers = np.where(is_other, estimates + CONFIDENCE * errors, np.inf)
                bars = np.minimum(
                    bars, np.partition(uppers, self.k - 1, axis=1)[:, self.k - 1]
                )
            chosen = np.argwhere(
                is_other & (estimates - CONFIDENCE * errors <= bars[:, None])
            )
            for pairs in split_into_chunks(chosen, originals.shape[1]):
                asker, row = part[pairs[:, 0]], rows[pairs[:, 1]]
                squares = np.square(self.vectors[asker] - originals[row]).sum(axis=1)
                close = squares <= ceilings[asker]
                yield _merge_top_k(
                    self.k, (asker[close], ids[row[close]], squares[close])
                )


def _iter_cell_slices(
    batches: RecordBatchIterator,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        starts = np.flatnonzero(
            (np.diff(cells, prepend=-1) != 0)
            | (np.arange(len(cells)) % VECTORS_AT_ONCE == 0)
        )
        for start, length in zip(starts, np.diff(starts, append=len(cells))):
            yield int(cells[start]), batch.slice(start, length)


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """The rows that can be among the nearest: of equal vectors, which lie together by id, those of the first ids."""
    begins = np.append(
        True, (vectors[1:] != vectors[:-1]).any(axis=1) | (ids[1:] < ids[:-1])
    )
    n_ids = np.cumsum(np.append(True, ids[1:] != ids[:-1]))
    return np.flatnonzero(n_ids - np.maximum.accumulate(n_ids * begins) < count)


def _merge_top_k(k: int, *found: tuple) -> tuple[np.ndarray, ...]:
    """Of several ``(askers, ids, squares, ...)``, each asker's ``k`` nearest, sorted."""
    askers, ids, squares, *_ = columns = list(map(np.concatenate, zip(*found)))
    order = np.lexsort((ids, squares, askers))
    kept = order[
        np.arange(len(order)) - np.searchsorted(askers[order], askers[order]) < k
    ]
    return tuple(column[kept] for column in columns)


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The ``k`` nearest :data:`NEIGHBOURS` found for each of ``queries (vec_id, embedding)``, or all if fewer exist.

    Ranks count from 1, distances are exact, and a tie goes to the smaller id. Rows with the query's
    own id are no candidates; other repeated rows each take a rank. Of several queries with one id, the
    least vector counts, and one that :func:`build_index` would leave out finds nothing. Every
    ``block_bytes`` of queries read the cells that they probe at most twice. An empty index or no queries
    give no rows.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour per query.")
    if index.quantizer is None:
        return frame_from_rows(queries.sparkSession, [], NEIGHBOURS)
    placed = _assign_cells(_deduplicate_queries(queries), index.quantizer.centres)
    return run_queries_in_blocks(
        placed,
        lambda block: _search_block(index, block, k),
        NEIGHBOURS,
        block_bytes,
        ["cell"],
    )


def _search_block(index: VectorIndex, block: pa.Table, k: int) -> DataFrame:
    """Only a distance per query is collected."""
    block = block.sort_by("query_id")
    centres = index.quantizer.centres
    ids = block["query_id"].to_numpy()
    vectors = _matrix(block["embedding"], centres.shape[1])
    at_home = _QueryBlock(
        index.quantizer,
        k,
        ids,
        vectors,
        block["cell"].to_numpy(),
        None,
        np.full(len(ids), np.inf),
    )

    def search(probe: _QueryBlock) -> DataFrame:
        probed = index.entries.where(f"cell IN ({sql_list(probe.cells() or [None])})")
        return map_batches(
            probed, probe.search_task, "query_id bigint, vec_id bigint, square double"
        )

    def best(found: DataFrame) -> DataFrame:
        return top_per_group(found, ["query_id"], [sqrt("square"), "vec_id"], k, "rank")

    nearby = materialize(best(search(at_home)))
    ceilings = at_home.ceilings.copy()
    last = nearby.where(col("rank") == k).toArrow()
    ceilings[np.searchsorted(ids, last["query_id"].to_numpy())] = last[
        "square"
    ].to_numpy()
    # A query whose own cell is too empty to fill its list goes on through all the others.
    reaches = np.where(np.isinf(ceilings), np.inf, _reaches(vectors, index.quantizer))
    found = search(replace(at_home, reaches=reaches, ceilings=ceilings)).union(
        nearby.drop("rank")
    )
    return best(found).select(
        "query_id", "rank", "vec_id", sqrt("square").alias("distance")
    )


def _reaches(vectors: np.ndarray, quantizer: Quantizer) -> np.ndarray:
    """For each vector, a squared distance between those of the last centre that it probes and the next."""
    if quantizer.n_probes >= len(quantizer.centres):
        return np.full(len(vectors), np.inf)
    parts = (
        squared_distances(part, quantizer.centres)
        for part in split_into_chunks(vectors, len(quantizer.centres))
    )
    border = [quantizer.n_probes - 1, quantizer.n_probes]
    return np.concatenate(
        [np.partition(part, border, axis=1)[:, border].mean(axis=1) for part in parts]
    )


def measure_recall(
    found: DataFrame,
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_sampled: int = 1000,
) -> float:
    """For a sample of ``queries``, the share of the ``k`` true neighbours that ``found`` has, or equally near ones.

    Each sampled query is measured against every original vector, whatever its cell or code. If there
    is nothing to find, the recall is 1.
    """
    if index.quantizer is None:
        return 1.0
    sample = (
        _deduplicate_queries(queries).orderBy(xxhash64("query_id")).limit(n_sampled)
    )
    true = run_queries_in_blocks(
        sample, lambda block: _search_exact(index, block, k), _MEASURED
    )
    by_query = true.groupBy("query_id").agg(
        F.max("distance").alias("farthest"), F.count("*").alias("n_true")
    )
    wanted = store(by_query, total="sum(n_true)")
    n_good = (
        lookup_join(found, wanted, ["query_id"])
        .where(col("distance") <= col("farthest"))
        .count()
    )
    return n_good / wanted.totals["total"] if wanted.n_rows else 1.0


def _search_exact(index: VectorIndex, block: pa.Table, k: int) -> DataFrame:
    """The ``k`` true neighbours. A matrix product rules out what is farther than the kth by more than rounding."""
    n_dimensions = index.quantizer.centres.shape[1]
    query_ids = block["query_id"].to_numpy()
    vectors = _matrix(block["embedding"], n_dimensions)

    def measure_slice(entries: pa.RecordBatch) -> Iterator[tuple]:
        originals = _matrix(entries["embedding"], n_dimensions)
        ids = entries["vec_id"].to_numpy()
        rows = _limit_duplicate_vectors(originals, ids, k + 1)
        cells = entries["cell"].to_numpy()
        slack = ROUNDING * (
            np.square(vectors).sum(axis=1) + np.square(originals).sum(axis=1).max()
        )
        for part in split_into_chunks(np.arange(len(vectors)), len(rows)):
            is_other = query_ids[part, None] != ids[rows]
            last = min(k, len(rows)) - 1
            rough = np.where(
                is_other, squared_distances(vectors[part], originals[rows]), np.inf
            )
            bars = np.partition(rough, last, axis=1)[:, last] + slack[part]
            for pairs in split_into_chunks(
                np.argwhere(is_other & (rough <= bars[:, None])), n_dimensions
            ):
                asker, row = part[pairs[:, 0]], rows[pairs[:, 1]]
                yield _merge_top_k(
                    k,
                    (
                        asker,
                        ids[row],
                        np.square(vectors[asker] - originals[row]).sum(axis=1),
                        cells[row],
                    ),
                )

    def measure_task(batches: RecordBatchIterator) -> RecordBatchIterator:
        found = (
            np.zeros(0, int),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0, np.int32),
        )
        for batch in batches:
            for start in range(0, len(batch), VECTORS_AT_ONCE):
                found = _merge_top_k(
                    k, found, *measure_slice(batch.slice(start, VECTORS_AT_ONCE))
                )
        askers, ids, squares, cells = found
        columns = [query_ids[askers], ids, np.sqrt(squares), cells]
        yield pa.record_batch(columns, ["query_id", "vec_id", "distance", "cell"])

    measured = map_batches(
        index.entries.select("vec_id", "embedding", "cell"), measure_task, _MEASURED
    )
    return top_per_group(
        measured, ["query_id"], ["distance", "vec_id"], k, "rank"
    ).drop("rank")
