"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from topicmill.functions.expressions import sql_list
from topicmill.llm.batches import (
    lengths_to_offsets,
    slice_batches,
    text_bytes,
    unflatten,
)
from topicmill.llm.packing_plan import plan_runs
from topicmill.llm.pinned import ADDRESS, attach_by_address, pin
from topicmill.llm.rows import unit_hash, with_prefix_sum
from topicmill.llm.tokens import ID, read_tokenizer, tokenizer_encoder
from topicmill.session import changed_settings, get_shuffle_partitions
from topicmill.shipping import RecordBatchIterator, map_batches
from topicmill.sources.tables import frame_from_rows

CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
RUNS_SCHEMA = "length bigint, runs array<struct<first_rank: bigint, position: bigint, per_sequence: bigint>>"

# Chunks of equal length are ranked in blocks of at most about this size, with several blocks per task.
CHUNKS_PER_BLOCK = 8192
BLOCKS_PER_PARTITION = 8


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    window: int,
    end_id: int,
    max_padding: float = 0.005,
) -> DataFrame:
    """Assign every token of ``docs (doc_id, text)`` to one position in sequences of ``window`` tokens.

    Each document is tokenised, terminated with ``end_id``, and split into full windows and a remainder. The
    result has one row per chunk: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. Sequence
    ids and the offsets within a sequence are contiguous from 0 and independent of the partitioning.

    Remainders are split only if padding would exceed the fraction ``max_padding``; 1 disables such splits.
    A null or empty text yields only the end id. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input gives empty output. A very long text is tokenised in a single
    task, using memory that grows with its length. Token ids are written once and never shuffled.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one token.")
    chunks = split_into_chunks(docs, tokenizer_file, window, end_id)
    # Use zstd: token ids compress poorly with Snappy, which has no entropy coder.
    with changed_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        pinned_chunks = pin(chunks.withColumn("draw", unit_hash(*chunks.columns)))
    return assign_chunks_to_sequences(pinned_chunks, window, max_padding)


def split_into_chunks(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenise documents and split each into chunks of at most ``window`` tokens."""
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def tokenize_and_split(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer_encoder(tokenizer_definition).encode(
                batch["text"], end_id
            )
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // window)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            start = (
                np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
            ) * window
            boundaries = np.append(offsets[doc_idx] + start, len(ids))
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                np.diff(boundaries),
                unflatten(ids, boundaries),
                doc_tokens[doc_idx],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens"]
            )

    return map_batches(
        docs.select(col("doc_id").cast("bigint"), text_bytes()),
        tokenize_and_split,
        CHUNKS_SCHEMA,
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int, max_padding: float
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a pinned table of chunks with a random sort key in ``draw``.

    Only the histogram is collected and only the plan is broadcast; both have at most ``window`` rows.
    A chunk's position is derived from its rank among chunks of the same length.
    """
    histogram = dict(chunks.groupBy("length").count().collect())
    plan = frame_from_rows(
        chunks.sparkSession,
        plan_runs(histogram, window, max_padding).items(),
        RUNS_SCHEMA,
    )
    positions = (
        _rank_within_length(chunks.select(ADDRESS, "length", "draw"), histogram, window)
        .join(broadcast(plan), "length")
        .withColumn(
            "run", expr("element_at(filter(runs, run -> run.first_rank <= rank), -1)")
        )
        .withColumn("nth", expr("rank - run.first_rank"))
        .withColumn(
            "in_run",
            expr(
                f"nth DIV run.per_sequence * {window} + nth % run.per_sequence * length"
            ),
        )
        .selectExpr(ADDRESS, "run.position + in_run AS at")
    )
    assigned_chunks = (
        attach_by_address(chunks, positions)
        .withColumn("head", expr(f"least(length, {window} - at % {window})"))
        .withColumn(
            "skip", expr("explode(IF(head < length, array(0L, head), array(0L)))")
        )
        .withColumn("length", expr("IF(skip = 0, head, length - head)"))
    )
    return assigned_chunks.selectExpr(
        "doc_id",
        "start + skip AS start",
        "length",
        f"substring(ids, CAST(skip * {ID.itemsize} + 1 AS int), CAST(length * {ID.itemsize} AS int)) AS ids",
        "doc_tokens",
        f"(at + skip) DIV {window} AS sequence_id",
        f"(at + skip) % {window} AS offset",
    )


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Rank chunks of each length by ``draw``. Blocks are ranges of ``draw``, so the block count doesn't affect ranks."""
    target_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(chunks.sparkSession)
    block_size = min(CHUNKS_PER_BLOCK, sum(histogram.values()) // target_blocks + 1)
    n_blocks = sql_list(
        math.ceil(histogram.get(length, 0) / block_size) for length in range(window + 1)
    )
    chunks_with_block = chunks.withColumn(
        "block", expr(f"floor(draw * array({n_blocks})[CAST(length AS int)])")
    )
    return with_prefix_sum(
        chunks_with_block, "rank", lit(1), ["length"], "block", ["draw", ADDRESS]
    )


def assemble_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Assemble the chunks from :func:`pack` into training sequences: ``sequence_id, ids, doc_ids, lengths``.

    ``ids`` is padded to the window. The two arrays describe the chunks in order, for attention masks,
    and ``doc_ids`` keeps null and duplicate ids. Other columns are ignored, and empty input gives empty output.
    This is the only shuffle of the token ids; each group is a single sequence, regardless of text length.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, window * ID.itemsize, lit(np.array(pad_id, ID).tobytes())
    ).alias("ids")
    metadata_cols = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", padded_ids, *metadata_cols)
    )
