"""Binary token id files that support random access by a trainer.

A dataset is a directory of ``.tokens`` files and a Parquet ``manifest`` that lists them in order. Each
task attempt writes uniquely named files, and only those in the manifest are read, so a failed or
retried task can't corrupt the dataset. File layout, with all numbers as little-endian 64-bit integers::

    the blocks encoded by :mod:`topicmill.llm.frame_blocks`
    the start offset of each block, then the end offset of the last
    each document's id
    the token offset of each document, then the total token count
    n_blocks | n_documents | n_null_ids | the eight bytes of MAGIC

Tasks open the files through PyArrow, so the directory must be on a filesystem it supports, such as S3,
GCS, HDFS or a shared mount.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from topicmill.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    slice_batches,
    spans,
    text_bytes,
    unflatten,
)
from topicmill.llm.frame_blocks import IDS_PER_BLOCK, decode_blocks, encode_blocks
from topicmill.llm.rows import with_prefix_sum
from topicmill.llm.tokens import ID, read_tokenizer, tokenizer_encoder
from topicmill.shipping import RecordBatchIterator, map_batches
from topicmill.sources import filesystem
from topicmill.sources.scratch import materialize
from topicmill.sources.versions import get_latest_version_path, new_version

MAGIC = b"TOKPFOR1"
FOOTER = struct.Struct("<3q8s")
INDEX_DTYPE = np.dtype("<i8")
FILES_SCHEMA = "task int, number int, file string, n_docs bigint, n_tokens bigint"
TASKS_PER_BLOCK = 1024

# A batch's document ids, concatenated tokens, and per-document offsets into those tokens.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    output: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 2**28,
) -> None:
    """Tokenise ``docs (doc_id, text)`` and write them in ascending id order as a new version of the dataset ``output``.

    Each document ends with ``end_id``; a null or empty text produces only that id. Null ids sort first, ties
    are broken by a hash of the text, and duplicate rows are all written. A file is closed once it reaches
    ``file_tokens`` tokens, and documents never span files. Other columns are ignored; empty input writes an
    empty dataset. A very long text is tokenised whole in one task, so memory use grows with its length.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must lie above 0 and at most at 100.")
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes()).withColumn(
        "tie", xxhash64("text")
    )
    sorted_texts = (
        texts.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )

    with new_version(spark, output) as version_path:
        version_uri = _qualify_path(spark, version_path)

        def write_partition(batches: RecordBatchIterator) -> RecordBatchIterator:
            fs, path = FileSystem.from_uri(version_uri)
            fs.create_dir(path)
            partition_id = TaskContext.get().partitionId()
            encoder = tokenizer_encoder(tokenizer_json)
            encoded_batches = (
                (batch["doc_id"], *encoder.encode(batch["text"], end_id))
                for batch in slice_batches(batches, "text")
            )
            for file_index, first_batch in enumerate(encoded_batches):
                file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.tokens"
                with fs.open_output_stream(f"{path}/{file_name}") as stream:
                    n_docs, n_tokens = write_file(
                        stream,
                        chain([first_batch], encoded_batches),
                        percentile,
                        file_tokens,
                    )
                columns = [
                    np.int32([partition_id]),
                    np.int32([file_index]),
                    [file_name],
                    [n_docs],
                    [n_tokens],
                ]
                yield pa.record_batch(
                    columns, ["task", "number", "file", "n_docs", "n_tokens"]
                )

        files = materialize(
            map_batches(sorted_texts, write_partition, FILES_SCHEMA)
        ).selectExpr("*", f"task DIV {TASKS_PER_BLOCK} AS block")
        manifest = with_prefix_sum(
            files, "start", col("n_tokens"), [], "block", ["task", "number"]
        )
        manifest.select("file", "start", "n_docs", "n_tokens").write.parquet(
            f"{version_path}/manifest"
        )


def read_token_files(spark: SparkSession, output: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document in a dataset; ``start`` is its global token offset."""
    version_path = get_latest_version_path(spark, output)
    version_uri = _qualify_path(spark, version_path)

    def read_partition(batches: RecordBatchIterator) -> RecordBatchIterator:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_token_file(f"{version_uri}/{entry['file']}") as file:
                for start, end in spans(file.doc_offsets, SLICE_BYTES // ID.itemsize):
                    offsets = file.doc_offsets[start : end + 1]
                    ids = unflatten(
                        file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    columns = [
                        file.doc_ids[start:end],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.parquet(f"{version_path}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "start"
    )
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme that Spark would resolve it to."""
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(
    stream: pa.NativeFile,
    batches: Iterable[EncodedBatch],
    percentile: float,
    file_tokens: int,
) -> tuple[int, int]:
    """Write batches until they are exhausted or the file is full, and return its document and token counts."""
    doc_ids, doc_lengths, block_lengths = [], [], []
    pending_tokens = np.zeros(0, ID)
    n_tokens = 0
    n_null_ids = 0

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = encode_blocks(ids, percentile)
        stream.write(data.tobytes())
        block_lengths.append(np.diff(offsets))

    for batch_doc_ids, tokens, offsets in batches:
        doc_ids.append(batch_doc_ids.fill_null(0).to_numpy().copy())
        doc_lengths.append(np.diff(offsets))
        n_null_ids += batch_doc_ids.null_count
        n_tokens += len(tokens)
        pending_tokens = np.concatenate([pending_tokens, tokens])
        full_blocks, pending_tokens = np.split(
            pending_tokens, [len(pending_tokens) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending_tokens)

    block_offsets, doc_offsets = (
        lengths_to_offsets(np.concatenate(lengths))
        for lengths in (block_lengths, doc_lengths)
    )
    stream.write(
        np.concatenate([block_offsets, *doc_ids, doc_offsets])
        .astype(INDEX_DTYPE)
        .tobytes()
    )
    stream.write(
        FOOTER.pack(len(block_offsets) - 1, len(doc_offsets) - 1, n_null_ids, MAGIC)
    )
    return len(doc_offsets) - 1, n_tokens


class TokenFile:
    """Random-access reader for one token file. Opening it reads only the footer and indexes."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = source.size() - FOOTER.size
        footer = source.read_at(FOOTER.size, footer_start) if footer_start >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("This is not a complete file of token ids.")
        n_blocks, n_docs, n_null_ids, _ = FOOTER.unpack(footer)
        index_bytes = (n_blocks + 2 * n_docs + 2) * INDEX_DTYPE.itemsize
        index = np.frombuffer(
            source.read_at(index_bytes, footer_start - index_bytes), INDEX_DTYPE
        )
        self.block_offsets, doc_ids, self.doc_offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.doc_offsets[-1]:
            raise IndexError(f"The file has no tokens from {start} to {stop}.")
        first_block, offset_in_block = divmod(start, IDS_PER_BLOCK)
        offsets = self.block_offsets[first_block : (stop - 1) // IDS_PER_BLOCK + 2]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets - offsets[0])[
            offset_in_block : offset_in_block + stop - start
        ]


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open one token file of a dataset. Does not require a Spark session."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as source:
        yield TokenFile(source)
