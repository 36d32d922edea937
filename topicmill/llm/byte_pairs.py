"""Vectorized byte-level BPE encoding and decoding using a token ranks file.

Pre-tokenized pieces of similar length are padded into one matrix. At each step, every row merges its
leftmost lowest-rank pair and is compacted. Rows with no mergeable pair are removed from the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from topicmill.llm.batches import flatten, map_column, text_bytes, unflatten
from topicmill.llm.tokens import HASH_MULTIPLIER, ID, CachingEncoder

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED_SCHEMA = "ids binary"
DECODED_SCHEMA = "ids binary, decoded binary"

# Sentinel rank for pairs that can't be merged. Also used as row padding.
NO_RANK = np.iinfo(np.int32).max
# Longer pieces are processed individually, with multiple merges per iteration.
MAX_MATRIX_WIDTH = 512


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Encode each row of ``docs (doc_id, text)`` as ``doc_id, ids``, in the :mod:`topicmill.llm.tokens` id format.

    Each match of ``pattern`` is encoded independently, with no special tokens. ``and_decode`` also adds
    the output of :func:`decode`, avoiding a second Python worker per task.

    Null or empty text produces no ids. Rows are processed independently, so duplicate rows and null
    document ids pass through. Other columns are ignored, and empty input produces empty output. No
    shuffle is needed. Each text is encoded whole in one task, so memory use grows with text length.
    """
    definition = Path(ranks_file).read_bytes()

    def encode_slice(texts: pa.Array) -> list[pa.Array]:
        packed = unflatten(*_get_encoder(definition, pattern).encode(texts))
        return _append_decoded(packed, definition) if and_decode else [packed]

    return map_column(
        docs.select("doc_id", text_bytes()),
        "text",
        encode_slice,
        DECODED_SCHEMA if and_decode else ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode the ``ids`` column to bytes, adding or replacing the ``decoded`` column.

    The output is binary because a partial token sequence can end mid-character. Null ``ids`` decode to
    empty bytes, and an out-of-vocabulary id raises an error.
    """
    ids_df = encoded_df.drop("decoded").withColumn("ids", coalesce("ids", lit(b"")))
    return map_column(
        ids_df,
        "ids",
        partial(_append_decoded, definition=Path(ranks_file).read_bytes()),
        DECODED_SCHEMA,
    )


def _append_decoded(packed: pa.Array, definition: bytes) -> list[pa.Array]:
    ids, offsets = flatten(packed, ID)
    tokens = _tokens_by_id(definition).take(ids)
    if tokens.null_count:
        raise IndexError("An id lies in a gap of the vocabulary.")
    token_bytes, token_offsets = flatten(tokens)
    return [packed, unflatten(token_bytes, token_offsets[offsets])]


def parse_ranks(definition: bytes) -> dict[bytes, int]:
    """Parse lines of ``<base64 token> <rank>`` into a token-to-rank mapping."""
    lines = filter(None, map(bytes.split, definition.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _tokens_by_id(definition: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(definition).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, pattern: str) -> CachingEncoder:
    merger = BytePairMerger(parse_ranks(definition))
    splitter = regex.compile(pattern)

    def encode_parts(parts: list[str]) -> pa.Array:
        pieces = [
            [match[0].encode() for match in splitter.finditer(part) if match[0]]
            for part in parts
        ]
        ids_by_piece = merger.encode(list(set(chain.from_iterable(pieces))))
        return pa.array(
            [
                b"".join(map(ids_by_piece.__getitem__, part_pieces))
                for part_pieces in pieces
            ]
        )

    return CachingEncoder(encode_parts, by_words=pattern == SPLIT_PATTERN)


class PairRankTable:
    """An open-addressing hash table mapping a pair of adjacent tokens to the rank of the merged token."""

    EMPTY = -1

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(2**self._bits, self.EMPTY, np.int64)
        self._ranks = np.full(2**self._bits, NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] == self.EMPTY
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, returning :data:`NO_RANK` for pairs that can't be merged."""
        keys, slots = self._locate(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != self.EMPTY)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


class BytePairMerger:
    """Applies BPE merges to pre-tokenized pieces. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRankTable(ranks)

    def encode(self, pieces: Sequence[bytes]) -> dict[bytes, bytes]:
        """Map each non-empty piece to its packed token ids. Pieces already in the vocabulary skip merging."""
        encoded, buckets = {}, {}
        for piece in pieces:
            if piece in self._ranks:
                encoded[piece] = self._ranks[piece].to_bytes(ID.itemsize, "little")
            elif len(piece) > MAX_MATRIX_WIDTH:
                encoded[piece] = (
                    self._merge_long(self._padded([piece])[0]).astype(ID).tobytes()
                )
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for bucket in buckets.values():
            for row, ids in self._merge_matrix(self._padded(bucket)):
                encoded[bucket[row]] = ids[ids != NO_RANK].astype(ID).tobytes()
        return encoded

    def _padded(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Build a matrix with one row of byte ids per piece, padded on both sides so every pair has two neighbours."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        columns = np.arange(lengths.max() + 2)
        tokens = np.full((len(pieces), len(columns)), NO_RANK, np.int32)
        is_token = (columns > 0) & (columns <= lengths[:, None])
        tokens[is_token] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        return tokens

    def _merge_matrix(self, tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's index and final tokens. ``ranks[r, c]`` is the rank of the pair starting at column c."""
        row_ids = np.arange(len(tokens))
        ranks = self._pairs.ranks(tokens, np.roll(tokens, -1, axis=1))
        while True:
            min_rank = ranks.min(axis=1)
            done = min_rank == NO_RANK
            yield from zip(row_ids[done].tolist(), tokens[done])
            if done.all():
                return
            row_ids, tokens, ranks, min_rank = (
                values[~done] for values in (row_ids, tokens, ranks, min_rank)
            )
            rows = np.arange(len(tokens))
            pos = ranks.argmin(axis=1)
            keep_mask = np.arange(tokens.shape[1]) != pos[:, None] + 1
            tokens, ranks = tokens[keep_mask].reshape(len(rows), -1), ranks[
                keep_mask
            ].reshape(len(rows), -1)
            tokens[rows, pos] = min_rank
            ranks[rows, pos - 1] = self._pairs.ranks(tokens[rows, pos - 1], min_rank)
            ranks[rows, pos] = self._pairs.ranks(min_rank, tokens[rows, pos + 1])

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge a single padded row, batching merges of the same rank from left to right.

        A batch ends at the first merge that creates a lower-rank pair, since that pair must be merged next.
        The result matches sequential merging, but a million identical bytes take only a few iterations.
        """
        ranks = self._pairs.ranks(tokens, np.roll(tokens, -1))
        while (min_rank := ranks.min()) != NO_RANK:
            pos = np.flatnonzero(ranks == min_rank)
            run_start = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = pos[(pos - run_start) % 2 == 0]
            merged = np.full(len(pos), min_rank)
            left = np.where(np.diff(pos, prepend=-2) == 2, min_rank, tokens[pos - 1])
            has_lower_rank = (
                np.minimum(
                    self._pairs.ranks(left, merged),
                    self._pairs.ranks(merged, tokens[pos + 2]),
                )
                < min_rank
            )
            pos = pos[: has_lower_rank.argmax() + 1] if has_lower_rank.any() else pos
            tokens[pos] = min_rank
            tokens = np.delete(tokens, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            pos = pos - np.arange(len(pos))
            changed = np.concatenate([pos - 1, pos])
            ranks[changed] = self._pairs.ranks(tokens[changed], tokens[changed + 1])
        return tokens[1:-1]
