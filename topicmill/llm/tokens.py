"""Text tokenisation with a cache, so that each distinct word is encoded once.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers. Trainers read this
format directly, and Spark can slice, concatenate and hash it without processing individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    regexp_extract_all,
    substring,
    transform,
)
from tokenizers import Tokenizer, pre_tokenizers

from topicmill.functions.expressions import ColumnOrName
from topicmill.llm.batches import flatten, lengths_to_offsets, spans, unflatten

ID = np.dtype("<u4")

# The cache uses 120 MB when full. A cache key is a segment's bytes followed by its length.
CACHE_SLOT_BITS = 21
CACHE_KEY_BYTES = 24
CACHE_IDS = 8
# 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Tokenizers use on the order of 100x their input size in memory, so input is passed in small chunks.
PORTION_BYTES = 2**14


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder) / name)


def unpack_token_ids(ids: ColumnOrName) -> Column:
    """Unpack a binary column of token ids into an ``array<bigint>``."""

    def parse_id(hex_digits: Column) -> Column:
        big_endian = concat(
            *(substring(hex_digits, position, 2) for position in (7, 5, 3, 1))
        )
        return conv(big_endian, 16, 10).cast("bigint")

    return transform(regexp_extract_all(F.hex(ids), lit(".{8}"), 0), parse_id)


def word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries in UTF-8 texts: where a run of letters definitely ends, and before a space that follows non-whitespace.

    The byte-level pre-tokenizer regex never matches across these boundaries and has no lookbehind, so
    the segments can be encoded independently. No boundary is added before a space if the preceding
    character might be Unicode whitespace (lead byte C2 or E1 to E3).
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero((data == 0x20) & ~is_boundary[:-1])
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    maybe_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary[spaces[(prev1 > 0x20) & ~maybe_unicode_space]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _padded_prefixes(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the first ``width`` values of each item as a zero-padded row."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])


class CachingEncoder:
    """Encodes text columns, calling ``encode_segments`` only for cache misses.

    Segments are words if ``by_words`` is set, and whole texts otherwise. Short segments are stored in a fixed-size,
    direct-mapped cache, where a collision evicts the existing entry. Evictions cost time but never change the ids.
    """

    def __init__(
        self, encode_segments: Callable[[list[str]], pa.Array], by_words: bool
    ):
        self._encode_parts = encode_segments
        self._by_words = by_words
        self._slot_shift = np.uint64(64 - CACHE_SLOT_BITS)
        self._keys = np.zeros((2**CACHE_SLOT_BITS, CACHE_KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((2**CACHE_SLOT_BITS, CACHE_IDS), ID)
        self._n_ids = np.zeros(2**CACHE_SLOT_BITS, np.uint8)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for a binary array of texts, appending ``end_id`` to each if given."""
        data, offsets = flatten(texts)
        boundaries = (
            word_offsets(data, offsets) if self._by_words else np.unique(offsets)
        )
        segments = unflatten(data, boundaries).dictionary_encode()
        ids, segment_offsets = flatten(
            self._ids_of(segments.dictionary).take(segments.indices), ID
        )
        offsets = segment_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each segment. Segments must be distinct and non-empty."""
        data, offsets = flatten(segments)
        keys = _padded_prefixes(data, offsets, CACHE_KEY_BYTES)
        keys[:, -1] = lengths = np.minimum(np.diff(offsets), CACHE_KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = (
            reduce(lambda acc, x: (acc ^ x) * HASH_MULTIPLIER, keys.T, np.uint64(0))
            >> self._slot_shift
        )
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        n_ids = self._n_ids.take(slots[is_hit])
        cached_ids = self._ids.take(slots[is_hit], axis=0)[
            np.arange(CACHE_IDS) < n_ids[:, None]
        ]

        misses = np.flatnonzero(~is_hit)
        encoded = self._in_portions(segments.take(misses))
        self._remember(
            slots[misses], keys[misses], encoded, lengths[misses] < CACHE_KEY_BYTES
        )
        gather_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(n_ids) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(
            [unflatten(cached_ids, lengths_to_offsets(n_ids)), encoded]
        ).take(gather_indices)

    def _in_portions(self, segments: pa.Array) -> pa.Array:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        chunks = [
            self._encode_parts(texts[start:end])
            for start, end in spans(flatten(segments)[1], PORTION_BYTES)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        encoded: pa.Array,
        fits_in_key: np.ndarray,
    ) -> None:
        ids, offsets = flatten(encoded, ID)
        cacheable = np.flatnonzero(fits_in_key & (np.diff(offsets) <= CACHE_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[slots], self._n_ids[slots] = (
            keys[to_cache],
            np.diff(offsets)[to_cache],
        )
        self._ids[slots] = _padded_prefixes(ids, offsets, CACHE_IDS)[to_cache]


def _concat_parts(segments: list[str]) -> list[str]:
    """Merge segments into fewer strings for faster tokenisation, joining only where the tokenizer will split again."""
    boundaries = (
        i
        for i in range(1, len(segments))
        if segments[i][0] != " " or segments[i - 1][-1].isspace()
    )
    return [
        "".join(segments[start:end])
        for start, end in pairwise([0, *boundaries, len(segments)])
    ]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition, which is shipped with tasks so that executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def tokenizer_encoder(definition: str) -> CachingEncoder:
    """Return the per-process encoder for a ``tokenizers`` definition. Special tokens in the input are treated as plain text."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    by_words = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def encode_individually(segments: list[str]) -> pa.Array:
        return pa.array(
            np.array(
                tokenizer.encode(segment, add_special_tokens=False).ids, ID
            ).tobytes()
            for segment in segments
        )

    if not by_words:
        return CachingEncoder(encode_individually, by_words)
    # A byte-level token's string has one character per byte.
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    token_lengths = np.array(
        [len(tokenizer.id_to_token(token_id) or "") for token_id in range(vocab_size)]
    )

    def encode_batched(segments: list[str]) -> pa.Array:
        (encoding,) = tokenizer.encode_batch_fast(
            [_concat_parts(segments)], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID)
        token_offsets = lengths_to_offsets(token_lengths[ids])
        segment_offsets = lengths_to_offsets(
            [len(segment.encode()) for segment in segments]
        )
        if token_offsets[-1] != segment_offsets[-1]:
            return encode_individually(segments)
        return unflatten(ids, np.searchsorted(token_offsets, segment_offsets))

    return CachingEncoder(encode_batched, by_words)
