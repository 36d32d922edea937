"""Vectorized patched frame-of-reference (PFOR) compression of token ids (Zukowski et al., 2006).

Each block holds 128 ids and has the following little-endian layout::

    minimum u32 | width u8 | n_exceptions u8 | exception_bytes u8
    the low ``width`` bits of each delta (id - minimum), first id in the least significant bits
    for each delta wider than ``width``: its position u8, then its high bits in ``exception_bytes`` bytes
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from topicmill.llm.batches import lengths_to_offsets
from topicmill.llm.tokens import ID

IDS_PER_BLOCK = 128
HEADER_DTYPE = np.dtype(
    [
        ("minimum", ID),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
WORD_BITS = 32


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the byte buffer and the block offsets.

    Each block is packed at the smallest bit width that fits ``percentile`` percent of its ids.
    The last block is padded by repeating the last id.
    """
    blocks = (
        np.append(ids, ids[-1:].repeat(-len(ids) % IDS_PER_BLOCK))
        .astype(ID)
        .reshape(-1, IDS_PER_BLOCK)
    )
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    n_covered = max(1, math.ceil(IDS_PER_BLOCK * percentile / 100))
    width = _bit_length(np.partition(deltas, n_covered - 1, axis=1)[:, n_covered - 1])
    low_mask = ((1 << width) - 1).astype(ID)[:, None]
    exception_blocks, exception_positions = np.nonzero(deltas > low_mask)

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["n_exceptions"] = n_exceptions = np.bincount(
        exception_blocks, minlength=len(blocks)
    )
    headers["exception_bytes"] = exception_bytes = (
        _bit_length(deltas.max(axis=1)) - width + 7
    ) // 8
    offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize
        + _packed_bytes(width)
        + n_exceptions * (1 + exception_bytes)
    )

    buffer = np.zeros(offsets[-1], np.uint8)
    _scatter(
        buffer, offsets[:-1], headers.view(np.uint8).reshape(-1, HEADER_DTYPE.itemsize)
    )
    for bits in np.unique(width[width > 0]).tolist():
        block_indices = np.flatnonzero(width == bits)
        _scatter(
            buffer,
            offsets[block_indices] + HEADER_DTYPE.itemsize,
            _pack(deltas[block_indices] & low_mask[block_indices], bits),
        )
    _, exception_offsets = _exception_offsets(headers, offsets)
    buffer[exception_offsets] = exception_positions
    high_bits = deltas[exception_blocks, exception_positions] >> width[exception_blocks]
    for byte in range(exception_bytes.max(initial=0)):
        has_byte = exception_bytes[exception_blocks] > byte
        buffer[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return buffer, offsets


def decode_blocks(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``offsets`` and return their ids, including any trailing padding."""
    headers = (
        sliding_window_view(buffer, HEADER_DTYPE.itemsize)[offsets[:-1]]
        .view(HEADER_DTYPE)
        .ravel()
    )
    width = headers["width"]
    blocks = np.zeros((len(headers), IDS_PER_BLOCK), ID)
    for bits in np.unique(width[width > 0]).tolist():
        block_indices = np.flatnonzero(width == bits)
        packed = sliding_window_view(buffer, _packed_bytes(bits))[
            offsets[block_indices] + HEADER_DTYPE.itemsize
        ]
        blocks[block_indices] = _unpack(packed, bits)
    exception_blocks, exception_offsets = _exception_offsets(headers, offsets)
    high_bits = np.zeros(len(exception_offsets), ID)
    for byte in range(headers["exception_bytes"].max()):
        has_byte = headers["exception_bytes"][exception_blocks] > byte
        high_bits[has_byte] |= (
            buffer[exception_offsets[has_byte] + 1 + byte].astype(ID) << 8 * byte
        )
    blocks[exception_blocks, buffer[exception_offsets]] |= (
        high_bits << width[exception_blocks]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_bytes(width: np.ndarray | int) -> np.ndarray | int:
    return width * (IDS_PER_BLOCK // 8)


def _scatter(buffer: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    if len(rows):
        sliding_window_view(buffer, rows.shape[1], writeable=True)[starts] = rows


def _exception_offsets(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    exception_blocks = np.repeat(np.arange(len(headers)), headers["n_exceptions"])
    entries_from_end = lengths_to_offsets(headers["n_exceptions"])[
        exception_blocks + 1
    ] - np.arange(len(exception_blocks))
    return exception_blocks, offsets[exception_blocks + 1] - entries_from_end * (
        1 + headers["exception_bytes"][exception_blocks]
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each block into a row of bytes. Each group of 32 values fills exactly ``width`` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), ID)
    for index, lane in enumerate(lanes):
        word, shift = divmod(index * width, WORD_BITS)
        words[word] |= lane << shift
        if shift + width > WORD_BITS:
            words[word + 1] |= lane >> (WORD_BITS - shift)
    return np.ascontiguousarray(words.T).reshape(len(blocks), -1).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view(ID).reshape(-1, width).T)
    lanes = np.empty((WORD_BITS, words.shape[1]), ID)
    for index in range(WORD_BITS):
        word, shift = divmod(index * width, WORD_BITS)
        lanes[index] = words[word] >> shift
        if shift + width > WORD_BITS:
            lanes[index] |= words[word + 1] << (WORD_BITS - shift)
    return (lanes & (2**width - 1)).T.reshape(-1, IDS_PER_BLOCK)
