"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicmill.llm.batches import lengths_to_offsets, unflatten

# Lookup tables of the UTF-8 bytes that belong to words: all except ASCII whitespace, or ASCII non-alphanumerics.
NOT_WHITE_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


class TokenizedWords(NamedTuple):
    """The words of a batch, with their end byte positions (``ends``) and the ``offsets`` of each text's words."""

    spellings: pa.Array
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def tokenize_words(
    content: np.ndarray, offsets: np.ndarray, word_byte_table: np.ndarray
) -> TokenizedWords:
    """Split each text concatenated in ``content`` into maximal runs of the bytes flagged in ``word_byte_table``."""
    in_word = word_byte_table.take(content)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(content) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedWords(
        unflatten(content[in_word], lengths_to_offsets(ends - starts)),
        ends,
        np.searchsorted(starts, offsets),
    )
