"""Unicode lookup tables for vectorized character classification."""

from __future__ import annotations

import sys

import numpy as np

_ALL_CODE_POINTS = np.arange(sys.maxunicode + 1, dtype="<u4")
_CHARACTERS = _ALL_CODE_POINTS.view("<U1")

IS_LETTER = np.strings.isalpha(_CHARACTERS)
IS_UPPERCASE = np.strings.isupper(_CHARACTERS)
# Combining marks, used for vowels in many scripts, are not letters but must not split words.
IS_WORD_SEPARATOR = ~IS_LETTER & (
    (_ALL_CODE_POINTS < 0x80)
    | np.strings.isspace(_CHARACTERS)
    | np.strings.isdigit(_CHARACTERS)
)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of code points for indexing the lookup tables."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
