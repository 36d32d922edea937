"""Fixtures that get expected token ids from the public tokenizers. ``TOKENIZER_DIR`` must point to their directory."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from topicmill.llm.queries import TOKENIZER
from topicmill.llm.tokens import resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return resolve_vocabulary_path(TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that packs a full text's token ids, plus any trailing ids, as uint32 bytes."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True

    def encode(text, *trailing_ids):
        return np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                *trailing_ids,
            ],
            "<u4",
        ).tobytes()

    return encode
