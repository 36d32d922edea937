"""Tests that word-by-word tokenisation and byte-pair encoding match the reference libraries run on whole texts."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from topicmill.llm import byte_pairs, tokens
from topicmill.llm.batches import unflatten
from topicmill.llm.queries import TOKEN_RANKS
from topicmill.sources.tables import frame_from_rows

FRAGMENTS = [*" \n\t\r\x1c'.,7aZé中 \u0085  　\U0001f600", "  ", "'s", "'ll", "the"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def encoded(encoder, texts):
    return unflatten(
        *encoder.encode(pa.array([text.encode() for text in texts]))
    ).to_pylist()


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def build_tiktoken_encoding(ranks, pattern=byte_pairs.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(
    tokenizer_file, plain_ids, texts
):
    encoder = tokens.tokenizer_encoder(tokens.read_tokenizer(tokenizer_file))
    assert encoded(encoder, texts) == list(map(plain_ids, texts))


def test_cache_eviction_does_not_change_token_ids(
    tokenizer_file, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 5)
    encoder = tokens.tokenizer_encoder.__wrapped__(
        tokens.read_tokenizer(tokenizer_file)
    )
    assert all(
        encoded(encoder, [generate_text(seed % 7)])
        == [plain_ids(generate_text(seed % 7))]
        for seed in range(20)
    )


def test_long_words_with_common_prefix_do_not_collide(tokenizer_file, plain_ids):
    encoder = tokens.tokenizer_encoder(tokens.read_tokenizer(tokenizer_file))
    for text in (
        char * length + suffix
        for char in "a\0"
        for length in range(20, 27)
        for suffix in ("", "b", "c")
    ):
        assert encoded(encoder, [text]) == [plain_ids(text)]


def test_non_byte_level_tokenizer_falls_back_to_whole_texts():
    path = tokens.resolve_vocabulary_path("word_bpe_49k.json")
    text = "It's  TWO words."
    expected = packed(
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )
    assert encoded(
        tokens.tokenizer_encoder(tokens.read_tokenizer(path)), ["", text]
    ) == [b"", expected]


def test_unpacks_token_ids_to_array(spark):
    df = frame_from_rows(spark, [(packed([1, 258, 2**32 - 1]),), (b"",)], "ids binary")
    assert_rows_equal(
        df.select(tokens.unpack_token_ids("ids")), [([1, 258, 2**32 - 1],), ([],)]
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=6),
)
def test_merges_match_tiktoken_for_any_rank_order(rng, pieces):
    merged_tokens = [
        "".join(letters).encode()
        for length in (2, 3, 4)
        for letters in product("ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *rng.sample(merged_tokens, 18)]
        )
    }
    pieces = [*pieces, ("".join(pieces) * 600)[: byte_pairs.MAX_MATRIX_WIDTH + 1]]
    reference = build_tiktoken_encoding(ranks)
    expected = {
        piece.encode(): packed(reference.encode_ordinary(piece)) for piece in pieces
    }
    assert byte_pairs.BytePairMerger(ranks).encode(list(expected)) == expected


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (TOKEN_RANKS, byte_pairs.SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"\S+ ?|\s"),
    ],
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name, pattern):
    path = tokens.resolve_vocabulary_path(name)
    rows = make_edge_case_rows()
    reference = build_tiktoken_encoding(
        byte_pairs.parse_ranks(Path(path).read_bytes()), pattern
    )
    expected = [
        (doc_id, packed(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        byte_pairs.decode(
            byte_pairs.encode(documents(spark, rows), path, pattern), path
        ),
        expected,
    )
    assert_rows_equal(
        byte_pairs.encode(documents(spark, rows), path, pattern, and_decode=True),
        expected,
    )


def test_decode_handles_empty_input_and_null_ids_and_rejects_unknown_ids(spark):
    path = tokens.resolve_vocabulary_path(TOKEN_RANKS)
    assert_rows_equal(
        byte_pairs.decode(byte_pairs.encode(documents(spark, []), path), path), []
    )
    assert_rows_equal(
        byte_pairs.decode(
            frame_from_rows(spark, [(None, 1)], "ids binary, decoded int"), path
        ),
        [(b"", b"")],
    )
    with pytest.raises(Exception, match="IndexError"):
        byte_pairs.decode(
            frame_from_rows(spark, [(packed([60_000]),)], "ids binary"), path
        ).collect()
