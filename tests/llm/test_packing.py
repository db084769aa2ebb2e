"""Tests for sequence packing against the tokenizer library and a reference sum-of-squares rule."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadstead.llm import queries
from roadstead.llm.encoding import Encoder
from roadstead.llm.packing import PackingConfig, Piece, best_fill_level, pack
from roadstead.llm.vocabularies import vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r.,'sa1é!\x00\x1c\x85\xa0\u2003\u3000🚢<",
    "<|endoftext|>",
    "'ll",
    "The",
]


def read_vocabulary_bytes(name: str = queries.PACKING_VOCABULARY) -> bytes:
    return Path(urlparse(vocabulary_path(name)).path).read_bytes()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_buffer(read_vocabulary_bytes())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary_bytes())


def make_documents(sizes):
    return [
        Piece(doc_id, 0, size, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


@settings(max_examples=500, deadline=None)
@example(["\n\n", "0"])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(library, encoder, texts):
    actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == list(map(library, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary_bytes("word_bpe_49k.json")
    text = "Slack  water, then EBB.\nAgain"
    expected = (
        Tokenizer.from_buffer(vocabulary).encode(text, add_special_tokens=False).ids
    )
    assert Encoder(vocabulary).encode([text.encode()])[0].tolist() == expected


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimizes_sum_of_squares(open_window_counts, size):
    counts = np.array([0, *open_window_counts, 0], np.int32)

    def sum_of_squares(level):
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum()

    levels = [level for level in range(11 - size) if level == 0 or counts[level]]
    assert best_fill_level(counts, size) == min(reversed(levels), key=sum_of_squares)


@given(st.lists(st.integers(1, 100)), st.integers(1, 32), st.sampled_from([64, 10**6]))
def test_each_token_is_packed_into_exactly_one_window(sizes, min_gap, open_tokens):
    config = PackingConfig(length=32, least_gap=min_gap, open_tokens=open_tokens)
    windows = list(pack(make_documents(sizes), config))
    pieces = [piece for window in windows for piece in window]
    assert all(0 < sum(len(piece.ids) for piece in window) <= 32 for window in windows)
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted((piece.doc_id, n) for piece in pieces for n in piece.ids)
    assert packed_tokens == [
        (doc_id, n) for doc_id, size in enumerate(sizes) for n in range(size)
    ]


def test_packing_achieves_high_fill_rate_without_splitting_documents():
    sizes = random.Random(1).choices(range(1, 61), k=20_000)
    windows = list(
        pack(make_documents(sizes), PackingConfig(length=100, least_gap=100))
    )
    assert sum(map(len, windows)) == len(sizes)
    assert sum(sizes) > 0.99 * 100 * len(windows)
