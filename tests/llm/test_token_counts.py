"""Tests for token counting, using SentencePiece as the reference."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roadstead.llm import queries
from roadstead.llm.token_counts import PieceCounter, count_tokens
from roadstead.llm.vocabularies import vocabulary_path
from tests.comparison import assert_rows

EDGE_CASE_FRAGMENTS = [
    *"   ▁\n\r\t.-=*/aeinrst1é港🚢\x00",
    "<s>",
    "<0x41>",
    "the",
    "ing",
    " " * 15,
]


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library(model_path):
    processor = SentencePieceProcessor(model_file=urlparse(model_path).path)
    return lambda text: len(processor.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_path):
    return PieceCounter(Path(urlparse(model_path).path).read_bytes())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join)
        | st.text()
    )
)
def test_batch_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(texts).tolist() == list(map(library, texts))


@pytest.mark.parametrize("unit", [" ", "a", "-", "ha", "theinterest", "=-"])
def test_runs_of_tied_pairs_match_sentencepiece_at_any_length(counter, library, unit):
    texts = [unit * repeats + "x" for repeats in (*range(140), 1000, 20_001)]
    assert counter.count(texts).tolist() == list(map(library, texts))


def test_invalid_utf8_counts_as_replacement_character(spark, model_path, library):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert_rows(count_tokens(invalid_df, model_path), [(1, 4, library("a\ufffd"))])
