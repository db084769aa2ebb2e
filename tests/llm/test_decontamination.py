"""Tests for benchmark overlap detection, using brute-force search as the reference."""

import random

import pytest

from roadstead.llm import queries
from roadstead.llm.decontamination import (
    OverlapConfig,
)
from tests.llm import brute_force

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def expected_report(rows, items):
    return [
        (doc_id, *brute_force.measure_contamination(text, items))
        for doc_id, text in rows
    ]


def random_text(rng, num_words):
    return " ".join(rng.choices(["ebb", "Flood", "slack,"], k=num_words))


def test_rejects_invalid_containment_threshold():
    with pytest.raises(ValueError, match="containment"):
        OverlapConfig(containment=0)
