"""Tests for the toxicity lexicon and its learned parameters. All insults are synthetic."""

import zlib

import pytest

from roadstead.llm import queries
from roadstead.llm.lexicon import Lexicon

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
CUSTOM_LEXICON = Lexicon(
    {"bilge": 1.0, "bilge rat": 2.0, "scallywag*": 1.5, "sot": 1.0}, ["bilge pump*"]
)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You BILGE!!", 1.0),
        ("b1lg3 bi1ge b!lge $0t", 4.0),
        ("b\N{GREEK SMALL LETTER IOTA}lg\N{CYRILLIC SMALL LETTER IE}", 1.0),
        ("ｂｉｌｇｅ bílgé bil\N{ZERO WIDTH SPACE}ge", 3.0),
        ("bilge,\n rat", 2.0),
        ("scallywags", 1.5),
        ("the bilge pumps, you bilge", 1.0),
        ("bilgewater and sotto voce at berth 507", 0.0),
        ("", 0.0),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, weight):
    assert CUSTOM_LEXICON.search(text).weight == weight


def test_empty_lexicon_returns_no_matches():
    assert Lexicon({}, []).search("two words") == (2, 0.0, [])
