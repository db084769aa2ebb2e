"""Weighted lexicon matching with Aho-Corasick, robust to obfuscated spelling."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import ahocorasick

# Maps Latin letters to their Cyrillic, Greek and other homoglyphs. The letters i and l are
# treated as one because they share the same lookalike characters.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСς",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "lLłіІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Maps leetspeak digits and symbols to the letters they replace within a word.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")

# Benign phrases containing a word that may be abusive on its own.
ALLOWLISTED_PHRASES = (
    "clown fish",
    "dumb terminal",
    "garbage collect*",
    "idiot proof",
    "kill switch",
    "kill the process",
    "killer whale*",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
)


class _NormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point)).translate(
            _HOMOGLYPH_TO_LATIN
        )
        self[code_point] = "".join(
            char if char.isalnum() or char in "@$!" else " "
            for char in decomposed.casefold().translate(_HOMOGLYPH_TO_LATIN)
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[run.start() - 1] != " "
    precedes_letter = run.string[run.end()] != " "
    symbols = (
        run[0] if precedes_letter and "!!" not in run[0] else run[0].replace("!", " ")
    )
    return (
        symbols.translate(_LEETSPEAK_TABLE)
        if follows_letter or precedes_letter
        else symbols
    )


def normalize_words(text: str) -> list[str]:
    """Split into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak.

    Standalone numbers are preserved.
    """
    return _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, f" {text.translate(_NORMALIZATION_TABLE)} "
    ).split()


class LexiconMatches(NamedTuple):
    """Result of a lexicon search: the text's word count, total match weight and distinct terms."""

    n_words: int
    weight: float
    terms: list[str]


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus an allowlist of phrases within which matches are ignored.

    Terms match whole words; a trailing `*` matches any suffix. When several terms start
    at the same word, only the one with the highest weight counts.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        # If entries normalize to the same pattern, exceptions take priority, then the highest weight.
        sorted_terms = sorted(self.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [*sorted_terms, *dict.fromkeys(self.exceptions).items()]:
            if words := normalize_words(term):
                pattern = f" {' '.join(words)}" + ("" if term.endswith("*") else " ")
                automaton.add_word(pattern, (len(pattern), term, weight))
        automaton.make_automaton()
        return automaton

    def search(self, text: str) -> LexiconMatches:
        """Find and score all lexicon matches in `text` in a single pass."""
        words = normalize_words(text)
        term_matches, allowlist_ends = [], {}
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        for end, (length, term, weight) in matches:
            if weight is None:
                allowlist_ends.update(dict.fromkeys(range(end - length + 1, end), end))
            else:
                term_matches.append((weight, term, end - length + 1, end))
        best_by_start = {
            start: (weight, term)
            for weight, term, start, end in sorted(term_matches)
            if allowlist_ends.get(start, -1) < end
        }
        total_weight = sum((weight for weight, _ in best_by_start.values()), 0.0)
        return LexiconMatches(
            len(words),
            total_weight,
            sorted({term for _, term in best_by_start.values()}),
        )
