"""Detect license notices in text using conditional compression.

A candidate block is a span of text with closely spaced shingles that also occur in the templates.
It is compressed once with each template as a raw Zstandard dictionary: the more bytes a template
saves, the more of the block it matches. The top candidates are verified by word-level alignment.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import islice, pairwise
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from roadstead.llm.documents import sanitize_text
from roadstead.llm.license_templates import TEMPLATES, LicenseTemplate
from roadstead.llm.workers import make_scalar_udf

MIN_SIMILARITY = 0.8

_NOTICES_SCHEMA = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, license: STRING, form: STRING, verdict: STRING, "
    "similarity: DOUBLE, saved_bytes: INT, "
    "differences: ARRAY<STRUCT<expected: STRING, found: STRING>>>>"
)

_SHINGLE_WORDS = 3

# Extend a block while the next matching shingle starts within this many words.
_BLOCK_GAP = 40

# Pad long blocks by this many words on each side, in case their first or last words were edited.
_BLOCK_MARGIN = 10

# Shorter templates must match exactly, since one changed word can mean a different license.
_SHORT_TEMPLATE_WORDS = 20

# After the first confirmed match, only check templates that save nearly as many bytes.
_CANDIDATE_CUTOFF_RATIO = 0.7
_CANDIDATE_TOLERANCE_BYTES = 8

# A difference changes the license terms if it contains one of these words or is clause-length.
_TERM_CHANGING_WORDS = frozenset(
    "no not non never nor without except only unless commercial noncommercial prohibited "
    "lesser affero later".split()
)
_MIN_CLAUSE_WORDS = 7

_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()

Words = tuple[str, ...]


class LicenseNotice(NamedTuple):
    """A confirmed template match and its differences from the template."""

    start: int
    end: int
    license: str
    form: str
    verdict: str
    similarity: float
    saved_bytes: int
    differences: list[tuple[str, str]]


def _normalize_text(text: str) -> str:
    """Lowercase ASCII alphanumerics and replace everything else with spaces, preserving offsets."""
    return (
        text.encode("ascii", "replace")
        .translate(_NORMALIZATION_TABLE)
        .decode()
        .replace("licence", "license")
    )


def _shingles(words: Sequence[str]) -> Iterator[Words]:
    return zip(*(islice(words, offset, None) for offset in range(_SHINGLE_WORDS)))


def _compressor(dictionary: Words = ()) -> zstandard.ZstdCompressor:
    content = " ".join(dictionary).encode()
    raw_dict = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        level=15, dict_data=raw_dict if dictionary else None
    )


def _changes_terms(expected: Words, found: Words) -> bool:
    return (
        max(len(expected), len(found)) >= _MIN_CLAUSE_WORDS
        or not _TERM_CHANGING_WORDS.isdisjoint(expected + found)
        or any(word.isdigit() for word in expected)
    )


def _align(
    template_words: Words, block: Words
) -> tuple[int, int, list[tuple[Words, Words]]] | None:
    """Return the template's start, end and (expected, found) differences in `block`, or None."""
    runs = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()
    anchor_indices = [
        index for index, run in enumerate(runs) if run.size >= _SHINGLE_WORDS
    ]
    if not anchor_indices:
        return None
    first = runs[anchor_indices[0]]
    last = runs[anchor_indices[-1]]
    # Ignore spurious matches on common words far outside the anchor runs.
    valid_range = range(
        first.b - first.a - _SHINGLE_WORDS,
        last.b - last.a + len(template_words) + _SHINGLE_WORDS,
    )
    runs = [run for run in runs if run.size and run.b in valid_range]
    differences = [(template_words[: runs[0].a], ())]
    for run, next_run in pairwise(runs):
        differences.append(
            (
                template_words[run.a + run.size : next_run.a],
                block[run.b + run.size : next_run.b],
            )
        )
    differences.append((template_words[runs[-1].a + runs[-1].size :], ()))
    return (
        runs[0].b,
        runs[-1].b + runs[-1].size,
        [pair for pair in differences if any(pair)],
    )


class LicenseScanner:
    """Scans texts for license notices, caching the results for repeated blocks."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], least_similarity: float
    ) -> None:
        self._templates = templates
        self._least_similarity = least_similarity
        self._wordings = [
            tuple(_normalize_text(template.wording).split()) for template in templates
        ]
        if min(map(len, self._wordings), default=0) < _SHINGLE_WORDS:
            raise ValueError(
                f"There must be templates, each of at least {_SHINGLE_WORDS} words"
            )
        self._phrase_sets = [
            set(_shingles(template_words)) for template_words in self._wordings
        ]
        self._known = set().union(*self._phrase_sets)
        self._unaided, self._aided = _compressor(), list(
            map(_compressor, self._wordings)
        )
        self._longest = int(max(map(len, self._wordings)) * (2 - least_similarity)) + 1
        self._winner = lru_cache(maxsize=1024)(self._judge)

    def ranking(self, block: Words) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) pairs for `block`, largest savings first."""
        data = " ".join(block).encode()
        baseline_size = len(self._unaided.compress(data))
        saved_bytes = [
            baseline_size - len(compressor.compress(data)) for compressor in self._aided
        ]
        return sorted(
            zip(saved_bytes, range(len(saved_bytes))), key=lambda entry: -entry[0]
        )

    def _confirm(
        self, template_index: int, block: Words, saved_bytes: int
    ) -> tuple[int, LicenseNotice] | None:
        """Return a score (matching minus differing words) and notice if the template matches."""
        template = self._templates[template_index]
        template_words = self._wordings[template_index]
        threshold = (
            1 if len(template_words) < _SHORT_TEMPLATE_WORDS else self._least_similarity
        )
        # An edit affects only a few shingles, giving a lower bound that can skip the alignment.
        min_edits = (
            len(self._phrase_sets[template_index].difference(_shingles(block)))
            / _SHINGLE_WORDS
        )
        if 1 - min_edits / len(template_words) < threshold or not (
            alignment := _align(template_words, block)
        ):
            return None
        start, end, differences = alignment
        edits = sum(max(map(len, pair)) for pair in differences)
        similarity = 1 - edits / len(template_words)
        if similarity < threshold:
            return None
        is_altered = any(_changes_terms(*pair) for pair in differences)
        verdict = "altered" if is_altered else "reworded" if differences else "exact"
        formatted_diffs = [
            (" ".join(expected), " ".join(found)) for expected, found in differences
        ]
        notice = LicenseNotice(
            start, end, *template[:2], verdict, similarity, saved_bytes, formatted_diffs
        )
        return len(template_words) - 2 * edits, notice

    def _judge(self, block: Words) -> LicenseNotice | None:
        """Return the best-matching notice in `block`, with word offsets, or None."""
        matches = []
        for saved_bytes, template_index in self.ranking(block):
            if (
                matches
                and saved_bytes
                < _CANDIDATE_CUTOFF_RATIO * matches[0][1].saved_bytes
                - _CANDIDATE_TOLERANCE_BYTES
            ):
                break
            if confirmed := self._confirm(template_index, block, saved_bytes):
                matches.append(confirmed)
        return max(matches, key=lambda match: match[0])[1] if matches else None

    def _blocks(self, words: list[str]) -> list[tuple[int, int]]:
        blocks: list[tuple[int, int]] = []
        for position, shingle in enumerate(_shingles(words)):
            if shingle in self._known:
                extends_block = blocks and position - blocks[-1][1] <= _BLOCK_GAP
                blocks.append(
                    (
                        blocks.pop()[0] if extends_block else position,
                        position + _SHINGLE_WORDS,
                    )
                )
        margins = (
            _BLOCK_MARGIN * (2 * (end - start) > _SHORT_TEMPLATE_WORDS)
            for start, end in blocks
        )
        return [
            (max(start - m, 0), end + m) for (start, end), m in zip(blocks, margins)
        ]

    def _notices(self, words: list[str]) -> Iterator[LicenseNotice]:
        """Yield notices, using a sliding window on long blocks and rescanning around each match."""
        blocks = self._blocks(words)
        while blocks:
            start, end = blocks.pop()
            window_end = min(end, start + 2 * self._longest)
            notice = (
                self._winner(tuple(words[start:window_end]))
                if window_end > start
                else None
            )
            if notice is None:
                blocks += [(start + self._longest, end)] if window_end < end else []
            elif window_end < end and notice.start > self._longest:
                blocks += [(start, start + notice.start), (start + notice.start, end)]
            else:
                yield notice._replace(
                    start=start + notice.start, end=start + notice.end
                )
                blocks += [(start, start + notice.start), (start + notice.end, end)]

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return all notices in `text`, in order, with offsets in code points."""
        normalized = _normalize_text(text)
        notices = sorted(self._notices(normalized.split()))
        spans = (
            [word.span() for word in re.finditer(r"\S+", normalized)] if notices else []
        )
        return [
            n._replace(start=spans[n.start][0], end=spans[n.end - 1][1])
            for n in notices
        ]


_get_scanner = lru_cache(maxsize=1)(LicenseScanner)


def _scan_text(
    text: str, templates: tuple[LicenseTemplate, ...], least_similarity: float
) -> list[LicenseNotice]:
    return _get_scanner(templates, least_similarity).scan(text)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    least_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return non-overlapping `notices` for each row of `docs` (`doc_id`, `text`), with no shuffle.

    Matching ignores case, punctuation and line breaks. The `verdict` is `exact`, `reworded`, or
    `altered` if a difference involves a negation, a version or a whole clause. Ties between
    templates are broken by most bytes saved, then by template order. A null or empty text has no
    notices.
    """
    scan = partial(
        _scan_text, templates=tuple(templates), least_similarity=least_similarity
    )
    # Fail fast on the driver if the templates are invalid, rather than inside a task.
    scan("")
    notices = make_scalar_udf(docs.sparkSession, scan, _NOTICES_SCHEMA)(sanitize_text())
    return docs.select("doc_id", notices.alias("notices"))
