"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Sequence
from math import ceil

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def connected_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list:
    """Return, for each index, the minimum non-null ID in its connected component."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if is_linked(node, other)}
            unvisited -= neighbours
            component += neighbours
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        for node in component:
            component_ids[node] = min_id
    return component_ids


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_strong_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[int, int, str]]:
    assignment_prefix = (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    rules = [
        ("assign", assignment_prefix + "([A-Za-z0-9+/_.=-]+)", 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (*match.span(0 if whole_matches else 1), kind)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))


def measure_contamination(
    text: str | None, items: Sequence[tuple]
) -> tuple[int, int, list[str]]:
    """Return the word count, the count covered by benchmark 10-grams, and the matched item IDs."""
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            item_key = "" if item_id is None else str(item_id)
            item_ids_by_ngram.setdefault(item_words[start : start + 10], set()).add(
                item_key
            )
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[words[start : start + size]]
    return len(words), len(matched_positions), sorted(matched_ids)


def find_containment_spans(
    text: str, item_text: str, threshold: float
) -> list[tuple[int, int, float]]:
    """Return the item-length windows of the text whose bigram containment meets `threshold`."""

    def count_bigrams(words: tuple[str, ...]) -> Counter:
        return Counter(zip(words, words[1:]))

    words = tokenize_words(text)
    item_words = tokenize_words(item_text)
    windows = [
        (start, words[start : start + len(item_words)]) for start in range(len(words))
    ]
    return [
        (start, start + len(window), overlap / (len(item_words) - 1))
        for start, window in windows
        if (overlap := (count_bigrams(window) & count_bigrams(item_words)).total())
        >= ceil(threshold * (len(item_words) - 1))
    ]
