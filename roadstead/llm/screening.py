"""Prefilter a corpus for candidate passages that may contain benchmark text.

Benchmark shingles are hashed into a bitmap of bounded size (a single-hash Bloom filter). A position
is a candidate if enough of the shingles that follow it are in the bitmap. There are no false
negatives, so a saturated bitmap only sends more passages on to the exact comparison.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadstead import schemas
from roadstead.llm.documents import keyed_texts
from roadstead.llm.workers import Batches, make_arrow_udf, map_batches, text_slices

_SCREENING_SCHEMA = (
    "n_words BIGINT, "
    "passages ARRAY<STRUCT<shape: INT, first_word: BIGINT, starts: INT, passage: STRING>>"
)

_MAX_BITMAP_BITS = 2**28
_BITS_PER_SHINGLE = 32
_STARTS_PER_PASSAGE = 64

# Lowercase A-Z and replace non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


class WindowShape(NamedTuple):
    """Matching parameters for benchmark windows of similar size.

    Each window has at most `span` shingles of `width` words, of which at least `needed` must match.
    """

    number: int
    width: int
    span: int
    needed: int


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 32


class _HashedWords:
    """The concatenated words of a batch of UTF-8 texts, with one hash per word."""

    def __init__(self, texts: list[bytes]) -> None:
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        word_mask = np.frombuffer(self._data, np.uint8) != ord(" ")
        self._firsts, self._ends = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T
        )
        self.edges = np.searchsorted(
            self._firsts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        word_lengths = (self._ends - self._firsts).astype(np.uint64)
        byte_masks = ~np.uint64(0) >> 8 * (8 - np.minimum(word_lengths, 8))
        prefixes = uint64_view[self._firsts]
        suffixes = uint64_view[np.maximum(self._ends - 8, self._firsts)]
        self._hashes = _mix_hash((prefixes & byte_masks) + word_lengths) + (
            suffixes & byte_masks
        )

    def slots(self, shape: WindowShape, bits: int) -> np.ndarray:
        """Return the bit index of the shingle starting at each word; shingles may cross texts."""
        hashes = np.full(len(self._hashes), shape.number, np.uint64)
        for offset in range(shape.width):
            hashes = _mix_hash(hashes + np.roll(self._hashes, -offset))
        return (hashes & bits - 1).astype(np.int64)

    def phrase(self, start: int, end: int) -> str:
        """Return the words from `start` to `end` (exclusive), joined by single spaces."""
        return b" ".join(
            self._data[self._firsts[start] : self._ends[end - 1]].split()
        ).decode()


def _set_bits(batches: Batches, shapes: Sequence[WindowShape], bits: int) -> Batches:
    for batch in batches:
        for shape in shapes:
            window_texts = batch["wording"].filter(
                batch["shape"].to_numpy() == shape.number
            )
            for row_slice in text_slices(window_texts):
                slots = _HashedWords(window_texts[row_slice].to_pylist()).slots(
                    shape, bits
                )
                yield pa.record_batch({"slot": np.unique(slots)})


def _build_bitmap(
    windows: DataFrame, shapes: Sequence[WindowShape], n_shingles: int
) -> np.ndarray:
    bits = min(
        _MAX_BITMAP_BITS, 64 << (n_shingles * _BITS_PER_SHINGLE // 64).bit_length()
    )
    window_texts = windows.select("shape", F.col("wording").cast("binary"))
    slots = map_batches(
        window_texts, partial(_set_bits, shapes=shapes, bits=bits), "slot BIGINT"
    )
    bitmask = F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    indices, values = (
        slots.groupBy(F.expr("slot DIV 64")).agg(bitmask).toArrow().columns
    )
    bitmap = np.zeros(bits // 64, "<i8")
    bitmap[indices.to_numpy()] = values.to_numpy()
    return bitmap.view(np.uint8)


def _find_candidate_passages(
    words: _HashedWords, shape: WindowShape, bitmap: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, candidate passage) pairs for one window shape."""
    slots = words.slots(shape, 8 * len(bitmap))
    cumulative_hits = np.cumsum(
        np.pad(bitmap[slots >> 3] >> (slots & 7) & 1, (1, shape.span - 1))
    )
    starts = np.flatnonzero(
        cumulative_hits[shape.span :] - cumulative_hits[: -shape.span] >= shape.needed
    )
    text_indices = np.searchsorted(words.edges, starts, side="right") - 1
    in_bounds = starts + shape.needed + shape.width - 1 <= words.edges[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    run_offsets = np.flatnonzero(np.diff(starts + text_indices, prepend=-2) != 1)
    runs = zip(
        text_indices[run_offsets],
        starts[run_offsets],
        np.diff(run_offsets, append=len(starts)),
    )
    for text_index, run_start, run_length in runs:
        for start in range(run_start, run_start + run_length, _STARTS_PER_PASSAGE):
            n_starts = min(_STARTS_PER_PASSAGE, run_start + run_length - start)
            end = min(
                start + n_starts + shape.span + shape.width - 2,
                words.edges[text_index + 1],
            )
            yield text_index, (
                shape.number,
                start - words.edges[text_index],
                n_starts,
                words.phrase(start, end),
            )


def _screen_texts(
    texts: pa.Array, shapes: Sequence[WindowShape], bitmap: Broadcast, kind: pa.DataType
) -> pa.Array:
    results = []
    for row_slice in text_slices(texts):
        words = _HashedWords(texts[row_slice].to_pylist())
        slice_results = [(n_words, []) for n_words in np.diff(words.edges)]
        for shape in shapes:
            for text_index, passage in _find_candidate_passages(
                words, shape, bitmap.value
            ):
                slice_results[text_index][1].append(passage)
        results += slice_results
    return pa.array(results, kind)


def screen_documents(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the `document` key, `n_words` and candidate `passages` for each row of `docs`.

    `windows` has a `wording`, its `shape` and the fields of a `WindowShape`. A passage begins at
    word offset `first_word` in the document, and a window of its shape may begin at any of the
    passage's first `starts` words.
    """
    spark = docs.sparkSession
    shape_stats = windows.groupBy("shape", "width").agg(
        F.max("span"), F.min("needed"), F.sum("span")
    )
    shape_rows = shape_stats.collect()
    shapes = [WindowShape(*row[:-1]) for row in shape_rows]
    bitmap = spark.sparkContext.broadcast(
        _build_bitmap(windows, shapes, sum(r[-1] for r in shape_rows))
    )
    arrow_type = to_arrow_type(schemas.struct(_SCREENING_SCHEMA))
    screen_fn = partial(_screen_texts, shapes=shapes, bitmap=bitmap, kind=arrow_type)
    result_col = make_arrow_udf(spark, screen_fn, _SCREENING_SCHEMA)(
        F.col("text").cast("binary")
    )
    screened_docs = keyed_texts(docs).select("document", result_col.alias("found"))
    return screened_docs.select("document", "found.*")
