"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A histogram counts the open windows at each fill level. Each document is assigned to the level that
minimizes the sum of squared counts, which keeps a range of gap sizes available for later
documents. The algorithm is online, so each partition is tokenized and packed in a single pass
without shuffling any tokens.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from roadstead import schemas
from roadstead.llm.documents import sanitize_text
from roadstead.llm.encoding import TOKEN_DTYPE, Encoder
from roadstead.llm.vocabularies import broadcast_vocabulary
from roadstead.llm.workers import Batches, get_or_build, map_batches, text_slices

SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, token_ids BINARY, pieces ARRAY<STRUCT<"
    "doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)

_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Open windows are flushed when the input ends or their total capacity reaches `open_tokens`.
    Gaps of at least `least_gap` tokens are then filled from the emptiest windows, splitting their
    documents. Set `least_gap` to `length` to never split a document that fits in one window.
    """

    length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    least_gap: int = 16
    open_tokens: int = 2**23

    def __post_init__(self) -> None:
        if self.length < 1 or self.least_gap < 1:
            raise ValueError("length and least_gap must be at least 1")


class Piece(NamedTuple):
    """A contiguous slice of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice of this piece, copied so that the original array can be freed."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


Window = list[Piece]


def _window_token_count(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level where adding a piece of `size` minimizes the sum of squared `counts`.

    `counts[level]` is the number of open windows, for levels from 0 to full. Empty and full
    windows are excluded from the sum, and level 0 means a new window. Ties go to the highest level.
    """
    source_counts = counts[: len(counts) - size]
    target_counts = counts[size:]
    cost_delta = 2 * (target_counts - source_counts) + 2
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def _flush_windows(
    windows: Iterable[Window], packing: PackingConfig
) -> Iterator[Window]:
    pending = deque(sorted(windows, key=_window_token_count, reverse=True))
    while pending:
        window = pending.popleft()
        gap = packing.length - _window_token_count(window)
        while pending and gap >= packing.least_gap:
            piece = pending[-1].pop()
            window.append(piece.part(0, gap))
            if len(piece.ids) > gap:
                pending[-1].append(piece.part(gap))
            elif not pending[-1]:
                pending.pop()
            gap -= len(window[-1].ids)
        yield window


def pack(documents: Iterable[Piece], packing: PackingConfig) -> Iterator[Window]:
    """Pack each token exactly once, splitting long documents into full windows and a remainder."""
    counts = np.zeros(packing.length + 1, np.int32)
    windows_by_level: defaultdict[int, list[Window]] = defaultdict(list)
    for document in documents:
        for start in range(0, len(document.ids), packing.length):
            piece = document.part(start, start + packing.length)
            window = []
            if level := best_fill_level(counts, len(piece.ids)):
                window = windows_by_level[level].pop()
                counts[level] -= 1
            window.append(piece)
            level += len(piece.ids)
            if level == packing.length:
                yield window
            else:
                windows_by_level[level].append(window)
                counts[level] += 1
        if counts.sum() * packing.length >= packing.open_tokens:
            yield from _flush_windows(
                chain.from_iterable(windows_by_level.values()), packing
            )
            windows_by_level.clear()
            counts[:] = 0
    yield from _flush_windows(chain.from_iterable(windows_by_level.values()), packing)


def _tokenize_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice].to_pylist())
            for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                yield Piece(
                    doc_id, 0, len(ids) + 1, np.append(ids, TOKEN_DTYPE.type(end_id))
                )


def _build_sequence_row(
    sequence_id: int, window: Window, packing: PackingConfig
) -> tuple:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in window), initial=0)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else packing.length - n_tokens, packing.pad_id
    )
    ids = np.concatenate(
        [*(piece.ids for piece in window), padding.astype(TOKEN_DTYPE)],
        dtype=TOKEN_DTYPE,
    )
    pieces = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets)
    ]
    return sequence_id, n_tokens, ids.tobytes(), pieces


def _pack_partition(
    batches: Batches, definition: Broadcast, packing: PackingConfig, schema: pa.Schema
) -> Batches:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    documents = _tokenize_batches(
        chain([first_batch], batches), get_or_build(definition, Encoder), packing.end_id
    )
    sequences = enumerate(
        pack(documents, packing), start=first_batch["partition"][0].as_py() << 32
    )
    for chunk in batched(sequences, max(1, _TOKENS_PER_BATCH // packing.length)):
        rows = [
            _build_sequence_row(sequence_id, window, packing)
            for sequence_id, window in chunk
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack `docs` (`doc_id`, `text`), returning one row per sequence.

    `end_id` is appended to every document, so a null or empty text yields only that token. Rows
    are not deduplicated. `token_ids` holds little-endian unsigned 32-bit ids, padded to the full
    length unless `n_tokens` is a power of two. `pieces` records the source of each token span.
    Each partition is sorted by id and text, so task retries produce the same sequences.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    ).sortWithinPartitions("doc_id", "text")
    pack_fn = partial(
        _pack_partition,
        definition=broadcast_vocabulary(docs.sparkSession, tokenizer_path),
        packing=packing,
        schema=to_arrow_schema(schemas.struct(SEQUENCE_SCHEMA)),
    )
    return map_batches(
        texts.withColumn("partition", F.spark_partition_id()), pack_fn, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `sequences` into one row per piece, with its `token_ids` and their `ids_crc32`."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    start_byte = F.col("offset") * TOKEN_DTYPE.itemsize + 1
    n_bytes = F.col("length") * TOKEN_DTYPE.itemsize
    piece_tokens = pieces.withColumn(
        "token_ids", F.substring("token_ids", start_byte, n_bytes)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return piece_tokens.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
