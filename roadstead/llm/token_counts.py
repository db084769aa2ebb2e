"""Count tokens for SentencePiece BPE models using vectorized merges over ragged arrays.

Texts are split into pre-tokens wherever a character bigram appears in no vocabulary piece, since
no merge can cross that boundary. The distinct pre-tokens of a batch are stored in one flat array.
Each iteration merges the lowest-ranked pair of every pre-token at once. Pre-tokens with no merges
left are removed from the array and keep their final token count.
"""

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadstead.llm.documents import sanitize_text
from roadstead.llm.vocabularies import broadcast_vocabulary
from roadstead.llm.workers import (
    make_arrow_udf,
    get_or_build,
    dictionary_encode_segments,
    to_ragged_array,
    text_slices,
)

_NO_RANK = np.iinfo(np.int32).max

# Vectorized merging takes one iteration per merge, so longer pre-tokens use a heap instead.
_MAX_VECTORIZED_LENGTH = 128

_PROBE_TEXT = (
    "  The 3 quick,\tbrown foxes’ <s>unbelievable \U0001f6a2\U00013000 voyages \n"
)


class PieceCounter:
    """Counts tokens for a BPE model with byte fallback, without materializing them."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._unknown = len(processor)
        reserved_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._symbols = np.full(
            0x110000, self._unknown, np.min_scalar_type(self._unknown)
        )
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
        self._learn_merges(vocab)
        self._learn_neighbours(vocab)
        if self.count([_PROBE_TEXT])[0] != len(processor.encode(_PROBE_TEXT)):
            raise ValueError("The model is not a BPE model with byte fallback")

    def _learn_merges(self, vocab: dict[str, int]) -> None:
        """Build the table of piece pairs that concatenate to a piece. Tied scores share a rank."""
        merges = {
            self._pair(vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        scores = [
            -self._library.get_score(piece_id) for piece_id in range(self._unknown)
        ]
        self._ranks = np.append(np.unique(scores, return_inverse=True)[1], _NO_RANK)
        self._merges = merges
        sentinel = {np.iinfo(np.int64).max: self._unknown}
        self._pairs, self._results = np.array(
            sorted((merges | sentinel).items())
        ).T.copy()

    def _learn_neighbours(self, vocab: dict[str, int]) -> None:
        """Build a lookup table of the character bigrams that occur in any vocabulary piece."""
        bigrams = np.array(
            [(ord(a), ord(b)) for piece in vocab for a, b in zip(piece, piece[1:])]
        )
        alphabet = np.unique(bigrams)
        self._letters = np.zeros(0x110000, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._neighbours = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._neighbours[tuple(self._letters[bigrams].T)] = True

    def _pair(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        return left * (self._unknown + 1) + right

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or the unknown id if there is none."""
        pair_keys = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._results[indices], self._unknown
        )

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run vectorized BPE on concatenated sequences and return the token count of each."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        candidates = self._merged(symbols, np.roll(symbols, -1))
        while len(active):
            ends = np.cumsum(lengths)
            candidates[ends - 1] = self._unknown
            priorities = self._ranks[candidates] << 32 | np.arange(len(symbols))
            ranks, positions = np.divmod(
                np.minimum.reduceat(priorities, ends - lengths), 1 << 32
            )
            can_merge = ranks != _NO_RANK
            positions = positions[can_merge]
            symbols[positions] = candidates[positions]
            keep = np.repeat(can_merge, lengths)
            keep[positions + 1] = False
            symbols = symbols[keep]
            candidates = candidates[keep]
            positions = np.cumsum(keep)[positions] - 1
            stale = np.concatenate([positions - 1, positions])
            candidates[stale] = self._merged(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            token_counts[active] = lengths
        return token_counts

    def _merge_alone(self, symbols: list[int]) -> int:
        """Count the tokens of one sequence with a heap, in the merge order of `_merge_in_step`."""
        token_count, heap = len(symbols), []
        symbols = [self._unknown, *symbols, self._unknown]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def lookup_merge(pos: int) -> int | None:
            return self._merges.get(self._pair(symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if (piece_id := lookup_merge(pos)) is not None:
                heapq.heappush(heap, (int(self._ranks[piece_id]), pos, piece_id))

        for pos in range(1, token_count):
            push_candidate(pos)
        while heap:
            _, pos, piece_id = heapq.heappop(heap)
            if lookup_merge(pos) == piece_id:
                symbols[pos], symbols[next_pos[pos]] = piece_id, self._unknown
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                token_count -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return token_count

    def _survivors(self, pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
        symbols, offsets = to_ragged_array(pre_tokens, self._symbols.dtype)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        token_counts = np.empty_like(lengths)
        short_symbols = symbols[np.repeat(is_short, lengths)].astype(np.int64)
        token_counts[is_short] = self._merge_in_step(short_symbols, lengths[is_short])
        for i in np.flatnonzero(~is_short):
            token_counts[i] = self._merge_alone(
                symbols[offsets[i] : offsets[i + 1]].tolist()
            )
        return token_counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [self._library.normalize(text) for text in texts]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        char_ids = self._letters[code_points]
        symbols = self._symbols[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours.ravel()[
            char_ids[:-1] * len(self._neighbours) + char_ids[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = dictionary_encode_segments(symbols, offsets)
        counts = self._survivors(pre_tokens.dictionary)[pre_tokens.indices.to_numpy()]
        # Byte fallback: an out-of-vocabulary character is its own pre-token, one token per byte.
        unknown = np.flatnonzero(symbols[offsets[:-1]] == self._unknown)
        counts[unknown] = np.digitize(
            code_points[offsets[unknown]], [0, 0x80, 0x800, 0x10000]
        )
        return np.diff(
            np.append(0, np.cumsum(counts))[np.searchsorted(offsets, text_offsets)]
        )


def _count_batch_tokens(model: Broadcast, texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for rows in text_slices(texts):
        counts[rows] = get_or_build(model, PieceCounter).count(texts[rows].to_pylist())
    return pa.array(counts)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Compute `n_bytes` and `n_tokens` per row of `docs` (`doc_id`, `text`), without a shuffle.

    Counts match SentencePiece for the given model file, excluding BOS and EOS tokens. Special
    token strings are treated as plain text, and null or empty text has zero tokens.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    count_udf = make_arrow_udf(
        docs.sparkSession, partial(_count_batch_tokens, model), "BIGINT"
    )
    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        count_udf(sanitize_text()).alias("n_tokens"),
    )
