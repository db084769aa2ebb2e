"""Encode text to token ids using a `tokenizers` file, encoding each distinct word only once."""

import json
import os
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadstead.llm.workers import dictionary_encode_segments, to_ragged_array

TOKEN_DTYPE = np.dtype("<u4")

_BINARY_TYPE = pa.large_binary()
_WORDS_PER_BATCH = 1_000

# Minimum number of new words needed for a batch to be cached, and the cache's memory limit.
_MAX_CACHED_WORD_LENGTH = 100
_MAX_CACHE_BYTES = 32 * 2**20

_LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])

# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _byte_mask(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _splits_at_words(config: dict) -> bool:
    """Return whether this is a byte-level tokenizer that already splits at word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(" \n.,") for token in config["added_tokens"]
        )
    )


class Encoder:
    """Equivalent to `Tokenizer.encode` without added special tokens, but several times faster.

    Texts are split only where a byte-level tokenizer would also split them: at a space or newline
    just before a word, and at a period or comma just after a letter. Each distinct segment is
    encoded by the tokenizer, backed by a bounded cache. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        # Disable tokenizer parallelism by default; Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(definition)
        self._by_words = _splits_at_words(config)
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._starts_word = ~_byte_mask(_WHITESPACE_LEAD_BYTES + added_lead_bytes)
        self._remembered = pa.schema(
            {"word": _BINARY_TYPE, "ids": _BINARY_TYPE}
        ).empty_table()

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._by_words and len(data):
            current_bytes, next_bytes = data[:-1], data[1:]
            split_mask[:-2] = (
                _byte_mask(b" \n")[current_bytes] & self._starts_word[next_bytes]
            )
            punct_indices = np.flatnonzero(
                (next_bytes == ord(".")) | (next_bytes == ord(","))
            )
            split_mask[punct_indices + 1] = _byte_mask(_LETTERS)[
                current_bytes[punct_indices]
            ]
        return split_mask

    def _library_ids(self, words: pa.Array) -> pa.Array:
        packed_ids = []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            texts = (
                words.slice(start, _WORDS_PER_BATCH).cast(pa.large_string()).to_pylist()
            )
            encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
            packed_ids += [
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ]
        return pa.array(packed_ids, _BINARY_TYPE)

    def _ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words`, packed as bytes."""
        positions = pc.index_in(self._remembered["word"], value_set=words)
        hit_indices = positions.drop_null()
        cached_ids = self._remembered["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices.to_numpy())
        new_words = words.take(miss_indices)
        new_ids = self._library_ids(new_words)
        new_entries = pa.table({"word": new_words, "ids": new_ids})
        if (
            len(new_entries) >= _MAX_CACHED_WORD_LENGTH
            and self._remembered.nbytes + new_entries.nbytes < _MAX_CACHE_BYTES
        ):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        input_order = np.argsort(np.concatenate([hit_indices.to_numpy(), miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_mask = self._cuts(data)
        # A trailing space never starts a word, regardless of how the next text begins.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = dictionary_encode_segments(data, word_offsets)
        ids, id_offsets = to_ragged_array(
            self._ids(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        text_id_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return [ids[start:end] for start, end in pairwise(text_id_offsets)]
