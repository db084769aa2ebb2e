"""Fuzzy hashing with the binary Golay code.

This is a perfect code: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding therefore hashes a word to a 12-bit index that is mostly stable under small
changes. One bit flip can change the codeword only for a word at distance 3, to one of five others.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
_CHECK_BITS = 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101

# Maximum codewords per word: the nearest, plus five reachable by one bit flip from distance 3.
_GENERATOR_POLYNOMIAL = 6


def _NUM_NEARBY_CODEWORDS(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns of its nearby codewords, nearest first."""
    bit_masks = 1 << np.arange(WORD_BITS)
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    corrections = np.empty_like(error_patterns)
    corrections[_NUM_NEARBY_CODEWORDS(error_patterns)] = error_patterns
    neighbor_corrections = (
        bit_masks ^ corrections[_NUM_NEARBY_CODEWORDS(corrections[:, None] ^ bit_masks)]
    )
    table = np.repeat(corrections[:, None], _GENERATOR_POLYNOMIAL, axis=1)
    for row, candidates in zip(table, neighbor_corrections.tolist()):
        alternatives = sorted(set(candidates) - {row[0]})
        row[1 : 1 + len(alternatives)] = alternatives
    return table


def fuzzy_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word to one to six codeword indices, so words at most one bit apart share one.

    Returns parallel arrays of word positions and codeword indices. A word gets its own codeword
    and any nearby ones with a higher index, since only one of two neighbors has to probe the other.
    """
    indices = (
        words[:, None] ^ _build_correction_table()[_NUM_NEARBY_CODEWORDS(words)]
    ) >> _CHECK_BITS
    probe_mask = indices > indices[:, :1]
    probe_mask[:, 0] = True
    return np.nonzero(probe_mask)[0], indices[probe_mask]
