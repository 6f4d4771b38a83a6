"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
A word at distance exactly 3 is adjacent to five other codewords' decoding spheres, and any other
word to none. One or six codeword indices therefore cover a word and all its single-bit neighbours.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to the error patterns for the nearest codeword, then the adjacent ones."""
    bit_masks = 1 << np.arange(WORD_BITS)
    error_patterns = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bit_masks, weight)]
    )
    coset_leaders = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    adjacent_patterns = np.sort(
        bit_masks
        ^ coset_leaders[_compute_syndromes(coset_leaders[:, None] ^ bit_masks)],
        axis=1,
    )
    table = np.repeat(coset_leaders[:, None], 6, axis=1)
    for row, patterns in zip(table, adjacent_patterns):
        patterns = np.setdiff1d(patterns, row[:1])
        row[1 : 1 + len(patterns)] = patterns
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def nearest_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first. The nearest repeats if none are adjacent."""
    return (words[:, None] ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS
