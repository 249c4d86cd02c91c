"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4096 codewords. A word's fuzzy
keys are the indices of the codewords that it and its one-bit neighbours decode to. Two words that
differ in one bit therefore share a key, and the code's structure limits each word to six keys.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (0 for codewords)."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - CHECK_BITS))
        )
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [sum(subset) for size in range(4) for subset in combinations(bits, size)]
    )
    return patterns[np.argsort(_compute_syndromes(patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index (upper 12 bits) of the nearest codeword for each word."""
    return (words ^ _build_error_patterns()[_compute_syndromes(words)]) >> CHECK_BITS


@cache
def _build_key_deltas(width: int) -> np.ndarray:
    """Build the per-syndrome XOR masks that map a word's upper bits to its keys, padded with -1."""
    flips = np.array([0, *(1 << bit for bit in range(width))])
    deltas = np.full((1 << CHECK_BITS, 6), -1)
    for syndrome, indices in enumerate(
        decode(np.arange(len(deltas))[:, None] ^ flips).tolist()
    ):
        distinct = sorted(set(indices))
        deltas[syndrome, : len(distinct)] = distinct
    return deltas


def fuzzy_keys(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of the ``width``-bit ``words`` as parallel arrays of word index and key."""
    deltas = _build_key_deltas(width)[_compute_syndromes(words)]
    word_indices, key_indices = np.nonzero(deltas >= 0)
    return (
        word_indices,
        (words[word_indices] >> CHECK_BITS) ^ deltas[word_indices, key_indices],
    )
