"""Hashed term features for the text classifiers."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

from playtally.llm.tasks import lengths_to_offsets, iter_text_chunks

# Wide enough that hash collisions between neutral and predictive terms are negligible.
HASH_BITS = 40
STEM_LENGTHS = (4, 6)

# Returns the row index and 64-bit hash of every term occurrence in a batch of texts.
Extractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_SPACE, _SYMBOL, _LOWER, _UPPER, _DIGIT = range(5)
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of the given ``shape`` in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    values = (values + np.uint64(seed + 1)) * np.uint64(_HASH_BASE)
    return (values ^ (values >> np.uint64(29))) * np.uint64(_HASH_BASE)


def make_span_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes spans of ``symbols`` given their start and stop offsets."""
    powers = np.full(len(symbols), _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(
        len(symbols) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(np.multiply(powers, symbols, out=powers), out=sums[1:])
    return lambda starts, stops: _mix_hashes(
        (sums[stops] - sums[starts]) * inverses[starts]
    )


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


@cache
def _build_char_class_table(bits: int) -> np.ndarray:
    code_points = range(min(1 << bits, sys.maxunicode + 1))
    return np.array(
        [_classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )


def _decode_characters(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return code points, character classes and string offsets, with a space after each string."""
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    char_classes = _build_char_class_table(int(code_points.max()).bit_length())[
        code_points
    ]
    return (
        code_points,
        char_classes,
        lengths_to_offsets([len(string) + 1 for string in strings]),
    )


def _find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts, stops = edges[0::2], edges[1::2]
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return rows, starts, stops


def _concat_term_families(
    families: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = zip(*families)
    return np.concatenate(rows), np.concatenate(
        [_mix_hashes(h, i) for i, h in enumerate(hashes)]
    )


def word_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Extract content terms: lowercased words, plus their prefixes to cover inflections."""
    code_points, classes, offsets = _decode_characters(
        [text.decode().lower() for text in texts]
    )
    rows, starts, stops = _find_runs(classes >= _LOWER, offsets)
    hash_spans = make_span_hasher(code_points)
    families = [(rows, hash_spans(starts, stops))]
    for length in STEM_LENGTHS:
        is_long = stops - starts >= length
        families.append(
            (rows[is_long], hash_spans(starts[is_long], starts[is_long] + length))
        )
    return _concat_term_families(families)


def style_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Extract style terms: whitespace-separated tokens, word shapes and repetitions.

    A word shape keeps symbols and collapses each run of lowercase letters, uppercase letters or
    digits to one code. One term counts consecutive duplicate tokens, and another repeated bigrams.
    """
    code_points, classes, offsets = _decode_characters(
        [text.decode() for text in texts]
    )
    rows, starts, stops = _find_runs(classes != _SPACE, offsets)
    tokens = make_span_hasher(code_points)(starts, stops)

    shape_codes = np.where(classes == _SYMBOL, code_points + _DIGIT + 1, classes)
    shape_codes = shape_codes[np.diff(shape_codes, prepend=np.uint32(_SPACE)) != 0]
    edges = np.flatnonzero(np.diff(shape_codes != _SPACE, prepend=False))
    shapes = make_span_hasher(shape_codes)(edges[0::2], edges[1::2])

    second = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    repeated_token_rows = rows[second[tokens[second] == tokens[second - 1]]]
    bigrams = np.sort(
        _pack_entries(rows[second], _mix_hashes(tokens[second - 1]) ^ tokens[second])
    )
    repeated_bigram_rows = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> HASH_BITS
    return _concat_term_families(
        [
            (rows, tokens),
            (rows, shapes),
            (repeated_token_rows, np.zeros(len(repeated_token_rows), np.uint64)),
            (repeated_bigram_rows, np.zeros(len(repeated_bigram_rows), np.uint64)),
        ]
    )


def _pack_entries(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index and term hash into one integer that sorts by row."""
    return (rows << HASH_BITS) | (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def compute_term_frequencies(
    texts: list[bytes], extractor: Extractor, vocabulary: np.ndarray | None = None
) -> SparseRows:
    """Compute each term's frequency relative to all term occurrences in its text.

    Columns are term hashes, or indices into the sorted ``vocabulary`` if one is given.
    """
    if vocabulary is not None:
        vocab_filter = np.zeros(1 << 20, bool)
        vocab_filter[vocabulary % len(vocab_filter)] = True
    totals, partial_counts = np.zeros(len(texts)), []
    for chunk in iter_text_chunks(texts):
        rows, hashes = extractor(chunk)
        totals += np.bincount(rows, minlength=len(texts))
        entries = _pack_entries(rows, hashes)
        if vocabulary is not None:
            entries = entries[vocab_filter[entries & (len(vocab_filter) - 1)]]
        partial_counts.append(np.unique(entries, return_counts=True))
    entries, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        entries, inverse_indices = np.unique(entries, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    rows = entries >> HASH_BITS
    terms = entries & ((1 << HASH_BITS) - 1)
    term_freqs = SparseRows(
        rows, terms, counts / totals[rows], (len(texts), 1 << HASH_BITS)
    )
    return (
        term_freqs
        if vocabulary is None
        else restrict_to_vocabulary(term_freqs, vocabulary)
    )


def restrict_to_vocabulary(
    term_freqs: SparseRows, vocabulary: np.ndarray
) -> SparseRows:
    """Select the columns for the terms in the sorted ``vocabulary``, in vocabulary order."""
    indices = np.searchsorted(vocabulary, term_freqs.columns)
    known = np.append(vocabulary, -1)[indices] == term_freqs.columns
    shape = term_freqs.shape[0], len(vocabulary)
    return SparseRows(
        term_freqs.rows[known], indices[known], term_freqs.values[known], shape
    )
