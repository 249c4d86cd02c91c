"""Byte-pair encoding (BPE) merges for a single word."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush


def merge_pairs(
    word: bytes, get_rank: Callable[[bytes, bytes], int | None]
) -> list[bytes]:
    """Merge adjacent tokens, lowest rank first and leftmost on ties, until no pair has a rank.

    A heap of candidate pairs keeps the running time at O(n log n) in the word length.
    """
    size = len(word)
    tokens = [word[start : start + 1] for start in range(size)]
    prev_starts = list(range(-1, size))
    candidates = sorted(
        (rank, start, start + 1, start + 2)
        for start, rank in enumerate(map(get_rank, tokens, tokens[1:]))
        if rank is not None
    )
    while candidates:
        _, start, middle, stop = heappop(candidates)
        if len(tokens[start]) != middle - start or len(tokens[middle]) != stop - middle:
            continue
        merged = word[start:stop]
        prev_start = prev_starts[start]
        tokens[start], tokens[middle], prev_starts[stop] = merged, b"", start
        if (
            prev_start >= 0
            and (rank := get_rank(tokens[prev_start], merged)) is not None
        ):
            heappush(candidates, (rank, prev_start, start, stop))
        if stop < size and (rank := get_rank(merged, tokens[stop])) is not None:
            heappush(candidates, (rank, start, stop, stop + len(tokens[stop])))
    return [token for token in tokens if token]
