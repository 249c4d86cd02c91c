"""A counting quotient filter: a compact multiset of fingerprints that supports lossless merges."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<BQ")


@dataclass(frozen=True)
class QuotientFilter:
    """A filter that splits fingerprints into a quotient (home slot index) and a stored remainder.

    Remainders with the same quotient are stored in a sorted *run*, which starts at the home slot
    or directly after any earlier runs that overlap it. A repeated remainder is followed by a
    counter slot, so any number of duplicates takes two slots.

    Attributes:
        occupied: Whether a slot is the home slot of a run.
        run_end: Whether a slot is the last of its run.
        is_counter: Whether a slot holds a count instead of a remainder.
    """

    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> QuotientFilter:
        """Build a filter from one or more unsigned ``fingerprints`` that are ``bits`` wide."""
        return cls._laid_out(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
        """Merge filters of any size, summing counts. Growth moves remainder bits to the quotient."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # Each filter's items are already sorted, so a stable sort just merges the sorted runs.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        starts = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
        return cls._laid_out(
            fingerprints[starts], np.add.reduceat(counts, starts), bits
        )

    @classmethod
    def _laid_out(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        is_repeated = counts > 1
        widths = 1 + is_repeated
        quotient_bits = min(int(widths.sum()).bit_length(), bits)
        remainder_bits = bits - quotient_bits
        home_slots = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        offsets = np.cumsum(widths) - widths
        indices = np.maximum.accumulate(home_slots - offsets) + offsets

        size = max(1 << quotient_bits, indices[-1] + widths[-1])
        slots = np.zeros(size, np.uint64)
        occupied, run_end, is_counter = np.zeros((3, size), bool)
        slots[indices] = fingerprints & np.uint64((1 << remainder_bits) - 1)
        slots[indices[is_repeated] + 1] = counts[is_repeated]
        is_counter[indices[is_repeated] + 1] = True
        occupied[home_slots] = True
        run_end[
            (indices + is_repeated)[np.append(home_slots[1:] != home_slots[:-1], True)]
        ] = True
        return cls(remainder_bits, slots, occupied, run_end, is_counter)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        run_ends = np.flatnonzero(self.run_end)
        indices = np.arange(run_ends[-1] + 1)
        index_to_home = home_slots[np.searchsorted(run_ends, indices)]
        indices = indices[(indices >= index_to_home) & ~self.is_counter[indices]]
        quotients = index_to_home[indices].astype(np.uint64) << np.uint64(
            self.remainder_bits
        )
        counts = np.where(np.roll(self.is_counter, -1), np.roll(self.slots, -1), 1)
        return quotients | self.slots[indices], counts[indices].astype(np.int64)

    def to_bytes(self) -> bytes:
        flags = np.packbits([self.occupied, self.run_end, self.is_counter])
        header = _HEADER.pack(self.remainder_bits, len(self.slots))
        return header + self.slots.astype("<u8").tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        remainder_bits, size = _HEADER.unpack_from(data)
        slots = np.frombuffer(data, "<u8", size, _HEADER.size)
        flags = np.frombuffer(data, np.uint8, offset=_HEADER.size + slots.nbytes)
        flags = np.unpackbits(flags, count=3 * size).view(bool).reshape(3, size)
        return cls(remainder_bits, slots, *flags)
