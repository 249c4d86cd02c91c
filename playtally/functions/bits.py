"""64-bit bitsets for small integers, such as hours or days of the month.

A bitset is a fixed-width aggregate, so it supports partial aggregation before the shuffle and
avoids the extra shuffle required by a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    lit,
    octet_length,
    when,
)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def bitset_agg(value: Column) -> Column:
    """Aggregate integers from 0 to 62 into a bitset, ignoring nulls."""
    return coalesce(bit_or(_bit_mask(value)), lit(0))


def count_small_distinct(value: Column) -> Column:
    """Count distinct integers from 0 to 62 using a bitset aggregate."""
    return bit_count(bitset_agg(value))


def bitset_contains(bits: Column | str, value: Column | int) -> Column:
    """Check whether the bitset contains ``value``."""
    return bit_get(bits, lit(value)) == 1


def bitset_below(bits: Column, limit: Column) -> Column:
    """Mask the bitset to keep only values less than ``limit``."""
    return bits.bitwiseAND(_bit_mask(limit) - 1)


def bitset_min(bits: Column) -> Column:
    """Return the minimum value in the bitset, or null if it is empty."""
    return when(bits > 0, bit_count(bits.bitwiseAND(-bits) - 1))


def bitset_max(bits: Column) -> Column:
    """Return the maximum value in the bitset, or null if it is empty."""
    return when(bits > 0, octet_length(F.bin(bits)) - 1)
