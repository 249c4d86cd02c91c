"""Test best-fit packing and its reported bounds against exhaustive search."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.packing import best_fit_decreasing, lower_bound, pack
from tests.llm.corpus import create_docs_df, make_edge_case_rows


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *rest = lengths
    choices = {
        tuple(sorted([*loads[:index], load + length, *loads[index + 1 :]]))
        for index, load in enumerate([*loads, 0])
        if load + length <= capacity
    }
    return min(min_sequence_count(rest, capacity, choice) for choice in choices)


def validate_and_count_sequences(packed, capacity):
    """Validate offsets, lengths and per-partition statistics, then return the sequence count."""
    sequences = defaultdict(list)
    partitions = defaultdict(list)
    for piece in packed:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        partitions[piece.partition].append(piece)
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    for pieces in partitions.values():
        bound = lower_bound(np.array([piece.length for piece in pieces]), capacity)
        reported_stats = {
            (p.partition_sequences, p.partition_lower_bound) for p in pieces
        }
        assert reported_stats == {(len({piece.sequence_id for piece in pieces}), bound)}
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 30))
def test_optimum_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    assert loads.max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_sequence_count(lengths, capacity)
        <= len(loads)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 34), 100) == 5
    assert lower_bound(np.array([70, 70, 70, 35, 35]), 100) == 4


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


def test_exchanges_reduce_sequence_count_and_preserve_pieces(spark):
    rng = random.Random(7)
    rows = [(i % 900, rng.randint(20, 70), "extra", "extra") for i in range(1000)]
    pieces = spark.createDataFrame(
        rows, "item long, length int, row string, offset string"
    )
    baseline, exchanged = (
        pack(pieces, 100, 25, exchanges).collect() for exchanges in (0, 3)
    )
    assert sorted(piece[:3] for piece in exchanged) == sorted(row[:3] for row in rows)
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 10"):
        pack(spark.createDataFrame([(length,)], "length int"), 10)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_every_row_is_packed(spark, rows):
    packed = queries.packing_plan(create_docs_df(spark, rows)).collect()
    validate_and_count_sequences(packed, 2048)
    assert sum(piece.piece == 0 for piece in packed) == len(rows)


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).collect()
    min_sequences = math.ceil(sum(piece.length for piece in packed) / 2048)
    assert validate_and_count_sequences(packed, 2048) <= 1.005 * min_sequences
