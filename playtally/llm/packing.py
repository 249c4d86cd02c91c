"""Sequence packing with best-fit decreasing, using lower bounds to certify optimality.

Pieces are hashed into partitions of bounded size, and each partition is packed independently.
Dual-feasible functions give a lower bound on the number of sequences it needs. A partition that
meets its bound is optimal and final. The rest are paired up, and the pieces in each pair's
underfilled sequences are moved to one of the two partitions and repacked together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from playtally.llm.tables import materialize
from playtally.llm.tasks import lengths_to_offsets, ship_package

_PLAN_COLUMNS = (
    "partition",
    "item",
    "length",
    "sequence",
    "offset",
    "sequences",
    "lower_bound",
)
_PLAN_SCHEMA = ", ".join(f"{name} long" for name in _PLAN_COLUMNS)
_ADDED_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_lower_bound",
)


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 1 << 16,
    repack_rounds: int = 3,
) -> DataFrame:
    """Bin-pack the rows of ``pieces`` by ``length`` into sequences of at most ``capacity``.

    Packing uses only the lengths; the other columns are joined back once at the end. Duplicate rows
    are treated as separate pieces. A length that is null or outside 1 to ``capacity`` raises an
    error.

    Args:
        partition_size: Approximate number of pieces in each initial partition.
        repack_rounds: Maximum number of rounds of pairing and repacking partitions that exceed
            their lower bound. Each round can double a partition's size, but never adds a sequence.

    Returns:
        The input rows with ``sequence_id``, ``offset`` (contiguous from 0) and the optimality
        certificate: ``partition``, ``partition_sequences`` and ``partition_lower_bound``. These
        replace any existing columns with the same names.
    """
    ship_package(pieces.sparkSession)
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(f"every piece needs a length from 1 to {capacity}")
    )
    items = materialize(
        pieces.drop(*_ADDED_COLUMNS).select(
            monotonically_increasing_id().alias("item"),
            validated_length.alias("length"),
            struct("*").alias("row"),
        )
    )
    num_partitions = items.count() // partition_size + 1
    partition_id = pmod(xxhash64("item"), lit(num_partitions)).alias("partition")
    plan = materialize(
        items.select(partition_id, "item", "length")
        .groupBy("partition")
        .applyInPandas(
            lambda partition: _pack_partition(partition, capacity), _PLAN_SCHEMA
        )
    )
    for _ in range(repack_rounds):
        exceeds_bound = col("sequences") > col("lower_bound")
        repack_candidates = plan.where(exceeds_bound).select("partition").distinct()
        if repack_candidates.count() < 2:
            break
        pair_id = floor((row_number().over(Window.orderBy("partition")) - 1) / 2)
        repacked = (
            plan.join(repack_candidates.withColumn("pair", pair_id), "partition")
            .groupBy("pair")
            .applyInPandas(
                lambda pair: _repack_partition_pair(pair, capacity), _PLAN_SCHEMA
            )
        )
        plan = plan.where(~exceeds_bound).unionByName(materialize(repacked))

    return (
        items.drop("length")
        .join(plan, "item")
        .select(
            "row.*",
            (shiftleft("partition", 32) + col("sequence")).alias("sequence_id"),
            "offset",
            "partition",
            col("sequences").alias("partition_sequences"),
            col("lower_bound").alias("partition_lower_bound"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's sequence index, assigning pieces longest first to the tightest fit."""
    assignments = np.zeros(len(lengths), np.int64)
    num_sequences = 0
    residuals = []
    sequences_by_residual = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            sequence = num_sequences
            residual = capacity
            num_sequences = num_sequences + 1
        else:
            residual = residuals[index]
            sequence = sequences_by_residual[residual].pop()
            if not sequences_by_residual[residual]:
                del residuals[index]
        assignments[piece] = sequence
        if not sequences_by_residual[residual - length]:
            insort(residuals, residual - length)
        sequences_by_residual[residual - length].append(sequence)
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int, max_steps: int = 20) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual-feasible function maps lengths to weights so that any set that fits in a sequence still
    fits, which makes the total weight a bound on the sequence count. This tries the identity and
    Fekete and Schepers' rounding functions with up to ``max_steps`` levels. Each is combined with
    every cutoff: pieces shorter than the cutoff get zero weight, and pieces that leave less free
    space than the cutoff count as a full sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange((capacity + 1) // 2 + 1)
    large_counts = len(lengths) - lengths_to_offsets(counts)[capacity - cutoffs + 1]
    weight_tables = [sizes]
    for steps in range(1, max_steps + 1):
        levels, remainders = np.divmod((steps + 1) * sizes, capacity)
        weight_tables.append(
            np.where(remainders == 0, steps * sizes, levels * capacity)
        )
    bounds = []
    for weights in weight_tables:
        prefix_sums = lengths_to_offsets(counts * weights)
        medium_weights = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        bounds.append((large_counts - (-medium_weights // weights[capacity])).max())
    return int(max(bounds))


def _pack_partition(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    partition = partition.sort_values("item")
    sequences = best_fit_decreasing(partition["length"].to_numpy(), capacity)
    return _with_packing_stats(partition.assign(sequence=sequences), capacity)


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pair = pair.sort_values("item")
    pair["sequence"] = pair.groupby(["partition", "sequence"]).ngroup()
    is_underfilled = pair.groupby("sequence")["length"].transform("sum") < capacity
    underfilled = pair[is_underfilled]
    repacked = best_fit_decreasing(underfilled["length"].to_numpy(), capacity)
    if repacked.max() < underfilled["sequence"].nunique():
        pair.loc[is_underfilled, "sequence"] = len(pair) + repacked
    pair.loc[is_underfilled, "partition"] = pair["partition"].min()
    return pd.concat(
        _with_packing_stats(group, capacity) for _, group in pair.groupby("partition")
    )


def _with_packing_stats(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    by_sequence = partition.groupby("sequence")
    return partition.assign(
        sequence=by_sequence.ngroup(),
        offset=by_sequence["length"].cumsum() - partition["length"],
        sequences=by_sequence.ngroups,
        lower_bound=lower_bound(partition["length"].to_numpy(), capacity),
    )[list(_PLAN_COLUMNS)]
