"""Similarity self-join of 64-bit fingerprints within Hamming distance 3, using Golay fuzzy hashing.

Each fingerprint is split into three segments. With at most three differing bits, either one segment
matches exactly and another differs in at most one bit, or every segment differs in one bit and so
has a half that matches exactly. A bucket key therefore combines a fuzzy Golay index of one segment
with either another segment or one half of each of the other two. This gives ten key types, all
about 33 bits wide, and every matching pair shares at least one key.

Fingerprints are joined on their keys by sorting, and each candidate pair's distance is verified.
Each task emits only a spanning forest of its matches. Oversized buckets are split on additional
bits so that every matching pair still shares at least one sub-bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    explode,
    isnull,
    lit,
    shiftleft,
    xxhash64,
)

from playtally.llm import golay
from playtally.llm.tables import materialize
from playtally.llm.tasks import ship_package
from playtally.operators.skew import salted_join

MAX_DISTANCE = 3

_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
_MATCH_SCHEMA = pa.schema(
    {"high": pa.int64(), "low": pa.int64(), "crowded_key": pa.int64()}
)


def _bit_mask(bits: range) -> int:
    return sum(1 << bit for bit in bits)


# For each key type, the segment to fuzzy-hash and a mask of the bits that must match exactly.
_KEY_KINDS = [
    (fuzzy, _bit_mask(exact)) for fuzzy, exact in permutations(_SEGMENTS, 2)
] + [
    (_SEGMENTS[0], _bit_mask(_SEGMENTS[1][i::2]) | _bit_mask(_SEGMENTS[2][j::2]))
    for i, j in product((0, 1), repeat=2)
]


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all matching pairs.

    Args:
        fingerprints: Distinct longs in the column ``fingerprint``.
        max_distance: Maximum Hamming distance of a matching pair, from 0 to 3.
        bucket_size: Maximum number of fingerprints compared pairwise in a bucket, at least 8.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 8:
        raise ValueError(
            f"the distance must be 0 to {MAX_DISTANCE}, and buckets hold at least 8"
        )
    ship_package(fingerprints.sparkSession)
    verify = partial(
        _verify_buckets, max_distance=max_distance, bucket_size=bucket_size
    )
    keyed = fingerprints.mapInArrow(_with_bucket_keys, "key long, fingerprint long")
    edges = []
    while True:
        buckets = keyed.repartition("key").sortWithinPartitions("key")
        results = materialize(
            buckets.mapInArrow(verify, "high long, low long, crowded_key long")
        )
        edges.append(results.filter(isnull("crowded_key")).select("high", "low"))
        oversized = results.select(
            col("crowded_key").alias("key"), col("high").alias("fingerprint")
        ).dropna()
        if oversized.isEmpty():
            return reduce(DataFrame.union, edges)
        keyed = _split_oversized_buckets(oversized, max_distance + 1)


def generate_bucket_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprint indices and their bucket keys for each key type."""
    unsigned = fingerprints.view(np.uint64)
    for key_type, (fuzzy_bits, exact_mask) in enumerate(_KEY_KINDS):
        segments = (unsigned & np.uint64(_bit_mask(fuzzy_bits))) >> np.uint64(
            fuzzy_bits.start
        )
        indices, golay_keys = golay.fuzzy_keys(segments.view(np.int64), len(fuzzy_bits))
        packed = np.zeros(len(fingerprints), np.int64)
        for bit in (bit for bit in range(64) if exact_mask >> bit & 1):
            packed = packed << 1 | fingerprints >> bit & 1
        yield indices, (packed[indices] << 12 | golay_keys) << 4 | key_type


def _with_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for indices, keys in generate_bucket_keys(fingerprints):
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[indices]})


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each bucket of key-sorted rows, passing oversized buckets' rows through."""
    keys = hashes = np.zeros(0, np.int64)
    oversized_key = None
    for batch in batches:
        keys = np.append(keys, batch["key"].to_numpy())
        hashes = np.append(hashes, batch["fingerprint"].to_numpy())
        sizes = np.unique(keys, return_counts=True)[1]
        is_oversized = np.repeat(sizes > bucket_size, sizes) | (keys == oversized_key)
        if is_oversized.any():
            oversized_key = keys[is_oversized][-1]
            columns = [
                hashes[is_oversized],
                pa.nulls(is_oversized.sum()),
                keys[is_oversized],
            ]
            yield pa.record_batch(columns, schema=_MATCH_SCHEMA)
        # The last bucket may continue in the next batch.
        in_last_bucket = keys == keys[-1]
        is_complete = ~is_oversized & ~in_last_bucket
        is_pending = ~is_oversized & in_last_bucket
        yield _find_spanning_edges(keys[is_complete], hashes[is_complete], max_distance)
        keys = keys[is_pending]
        hashes = hashes[is_pending]
    yield _find_spanning_edges(keys, hashes, max_distance)


def _find_spanning_edges(
    keys: np.ndarray, hashes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    nodes, node_ids = np.unique(hashes, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(keys))
    unsigned = hashes.view(np.uint64)
    for offset in count(1):
        left = left[left + offset < len(keys)]
        left = left[keys[left] == keys[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + offset]) <= max_distance
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    columns = [nodes[non_roots], nodes[roots[non_roots]], pa.nulls(len(non_roots))]
    return pa.record_batch(columns, schema=_MATCH_SCHEMA)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src``/``dst`` pair and return the smallest node in each node's component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _split_oversized_buckets(oversized: DataFrame, parts: int) -> DataFrame:
    """Re-key rows by assigning each bucket's varying bits round-robin to ``parts`` masks.

    ``parts`` is the maximum distance plus one, so a matching pair agrees under at least one mask.
    """
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    all_bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_mask(part: int) -> Column:
        part_bits = F.filter(varying_bits, lambda _, index: index % parts == part)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = (
        oversized.groupBy("key")
        .agg(varying.alias("varying"))
        .select("key", explode(array(*map(build_mask, range(parts)))).alias("mask"))
    )
    key = xxhash64("key", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return salted_join(oversized, masks, ["key"]).select(
        key.alias("key"), "fingerprint"
    )
