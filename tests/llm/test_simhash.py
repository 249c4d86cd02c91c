"""Test SimHash, Golay keys and connected components against an all-pairs comparison."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playtally.llm import golay, queries, tasks
from playtally.llm.components import find_connected_components
from playtally.llm.hamming import find_similarity_edges, generate_bucket_keys
from playtally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
)
from playtally.session import overridden
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_docs_df,
    check_and_select_docs,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_linked_by(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def group_near_duplicates(fingerprints, distance=3):
    pairs = combinations(set(fingerprints), 2)
    edges = (
        pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    )
    return groups_linked_by(fingerprints, edges)


def expected_components(rows):
    rows = sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = group_near_duplicates(fingerprints)
    component_ids = {}
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, f"{fp:016x}", component_ids.setdefault(groups[fp], doc_id))
        for doc_id, fp in zip(ids, fingerprints)
    ]


def test_words_within_one_bit_share_a_golay_key():
    words = np.random.default_rng(0).integers(1 << 23, size=2000)
    keys = set(zip(*golay.fuzzy_keys(words, 23)))
    assert len(keys) <= 6 * len(words)
    for mask in [0, *(1 << bit for bit in range(23))]:
        assert set(enumerate(golay.decode(words ^ mask))) <= keys


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_three_bits_share_a_bucket_key(seed):
    bits = [1 << bit for bit in range(64)]
    masks = [sum(subset) for size in range(4) for subset in combinations(bits, size)]
    fingerprints = np.array(masks, np.uint64) ^ np.uint64(
        seed and random.Random(seed).getrandbits(64)
    )
    shares_key = np.zeros(len(fingerprints), bool)
    for indices, keys in generate_bucket_keys(fingerprints.view(np.int64)):
        shares_key[indices[np.isin(keys, keys[indices == 0])]] = True
    assert shares_key.all()


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 1024), (3, 8), (1, 8)])
def test_skewed_buckets_preserve_connectivity(spark, distance, bucket_size):
    rng = random.Random(distance)
    centers = [(rng.getrandbits(64) - 2**63, noise_bits) for noise_bits in (20, 15)]
    fingerprints = {
        center ^ rng.getrandbits(noise_bits) << 24
        for center, noise_bits in centers * 150
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = collect_rows(
            find_similarity_edges(fingerprints_df, distance, bucket_size)
        )
    expected = group_near_duplicates(fingerprints, distance)
    assert 2 < len(set(expected.values())) < len(fingerprints)
    assert groups_linked_by(fingerprints, edges) == expected


def test_connected_components_link_nodes_to_minimum_id(spark):
    rng = random.Random(8)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges += [rng.sample(range(1000, 1100), 2) for _ in range(60)]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in edges], "high long, low long"
    )
    groups = groups_linked_by({node for pair in edges for node in pair}, edges)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_rows_equal(find_connected_components(edges_df), expected)


@pytest.mark.parametrize("words", [1, 2, 3, 4, 500])
def test_fingerprint_is_independent_of_text_slicing(monkeypatch, words):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1)
    text = generate_text(random.Random(words), words) + " \n"
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, either_join):
    rng = random.Random(9)
    original = generate_text(rng, 2000)
    variants = [f"{generate_text(rng, 2)} {original}" for _ in range(30)] + [
        original.upper(),
        original * 400,
    ]
    rows = [*make_edge_case_rows(), *enumerate(variants, 100)]
    expected = expected_components(rows)
    assert sum(component == 100 for _, _, component in expected) >= 30
    assert_rows_equal(find_near_duplicates(create_docs_df(spark, rows)), expected)

    deduplicated = collect_rows(
        check_and_select_docs(drop_near_duplicates(create_docs_df(spark, rows)))
    )
    groups = group_near_duplicates([int(fp_hex, 16) for _, fp_hex, _ in expected])
    representatives = {
        (groups[int(fp_hex, 16)], component) for _, fp_hex, component in expected
    }
    assert {
        (groups[reference_simhash(text)], doc_id) for doc_id, text in deduplicated
    } == representatives
    assert len(deduplicated) == len(representatives) and set(deduplicated) <= set(rows)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(create_docs_df(spark, [])), [])
    assert_rows_equal(drop_near_duplicates(create_docs_df(spark, [])), [])


def test_sample_components(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir), expected_components(rows)
    )
