"""Test counting quotient filters and exact deduplication against pure-Python reference counts."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from playtally.llm.quotient_filter import QuotientFilter
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import create_docs_df, check_and_select_docs, make_edge_case_rows

LONG_TEXT = "long text " * 500_000
ROWS = [
    *make_edge_case_rows(),
    *enumerate(["Copy", "COPY", "copy", "copy ", "Été", "été", "ÉTé"], 100),
    *enumerate([LONG_TEXT + "a", LONG_TEXT + "A", LONG_TEXT + "b"], 200),
    *((doc_id, "a third of all rows") for doc_id in range(300, 330)),
    (None, "copy"),
]


def group_duplicates(rows):
    """Group rows by ASCII-lowercased text, with the row to retain (highest ID) first."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else -row[0]
    ):
        groups[(text or "").encode().lower()].append((doc_id, text))
    return groups


@settings(max_examples=300, deadline=None)
@given(st.data(), st.sampled_from([1, 4, 9, 60, 64]))
def test_merged_filters_count_every_fingerprint(data, bits):
    partition_strategy = st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=80)
    partitions = data.draw(st.lists(partition_strategy, min_size=1, max_size=4))
    serialized = [
        QuotientFilter.of(np.array(partition, np.uint64), bits).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, serialized), bits
    ).items()
    expected = Counter(
        fingerprint for partition in partitions for fingerprint in partition
    )
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


def test_filter_stores_duplicates_compactly():
    assert len(QuotientFilter.of(np.full(1_000_000, 5, np.uint64), 60).to_bytes()) < 50


@pytest.mark.parametrize("bits", [60, 3])
def test_groups_are_exact_even_if_fingerprints_collide(spark, either_join, bits):
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, hashlib.sha256(text).hexdigest())
        for text, rows in group_duplicates(ROWS).items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(
        find_exact_duplicates(create_docs_df(spark, ROWS), bits), expected
    )
    deduplicated = drop_exact_duplicates(create_docs_df(spark, ROWS), bits)
    assert_rows_equal(
        check_and_select_docs(deduplicated),
        [rows[0] for rows in group_duplicates(ROWS).values()],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_exact_duplicates(create_docs_df(spark, [])), [])
    assert_rows_equal(drop_exact_duplicates(create_docs_df(spark, [])), [])


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, sample_dir)
