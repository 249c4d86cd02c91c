"""Bloom filters have no false negatives, few false positives and a bounded size."""

from __future__ import annotations

from pyspark.sql.functions import col

from playtally.operators import sieve
from playtally.operators.sieve import BloomFilter
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows


def test_matches_all_keys_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(200_000)
    is_member = col("id") % 4 == 0
    bloom = BloomFilter.of(df.filter(is_member), ["id"], 50_000)
    assert bloom.passed(df).filter(is_member).count() == 50_000
    assert bloom.passed(df).filter(~is_member).count() < 300
    assert bloom.passed(df).count() + bloom.rejected(df).count() == 200_000
    assert "hashpartitioning" not in get_physical_plan(
        bloom.passed(df).union(bloom.rejected(df))
    )


def test_over_capacity_filter_stays_bounded_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 100)
    members_df = spark.range(12_800)
    non_members_df = spark.range(-10_000, 0)
    bloom = BloomFilter.of(members_df, ["id"], 12_800)
    assert bloom.blocks.count() == 100
    assert bloom.rejected(members_df).isEmpty()
    assert 3000 < bloom.passed(non_members_df).count() < 3700


def test_matches_null_and_duplicate_keys(spark):
    schema = "game string, uid long"
    members_df = spark.createDataFrame(
        [(None, None), ("g1", None), ("g1", 7), ("g1", 7)], schema
    )
    df = members_df.union(spark.createDataFrame([("g2", 7)], schema))
    bloom = BloomFilter.of(members_df, ["game", "uid"], 3)
    assert_rows_equal(bloom.passed(df), collect_rows(members_df))
    assert_rows_equal(bloom.rejected(df), [("g2", 7)])


def test_empty_filter_rejects_all_rows(spark):
    bloom = BloomFilter.of(spark.range(0), ["id"], 0)
    assert_rows_equal(bloom.passed(spark.range(2)), [])
    assert_rows_equal(bloom.rejected(spark.range(2)), [(0,), (1,)])
