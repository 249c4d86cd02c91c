"""Test virtual-slot sharding: balance, row positions and data movement during rebalancing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from playtally.llm import queries
from playtally.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    create_docs_df,
    check_and_select_docs,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def make_random_rows(count, first_id=0):
    rng = random.Random(first_id)
    return [
        (first_id + i, generate_text(rng, rng.randint(5, 60))) for i in range(count)
    ]


def measure_shard_skew(assignments, num_shards, position="position"):
    """Check that positions are contiguous and return the ratio of max to mean shard size."""
    positions = defaultdict(list)
    shard_sizes = Counter()
    for row in assignments:
        positions[row.shard].append(row[position])
        shard_sizes[row.shard] += row["size"]
    assert set(positions) <= set(range(num_shards))
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )
    return max(shard_sizes.values()) * num_shards / shard_sizes.total()


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [*make_edge_case_rows(), (77, "long " * 1_000_000)]
    assigned_df = assign_shards(create_docs_df(spark, rows), str(tmp_path / "map"), 4)
    measure_shard_skew(assigned_df.drop("record").collect(), 4)
    sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_rows_equal(assigned_df.select("doc_id", "size"), sizes)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(check_and_select_docs(written_df.select("record.*")), rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows_equal(
        assign_shards(create_docs_df(spark, []), str(tmp_path), 4).drop("record"), []
    )


def test_duplicates_share_a_shard_unless_they_would_overload_it(spark, tmp_path):
    small_group = [(5000 + i, "copied now and then") for i in range(300)]
    large_group = [(6000 + i, "copied all the time " * 10) for i in range(1500)]
    docs = create_docs_df(spark, make_random_rows(3000) + small_group + large_group)
    assignments = assign_shards(docs, str(tmp_path), 8).collect()
    assert measure_shard_skew(assignments, 8) < 1.01
    assert len({row.shard for row in assignments if 5000 <= row.doc_id < 6000}) == 1
    assert len({row.shard for row in assignments if row.doc_id >= 6000}) == 8


def test_rebalancing_adds_a_version_and_limits_data_movement(spark, tmp_path):
    docs = create_docs_df(spark, make_random_rows(3000))
    map_dir = str(tmp_path)
    initial, rerun, scaled = (
        assign_shards(docs, map_dir, shards).collect() for shards in (8, 8, 9)
    )
    assert [rows[0].map_version for rows in (initial, rerun, scaled)] == [1, 1, 2]
    assert measure_shard_skew(scaled, 9) < 1.01
    initial_by_id = {row.doc_id: row for row in initial}
    assert all(
        row.virtual_slot == initial_by_id[row.doc_id].virtual_slot for row in scaled
    )
    moved_bytes = sum(
        row["size"] for row in scaled if row.shard != initial_by_id[row.doc_id].shard
    )
    assert moved_bytes < 0.12 * sum(row["size"] for row in scaled)
    initial_map = SlotMapStore(spark, map_dir).read(1)
    assert all(initial_map.shard_of[row.virtual_slot] == row.shard for row in initial)


def test_incomplete_version_is_skipped(spark, tmp_path):
    docs = create_docs_df(spark, make_random_rows(100))
    assign_shards(docs, str(tmp_path), 2)
    (tmp_path / "version=2").mkdir()
    assert SlotMapStore(spark, str(tmp_path)).latest().version == 1
    assert assign_shards(docs, str(tmp_path), 3).first().map_version == 3


def test_removing_a_shard_moves_only_its_slots():
    before = rebalance_slots(None, [10] * 120, 4, 0.01)
    after = rebalance_slots(before, [10] * 120, 3, 0.01)
    assert Counter(after) == {0: 40, 1: 40, 2: 40}
    assert all(old in (new, 3) for old, new in zip(before, after))


def test_rejects_more_shards_than_slots(spark, tmp_path):
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_shards(create_docs_df(spark, []), str(tmp_path), 5, virtual_slots=4)


def test_sample_manifest(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(manifest) for keyword in ("Python", "Arrow", "RDD")
    )
    assignments = manifest.collect()
    assert measure_shard_skew(assignments, 16, position="slot") < 1.01
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    checksums = sorted((doc_id, zlib.crc32(text.encode())) for doc_id, text in texts)
    assert sorted((row.doc_id, row.text_crc32) for row in assignments) == checksums
