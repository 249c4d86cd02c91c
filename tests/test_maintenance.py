"""Tests for log maintenance: small-file compaction, user erasure and partition expiry."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, to_date

from playtally.jobs.compaction import compact_small_files
from playtally.jobs.erasure import erase_users
from playtally.jobs.expiry import LOGIN_ARCHIVE, expire_logins
from playtally.jobs.merging import merge_late_logins, write_partitioned_log
from playtally.plans.metrics import dau_series
from playtally.plans.reconciliation import reconcile_active_users
from playtally.schemas import ERASURE_REQUESTS, LOGIN, LOGIN_BY_DAY, REGISTER, STRING
from playtally.sources.parquet import ParquetTable
from tests.compare import (
    assert_rows_equal,
    list_data_files,
    get_rewritten_partitions,
    collect_rows,
)
from tests.failures import InjectedFailure, inject_failure
from tests.tables import parse_timestamp, create_df, login, on, write_file


def test_compaction_merges_small_files_and_preserves_rows_and_columns(spark, target):
    logins = [login(1, "2024-03-01"), login(2, "2024-03-02"), login(3, None)]
    write_partitioned_log(create_df(spark, LOGIN, logins), LOGIN_BY_DAY, target)
    extended_table = target.table(
        LOGIN_BY_DAY.extended(LOGIN.name, "login_date", file_name=STRING)
    )
    extra_columns = {"login_date": to_date("created_dt"), "file_name": lit("a.txt")}
    extended_table.append(
        create_df(spark, LOGIN, logins[1:]).withColumns(extra_columns)
    )
    table = target.table(LOGIN_BY_DAY)
    files_before = list_data_files(table.path)

    assert compact_small_files(table, small_bytes=100) == set()
    assert compact_small_files(table) == {on("2024-03-02"), None}
    assert compact_small_files(table) == set()
    assert "2024-03-01" not in get_rewritten_partitions(table.path, files_before)
    assert len(list_data_files(table.path)) == 3
    expected = [(1, None), (2, None), (3, None), (2, "a.txt"), (3, "a.txt")]
    assert_rows_equal(extended_table.read().select("uid", "file_name"), expected)


def test_compaction_merges_small_files_in_partition_with_large_file(spark, target):
    table = target.table(LOGIN_BY_DAY)
    partition_dir = Path(table.path, "login_date=2024-03-01")
    write_file(
        partition_dir / "part-0.parquet",
        LOGIN,
        [login(uid, "2024-03-01") for uid in range(50_000)],
    )
    for index in range(1, 11):
        write_file(
            partition_dir / f"part-{index}.parquet",
            LOGIN,
            [login(-index, "2024-03-01")],
        )

    assert compact_small_files(table, small_bytes=10_000) == {on("2024-03-01")}
    assert len(list_data_files(table.path)) < 4
    assert table.read().distinct().count() == table.read().count() == 50_010


def test_compaction_is_noop_for_missing_table(target):
    assert compact_small_files(target.table(LOGIN_BY_DAY)) == set()


def test_erasure_purges_user_rows_and_rewrites_only_affected_partitions(spark, target):
    retained_rows = [
        login(2, "2024-03-01"),
        login(2, "2024-03-01"),
        login(None, "2024-03-03"),
    ]
    rows_to_erase = [
        login(1, "2024-03-01", game_id="g2"),
        login(1, "2024-03-02"),
        login(1, None),
    ]
    extended_spec = LOGIN_BY_DAY.extended(LOGIN.name, "login_date", file_name=STRING)
    login_df = create_df(spark, LOGIN, retained_rows + rows_to_erase).withColumn(
        "file_name", lit("a.txt")
    )
    write_partitioned_log(login_df, extended_spec, target)
    table = target.table(LOGIN_BY_DAY)
    files_before = list_data_files(target.path(LOGIN.name))
    requests_df = create_df(
        spark, ERASURE_REQUESTS, [{"uid": uid} for uid in (1, 1, 77, None)]
    )

    affected_days = [on("2024-03-01"), on("2024-03-02"), None]
    assert_rows_equal(
        erase_users(requests_df, table), [(day, 1, 1) for day in affected_days]
    )
    assert "2024-03-03" not in get_rewritten_partitions(table.path, files_before)
    files_after_erasure = list_data_files(table.path)
    all_files_df = spark.read.parquet(
        *(f"{table.path}/{name}" for name in files_after_erasure)
    )
    assert_rows_equal(
        all_files_df.select("uid", "file_name"),
        [(row["uid"], "a.txt") for row in retained_rows],
    )
    assert erase_users(requests_df, table).isEmpty()
    assert list_data_files(table.path) == files_after_erasure


@pytest.fixture
def aging_log(spark, target):
    days = [
        "1970-01-01",
        "2024-03-01",
        "2024-03-01",
        "2024-03-01 23:59:59",
        "2024-03-02",
        None,
    ]
    write_partitioned_log(
        create_df(spark, LOGIN, [login(1, day) for day in days]), LOGIN_BY_DAY, target
    )
    return target.table(LOGIN_BY_DAY)


def run_login_expiry(target):
    return expire_logins(target, as_of=on("2024-03-12"), keep_days=10)


def get_archived_login_counts(target):
    return dict(
        collect_rows(target.table(LOGIN_ARCHIVE).read().select("login_date", "logins"))
    )


def test_metrics_can_be_rebuilt_from_archive_after_expiry(spark, target, aging_log):
    register_df = create_df(spark, REGISTER, [])
    files_before = list_data_files(aging_log.path)
    expected = collect_rows(dau_series(aging_log.read(), register_df))

    assert run_login_expiry(target) == {on("1970-01-01"), on("2024-03-01")}
    assert get_rewritten_partitions(aging_log.path, files_before) == {
        "1970-01-01",
        "2024-03-01",
    }
    assert aging_log.read().count() == 2
    combined_df = aging_log.read().unionByName(target.table(LOGIN_ARCHIVE).read(), True)
    assert_rows_equal(dau_series(combined_df, register_df), expected)
    files_after_expiry = list_data_files(target.root)
    assert run_login_expiry(target) == set()
    assert list_data_files(target.root) == files_after_expiry


def test_expiry_retry_archives_late_logins_without_double_counting(
    spark, target, aging_log
):
    with inject_failure(ParquetTable, "clear"), pytest.raises(InjectedFailure):
        run_login_expiry(target)
    for hour, expected_count in [("10", 4), ("11", 5)]:
        merge_late_logins(
            create_df(spark, LOGIN, [login(1, f"2024-03-01 {hour}:00")]), target
        )
        run_login_expiry(target)
        assert get_archived_login_counts(target) == {
            on("1970-01-01"): 1,
            on("2024-03-01"): expected_count,
        }


def test_expiry_fails_without_deleting_when_archive_is_incomplete(target, aging_log):
    with patch.object(ParquetTable, "replace"), pytest.raises(
        RuntimeError, match="account for"
    ):
        run_login_expiry(target)
    assert aging_log.read().count() == 6
