"""Tests for which partitions scheduled runs, backfills and recovery write or leave unchanged."""

from __future__ import annotations

from pathlib import Path

import pytest

from playtally.functions.dates import DateWindow
from playtally.jobs.incremental import update_mau
from playtally.jobs.publishing import backfill_active_users
from playtally.jobs.recovery import catch_up, publish_days
from playtally.schemas import DAU, LOGIN, MAU, REGISTER, WAU
from playtally.sources.parquet import Folder
from tests.compare import assert_rows_equal, list_data_files, get_rewritten_partitions
from tests.failures import InjectedFailure, inject_failure
from tests.tables import parse_timestamp, create_df, login, on

DAYS = ["2024-03-13", "2024-03-14", "2024-03-15"]
ALL_DAYS = DateWindow(on(DAYS[0]), on(DAYS[-1]))


def test_date_range_backfill_reads_full_reporting_windows(source_with, target):
    logins = [login(1, "2024-02-01"), login(2, "2024-02-23"), login(3, "2024-02-29")]
    source = source_with(log_login=[*logins, login(4, "2024-03-01")])
    backfill_active_users(source, target, on("2024-02-29"), on("2024-03-01"))
    for spec, counts in ((DAU, [1, 1]), (WAU, [2, 2]), (MAU, [3])):
        expected = list(zip([on("2024-02-29"), on("2024-03-01")], counts))
        assert_rows_equal(
            target.table(spec).read().select(spec.stored_by, "login_count"), expected
        )


def test_watermark_advances_only_after_successful_write(spark, target):
    register_df = create_df(spark, REGISTER, [])
    initial_logins = [login(1, "2024-01-05", id=1), login(1, "2024-02-05", id=2)]
    all_logins = [
        *initial_logins,
        login(1, "2024-01-06", id=3),
        login(2, "2024-01-06", id=10),
    ]
    update_mau(create_df(spark, LOGIN, initial_logins), register_df, target)
    table = target.table(MAU)
    files_before = list_data_files(table.path)

    with inject_failure(Folder, "publish"), pytest.raises(InjectedFailure):
        update_mau(create_df(spark, LOGIN, all_logins), register_df, target)
    assert update_mau(create_df(spark, LOGIN, all_logins), register_df, target) == [
        on("2024-01-01")
    ]
    assert get_rewritten_partitions(table.path, files_before) == {"2024-01-31"}
    expected = [(on("2024-01-31"), 2), (on("2024-02-29"), 1)]
    assert_rows_equal(table.read().select("login_end_date", "login_count"), expected)

    files_after_update = list_data_files(target.root)
    assert update_mau(create_df(spark, LOGIN, all_logins), register_df, target) == []
    assert list_data_files(target.root) == files_after_update
