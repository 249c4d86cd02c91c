"""Tests for merging late-arriving and corrected rows into the logs and registration history."""

from __future__ import annotations

import pytest

from playtally.jobs import history, merging
from playtally.schemas import (
    LOGIN,
    LOGIN_BY_DAY,
    REGISTER,
    REGISTER_BY_DAY,
    REGISTER_CHANGES,
)
from playtally.sources.parquet import ParquetTable
from tests.compare import assert_rows_equal, list_data_files, get_rewritten_partitions
from tests.failures import InjectedFailure, inject_failure
from tests.tables import (
    parse_timestamp,
    make_change,
    create_df,
    login,
    on,
    make_registration,
)

REGISTRATIONS = [
    make_registration(1, "2024-03-01", id=1),
    make_registration(2, "2024-03-02", id=2),
    make_registration(2, "2024-03-02", id=2),
    make_registration(3, "2024-03-03", id=3),
    make_registration(4, None, id=4),
]


@pytest.fixture
def stored_register(spark, target):
    merging.write_partitioned_log(
        create_df(spark, REGISTER, REGISTRATIONS), REGISTER_BY_DAY, target
    )
    return target.table(REGISTER_BY_DAY)


def test_late_login_merge_is_idempotent_and_append_only(spark, target):
    existing_logins = [
        login(1, "2024-03-01"),
        login(1, "2024-03-01"),
        login(None, None, None),
    ]
    new_login = login(2, "2024-03-02")
    merging.write_partitioned_log(
        create_df(spark, LOGIN, existing_logins), LOGIN_BY_DAY, target
    )
    table = target.table(LOGIN_BY_DAY)
    files_before = list_data_files(table.path)
    batch_df = create_df(spark, LOGIN, [*existing_logins, new_login, new_login])

    assert merging.merge_late_logins(batch_df, target).count() == 1
    assert merging.merge_late_logins(batch_df, target).count() == 0
    assert get_rewritten_partitions(table.path, files_before) == {"2024-03-02"}
    assert_rows_equal(table.read().select("uid"), [(1,), (1,), (2,), (None,)])


def test_merge_applies_updates_and_deletes_to_affected_partitions_only(
    spark, target, stored_register
):
    invalid_change = make_change(3, "u", "2024-04-01", make_registration(3, None, id=3))
    changes = [
        make_change(1, "U", "2024-04-01", make_registration(2, "2024-03-01", id=2)),
        make_change(2, "D", "2024-04-01", {"id": 4}),
        invalid_change,
    ]
    batch_df = create_df(spark, REGISTER_CHANGES, changes)

    changed_days = merging.merge_register_changes(batch_df, target)
    assert changed_days == {on("2024-03-01"), on("2024-03-02"), None}
    files_after_merge = list_data_files(stored_register.path)
    assert merging.merge_register_changes(batch_df, target) == set()
    assert list_data_files(stored_register.path) == files_after_merge

    expected = [
        (1, parse_timestamp("2024-03-01")),
        (2, parse_timestamp("2024-03-01")),
        (3, parse_timestamp("2024-03-03")),
    ]
    assert_rows_equal(target.read(REGISTER).select("id", "created_dt"), expected)
    assert_rows_equal(
        target.table(merging.INVALID_CHANGES).read().select("change_id"), [(3,)]
    )


def test_out_of_order_update_does_not_restore_deleted_row(
    spark, target, stored_register
):
    deletion = make_change(1, "D", "2024-04-05", {"id": 1})
    older_update = make_change(
        2, "U", "2024-04-01", make_registration(1, "2024-03-01", "JP", id=1)
    )
    for change in (deletion, older_update):
        merging.merge_register_changes(
            create_df(spark, REGISTER_CHANGES, [change]), target
        )
    assert stored_register.read().filter("id = 1").isEmpty()


def test_merge_retry_succeeds_after_write_failure(spark, target, stored_register):
    batch_df = create_df(
        spark, REGISTER_CHANGES, [make_change(1, "D", "2024-04-05", {"id": 2})]
    )
    with inject_failure(ParquetTable, "rewrite"), pytest.raises(InjectedFailure):
        merging.merge_register_changes(batch_df, target)
    merging.merge_register_changes(batch_df, target)
    assert_rows_equal(stored_register.read().select("id"), [(1,), (3,), (4,)])


def test_late_changes_correct_history_validity_intervals(spark, target):
    def make_version(country: str) -> dict:
        return make_registration(2, "2024-03-02", country, id=2)

    history.initialize_history(create_df(spark, REGISTER, REGISTRATIONS), target)
    table = target.table(history.REGISTER_HISTORY)
    files_before = list_data_files(table.path)
    batches = [
        [
            make_change(1, "U", "2024-04-05", make_version("US")),
            make_change(2, "X", "2024-04-01", make_version("??")),
        ],
        [
            make_change(3, "D", "2024-04-03", {"id": 2}),
            make_change(4, "U", "2024-04-05", make_version("DE")),
        ],
        [make_change(5, "I", "2024-04-02", make_version("JP"))],
    ]
    for batch in batches:
        history.record_changes(create_df(spark, REGISTER_CHANGES, batch), target)
    assert (
        history.record_changes(create_df(spark, REGISTER_CHANGES, batches[0]), target)
        == set()
    )
    assert get_rewritten_partitions(table.path, files_before) == {"2024-03-02"}

    versions_df = table.read().filter("id = 2")
    assert_rows_equal(
        versions_df.select("country_code", "change_id", "valid_from", "valid_to"),
        [
            *2 * [("KR", None, None, parse_timestamp("2024-04-02"))],
            ("JP", 5, parse_timestamp("2024-04-02"), parse_timestamp("2024-04-03")),
            ("DE", 4, parse_timestamp("2024-04-05"), None),
        ],
    )
    for as_of, expected_countries in {
        "2024-04-02": [("JP",)],
        "2024-04-03": [],
    }.items():
        snapshot_df = history.registrations_as_of(versions_df, parse_timestamp(as_of))
        assert_rows_equal(snapshot_df.select("country_code"), expected_countries)
