"""Tests for the DAU, WAU, MAU, NRU and retention rules on small, hand-checkable logs."""

from __future__ import annotations

import pytest
from playtally.plans.metrics import dau, mau, nru, retention, wau
from playtally.schemas import LOGIN, REGISTER
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_df, login, on, make_registration

AS_OF = on("2024-01-16")
LOGINS = [
    login(1, "2024-01-15 00:00:00"),
    login(1, "2024-01-15 23:59:59.999999"),
    login(1, "2024-01-15 10:00", "IOS"),
    login(2, "2024-01-15 09:00", env_code="stg"),
    login(3, "2024-01-15 09:00"),
    login(4, "2024-01-15 09:00"),
    login(None, "2024-01-15 09:00", "WEB"),
    login(5, "2024-01-14 23:59:59"),
    login(6, "2024-01-09 00:00:00"),
    login(7, None),
    login(8, "2024-01-08 23:59:59"),
    login(9, "2024-01-16 00:00:00"),
    login(3, "2023-12-01 00:00:00"),
    login(3, "2023-12-31 23:59:59"),
]
REGISTRATIONS = [
    make_registration(1, "2024-01-15 08:00"),
    make_registration(1, "2024-01-12 08:00", "US", game_id="g2"),
    make_registration(2, "2024-01-10 08:00"),
    make_registration(3, "2024-01-10 08:00"),
    make_registration(3, "2024-01-10 09:00", "JP"),
    make_registration(4, "2024-01-14 08:00", None),
    make_registration(5, "2024-01-16 08:00"),
]
LOGIN_COUNT_COLUMNS = ("env_code", "country_code", "os_code", "login_count")
# Expected rows common to the DAU and WAU results.
SHARED_COUNTS = [
    ("prd", "JP", "AOS", 1),
    ("prd", "KR", "IOS", 1),
    ("stg", "XX", "AOS", 1),
    ("prd", "XX", "WEB", 0),
]


@pytest.fixture(scope="module")
def logs(spark):
    return create_df(spark, LOGIN, LOGINS), create_df(spark, REGISTER, REGISTRATIONS)


def test_dau_counts_users_per_os_and_country(logs):
    expected = [("prd", "KR", "AOS", 2), ("prd", "XX", "AOS", 1), *SHARED_COUNTS]
    assert_rows_equal(dau(*logs, AS_OF).select(*LOGIN_COUNT_COLUMNS), expected)


def test_wau_has_inclusive_bounds_and_uses_countries_from_later_registrations(logs):
    expected = [("prd", "KR", "AOS", 3), ("prd", "XX", "AOS", 2), *SHARED_COUNTS]
    assert_rows_equal(wau(*logs, AS_OF).select(*LOGIN_COUNT_COLUMNS), expected)


def test_mau_in_january_covers_previous_december(logs):
    december = on("2023-12-01"), on("2023-12-31")
    expected = [("prd", "g1", country, "AOS", *december, 1) for country in ("JP", "KR")]
    assert_rows_equal(mau(*logs, AS_OF), expected)


def test_nru_preserves_null_country(logs):
    _, register_df = logs
    assert_rows_equal(
        nru(register_df, AS_OF), [("prd", "g1", "KR", on("2024-01-15"), 1)]
    )
    assert_rows_equal(
        nru(register_df, on("2024-01-15")), [("prd", "g1", None, on("2024-01-14"), 1)]
    )


def test_retention_counts_registration_rows_and_logins_in_any_environment(logs):
    cohorts = {"2024-01-10": 3, "2024-01-14": 1, "2024-01-15": 1}
    expected = [
        ("g1", "prd", on(day), count, on("2024-01-15"))
        for day, count in cohorts.items()
    ]
    assert_rows_equal(retention(*logs, AS_OF), expected)


def test_duplicate_rows_affect_retention_but_not_wau(logs):
    duplicated_logs = [df.unionByName(df) for df in logs]
    assert_rows_equal(wau(*duplicated_logs, AS_OF), collect_rows(wau(*logs, AS_OF)))
    assert_rows_equal(
        retention(*duplicated_logs, AS_OF).select("ret_count"), [(6,), (2,), (2,)]
    )
