"""Tests for reports on small datasets with hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from playtally.operators import skew
from playtally.plans import crossplay, geography, lifecycle, quality, sessions, trends
from playtally.schemas import COUNTRIES, LOGIN, LOGOUT, REGISTER
from tests.compare import assert_rows_equal
from tests.tables import parse_timestamp, create_df, login, on, make_registration

GAME = ("prd", "g1")
AS_OF = on("2024-04-01")


@pytest.mark.parametrize("is_busy", ["false", "uid % 2 = 0", "true"])
def test_new_accounts_are_attributed_to_last_other_game_played(
    spark, monkeypatch, is_busy
):
    monkeypatch.setattr(crossplay, "find_busy", lambda *_: expr(is_busy))
    plays_by_user = {
        1: [("g3", "03-31 09:00"), ("g2", "03-31 09:00"), ("g3", "03-31 08:00")],
        2: [("g3", "03-31 07:00"), ("g2", "03-31 08:00"), ("g1", "03-31 11:00")],
        3: [("g2", "03-31 12:00"), ("g2", "03-31 13:00")],
        4: [("g3", "03-01 12:00")],
        5: [("g3", "03-01 11:59:59.999999")],
        6: [("g3", "03-31 10:00"), ("g2", "03-31 11:00"), ("g2", "03-31 14:00")],
    }
    logins = [
        login(uid, f"2024-{time}", game_id=game)
        for uid in plays_by_user
        for game, time in plays_by_user[uid]
    ]
    logins.append(login(7, "2024-03-31 11:00", game_id="g2", env_code="stg"))
    registrations = [
        make_registration(uid, "2024-03-31 12:00") for uid in [*range(1, 9), 8, None]
    ]
    registrations.append(make_registration(3, "2024-03-31 23:00"))
    logs = create_df(spark, LOGIN, logins), create_df(spark, REGISTER, registrations)
    flow_df = crossplay.cross_game_flow(*logs)
    assert_rows_equal(
        flow_df,
        [(*GAME, "g2", 3, 3 / 8), (*GAME, "g3", 1, 1 / 8), (*GAME, None, 4, 4 / 8)],
    )


def test_peak_concurrency_counts_accounts_with_overlapping_sessions(spark):
    times_by_user = {
        1: ["23:40:59", "23:45"],
        2: ["23:59"],
        3: ["23:10"],
        None: ["23:59"],
    }
    logins = [
        login(uid, f"2024-03-01 {time}")
        for uid in times_by_user
        for time in times_by_user[uid]
    ]
    logins.append(login(4, "2024-03-02 00:15"))
    assert_rows_equal(
        sessions.peak_concurrency(create_df(spark, LOGIN, logins)),
        [
            (*GAME, on("2024-03-01"), 2, parse_timestamp("2024-03-01 23:59")),
            (*GAME, on("2024-03-02"), 2, parse_timestamp("2024-03-02 00:00")),
        ],
    )


@pytest.mark.parametrize("is_busy", ["false", "true"])
def test_playtime_pairs_login_only_with_immediately_following_logout(
    spark, monkeypatch, is_busy
):
    monkeypatch.setattr(skew, "find_busy", lambda *_: expr(is_busy))
    login_times = [
        "01 10:00",
        "01 10:00",
        "01 10:05",
        "01 11:00",
        "01 23:59",
        "02 12:00",
    ]
    logout_times = [
        "01 09:00",
        "01 11:00",
        "01 11:01",
        "01 11:02",
        "02 00:01",
        "04 00:00:01",
    ]
    logs = [
        create_df(spark, spec, [login(1, f"2024-03-{time}") for time in times])
        for spec, times in [(LOGIN, login_times), (LOGOUT, logout_times)]
    ]
    assert_rows_equal(
        sessions.daily_playtime(*logs),
        [
            (*GAME, on("2024-03-01"), 4, 0.75, 60.0 * (55 + 1 + 2), 1160.0),
            (*GAME, on("2024-03-02"), 1, 0.0, 0.0, None),
        ],
    )


def test_local_day_dau_handles_dst_and_fractional_utc_offsets(spark):
    countries = [
        ("US", "america", "America/Los_Angeles"),
        ("CA", "america", "America/Vancouver"),
        ("NP", "asia", "Asia/Kathmandu"),
        ("KR", "asia", "+09:00"),
    ]
    user_countries = [(1, "US"), (1, "CA"), (2, "NP"), (3, "KR"), (4, "ZZ")]
    logins = [
        *(login(1, f"2024-03-{day} 07:30") for day in ("10", "11")),
        *(login(2, f"2024-03-01 {time}") for time in ("18:14:59", "18:15")),
        *(login(uid, "2024-03-01 23:00") for uid in (3, 4, 5)),
        login(None, "2024-03-05"),
    ]
    result_df = geography.dau_local_day(
        create_df(spark, LOGIN, logins),
        create_df(
            spark,
            REGISTER,
            [make_registration(uid, None, country) for uid, country in user_countries],
        ),
        create_df(
            spark,
            COUNTRIES,
            [dict(zip(COUNTRIES.column_names, row)) for row in countries],
        ),
    )
    expected = [
        ("america", "09", 1),
        ("america", "11", 1),
        ("asia", "01", 2),
        ("asia", "02", 1),
        (None, "01", 2),
        (None, "05", 0),
    ]
    assert_rows_equal(
        result_df,
        [(*GAME, market, on(f"2024-03-{day}"), n) for market, day, n in expected],
    )


def test_load_delay_is_measured_against_max_date_of_lower_ids(spark):
    id_date_pairs = [
        (1, "03-01"),
        (2, "04-01"),
        (3, "03-04"),
        (3, "03-01"),
        (4, "03-01"),
        (4, "03-01"),
    ]
    logins = [
        login(None, f"2024-{day}", id=row_id) for row_id, day in id_date_pairs
    ] + [login(1, None)]
    march_1 = on("2024-03-01")
    march_4 = on("2024-03-04")
    assert_rows_equal(
        quality.late_load_profile(create_df(spark, LOGIN, logins), AS_OF),
        [(march_1, 0, 2, 0.5), (march_1, 3, 2, 1.0), (march_4, 0, 1, 1.0)],
    )


def test_growth_accounting_counts_weekly_new_retained_returned_and_churned_users(spark):
    days_by_user = {
        1: ["02-25", "02-26", "03-25"],
        2: ["02-19", "02-19"],
        3: ["03-31", "04-01"],
    }
    logins = [
        login(uid, f"2024-{day}") for uid in days_by_user for day in days_by_user[uid]
    ]
    assert_rows_equal(
        trends.growth_accounting(create_df(spark, LOGIN, logins), AS_OF),
        [
            (*GAME, on("2024-02-19"), 2, 2, 0, 0, 0),
            (*GAME, on("2024-02-26"), 1, 0, 1, 0, 1),
            (*GAME, on("2024-03-04"), 0, 0, 0, 0, 1),
            (*GAME, on("2024-03-25"), 2, 1, 0, 1, 0),
        ],
    )


def test_lifetime_survival_censors_active_accounts(spark):
    days_by_user = {
        1: ["03-17"],
        2: ["03-18"],
        3: ["03-01", "03-03", "04-01"],
        4: ["03-20", "03-22"],
        5: ["03-01", "03-06"],
    }
    logins = [
        login(uid, f"2024-{day}") for uid in days_by_user for day in days_by_user[uid]
    ]
    assert_rows_equal(
        lifecycle.lifetime_survival(create_df(spark, LOGIN, logins), AS_OF),
        [
            (*GAME, 0, 5, 1, 1, 0.8),
            (*GAME, 2, 3, 1, 1, 0.8 * 2 / 3),
            (*GAME, 5, 1, 1, 0, 0.0),
        ],
    )


def test_dau_anomalies_use_same_weekday_median_as_baseline(spark):
    dau_by_day = {"02-25": 4, "03-03": 2, "03-10": 2, "03-17": 1, "03-24": 3}
    logins = [
        login(uid, f"2024-{day}")
        for day in dau_by_day
        for uid in range(dau_by_day[day])
    ]
    assert_rows_equal(
        trends.dau_anomalies(create_df(spark, LOGIN, 2 * logins), AS_OF),
        [
            (*GAME, on("2024-03-10"), 2, 1.0, 2.0, "spike"),
            (*GAME, on("2024-03-17"), 1, 2.0, 0.5, "drop"),
            (*GAME, on("2024-03-24"), 3, 2.0, 1.5, "normal"),
            (*GAME, on("2024-03-31"), 0, 2.0, 0.0, "drop"),
        ],
    )


def test_unknown_country_is_attributed_to_first_matching_cause(spark):
    logins = [login(uid, "2024-03-31") for uid in (None, 1, 1, 2, 3, 4, 5)] + [
        login(4, None)
    ]
    user_countries = [
        (1, None),
        (1, "XX"),
        (1, "KR"),
        (2, "XX"),
        (2, "XX"),
        (5, "KR"),
        (5, ""),
    ]
    registrations = [
        make_registration(uid, None, country) for uid, country in user_countries
    ]
    registrations += [
        make_registration(3, None, env_code="stg"),
        make_registration(4, None, game_id="g2"),
    ]
    causes = [
        ("null_key", 1, 0),
        ("null_country", 2, 1),
        ("stored_xx", 1, 1),
        ("other_env", 1, 1),
        ("unregistered", 1, 1),
    ]
    logs = create_df(spark, LOGIN, logins), create_df(spark, REGISTER, registrations)
    expected = [(*GAME, on("2024-03-01"), *cause) for cause in causes]
    assert_rows_equal(quality.unknown_country_causes(*logs), expected)


def test_activation_funnel_starts_at_first_registration(spark):
    times_by_user = {
        1: ["01 12:00", "02 00:00", "03 00:00", "08 23:59"],
        2: ["01 11:59", "02 11:59:59", "09 00:00"],
        3: ["02 12:00", "03 00:00", "04 00:00"],
    }
    logins = [
        login(uid, f"2024-03-{time}")
        for uid in times_by_user
        for time in times_by_user[uid]
    ]
    registrations = [make_registration(uid, "2024-03-01 12:00") for uid in range(1, 5)]
    logs = create_df(spark, LOGIN, logins), create_df(spark, REGISTER, registrations)
    expected = [(*GAME, on("2024-03-01"), 4, 2, 2, 1, 43199.5)]
    assert_rows_equal(lifecycle.activation_funnel(*logs), expected)
